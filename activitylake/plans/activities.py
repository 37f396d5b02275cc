"""Reports on when and how people are active, over the document collection and the flat log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake import config
from activitylake.functions.numbers import WHOLE_NUMBER
from activitylake.functions.times import local_micros, parse_local_time
from activitylake.operators import wide
from activitylake.operators.affinity import top_partners
from activitylake.operators.funnels import with_steps_reached
from activitylake.operators.itemsets import frequent_sets
from activitylake.operators.ordered import with_last, with_running_sum
from activitylake.plans.documents import read_docs
from activitylake.plans.wide import read_flat
from activitylake.sources import files

SESSION_GAP = "30 minutes"
TOP_TERMS = 10
OTHER_VIDEOS = 10
HABIT_SHARE = 0.02
FUNNEL_MICROS = 3_600_000_000  # an hour
ACTIVE_WINDOWS = [7, 30]
SKETCH_SIZE = 14  # base-2 logarithm of a sketch's buckets; estimates are off by about 0.8 percent
DETAILS = ["video_id", "title", "post_id", "content", "reaction_type"]
MERGED_SCHEMA = (
    "source string, activity_id string, user_id string, platform string, type string, happened_at timestamp_ntz, day date, "
    "duration_seconds bigint, search_term string, " + ", ".join(f"{c} string" for c in DETAILS)
)


def merged(flat: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of the flat log and documents with the same typed columns."""
    seconds = F.regexp_extract("duration_seconds", WHOLE_NUMBER, 1).try_cast("bigint")
    flat = flat.select(F.lit("flat").alias("source"), "*", *[F.col(f"details_{c}").alias(c) for c in DETAILS])
    docs = docs.select(F.lit("docs").alias("source"), F.col("_id").alias("activity_id"), "*", "details.*")
    both = flat.withColumn("duration_seconds", seconds).unionByName(docs, allowMissingColumns=True)
    typed = both.withColumn("happened_at", parse_local_time(F.col("date"))).withColumn("day", F.to_date("happened_at"))
    return typed.select([c.split(" ")[0] for c in MERGED_SCHEMA.split(", ")])


def activity_merge_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat log and the document collection as one typed table, saved by day.

    Ids whose flat rows differ are left out of the table and saved in the folder
    ``left_out`` beside it. Each run replaces the one before.
    """
    folder = f"{config.workspace_root(spark)}/activity_merge_load"
    with files.intermediates_removed(spark):
        per_key = files.materialize(spark, wide.rows_per_key(read_flat(spark, tables_dir), "activity_id"), "rows_per_activity")
        agreeing, left_out = wide.split_rows(per_key, "activity_id")
        files.write_parquet(left_out, f"{folder}/left_out", mode="overwrite")
        by_day = merged(agreeing, read_docs(spark, tables_dir)).hint("rebalance", F.col("day"))  # few files a day, and several tasks for a large one
        path = files.write_parquet(by_day, f"{folder}/activities", mode="overwrite", partition_by=["day"])
    return spark.read.schema(MERGED_SCHEMA).parquet(path).select(by_day.columns)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and activities per day, for each platform and over all of them."""
    day = F.to_date(parse_local_time(F.col("date"))).alias("day")
    users = read_docs(spark, tables_dir).groupBy(day, "platform", "user_id").agg(F.count("*").alias("n"))
    totals = [F.count("user_id").alias("active_users"), F.sum("n").alias("activities")]
    platforms = users.groupBy("day", "platform").agg(*totals).withColumn("scope", F.lit("platform"))
    everywhere = users.groupBy("day", "user_id").agg(F.sum("n").alias("n")).groupBy("day").agg(*totals)
    both = platforms.unionByName(everywhere.withColumns({"scope": F.lit("all"), "platform": F.lit(None).cast("string")}))
    return both.select("scope", "day", "platform", "active_users", "activities")


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions: activities with at most 30 minutes between neighbours."""
    docs = read_docs(spark, tables_dir).select("user_id", parse_local_time(F.col("date")).alias("time")).dropna()
    # What lies in one half hour of the clock is one session in any case, so only those stretches are put in order.
    stretch = F.window("time", SESSION_GAP)["start"].alias("stretch")
    stretches = docs.groupBy("user_id", stretch).agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("n"))
    stretches = with_last(stretches, "user_id", "first", F.col("last"), "before", part="user_id")
    opens = F.col("before").isNull() | (F.col("first") > F.col("before") + F.expr(f"INTERVAL {SESSION_GAP}"))
    placed = with_last(stretches, "user_id", "first", F.when(opens, F.col("first")), "session_start", including=True, part="user_id")
    sessions = placed.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"), F.sum("n").alias("activities"))
    return sessions.select("user_id", "session_start", "session_end", "activities")


def top_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent search terms of each platform, whatever their case and outer spaces."""
    searches = read_docs(spark, tables_dir).where("type = 'search'").select("platform", F.trim(F.lower("search_term")).alias("term"))
    counts = searches.where("term <> ''").groupBy("platform", "term").agg(F.count("*").alias("searches"))
    rank = F.row_number().over(Window.partitionBy("platform").orderBy(F.desc("searches"), "term"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS).select("platform", "rank", "term", "searches")


def _active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, day) of every document that has both."""
    day = F.to_date(parse_local_time(F.col("date"))).alias("day")
    return read_docs(spark, tables_dir).select("user_id", day).dropna()


def search_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term, the searches that led their user to a watch, and on to a reaction, within an hour."""
    docs = read_docs(spark, tables_dir).select("user_id", "type", "search_term", local_micros(parse_local_time(F.col("date"))).alias("micros"))
    steps = [F.col("type") == kind for kind in ("search", "watch_time", "reaction")]
    searches = with_steps_reached(docs.dropna(subset=["user_id", "micros"]), "user_id", "micros", steps, FUNNEL_MICROS)
    term = F.trim(F.lower("search_term"))
    led_to = [F.count(F.when(F.col("reached") >= k, 1)).alias(name) for k, name in enumerate(["searches", "watched", "reacted"])]
    return searches.groupBy(F.when(term != "", term).alias("term")).agg(*led_to)


def peak_concurrent_watches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform, the largest number of videos watched at one moment, and when that was."""
    watches = read_docs(spark, tables_dir).where("type = 'watch_time' and duration_seconds > 0")
    watches = watches.select(F.struct("platform").alias("place"), parse_local_time(F.col("date")).alias("start"), "duration_seconds").where("start is not null")
    end = F.expr("start + make_dt_interval(0, 0, 0, duration_seconds)")
    turns = F.array(
        F.struct(F.col("start").alias("time"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(end.alias("time"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    turns = watches.select("place", F.inline(turns)).groupBy("place", "time").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    running = with_running_sum(turns, "place", "time", "change", "running")
    running = with_last(running, "place", "time", F.when(F.col("change") != 0, F.col("time")), "next_turn", following=True)
    most = F.min(F.struct((-F.col("running")).alias("least"), "time", "next_turn")).alias("peak")  # the earliest of the largest
    peaks = running.groupBy("place").agg(F.sum("started").alias("watches"), most)
    columns = {"peak": -F.col("peak.least"), "peak_from": F.col("peak.time"), "peak_until": F.col("peak.next_turn")}
    return peaks.select("place.platform", "watches", *[c.alias(name) for name, c in columns.items()])


def active_users_between(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans`` (``first_day``, ``last_day``, ..) with ``active_users``, estimated from daily summaries."""
    days = spans.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    users = F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users")
    return days.join(summaries, "day").groupBy(*spans.columns).agg(users)


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active in the 7 and in the 30 days up to each day, from one stored summary per day.

    The table ``daily_active_user_sketches`` can answer any other span of days as well.
    """
    sketches = _active_days(spark, tables_dir).groupBy("day").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"))
    stored = files.save_table(spark, sketches, "daily_active_user_sketches")
    spans = stored.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, ACTIVE_WINDOWS))).alias("window_days"))
    spans = spans.withColumn("first_day", F.expr("date_sub(last_day, window_days - 1)"))
    return active_users_between(stored, spans).select(F.col("last_day").alias("day"), "window_days", "active_users")


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first active on each day, the number and share active on the days after."""
    days = _active_days(spark, tables_dir).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    cohorts = days.withColumn("cohort_day", first).groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later")).agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    sized = cohorts.withColumn("cohort_users", size)
    return sized.select("cohort_day", "days_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def also_watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each video, the ten others that the most users watched as well."""
    watched = read_docs(spark, tables_dir).where("type = 'watch_time'").select("user_id", "details.video_id")
    partners = top_partners(watched, "user_id", "video_id", OTHER_VIDEOS)
    names = {"item": "video_id", "other": "other_video_id", "common": "common_users"}
    return partners.withColumnsRenamed(names)


def user_habits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platforms and search terms, up to three together, that at least two percent of all users combine."""
    docs = read_docs(spark, tables_dir)
    term = F.when(F.col("type") == "search", F.trim(F.lower("search_term")))
    habits = F.array(F.concat(F.lit("on "), "platform"), F.concat(F.lit("searches "), F.when(term != "", term)))
    return frequent_sets(docs.select("user_id", F.explode(habits).alias("habit")), "user_id", "habit", HABIT_SHARE)


# --- reference SQL (DuckDB, over a view per table) -----------------------------------------------

_TIME_SQL = r"""CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
  THEN TRY_CAST(rtrim(replace(date, 'T', ' '), 'Z') AS TIMESTAMP) END"""

ACTIVITY_MERGE_LOAD_SQL = f"""
WITH same AS (SELECT DISTINCT * FROM activity_rows),
flat AS (SELECT * FROM same WHERE activity_id IN (SELECT activity_id FROM same GROUP BY 1 HAVING count(*) = 1))
SELECT 'flat', activity_id, user_id, platform, type, {_TIME_SQL}, CAST({_TIME_SQL} AS DATE),
  CASE WHEN regexp_full_match(duration_seconds, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(duration_seconds AS BIGINT) END,
  search_term, details_video_id, details_title, details_post_id, details_content, details_reaction_type FROM flat
UNION ALL
SELECT 'docs', _id, user_id, platform, type, {_TIME_SQL}, CAST({_TIME_SQL} AS DATE), duration_seconds,
  search_term, details.video_id, details.title, details.post_id, details.content, details.reaction_type FROM activity_docs
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT CAST({_TIME_SQL} AS DATE) AS day, platform, user_id FROM activity_docs)
SELECT 'platform', day, platform, count(DISTINCT user_id), count(*) FROM d GROUP BY day, platform
UNION ALL SELECT 'all', day, NULL, count(DISTINCT user_id), count(*) FROM d GROUP BY day
"""

USER_SESSIONS_SQL = f"""
WITH d AS (SELECT user_id, {_TIME_SQL} AS t FROM activity_docs),
s AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM d
      WHERE user_id IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY t, opens DESC ROWS UNBOUNDED PRECEDING) AS k FROM s)
SELECT user_id, min(t), max(t), count(*) FROM n GROUP BY user_id, k
"""

TOP_SEARCH_TERMS_SQL = """
WITH c AS (SELECT platform, trim(lower(search_term), ' ') AS term, count(*) AS searches FROM activity_docs WHERE type = 'search' GROUP BY ALL),
r AS (SELECT platform, row_number() OVER (PARTITION BY platform ORDER BY searches DESC, encode(term)) AS rank, term, searches
      FROM c WHERE term <> '')
SELECT * FROM r WHERE rank <= 10
"""

SEARCH_FUNNEL_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS id, user_id, type, search_term, {_TIME_SQL} AS t FROM activity_docs WHERE user_id IS NOT NULL),
s AS (SELECT * FROM d WHERE type = 'search' AND t IS NOT NULL),
led AS (SELECT s.id, count(w.t) > 0 AS watched, count(r.t) > 0 AS reacted FROM s
        JOIN d w ON w.user_id = s.user_id AND w.type = 'watch_time' AND w.t > s.t AND w.t <= s.t + INTERVAL 1 HOUR
        LEFT JOIN d r ON r.user_id = s.user_id AND r.type = 'reaction' AND r.t > w.t AND r.t <= s.t + INTERVAL 1 HOUR GROUP BY s.id)
SELECT nullif(trim(lower(search_term), ' '), '') AS term, count(*), count(*) FILTER (watched), count(*) FILTER (reacted)
FROM s LEFT JOIN led USING (id) GROUP BY 1
"""

PEAK_CONCURRENT_WATCHES_SQL = f"""
WITH w AS (SELECT platform, {_TIME_SQL} AS a, duration_seconds AS s FROM activity_docs WHERE type = 'watch_time' AND duration_seconds > 0),
e AS (SELECT platform, a AS t, 1 AS c FROM w WHERE a IS NOT NULL
      UNION ALL SELECT platform, a + to_seconds(s), -1 FROM w WHERE a IS NOT NULL),
m AS (SELECT platform, t, sum(c) AS c, count(*) FILTER (c > 0) AS n FROM e GROUP BY ALL),
r AS (SELECT *, sum(c) OVER (PARTITION BY platform ORDER BY t) AS k FROM m),
p AS (SELECT platform, sum(n) AS watches, max(k) AS peak FROM r GROUP BY platform),
f AS (SELECT p.*, (SELECT min(t) FROM r WHERE r.platform IS NOT DISTINCT FROM p.platform AND k = peak) AS since FROM p)
SELECT platform, watches::BIGINT, peak::BIGINT, since,
  (SELECT min(t) FROM r WHERE r.platform IS NOT DISTINCT FROM f.platform AND t > since AND k < peak) FROM f
"""

ROLLING_ACTIVE_USERS_EXACT_SQL = f"""
WITH d AS (SELECT DISTINCT CAST({_TIME_SQL} AS DATE) AS day, user_id FROM activity_docs WHERE user_id IS NOT NULL),
days AS (SELECT DISTINCT day, unnest([7, 30]) AS n FROM d WHERE day IS NOT NULL)
SELECT days.day, n, count(DISTINCT user_id) FROM days JOIN d ON d.day BETWEEN days.day - (n - 1)::INT AND days.day GROUP BY ALL
"""

USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, CAST({_TIME_SQL} AS DATE) AS day FROM activity_docs WHERE user_id IS NOT NULL AND {_TIME_SQL} IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort FROM d),
c AS (SELECT cohort, count(DISTINCT user_id) AS users FROM f GROUP BY 1)
SELECT cohort, day - cohort, users, count(*), count(*) / users FROM f JOIN c USING (cohort) GROUP BY 1, 2, 3
"""

ALSO_WATCHED_SQL = """
WITH w AS (SELECT DISTINCT user_id, details.video_id AS v FROM activity_docs
           WHERE type = 'watch_time' AND user_id IS NOT NULL AND details.video_id IS NOT NULL),
c AS (SELECT a.v, b.v AS other, count(*) AS common FROM w a JOIN w b ON a.user_id = b.user_id AND a.v <> b.v GROUP BY ALL),
r AS (SELECT v, row_number() OVER (PARTITION BY v ORDER BY common DESC, encode(other)) AS rank, other, common FROM c)
SELECT * FROM r WHERE rank <= 10
"""

USER_HABITS_SQL = """
WITH h AS (SELECT DISTINCT user_id AS u, unnest(['on ' || platform,
             CASE WHEN type = 'search' AND trim(lower(search_term), ' ') <> '' THEN 'searches ' || trim(lower(search_term), ' ') END]) AS i
           FROM activity_docs),
k AS (SELECT * FROM h WHERE u IS NOT NULL AND i IS NOT NULL),
e AS (SELECT count(DISTINCT u) AS everyone FROM k),
s AS (SELECT [i] AS items, u FROM k UNION ALL SELECT [a.i, b.i], a.u FROM k a JOIN k b ON a.u = b.u AND encode(a.i) < encode(b.i)
      UNION ALL SELECT [a.i, b.i, c.i], a.u FROM k a JOIN k b ON a.u = b.u AND encode(a.i) < encode(b.i) JOIN k c ON c.u = a.u AND encode(b.i) < encode(c.i))
SELECT items, count(*), count(*) / any_value(everyone) FROM s, e GROUP BY items HAVING count(*) >= 0.02 * any_value(everyone)
"""

"""Document-collection jobs over the activity log stored as nested documents.

The collection ``activity_docs`` holds one document per activity keyed by
``_id``, with a ``details`` sub-document whose fields depend on the activity
type. ``doc_changes`` is an ordered change log of inserts, nested sets and
deletes. Filters and aggregations follow document-store rules: exact text
comparison, NULL or absent fields never match, NULL keys group together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activitylake import config
from activitylake.functions.text import contains_text
from activitylake.operators import changes as doc_changes_ops
from activitylake.operators import documents as docs_ops
from activitylake.operators.documents import ACTIVITY_DOC_SCHEMA, DOC_COLUMNS
from activitylake.sources import files

DOC_FIELDS_TYPE = T.StructType([f for f in ACTIVITY_DOC_SCHEMA.fields if f.name != "_id"])

DOC_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("doc", DOC_FIELDS_TYPE, True),
        T.StructField("set_path", T.StringType(), True),
        T.StructField("set_value", T.StringType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)

HOT_USER = "U0000001"
VIDEO_PLATFORMS = ["YouTube", "Facebook"]
LONG_WATCH_SECONDS = 300
SEARCHED_WORD = "amazing"


def read_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity documents with their fixed nested schema."""
    return files.read_parquet(spark, config.table_path(tables_dir, "activity_docs"), ACTIVITY_DOC_SCHEMA)


def read_doc_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered document change log."""
    return files.read_parquet(spark, config.table_path(tables_dir, "doc_changes"), DOC_CHANGE_SCHEMA)


def load_json(spark: SparkSession, json_path: str) -> DataFrame:
    """Load activity documents stored as JSON lines with the fixed nested schema, checking keys.

    Fields the schema does not name are ignored; absent fields and ``null``
    read as NULL, and ``{}`` as a sub-document of NULLs. A NULL or repeated
    ``_id`` raises before anything is returned.
    """
    docs = files.read_json(spark, json_path, ACTIVITY_DOC_SCHEMA)
    docs_ops.check_keys(docs, "_id")
    return docs


# --- filters ------------------------------------------------------------------------------------


def user_documents(docs: DataFrame, user: str) -> DataFrame:
    """Documents whose ``user_id`` equals ``user`` exactly."""
    return docs.where(docs_ops.equals("user_id", user))


def reactions_of_kind(docs: DataFrame, kind: str) -> DataFrame:
    """Reaction documents whose ``details.reaction_type`` equals ``kind`` exactly."""
    return docs.where(docs_ops.equals("type", "reaction") & docs_ops.equals("details.reaction_type", kind))


def watches_longer_than(docs: DataFrame, seconds: int) -> DataFrame:
    """Video-watch documents lasting strictly more than ``seconds``."""
    return docs.where(
        docs_ops.equals("type", "watch_time") & docs_ops.greater_than("duration_seconds", seconds)
    )


def on_platforms(docs: DataFrame, platforms: list[str]) -> DataFrame:
    """Documents whose platform is one of ``platforms``, spelled exactly."""
    return docs.where(docs_ops.one_of("platform", platforms))


def content_mentions(docs: DataFrame, word: str) -> DataFrame:
    """Documents whose ``details.content`` contains ``word`` in any letter case, any type."""
    return docs.where(contains_text(F.col("details.content"), word, ignore_case=True))


# --- aggregations -------------------------------------------------------------------------------


def by_type(docs: DataFrame) -> DataFrame:
    """Documents per type as ``(_id, total)``; a NULL type is one group."""
    return docs_ops.count_per(docs, "type", "total")


def mean_watch_duration(docs: DataFrame) -> DataFrame:
    """``(_id NULL, avgDuration)`` over video-watch documents; no row when there are none."""
    return docs_ops.overall_mean(
        docs.where(docs_ops.equals("type", "watch_time")), "duration_seconds", "avgDuration"
    )


def reactions_by_kind_of(docs: DataFrame) -> DataFrame:
    """Reaction documents per reaction type as ``(_id, total)``."""
    return docs_ops.count_per(docs.where(docs_ops.equals("type", "reaction")), "details.reaction_type", "total")


def searches_per_user(docs: DataFrame) -> DataFrame:
    """Search documents per user as ``(_id, totalSearches)``."""
    return docs_ops.count_per(docs.where(docs_ops.equals("type", "search")), "user_id", "totalSearches")


def report_entries(docs: DataFrame) -> DataFrame:
    """What each document adds to the four aggregations: ``(report, _id, x)``, where ``x`` is measured for means only."""
    kind = F.col("type")

    def entry(report: str, key, measure, member):
        return F.struct(
            F.lit(report).alias("report"),
            key.cast("string").alias("_id"),
            measure.cast("double").alias("x"),
            F.coalesce(member, F.lit(False)).alias("member"),
        )

    entries = F.array(
        entry("activities_by_type", kind, F.lit(None), F.lit(True)),
        entry("reactions_by_kind", F.col("details.reaction_type"), F.lit(None), kind == "reaction"),
        entry("searches_by_user", F.col("user_id"), F.lit(None), kind == "search"),
        entry("avg_watch_duration", F.lit(None), F.col("duration_seconds"), kind == "watch_time"),
    )
    return docs.select(F.inline(F.filter(entries, lambda e: e["member"]))).drop("member")


def report_totals(entries: DataFrame, sign: int = 1) -> DataFrame:
    """``(report, _id, n, measured, total)`` of report entries; with ``sign`` -1 to take them away again."""
    counts = [(sign * F.count(F.lit(1))).alias("n"), (sign * F.count("x")).alias("measured")]
    return entries.groupBy("report", "_id").agg(*counts, (sign * F.coalesce(F.sum("x"), F.lit(0.0))).alias("total"))


def reports_of(totals: DataFrame) -> DataFrame:
    """The long table ``(report, _id, value)`` that follows from totals."""
    mean = F.when(F.col("measured") > 0, F.col("total") / F.col("measured"))
    value = F.when(F.col("report") == "avg_watch_duration", mean).otherwise(F.col("n").cast("double"))
    return totals.select("report", "_id", value.alias("value"))


def report_rows(docs: DataFrame) -> DataFrame:
    """The four document aggregations as one long table ``(report, _id, value)``.

    Each document feeds an entry to every report it belongs to, and a single
    aggregate with a map-side partial step computes all four in one pass.
    """
    return reports_of(report_totals(report_entries(docs)))


def totals_after(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Totals after some documents were changed from ``before`` to ``after``; no other document is read."""
    differences = report_totals(report_entries(before), -1).union(report_totals(report_entries(after)))
    summed = totals.union(differences).groupBy("report", "_id").agg(*[F.sum(c).alias(c) for c in ("n", "measured", "total")])
    return summed.where("n > 0")


# --- jobs ---------------------------------------------------------------------------------------


def doc_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the documents with a fixed nested schema, check keys, and replace the collection.

    A NULL or repeated ``_id`` fails the load before anything is written.
    """
    docs = read_docs(spark, tables_dir)
    docs_ops.check_keys(docs, "_id")
    return files.save_table(spark, docs, "activity_docs", sort_within=["_id"])


def user_history(spark: SparkSession, tables_dir: str, user: str = HOT_USER) -> DataFrame:
    """All documents of one user."""
    return user_documents(read_docs(spark, tables_dir), user)


def like_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction documents whose nested reaction type is exactly ``like``."""
    return reactions_of_kind(read_docs(spark, tables_dir), "like")


def long_watches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video-watch documents lasting more than 300 seconds."""
    return watches_longer_than(read_docs(spark, tables_dir), LONG_WATCH_SECONDS)


def activities_on_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents on YouTube or Facebook, spelled exactly."""
    return on_platforms(read_docs(spark, tables_dir), VIDEO_PLATFORMS)


def content_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose content mentions "amazing" in any letter case."""
    return content_mentions(read_docs(spark, tables_dir), SEARCHED_WORD)


def activities_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per type ``(_id, total)``."""
    return by_type(read_docs(spark, tables_dir))


def avg_watch_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration of video-watch documents ``(_id NULL, avgDuration)``."""
    return mean_watch_duration(read_docs(spark, tables_dir))


def reactions_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction documents per reaction type ``(_id, total)``."""
    return reactions_by_kind_of(read_docs(spark, tables_dir))


def searches_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents per user ``(_id, totalSearches)``."""
    return searches_per_user(read_docs(spark, tables_dir))


def doc_insert_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection after the change log's inserts; an insert of an existing key is rejected."""
    return doc_changes_ops.insert_unique(read_docs(spark, tables_dir), read_doc_changes(spark, tables_dir))


def doc_update_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection after the change log's nested and top-level sets, without upserts."""
    return doc_changes_ops.set_fields(read_docs(spark, tables_dir), read_doc_changes(spark, tables_dir))


def doc_delete_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection without the documents named by the change log's deletes."""
    return doc_changes_ops.delete_by_key(read_docs(spark, tables_dir), read_doc_changes(spark, tables_dir))


def doc_change_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records that were rejected or matched no document, with the reason."""
    return doc_changes_ops.change_rejects(read_docs(spark, tables_dir), read_doc_changes(spark, tables_dir))


def doc_reports_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four document aggregations over the collection after all changes."""
    final = doc_changes_ops.apply_changes(read_docs(spark, tables_dir), read_doc_changes(spark, tables_dir))
    return report_rows(final)


def doc_report_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same reports, from stored totals that the change log keeps up to date.

    The totals of the collection are saved as table ``doc_report_totals``. The log then
    only touches the documents that it names: what they added is taken away, what they
    add now is put in, and the new totals replace the old ones.
    """
    docs, log = read_docs(spark, tables_dir), read_doc_changes(spark, tables_dir)
    totals = files.save_table(spark, report_totals(report_entries(docs)), "doc_report_totals")
    named = log.select(F.col("doc_id").alias("_id")).distinct()
    before = files.materialize(spark, docs.join(named, "_id", "left_semi"), "documents_named_in_log")
    after = doc_changes_ops.apply_changes(before, log)
    return reports_of(files.save_table(spark, totals_after(totals, before, after), "doc_report_totals"))


def doc_activity_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace and load the collection, apply the change log, save the rejects and the final collection.

    Whether each record's key existed before it feeds both the rejects and
    the final collection, so it is computed once and stored in the session's
    checkpoint folder. The final
    collection is written to a new folder, never onto the loaded collection.
    """
    loaded = doc_bulk_load(spark, tables_dir)
    log = read_doc_changes(spark, tables_dir)
    outcomes = files.materialize(spark, doc_changes_ops.change_outcomes(loaded, log), "doc_change_outcomes")
    files.save_table(spark, doc_changes_ops.change_rejects(loaded, log, outcomes=outcomes), "doc_change_rejects")
    final = doc_changes_ops.apply_changes(loaded, log, outcomes=outcomes)
    return files.save_table(spark, final, "activity_docs_final", sort_within=["_id"]).select(*DOC_COLUMNS)


# --- reference SQL (DuckDB, over a view per table) -----------------------------------------------

DOC_BULK_LOAD_SQL = "SELECT * FROM activity_docs"

USER_HISTORY_SQL = f"SELECT * FROM activity_docs WHERE user_id = '{HOT_USER}'"

LIKE_REACTIONS_SQL = (
    "SELECT * FROM activity_docs WHERE type = 'reaction' AND details.reaction_type = 'like'"
)

LONG_WATCHES_SQL = (
    f"SELECT * FROM activity_docs WHERE type = 'watch_time' AND duration_seconds > {LONG_WATCH_SECONDS}"
)

ACTIVITIES_ON_PLATFORMS_SQL = "SELECT * FROM activity_docs WHERE platform IN ('YouTube', 'Facebook')"

CONTENT_SEARCH_SQL = "SELECT * FROM activity_docs WHERE regexp_matches(details.content, 'amazing', 'i')"

ACTIVITIES_BY_TYPE_SQL = "SELECT type AS _id, count(*) AS total FROM activity_docs GROUP BY type"

AVG_WATCH_DURATION_SQL = (
    "SELECT CAST(NULL AS VARCHAR) AS _id, avg(duration_seconds) AS avgDuration "
    "FROM activity_docs WHERE type = 'watch_time' GROUP BY ALL HAVING count(*) > 0"
)

REACTIONS_BY_KIND_SQL = (
    "SELECT details.reaction_type AS _id, count(*) AS total FROM activity_docs "
    "WHERE type = 'reaction' GROUP BY details.reaction_type"
)

SEARCHES_BY_USER_SQL = (
    "SELECT user_id AS _id, count(*) AS totalSearches FROM activity_docs "
    "WHERE type = 'search' GROUP BY user_id"
)

DOC_DELETE_BY_KEY_SQL = (
    "SELECT * FROM activity_docs WHERE _id NOT IN "
    "(SELECT doc_id FROM doc_changes WHERE op = 'delete')"
)

DOC_INSERT_UNIQUE_SQL = """
WITH first_insert AS (
  SELECT doc_id, arg_min_null(doc, seq) AS doc FROM doc_changes WHERE op = 'insert' GROUP BY doc_id)
SELECT * FROM activity_docs
UNION ALL
SELECT doc_id, doc.user_id, doc.platform, doc.type, doc.details, doc.duration_seconds,
       doc.search_term, doc.date
FROM first_insert WHERE doc_id NOT IN (SELECT _id FROM activity_docs)
"""


def _set_applied_sql(source: str, created: str) -> str:
    """Select the eight document columns of ``source`` with the last set per path after ``created``."""
    def last(path: str) -> str:
        return f"s_{path.replace('.', '_')}"

    def chosen(path: str, current: str) -> str:
        slot = last(path)
        return f"CASE WHEN {slot}_seq > {created} THEN {slot}_val ELSE {current} END"

    detail_set = " OR ".join(
        f"{last(p)}_seq > {created}" for p in ["details.content", "details.reaction_type"]
    )
    return f"""
SELECT _id, user_id, {chosen('platform', 'platform')} AS platform, type,
       CASE WHEN {detail_set} THEN struct_pack(
              video_id := details.video_id, title := details.title, post_id := details.post_id,
              content := {chosen('details.content', 'details.content')},
              reaction_type := {chosen('details.reaction_type', 'details.reaction_type')})
            ELSE details END AS details,
       duration_seconds, {chosen('search_term', 'search_term')} AS search_term, date
FROM {source}"""


def _last_sets_sql(where: str) -> str:
    cols = []
    for p in doc_changes_ops.SET_PATHS:
        slot = f"s_{p.replace('.', '_')}"
        cols.append(f"max(CASE WHEN set_path = '{p}' THEN seq END) AS {slot}_seq")
        cols.append(f"arg_max_null(set_value, CASE WHEN set_path = '{p}' THEN seq END) AS {slot}_val")
    return (
        "SELECT doc_id, " + ", ".join(cols) + f" FROM records WHERE op = 'set' AND {where} GROUP BY doc_id"
    )


_RECORDS_SQL = "records AS (SELECT DISTINCT seq, op, doc_id, doc, set_path, set_value FROM doc_changes)"

DOC_UPDATE_NESTED_SQL = (
    f"WITH {_RECORDS_SQL}, sets AS ({_last_sets_sql('true')}),\n"
    "joined AS (SELECT a.*, s.* EXCLUDE (doc_id) FROM activity_docs a LEFT JOIN sets s ON a._id = s.doc_id)"
    + _set_applied_sql("joined", "-9223372036854775808")
)

# Replays the log record by record with window functions: a record sees the
# key's latest earlier insert or delete; an insert is accepted when the key
# did not exist, and the live version is the one made by the key's last
# accepted insert, or the loaded document if no insert or delete touched it.
_OUTCOMES_SQL = f"""
{_RECORDS_SQL},
state AS (
  SELECT r.seq, r.op, r.doc_id, r.doc,
         last_value(CASE WHEN r.op IN ('insert', 'delete') THEN r.op END IGNORE NULLS)
           OVER (PARTITION BY r.doc_id ORDER BY r.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS previous,
         r.doc_id IN (SELECT _id FROM activity_docs) AS loaded
  FROM records r),
outcomes AS (
  SELECT *, CASE WHEN previous IS NULL THEN loaded ELSE previous = 'insert' END AS existed FROM state)
"""

DOC_CHANGE_REJECTS_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT seq, op, doc_id,
       CASE WHEN op = 'insert' THEN 'duplicate_id' ELSE 'missing_id' END AS reason
FROM outcomes
WHERE (op = 'insert' AND existed) OR (op IN ('set', 'delete') AND NOT existed)
"""

_FINAL_SQL = f"""
{_OUTCOMES_SQL},
last_insdel AS (
  SELECT doc_id, arg_max(op, seq) AS last_op FROM records
  WHERE op IN ('insert', 'delete') GROUP BY doc_id),
accepted AS (
  SELECT doc_id, arg_max_null(doc, seq) AS doc, max(seq) AS created
  FROM outcomes WHERE op = 'insert' AND NOT existed GROUP BY doc_id),
live AS (
  SELECT a._id, a.user_id, a.platform, a.type, a.details, a.duration_seconds, a.search_term, a.date,
         -9223372036854775808 AS created
  FROM activity_docs a LEFT JOIN last_insdel l ON a._id = l.doc_id
  WHERE l.doc_id IS NULL
     OR (l.last_op = 'insert' AND a._id NOT IN (SELECT doc_id FROM accepted))
  UNION ALL
  SELECT c.doc_id, c.doc.user_id, c.doc.platform, c.doc.type, c.doc.details, c.doc.duration_seconds,
         c.doc.search_term, c.doc.date, c.created
  FROM accepted c JOIN last_insdel l ON c.doc_id = l.doc_id WHERE l.last_op = 'insert'),
sets AS ({_last_sets_sql("true")}),
joined AS (SELECT v.*, s.* EXCLUDE (doc_id) FROM live v LEFT JOIN sets s ON v._id = s.doc_id)
"""

DOC_ACTIVITY_BUILD_SQL = "WITH " + _FINAL_SQL + _set_applied_sql("joined", "created")

DOC_REPORTS_AFTER_CHANGES_SQL = (
    "WITH " + _FINAL_SQL + ", final AS (" + _set_applied_sql("joined", "created") + ")\n"
    + """
SELECT 'activities_by_type' AS report, type AS _id, CAST(count(*) AS DOUBLE) AS value FROM final GROUP BY type
UNION ALL
SELECT 'reactions_by_kind', details.reaction_type, CAST(count(*) AS DOUBLE) FROM final
  WHERE type = 'reaction' GROUP BY details.reaction_type
UNION ALL
SELECT 'searches_by_user', user_id, CAST(count(*) AS DOUBLE) FROM final WHERE type = 'search' GROUP BY user_id
UNION ALL
SELECT 'avg_watch_duration', NULL, avg(duration_seconds) FROM final WHERE type = 'watch_time'
  GROUP BY ALL HAVING count(*) > 0
"""
)

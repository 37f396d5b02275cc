"""Usage-survey jobs: profile, clean, retype and report on a raw social-media usage survey.

The raw survey holds one row per respondent answer with every value as text,
as a CSV export gives it. Cleaning removes whole-row repeats, then rows with
any NULL, then retypes the flag and measure columns. Reports count rows and
average measures per platform and per location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake import config
from activitylake.functions.numbers import parse_decimal
from activitylake.operators import cleaning, profile as profiling, ranking
from activitylake.operators.correlation import rank_correlations
from activitylake.sources import files

SURVEY_COLUMNS = [
    "user_id", "age", "gender", "location", "income", "debt", "owns_property", "profession",
    "platform", "total_time_spent", "number_of_sessions", "productivity_loss", "watch_reason",
    "device_type",
]
FLAGS = ["owns_property"]
FLAG_NUMBERS = ["debt"]
NUMBERS = ["income", "total_time_spent", "productivity_loss"]

MEASURES = ["age", "income", "number_of_sessions", "productivity_loss", "total_time_spent"]

SURVEY_SCHEMA = files.all_text_schema(SURVEY_COLUMNS)
REPORT_SCHEMA = "report string, grp string, value double"


def read_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw survey with its fixed all-text schema."""
    return files.read_parquet(spark, config.table_path(tables_dir, "usage_survey"), SURVEY_SCHEMA)


def read_survey_csv(spark: SparkSession, csv_path: str, line_breaks: bool = False) -> DataFrame:
    """The raw survey from CSV files with a header, every column read as text.

    Set ``line_breaks`` if answers may hold some; each file is then read by one task.
    """
    return files.read_csv(spark, csv_path, schema=SURVEY_SCHEMA, line_breaks=line_breaks)


def retype_survey(df: DataFrame) -> DataFrame:
    """Flags to boolean / double and measures to double; other columns keep their text."""
    return cleaning.retype(df, FLAGS, FLAG_NUMBERS, NUMBERS)


def clean_survey(df: DataFrame) -> DataFrame:
    """Dedup, drop incomplete rows, retype: the cleaned survey."""
    return retype_survey(cleaning.drop_null_rows(cleaning.dedup_rows(df)))


def grouped_reports(cleaned: DataFrame) -> DataFrame:
    """The four grouped reports of a cleaned survey as one long table ``(report, grp, value)``.

    One scan and one shuffle serve all four: every row feeds one entry per
    report, and a single aggregate with a map-side partial step counts and
    averages them.
    """
    platform, location = F.col("platform"), F.col("location")

    def entry(report: str, grp, measure):
        return F.struct(
            F.lit(report).alias("report"), grp.alias("grp"), measure.cast("double").alias("x")
        )

    entries = F.array(
        entry("users_by_platform", platform, F.lit(None)),
        entry("users_by_location", location, F.lit(None)),
        entry("productivity_loss_by_platform", platform, F.col("productivity_loss")),
        entry("time_spent_by_platform", platform, F.col("total_time_spent")),
    )
    grouped = (
        cleaned.select(F.inline(entries))
        .groupBy("report", "grp")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"))
    )
    counts = F.col("report").isin("users_by_platform", "users_by_location")
    return grouped.select(
        "report", "grp", F.when(counts, F.col("n").cast("double")).otherwise(F.col("mean")).alias("value")
    )


def top_platform(reports: DataFrame) -> DataFrame:
    """The platform with the most rows (ties to the smallest name), from the platform counts."""
    counts = reports.where(F.col("report") == "users_by_platform")
    return ranking.top_k(counts, "value", ["grp"], 1).select(
        F.lit("top_platform").alias("report"), "grp", "value"
    )


def report_rows(cleaned: DataFrame) -> DataFrame:
    """All five reports of a cleaned survey as one long table ``(report, grp, value)``."""
    reports = grouped_reports(cleaned)
    return reports.unionByName(top_platform(reports))


# --- jobs ---------------------------------------------------------------------------------------


def usage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw row once (all 14 columns equal as text, NULL equal to NULL)."""
    return cleaning.dedup_rows(read_survey(spark, tables_dir))


def usage_drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a value in every column; repeats kept, blank text counts as a value."""
    return cleaning.drop_null_rows(read_survey(spark, tables_dir))


def usage_retype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with flags and measures retyped, no dedup and no null drop."""
    return retype_survey(read_survey(spark, tables_dir))


def usage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile of the raw survey with approximate quartiles (one pass)."""
    return profiling.profile(read_survey(spark, tables_dir))


def usage_profile_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile of the raw survey with exact quartiles."""
    return profiling.profile_exact(read_survey(spark, tables_dir))


def usage_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """Any ``rows`` rows of the cleaned survey, to eyeball the result."""
    return retype_survey(cleaning.preview_clean_rows(read_survey(spark, tables_dir), rows))


def usage_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the raw survey, clean and retype it, and save the cleaned table.

    Each run overwrites the folder ``usage_clean_load`` under the workspace root,
    which must not hold the input. Returns the saved cleaned table.
    """
    return save_cleaned(spark, read_survey(spark, tables_dir), f"{config.workspace_root(spark)}/usage_clean_load")


def usage_csv_clean_load(spark: SparkSession, csv_path: str, line_breaks: bool = False) -> DataFrame:
    """The same for a survey in CSV files, saved in the folder ``usage_csv_clean_load``."""
    return save_cleaned(spark, read_survey_csv(spark, csv_path, line_breaks), f"{config.workspace_root(spark)}/usage_csv_clean_load")


def save_cleaned(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Save the profile and the cleaned rows of a raw survey in ``folder``, replacing an earlier run's."""
    files.refuse_own_input(raw, folder)
    files.write_parquet(profiling.profile(raw), f"{folder}/profile", mode="overwrite")
    return spark.read.parquet(files.write_parquet(clean_survey(raw), f"{folder}/cleaned", mode="overwrite"))


def usage_report_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean once, save the cleaned table, then save all five reports, one folder each.

    The four grouped reports come from one pass over the saved cleaned table
    and are written partitioned by ``report``, one folder per report. The top
    platform is then read from the saved platform counts, a table with one
    row per platform, and written as the fifth folder. Returns the long table
    ``(report, grp, value)``.
    """
    cleaned = files.save_table(spark, clean_survey(read_survey(spark, tables_dir)), "usage_clean")
    folder = files.new_location(spark, "usage_reports")
    files.write_parquet(grouped_reports(cleaned), folder, partition_by=["report"])
    reports = spark.read.schema(REPORT_SCHEMA)  # a survey without complete rows leaves no file to infer it from
    files.write_parquet(top_platform(reports.parquet(folder)).drop("report"), folder + "/report=top_platform")
    return reports.parquet(folder).select("report", "grp", "value")


def cleaned_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw survey of ``tables_dir``, cleaned and retyped."""
    return clean_survey(read_survey(spark, tables_dir))


def users_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per platform ``(platform, user_count)``, largest first, ties by platform."""
    counts = ranking.count_by(cleaned_survey(spark, tables_dir), ["platform"], "user_id", "user_count")
    return ranking.sort_desc(counts, "user_count", ["platform"])


def users_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per location ``(location, user_count)``, largest first, ties by location."""
    counts = ranking.count_by(cleaned_survey(spark, tables_dir), ["location"], "user_id", "user_count")
    return ranking.sort_desc(counts, "user_count", ["location"])


def top_platform_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The platform with the most cleaned rows ``(platform, user_count)``; ties to the smallest name."""
    counts = ranking.count_by(cleaned_survey(spark, tables_dir), ["platform"], "user_id", "user_count")
    return ranking.top_k(counts, "user_count", ["platform"], 1)


def productivity_loss_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean productivity loss per platform ``(platform, avg_productivity_loss)``, largest first."""
    means = ranking.mean_by(cleaned_survey(spark, tables_dir), ["platform"], "productivity_loss", "avg_productivity_loss")
    return ranking.sort_desc(means, "avg_productivity_loss", ["platform"])


def time_spent_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time spent per platform ``(platform, avg_time_spent)``, largest first."""
    means = ranking.mean_by(cleaned_survey(spark, tables_dir), ["platform"], "total_time_spent", "avg_time_spent")
    return ranking.sort_desc(means, "avg_time_spent", ["platform"])


def infer_survey_schema(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a survey exported as CSV with a header, infer column types, and report the schema.

    Inference costs a pass over the file; jobs that load the survey for work
    use the fixed all-text schema instead.
    """
    return files.schema_report(spark, files.read_csv(spark, csv_path, infer=True))


def usage_rank_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which survey measures rise and fall together, over complete rows without repeats."""
    complete = cleaning.drop_null_rows(cleaning.dedup_rows(read_survey(spark, tables_dir)))
    return rank_correlations(complete, {m: parse_decimal(m) for m in MEASURES})


# --- reference SQL (DuckDB, over a view per table) -----------------------------------------------

_NUMBER = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'"


def _number_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_NUMBER}) THEN TRY_CAST(regexp_extract({c}, {_NUMBER}, 1) AS DOUBLE) END"


_RETYPED_SELECT = f"""
SELECT user_id, age, gender, location,
       {_number_sql('income')} AS income,
       CASE WHEN upper(debt) = 'TRUE' THEN 1.0 WHEN upper(debt) = 'FALSE' THEN 0.0
            ELSE {_number_sql('debt')} END AS debt,
       coalesce(upper(owns_property) = 'TRUE', false) AS owns_property,
       profession, platform,
       {_number_sql('total_time_spent')} AS total_time_spent,
       number_of_sessions,
       {_number_sql('productivity_loss')} AS productivity_loss,
       watch_reason, device_type
"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in SURVEY_COLUMNS)

USAGE_DEDUP_SQL = "SELECT DISTINCT * FROM usage_survey"

USAGE_DROP_INCOMPLETE_SQL = f"SELECT * FROM usage_survey WHERE {_COMPLETE}"

USAGE_RETYPE_SQL = _RETYPED_SELECT + "FROM usage_survey"

USAGE_CLEAN_LOAD_SQL = (
    _RETYPED_SELECT + f"FROM (SELECT DISTINCT * FROM usage_survey) d WHERE {_COMPLETE}"
)

USAGE_REPORT_SET_SQL = f"""
WITH cleaned AS ({USAGE_CLEAN_LOAD_SQL}),
by_platform AS (
  SELECT platform AS grp, count(*) AS n, avg(productivity_loss) AS pl, avg(total_time_spent) AS ts
  FROM cleaned GROUP BY platform)
SELECT 'users_by_platform' AS report, grp, CAST(n AS DOUBLE) AS value FROM by_platform
UNION ALL
SELECT 'users_by_location', location, CAST(count(*) AS DOUBLE) FROM cleaned GROUP BY location
UNION ALL
SELECT * FROM (SELECT 'top_platform', grp, CAST(n AS DOUBLE) FROM by_platform ORDER BY n DESC, grp LIMIT 1)
UNION ALL
SELECT 'productivity_loss_by_platform', grp, pl FROM by_platform
UNION ALL
SELECT 'time_spent_by_platform', grp, ts FROM by_platform
"""

USAGE_PROFILE_EXACT_SQL = "WITH long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS t, {_number_sql(c)} AS x FROM usage_survey"
    for c in SURVEY_COLUMNS
) + """
),
stats AS (
  SELECT column_name, count(t) AS non_null, count(x) AS numeric, avg(x) AS mean,
         stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM long GROUP BY column_name),
ranked AS (
  SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) AS r,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM long WHERE x IS NOT NULL),
q AS (
  SELECT column_name,
         max(CASE WHEN r = greatest(1, ceil(0.25 * n)) THEN x END) AS p25,
         max(CASE WHEN r = greatest(1, ceil(0.50 * n)) THEN x END) AS p50,
         max(CASE WHEN r = greatest(1, ceil(0.75 * n)) THEN x END) AS p75
  FROM ranked GROUP BY column_name)
SELECT s.column_name, s.non_null, s.numeric, s.mean, s.stddev, s.min, q.p25, q.p50, q.p75, s.max
FROM stats s LEFT JOIN q USING (column_name)
"""

_CLEANED = f"cleaned AS ({USAGE_CLEAN_LOAD_SQL})"

USERS_BY_PLATFORM_SQL = (
    f"WITH {_CLEANED} SELECT platform, count(user_id) AS user_count FROM cleaned GROUP BY platform"
)

USERS_BY_LOCATION_SQL = (
    f"WITH {_CLEANED} SELECT location, count(user_id) AS user_count FROM cleaned GROUP BY location"
)

TOP_PLATFORM_SQL = (
    f"WITH {_CLEANED} SELECT platform, count(user_id) AS user_count FROM cleaned "
    "GROUP BY platform ORDER BY user_count DESC, platform LIMIT 1"
)

PRODUCTIVITY_LOSS_BY_PLATFORM_SQL = (
    f"WITH {_CLEANED} SELECT platform, avg(productivity_loss) AS avg_productivity_loss "
    "FROM cleaned GROUP BY platform"
)

TIME_SPENT_BY_PLATFORM_SQL = (
    f"WITH {_CLEANED} SELECT platform, avg(total_time_spent) AS avg_time_spent FROM cleaned GROUP BY platform"
)


def _pair_sql(a: str, b: str) -> str:
    number = lambda c: f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    rank = lambda c: f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0"
    return f"""SELECT '{a}', '{b}', count(*), CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(rx, ry) END
FROM (SELECT x, y, {rank('x')} AS rx, {rank('y')} AS ry FROM (SELECT {number(a)} AS x, {number(b)} AS y FROM complete)
      WHERE x IS NOT NULL AND y IS NOT NULL)"""


USAGE_RANK_CORRELATIONS_SQL = (
    "WITH complete AS (SELECT DISTINCT * FROM usage_survey WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in SURVEY_COLUMNS)
    + ")\n"
    + "\nUNION ALL ".join(_pair_sql(a, b) for k, a in enumerate(MEASURES) for b in MEASURES[k + 1 :])
)

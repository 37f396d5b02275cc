"""Wide-column activity jobs: the flat activity log kept as a keyed table of text cells.

``activity_rows`` is the flat log as a CSV export gives it (every value text).
It loads into a wide table keyed by ``activity_id`` with families ``activity``
and ``details``; ``cell_changes`` is an ordered log of cell puts and row
deletes against that table. Cells are text, so numeric filters parse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activitylake import config
from activitylake.operators import wide
from activitylake.operators.row_versions import row_versions, standing_per_day
from activitylake.sources import files

FLAT_COLUMNS = [
    "activity_id", "user_id", "platform", "type", "duration_seconds", "search_term", "date",
    "details_video_id", "details_title", "details_post_id", "details_content",
    "details_reaction_type",
]
FLAT_SCHEMA = files.all_text_schema(FLAT_COLUMNS)

CELL_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("row_key", T.StringType(), True),
        T.StructField("activity", T.StructType([T.StructField(q, T.StringType(), True) for q in wide.ACTIVITY_CELLS]), True),
        T.StructField("details", T.StructType([T.StructField(q, T.StringType(), True) for q in wide.DETAILS_CELLS]), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)

FIRST_ROWS = 3
LONG_SECONDS = 300


def read_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat activity log with its fixed all-text schema."""
    return files.read_parquet(spark, config.table_path(tables_dir, "activity_rows"), FLAT_SCHEMA)


def read_cell_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered log of cell puts and row deletes."""
    return files.read_parquet(spark, config.table_path(tables_dir, "cell_changes"), CELL_CHANGE_SCHEMA)


def loaded_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table as loaded from the flat log (conflicting ids left out), not saved."""
    table, _ = wide.load(read_flat(spark, tables_dir), "activity_id")
    return table


def search_rows(table: DataFrame) -> DataFrame:
    """Rows whose type cell is exactly ``search``, or that lack a type cell."""
    return wide.project_cells(
        table.where(wide.cell_equals("activity", "type", "search", keep_missing=True)),
        {"search_term": ("activity", "search_term")},
    )


def youtube_rows(table: DataFrame) -> DataFrame:
    """Rows whose platform cell is exactly ``YouTube``."""
    return wide.project_cells(
        table.where(wide.cell_equals("activity", "platform", "YouTube", keep_missing=False)),
        {"user_id": ("activity", "user_id")},
    )


def long_rows(table: DataFrame, seconds: int = LONG_SECONDS) -> DataFrame:
    """Rows of any type whose duration cell, as a whole number, exceeds ``seconds``."""
    return wide.project_cells(
        table.where(wide.cell_whole_number_above("activity", "duration_seconds", seconds)),
        {"duration_seconds": ("activity", "duration_seconds")},
    )


def load_csv(spark: SparkSession, csv_path: str, line_breaks: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load a flat activity log exported as CSV with a header: ``(table, set_aside)``.

    Every column is read as text with the fixed flat schema, so dates and
    durations keep their exact text; empty fields read as NULL and load as ``nan``.
    Set ``line_breaks`` if fields may hold some.
    """
    return wide.load(files.read_csv(spark, csv_path, schema=FLAT_SCHEMA, line_breaks=line_breaks), "activity_id")


# --- jobs ---------------------------------------------------------------------------------------


def wide_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the flat log into the wide table, replacing any earlier table.

    Ids whose rows disagree are left out and saved as ``activity_wide_set_aside``.
    """
    with files.intermediates_removed(spark):
        per_key = files.materialize(spark, wide.rows_per_key(read_flat(spark, tables_dir), "activity_id"), "rows_per_activity")
        table, set_aside = wide.split_agreeing(per_key, "activity_id")
        files.save_table(spark, set_aside, "activity_wide_set_aside")
        return files.save_table(spark, table, "activity_wide", sort_within=["row_key"])


def first_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three rows in key byte order with their type cell."""
    table = loaded_table(spark, tables_dir)
    return wide.project_cells(wide.first_rows(table, FIRST_ROWS), {"type": ("activity", "type")})


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and search term of every search activity."""
    return search_rows(loaded_table(spark, tables_dir))


def platform_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and user of every YouTube activity."""
    return youtube_rows(loaded_table(spark, tables_dir))


def long_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and duration of activities of any type lasting more than 300 seconds."""
    return long_rows(loaded_table(spark, tables_dir))


def changed_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each key named in the change log, whether the loaded table holds it."""
    return wide.lookup(loaded_table(spark, tables_dir), read_cell_changes(spark, tables_dir))


def wide_upsert_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table after the log's puts only, as cell-level upserts."""
    return wide.apply_changes(loaded_table(spark, tables_dir), read_cell_changes(spark, tables_dir), deletes=False)


def wide_delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table without the rows named by the log's deletes."""
    return wide.delete_rows(loaded_table(spark, tables_dir), read_cell_changes(spark, tables_dir))


def search_terms_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search rows of the table after all changes; rows lacking a type cell pass too."""
    final = wide.apply_changes(loaded_table(spark, tables_dir), read_cell_changes(spark, tables_dir))
    return search_rows(final)


def long_activities_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows lasting more than 300 seconds after all changes; a missing duration counts as 0."""
    final = wide.apply_changes(loaded_table(spark, tables_dir), read_cell_changes(spark, tables_dir))
    return long_rows(final)


def activity_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose repeated rows disagree, with their row and distinct-row counts."""
    return wide.key_conflicts(read_flat(spark, tables_dir), "activity_id")


def wide_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change record with the number of cells its row holds right after it."""
    return wide.key_history(loaded_table(spark, tables_dir), read_cell_changes(spark, tables_dir))


def wide_activity_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace and load the wide table, apply the ordered puts and deletes, save the result.

    The final table goes to a new folder, never onto the loaded table it reads.
    """
    loaded = wide_bulk_load(spark, tables_dir)
    final = wide.apply_changes(loaded, read_cell_changes(spark, tables_dir))
    return files.save_table(spark, final, "activity_wide_final", sort_within=["row_key"])


def changed_rows_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole row, after all changes, of every key named in the change log.

    Only the named keys' rows are loaded and changed.
    """
    changes = read_cell_changes(spark, tables_dir)
    keys = changes.select("row_key").distinct()
    named = read_flat(spark, tables_dir).join(keys, F.col("activity_id") == F.col("row_key"), "left_semi")
    final = wide.apply_changes(wide.load(named, "activity_id")[0], changes).withColumn("found", F.lit(True))
    return keys.join(final, "row_key", "left").select("row_key", F.coalesce("found", F.lit(False)).alias("found"), "activity", "details")


def wide_row_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each row: as loaded, and after each change that altered it."""
    return row_versions(loaded_table(spark, tables_dir), read_cell_changes(spark, tables_dir))


def wide_types_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each type the table held at the end of every day of its change log."""
    changes = read_cell_changes(spark, tables_dir)
    versions = files.materialize(spark, row_versions(loaded_table(spark, tables_dir), changes), "row_versions")
    return standing_per_day(versions, changes, F.col("activity.type"), "type")


# --- reference SQL (DuckDB, over a view per table) -----------------------------------------------

_CELLS = [(f, q) for f, qs in wide.FAMILIES.items() for q in qs]


def _flat_name(f: str, q: str) -> str:
    return wide.FAMILY_PREFIXES[f] + q


def _nan(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'nan' ELSE {c} END"


_LOADED_SQL = (
    "distinct_rows AS (SELECT DISTINCT * FROM activity_rows),\n"
    "agreeing AS (SELECT activity_id FROM distinct_rows GROUP BY activity_id HAVING count(*) = 1),\n"
    "loaded AS (SELECT activity_id AS row_key, "
    + ", ".join(
        "struct_pack(" + ", ".join(f"{q} := {_nan(_flat_name(f, q))}" for q in qs) + f") AS {f}"
        for f, qs in wide.FAMILIES.items()
    )
    + " FROM distinct_rows WHERE activity_id IN (SELECT activity_id FROM agreeing))"
)

WIDE_BULK_LOAD_SQL = f"WITH {_LOADED_SQL} SELECT * FROM loaded"

FIRST_ACTIVITIES_SQL = (
    f"WITH {_LOADED_SQL} SELECT row_key, activity.type AS type FROM loaded ORDER BY row_key LIMIT {FIRST_ROWS}"
)

SEARCH_TERMS_SQL = (
    f"WITH {_LOADED_SQL} SELECT row_key, activity.search_term AS search_term FROM loaded "
    "WHERE activity.type = 'search'"
)

PLATFORM_USERS_SQL = (
    f"WITH {_LOADED_SQL} SELECT row_key, activity.user_id AS user_id FROM loaded "
    "WHERE activity.platform = 'YouTube'"
)

_WHOLE = r"'^\s*[+-]?[0-9]+\s*$'"


def _whole_above(c: str, bound: int) -> str:
    return (
        f"(regexp_matches({c}, {_WHOLE}) AND "
        f"CAST(regexp_extract({c}, '[+-]?[0-9]+') AS DOUBLE) > {bound})"
    )


LONG_ACTIVITIES_SQL = (
    f"WITH {_LOADED_SQL} SELECT row_key, activity.duration_seconds AS duration_seconds FROM loaded "
    f"WHERE {_whole_above('activity.duration_seconds', LONG_SECONDS)}"
)

CHANGED_KEY_LOOKUP_SQL = (
    f"WITH {_LOADED_SQL} SELECT DISTINCT row_key, row_key IN (SELECT row_key FROM loaded) AS found "
    "FROM cell_changes"
)

ACTIVITY_KEY_CONFLICTS_SQL = """
WITH counted AS (SELECT *, count(*) AS n FROM activity_rows GROUP BY ALL)
SELECT activity_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants
FROM counted GROUP BY activity_id HAVING count(*) > 1
"""

WIDE_DELETE_ROWS_SQL = (
    f"WITH {_LOADED_SQL} SELECT * FROM loaded WHERE row_key NOT IN "
    "(SELECT row_key FROM cell_changes WHERE op = 'delete')"
)


def _final_sql(deletes: bool) -> str:
    """The table after the log, from a long form with one row per written cell."""
    loaded_cells = "\nUNION ALL\n".join(
        f"SELECT row_key, '{f}.{q}' AS cell, {f}.{q} AS v, -9223372036854775808 AS seq FROM loaded"
        for f, q in _CELLS
    )
    put_cells = "\nUNION ALL\n".join(
        f"SELECT row_key, '{f}.{q}', {f}.{q}, seq FROM records WHERE op = 'put' AND {f}.{q} IS NOT NULL"
        for f, q in _CELLS
    )
    delete_filter = "op = 'delete'" if deletes else "false"
    families = []
    for f, qs in wide.FAMILIES.items():
        fields = ", ".join(f"{q} := max(CASE WHEN cell = '{f}.{q}' THEN v END)" for q in qs)
        families.append(
            f"CASE WHEN count(CASE WHEN cell LIKE '{f}.%' THEN 1 END) > 0 "
            f"THEN struct_pack({fields}) END AS {f}"
        )
    return f"""
{_LOADED_SQL},
records AS (SELECT DISTINCT seq, op, row_key, activity, details FROM cell_changes),
written AS ({loaded_cells}
UNION ALL
{put_cells}),
last_delete AS (SELECT row_key, max(seq) AS d FROM records WHERE {delete_filter} GROUP BY row_key),
live AS (SELECT w.* FROM written w LEFT JOIN last_delete l USING (row_key) WHERE l.d IS NULL OR w.seq > l.d),
final_cells AS (SELECT row_key, cell, arg_max(v, seq) AS v FROM live GROUP BY row_key, cell),
final AS (SELECT row_key, {", ".join(families)} FROM final_cells GROUP BY row_key)
"""


WIDE_UPSERT_CELLS_SQL = "WITH " + _final_sql(False) + "SELECT * FROM final"

WIDE_ACTIVITY_BUILD_SQL = "WITH " + _final_sql(True) + "SELECT * FROM final"

CHANGED_ROWS_LOOKUP_SQL = (
    "WITH " + _final_sql(True)
    + "SELECT row_key, f.row_key IS NOT NULL, f.activity, f.details "
    "FROM (SELECT DISTINCT row_key FROM cell_changes) LEFT JOIN final f USING (row_key)"
)

SEARCH_TERMS_AFTER_CHANGES_SQL = (
    "WITH " + _final_sql(True)
    + "SELECT row_key, activity.search_term AS search_term FROM final "
    "WHERE activity.type = 'search' OR activity.type IS NULL"
)

_DURATION_OR_ZERO = "coalesce(activity.duration_seconds, '0')"

LONG_ACTIVITIES_AFTER_CHANGES_SQL = (
    "WITH " + _final_sql(True)
    + "SELECT row_key, activity.duration_seconds AS duration_seconds FROM final "
    + f"WHERE {_whole_above(_DURATION_OR_ZERO, LONG_SECONDS)}"
)


def _history_sql() -> str:
    marks = ["max(CASE WHEN op = 'delete' THEN seq END) OVER w AS d"] + [
        f"max(CASE WHEN op = 'put' AND {f}.{q} IS NOT NULL THEN seq END) OVER w AS w_{f}_{q}"
        for f, q in _CELLS
    ]
    present = " + ".join(
        f"CASE WHEN (w_{f}_{q} IS NOT NULL AND (d IS NULL OR w_{f}_{q} > d)) OR (loaded AND d IS NULL) "
        "THEN 1 ELSE 0 END"
        for f, q in _CELLS
    )
    return f"""
WITH {_LOADED_SQL},
records AS (SELECT DISTINCT seq, op, row_key, activity, details FROM cell_changes),
marked AS (
  SELECT row_key, seq, op, {", ".join(marks)}
  FROM records
  WINDOW w AS (PARTITION BY row_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
joined AS (SELECT m.*, m.row_key IN (SELECT row_key FROM loaded) AS loaded FROM marked m)
SELECT row_key, seq, op, CAST({present} AS INTEGER) AS cells_after FROM joined
"""


WIDE_KEY_HISTORY_SQL = _history_sql()


def _versions_sql() -> str:
    """Deletes divide a key's log into lives; within one, each cell keeps its last value."""
    held = ", ".join(f"last_value({f}.{q} IGNORE NULLS) OVER w AS {f}_{q}" for f, q in _CELLS)
    whole = "struct_pack(" + ", ".join(f"{f}_{q} := {f}_{q}" for f, q in _CELLS) + ")"
    nothing = "struct_pack(" + ", ".join(f"{f}_{q} := NULL::VARCHAR" for f, q in _CELLS) + ")"
    families = []
    for f, qs in wide.FAMILIES.items():
        pack = "struct_pack(" + ", ".join(f"{q} := {f}_{q}" for q in qs) + ")"
        families.append(f"CASE WHEN coalesce({', '.join(f'{f}_{q}' for q in qs)}) IS NOT NULL THEN {pack} END AS {f}")
    return f"""
WITH {_LOADED_SQL},
log AS (SELECT row_key, -1 AS seq, 'put' AS op, activity, details, NULL::TIMESTAMPTZ AS logged_at FROM loaded
        UNION ALL SELECT DISTINCT row_key, seq, op, activity, details, logged_at FROM cell_changes),
lives AS (SELECT *, count(*) FILTER (op = 'delete') OVER (PARTITION BY row_key ORDER BY seq) AS life FROM log),
held AS (SELECT row_key, seq, logged_at, {held} FROM lives WINDOW w AS (PARTITION BY row_key, life ORDER BY seq)),
whole AS (SELECT *, {whole} AS cells FROM held),
turns AS (SELECT *, coalesce(lag(cells) OVER (PARTITION BY row_key ORDER BY seq), {nothing}) AS before FROM whole),
spans AS (SELECT *, lead(seq) OVER (PARTITION BY row_key ORDER BY seq) AS until FROM turns WHERE cells IS DISTINCT FROM before)
SELECT row_key, nullif(seq, -1) AS from_seq, until, logged_at, {", ".join(families)} FROM spans WHERE cells IS DISTINCT FROM {nothing}
"""


WIDE_ROW_VERSIONS_SQL = _versions_sql()

WIDE_TYPES_BY_DAY_SQL = f"""
WITH v AS ({WIDE_ROW_VERSIONS_SQL}),
days AS (SELECT CAST(logged_at AS DATE) AS day, max(seq) AS last FROM cell_changes GROUP BY 1)
SELECT day, v.activity.type, count(*) FROM days JOIN v ON coalesce(from_seq, last) <= last AND coalesce(until, last + 1) > last GROUP BY ALL
"""

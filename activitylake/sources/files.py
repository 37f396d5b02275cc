"""File readers and writers, and catalog tables that a rerun replaces.

Most writes land in a fresh folder, and "replacing" a table re-points its catalog
entry to it. A writer refuses a destination that holds a table its own plan reads,
because overwriting a Parquet folder that the same plan scans empties it before the
scan runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from activitylake import config

DATABASE = "activitylake"

_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; a fixed schema, when given, is applied on read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def all_text_schema(columns: list[str]) -> T.StructType:
    """A schema that reads every named column as nullable text."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV text with a header line.

    ``line_breaks`` allows line breaks inside quoted fields; each file is then
    read by one task, so leave it off for large files without them.

    With ``schema`` the columns are read with those types and nothing is
    inferred; the header must name the schema's columns in the same order, so
    a file with reordered columns fails instead of being read into the wrong
    ones. With ``infer=True`` Spark samples the file to infer each column's
    type, which costs an extra pass over the data; a production job should pass
    a schema instead. Otherwise every column is read as text.
    """
    reader = spark.read.option("header", "true").option("escape", '"')
    reader = reader.option("multiLine", str(line_breaks).lower())
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write a table as CSV text with a header to a new folder, keeping white space around values."""
    (
        df.write.option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists")
        .csv(path)
    )
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a fixed (possibly nested) schema; no inference pass."""
    return spark.read.schema(schema).json(path)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as a table: position, column name, Spark type, nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def _normalise(path: str) -> str:
    path = re.sub(r"^file:", "", path)
    path = re.sub(r"^/+", "/", path)
    return path.rstrip("/")


def input_roots(df: DataFrame) -> list[str]:
    """The files and folders that were named when the plan's tables were read; no folder is listed."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and hasattr(leaf.relation(), "location"):
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(k).toString() for k in range(paths.size())]
    return roots


def refuse_own_input(df: DataFrame, destination: str) -> None:
    """Raise if writing to ``destination`` could change a table that ``df`` reads."""
    dest = _normalise(destination)
    for root in input_roots(df):
        src = _normalise(root)
        if src == dest or src.startswith(dest + "/") or dest.startswith(src + "/"):
            raise ValueError(f"refusing to write to {destination}: the table being written reads {root}")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as Parquet; ``mode='overwrite'`` replaces the folder's contents.

    Changing a folder that ``df`` reads is refused. By default the folder must be new.
    """
    if mode != "errorifexists":
        refuse_own_input(df, path)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's copy of table ``name`` under the workspace root."""
    return f"{config.workspace_root(spark)}/{name}/{config.new_version()}"


def replace_table(spark: SparkSession, name: str, path: str, database: str = DATABASE) -> DataFrame:
    """Point catalog table ``database.name`` at the Parquet folder ``path``.

    An existing entry with the same columns is moved to the new folder in one step,
    so readers always find a table. One with other columns is dropped first. The
    files of earlier versions stay where they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        if spark.table(qualified).schema == spark.read.parquet(path).schema:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            spark.catalog.refreshTable(qualified)
            return spark.table(qualified)
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return spark.table(qualified)


def current_table(spark: SparkSession, name: str, database: str = DATABASE) -> DataFrame:
    """The current version of a table that another session (such as a stream's) may have re-pointed."""
    qualified = f"`{database}`.`{name}`"
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once under the session's checkpoint folder and read it back.

    Cuts the lineage in a single pass: a reliable ``checkpoint()`` without a
    cache would compute the plan twice (once for its action, once to write).
    The folder is new for each call, so the plan cannot read it.
    """
    path = f"{config.checkpoint_root(spark)}/tables/{name}/{config.new_version()}"
    if (made := _intermediates.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes within this block when it ends.

    What is computed from them must have been written by then. Only folders that were
    made here are removed.
    """
    made: list[str] = []
    outer = _intermediates.set(made)
    try:
        yield
    finally:
        _intermediates.reset(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def save_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    database: str = DATABASE,
    sort_within: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` to a new folder, make it the current ``name`` table, and read it back.

    Reading back from the written files cuts the lineage: later steps start
    from the stored table instead of recomputing the plan that built it.
    ``sort_within`` sorts each output file by those columns (no shuffle), so
    every Parquet row group covers a narrow key range and a lookup by key
    skips most row groups by their statistics.
    """
    path = new_location(spark, name)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    write_parquet(df, path, partition_by=partition_by)
    if not partition_by:
        replace_table(spark, name, path, database)
    return spark.read.parquet(path)

"""Wide-column tables: a unique row key and families of nullable text cells.

A family is a ``struct`` of string cells, so a scan that reads one cell
prunes the rest and a filter on a cell can reach the Parquet reader. A NULL
cell is an absent cell; a family is NULL when its row has none of its cells.

Loading a flat log
    Rows are grouped by key, compared byte for byte. A key whose rows are all
    identical (NULL equal to NULL) loads once; a key whose rows disagree is set
    aside. Distinct rows and then rows and variants per key are counted with
    hash aggregates that combine map-side, so even a key with a huge number of
    rows is combined before the shuffle.

Applying an ordered log of puts and deletes
    A put writes its non-NULL cells and creates the row if absent; a delete
    removes the row with all its cells. Per key and cell the surviving value is
    the last write after the key's last delete, or the loaded value when the
    key was never deleted. These are maxima of ``(seq, value)`` structs taken
    over the change log alone, then joined to the table by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activitylake.functions.numbers import parse_whole
from activitylake.operators.cleaning import column
from activitylake.operators.ordered import in_seq_ranges

ACTIVITY_CELLS = ["user_id", "platform", "type", "date", "duration_seconds", "search_term"]
DETAILS_CELLS = ["video_id", "title", "post_id", "content", "reaction_type"]
FAMILIES = {"activity": ACTIVITY_CELLS, "details": DETAILS_CELLS}
FAMILY_PREFIXES = {"activity": "", "details": "details_"}


def cells(families: dict[str, list[str]] = FAMILIES) -> list[tuple[str, str]]:
    """Every ``(family, qualifier)`` pair of the families, in order."""
    return [(family, q) for family, qualifiers in families.items() for q in qualifiers]


def cell(family: str, qualifier: str) -> Column:
    """One cell of a family struct; NULL when the row lacks it."""
    return F.col(family)[qualifier]


def _slot(family: str, qualifier: str) -> str:
    return f"{family}__{qualifier}"


def _family_or_null(family: str, qualifiers: list[str], values: dict[str, Column]) -> Column:
    present = F.lit(False)
    for q in qualifiers:
        present = present | values[q].isNotNull()
    return F.when(present, F.struct(*[values[q].alias(q) for q in qualifiers]))


# --- loading ------------------------------------------------------------------------------------


def distinct_rows(flat: DataFrame) -> DataFrame:
    """Each distinct row once with ``_copies``, its number of occurrences.

    A hash aggregate with a map-side partial step: exact copies collapse
    before the shuffle, however many there are.
    """
    return flat.groupBy(*[column(c) for c in flat.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def variants_per_key(distinct: DataFrame, key: str) -> DataFrame:
    """Per key of the output of ``distinct_rows``: its ``rows`` and distinct ``variants``."""
    return distinct.groupBy(column(key).alias(key)).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("variants")
    )


def pack(
    flat: DataFrame,
    key: str,
    families: dict[str, list[str]] = FAMILIES,
    prefixes: dict[str, str] = FAMILY_PREFIXES,
    missing_as: str | None = "nan",
) -> DataFrame:
    """Reshape flat columns into ``row_key`` and one struct per family.

    Family ``f`` takes column ``prefixes[f] + qualifier`` for each qualifier.
    With ``missing_as`` set, a NULL or empty field is stored as that text, the
    way a loader that renders every value with ``str()`` stores a missing one.
    """
    def text(c: str) -> Column:
        v = column(c).cast("string")
        if missing_as is None:
            return v
        return F.when(v.isNull() | (v == ""), F.lit(missing_as)).otherwise(v)

    return flat.select(
        column(key).alias("row_key"),
        *[
            F.struct(*[text(prefixes.get(f, "") + q).alias(q) for q in qualifiers]).alias(f)
            for f, qualifiers in families.items()
        ],
    )


def load(
    flat: DataFrame,
    key: str,
    families: dict[str, list[str]] = FAMILIES,
    prefixes: dict[str, str] = FAMILY_PREFIXES,
    missing_as: str | None = "nan",
) -> tuple[DataFrame, DataFrame]:
    """Load a flat log into a wide table; returns ``(table, set_aside)``.

    A key loads when all its rows are identical, that is when the smallest of them
    equals the largest; ``set_aside`` lists ``(key, rows)`` for the other keys. One
    aggregate by key does both, and copies collapse before its shuffle.
    """
    return split_agreeing(rows_per_key(flat, key), key, families, prefixes, missing_as)


def rows_per_key(flat: DataFrame, key: str) -> DataFrame:
    """Per key: its number of ``rows`` and, if they are all identical, that row as ``_row``."""
    row = F.struct(*[column(c) for c in flat.columns if c != key])
    extremes = flat.groupBy(column(key).alias(key)).agg(F.count(F.lit(1)).alias("rows"), F.min(row).alias("_least"), F.max(row).alias("_most"))
    return extremes.select(key, "rows", F.when(F.col("_least") == F.col("_most"), F.col("_least")).alias("_row"))


def split_agreeing(
    per_key: DataFrame,
    key: str,
    families: dict[str, list[str]] = FAMILIES,
    prefixes: dict[str, str] = FAMILY_PREFIXES,
    missing_as: str | None = "nan",
) -> tuple[DataFrame, DataFrame]:
    """``(table, set_aside)`` from ``rows_per_key``."""
    agreeing, set_aside = split_rows(per_key, key)
    return pack(agreeing, key, families, prefixes, missing_as), set_aside


def split_rows(per_key: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The one row of each agreeing key, and ``(key, rows)`` of the others, from ``rows_per_key``."""
    return per_key.where("_row is not null").select(key, "_row.*"), per_key.where("_row is null").select(key, "rows")


def key_conflicts(flat: DataFrame, key: str) -> DataFrame:
    """Keys whose rows are not all identical: ``(key, rows, variants)``."""
    return variants_per_key(distinct_rows(flat), key).where(F.col("variants") > 1)


# --- scans and predicates -------------------------------------------------------------------------


def cell_equals(family: str, qualifier: str, value: str, keep_missing: bool = True) -> Column:
    """Cell equals ``value`` byte for byte; with ``keep_missing`` a row lacking the cell passes too."""
    c = cell(family, qualifier)
    if keep_missing:
        return c.isNull() | (c == F.lit(value))
    return c == F.lit(value)


def cell_or_default(family: str, qualifier: str, default: str) -> Column:
    """The cell's text, or ``default`` when the row lacks the cell."""
    return F.coalesce(cell(family, qualifier), F.lit(default))


def cell_whole_number_above(family: str, qualifier: str, bound: int, default: str = "0") -> Column:
    """Cell read as a whole number (absent reads as ``default``) exceeds ``bound``; other text fails."""
    parsed = parse_whole(cell_or_default(family, qualifier, default))
    return F.coalesce(parsed > F.lit(bound), F.lit(False))


def project_cells(table: DataFrame, wanted: dict[str, tuple[str, str]]) -> DataFrame:
    """``row_key`` and the named cells, ``{output name: (family, qualifier)}``."""
    return table.select("row_key", *[cell(f, q).alias(name) for name, (f, q) in wanted.items()])


def first_rows(table: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the smallest keys in byte order (a bounded top-k, no full sort)."""
    return table.orderBy("row_key").limit(n)


def rows_for(table: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """The rows of ``table`` whose key appears in ``keys`` (a get for many keys at once)."""
    wanted = keys.select(F.col(key).alias("row_key")).distinct()
    return table.join(wanted, "row_key", "left_semi")


def lookup(table: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Each distinct key of ``keys`` with ``found``: whether ``table`` holds it."""
    wanted = keys.select(F.col(key).alias("row_key")).distinct()
    present = table.select("row_key", F.lit(True).alias("_found"))
    return wanted.join(present, "row_key", "left").select(
        "row_key", F.coalesce(F.col("_found"), F.lit(False)).alias("found")
    )


# --- changes ------------------------------------------------------------------------------------


def change_state(
    changes: DataFrame, families: dict[str, list[str]] = FAMILIES, deletes: bool = True
) -> DataFrame:
    """Per changed key: the last delete and, per cell, the last ``(seq, value)`` put."""
    is_put = F.col("op") == "put"
    aggs = [
        F.max(F.when(F.col("op") == "delete", F.col("seq")) if deletes else F.lit(None).cast("long"))
        .alias("_last_delete")
    ]
    for f, q in cells(families):
        v = cell(f, q)
        aggs.append(
            F.max(F.when(is_put & v.isNotNull(), F.struct(F.col("seq").alias("seq"), v.alias("v"))))
            .alias(_slot(f, q))
        )
    ops = ["put", "delete"] if deletes else ["put"]
    return changes.where(F.col("op").isin(*ops)).groupBy("row_key").agg(*aggs)


def apply_changes(
    table: DataFrame,
    changes: DataFrame,
    families: dict[str, list[str]] = FAMILIES,
    deletes: bool = True,
) -> DataFrame:
    """The table after the log's puts (and deletes, unless ``deletes=False``) in ``seq`` order.

    The per-key change state meets the table in one full outer join by key. A
    table that was just loaded is already partitioned by its key, so it is neither
    stored nor shuffled again.
    """
    state = change_state(changes, families, deletes)
    merged = table.join(state, "row_key", "full_outer").select(
        "row_key",
        *[cell(f, q).alias("_old_" + _slot(f, q)) for f, q in cells(families)],
        "_last_delete",
        *[_slot(f, q) for f, q in cells(families)],
    )
    never_deleted = F.col("_last_delete").isNull()
    values = {}
    for f, q in cells(families):
        slot = F.col(_slot(f, q))
        written = slot.isNotNull() & (never_deleted | (slot["seq"] > F.col("_last_delete")))
        values[(f, q)] = (
            F.when(written, slot["v"]).when(never_deleted, F.col("_old_" + _slot(f, q)))
        )
    any_cell = F.lit(False)
    for v in values.values():
        any_cell = any_cell | v.isNotNull()
    out = merged.select(
        "row_key",
        *[
            _family_or_null(f, qs, {q: values[(f, q)] for q in qs}).alias(f)
            for f, qs in families.items()
        ],
        any_cell.alias("_exists"),
    )
    return out.where("_exists").drop("_exists")


def delete_rows(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table without the rows named by the log's deletes; unknown keys change nothing.

    Keys are deduped first (map-side), so a key deleted many times is one row.
    """
    gone = changes.where(F.col("op") == "delete").select("row_key").distinct()
    return table.join(gone, "row_key", "left_anti")


def key_history(
    table: DataFrame, changes: DataFrame, families: dict[str, list[str]] = FAMILIES
) -> DataFrame:
    """Every change record once (per ``seq``) with ``cells_after``, the cells its row holds right after it.

    A cell is present after a record when its last write up to that record
    came after the row's last delete, or when the row was loaded with that
    cell and never deleted. Those are running maxima per key, taken over
    ``(key, seq bucket)`` windows with the maxima of earlier buckets carried in
    (see ``operators.ordered``), so a key with a huge number of changes is
    spread over many tasks.
    """
    pairs = cells(families)
    bucketed = in_seq_ranges(changes.select("seq", "op", "row_key", *families))
    is_put = F.col("op") == "put"
    marks = {"_del": F.when(F.col("op") == "delete", F.col("seq"))}
    for f, q in pairs:
        marks["_w_" + _slot(f, q)] = F.when(is_put & cell(f, q).isNotNull(), F.col("seq"))

    up_to_here = Window.partitionBy("row_key", "_bucket").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = bucketed.select(
        "row_key", "_bucket", "seq", "op", *[F.max(m).over(up_to_here).alias(n) for n, m in marks.items()]
    )
    summary = bucketed.groupBy("row_key", "_bucket").agg(*[F.max(m).alias(n) for n, m in marks.items()])
    earlier_buckets = Window.partitionBy("row_key").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    loaded = table.select(
        "row_key", *[cell(f, q).isNotNull().alias("_l_" + _slot(f, q)) for f, q in pairs]
    )
    carry = summary.select(
        "row_key", "_bucket", *[F.max(n).over(earlier_buckets).alias("_c" + n) for n in marks]
    ).join(loaded, "row_key", "left")
    joined = running.join(carry, ["row_key", "_bucket"], "left")

    last_delete = F.greatest(F.col("_del"), F.col("_c_del"))
    present = []
    for f, q in pairs:
        name = "_w_" + _slot(f, q)
        last_write = F.greatest(F.col(name), F.col("_c" + name))
        written = last_write.isNotNull() & (last_delete.isNull() | (last_write > last_delete))
        kept = F.coalesce(F.col("_l_" + _slot(f, q)), F.lit(False)) & last_delete.isNull()
        present.append(F.when(written | kept, 1).otherwise(0))
    total = present[0]
    for p in present[1:]:
        total = total + p
    return joined.select("row_key", "seq", "op", total.cast("int").alias("cells_after"))

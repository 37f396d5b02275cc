"""Ordered change logs applied to document collections in bulk.

A change log holds records ``(seq, op, doc_id, doc, set_path, set_value)``
with ``op`` one of ``insert``, ``set`` or ``delete``, applied in ascending
``seq``. Records delivered twice carry the same ``seq`` and are identical.

Semantics, per document key:

* ``insert`` adds ``doc`` unless the key exists at that moment; then it is rejected;
* ``set`` writes ``set_value`` (NULL allowed) at ``set_path`` if the key exists,
  keeping sibling fields; a NULL parent becomes a sub-document holding only
  that field;
* ``delete`` removes the document if it exists;
* sets and deletes of absent keys change nothing.

Nothing is replayed record by record. Whether a key existed just before each
record is an ordered scan per key, run over buckets of ``seq`` so that a key
with a huge number of records is spread over many tasks (``change_outcomes``).
Everything else is a per-key maximum of ``(seq, value)`` structs, an
aggregate with a map-side partial step: the key's last insert or delete, its
latest accepted insert, and each path's last set. Duplicate deliveries do not
change a maximum, so those need no dedup pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activitylake.operators.ordered import in_seq_ranges

MIN_SEQ = -(2**63)

# The paths the activity change log sets.
SET_PATHS = ["details.content", "details.reaction_type", "search_term", "platform"]


def settable_paths(schema: T.StructType, key: str = "_id") -> list[str]:
    """Every field a set may address: top-level fields but the key, and fields of sub-documents."""
    paths = []
    for f in schema.fields:
        if f.name == key:
            continue
        if isinstance(f.dataType, T.StructType):
            paths += [f"{f.name}.{c.name}" for c in f.dataType.fields]
        else:
            paths.append(f.name)
    return paths


def _slot(path: str) -> str:
    return "set_" + path.replace(".", "__")


def _last_set_aggregates(paths: list[str]) -> list[Column]:
    """Per path, the ``(seq, value)`` of the last ``set`` record of that path."""
    return [
        F.max(
            F.when(
                (F.col("op") == "set") & (F.col("set_path") == p),
                F.struct(F.col("seq").alias("seq"), F.col("set_value").alias("value")),
            )
        ).alias(_slot(p))
        for p in paths
    ]


def _null_struct(t: T.StructType) -> Column:
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in t.fields])


def _apply_sets(schema: T.StructType, paths: list[str], created: Column) -> list[Column]:
    """Columns of ``schema`` with each path's last set applied when it follows ``created``."""
    out = []
    for f in schema.fields:
        direct = [p for p in paths if p == f.name]
        nested = [p for p in paths if p.startswith(f.name + ".")]
        current = F.col(f.name)
        if direct:
            slot = F.col(_slot(direct[0]))
            applies = slot.isNotNull() & (slot["seq"] > created)
            out.append(F.when(applies, slot["value"].try_cast(f.dataType)).otherwise(current).alias(f.name))
        elif nested and isinstance(f.dataType, T.StructType):
            base = F.coalesce(current, _null_struct(f.dataType))
            updated = base
            any_applies = F.lit(False)
            for p in nested:
                child = p.split(".", 1)[1]
                child_type = f.dataType[child].dataType
                slot = F.col(_slot(p))
                applies = slot.isNotNull() & (slot["seq"] > created)
                any_applies = any_applies | applies
                updated = updated.withField(
                    child, F.when(applies, slot["value"].try_cast(child_type)).otherwise(base[child])
                )
            out.append(F.when(any_applies, updated).otherwise(current).alias(f.name))
        else:
            out.append(current)
    return out


def insert_unique(docs: DataFrame, changes: DataFrame, key: str = "_id") -> DataFrame:
    """Apply only the ``insert`` records: the first insert of a key not already present wins."""
    fields = [c for c in docs.columns if c != key]
    first = (
        changes.where(F.col("op") == "insert")
        .groupBy("doc_id")
        .agg(F.min(F.struct("seq", "doc")).alias("first"))
    )
    new = first.join(docs.select(F.col(key).alias("doc_id")), "doc_id", "left_anti")
    added = new.select(
        F.col("doc_id").alias(key), *[F.col("first.doc")[c].alias(c) for c in fields]
    )
    return docs.unionByName(added)


def set_fields(
    docs: DataFrame, changes: DataFrame, paths: list[str] | None = None, key: str = "_id"
) -> DataFrame:
    """Apply only the ``set`` records to existing documents; the last set per path wins, no upserts.

    ``paths`` defaults to every settable field of the collection; a set of any
    other path changes nothing.
    """
    paths = paths or settable_paths(docs.schema, key)
    last = (
        changes.where(F.col("op") == "set")
        .groupBy(F.col("doc_id").alias(key))
        .agg(*_last_set_aggregates(paths))
    )
    joined = docs.join(last, key, "left")
    return joined.select(*_apply_sets(docs.schema, paths, F.lit(MIN_SEQ)))


def delete_by_key(docs: DataFrame, changes: DataFrame, key: str = "_id") -> DataFrame:
    """Apply only the ``delete`` records; unknown keys change nothing.

    Keys are deduped first (map-side), so a key deleted many times is one row.
    """
    deleted = changes.where(F.col("op") == "delete").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(deleted, key, "left_anti")


def apply_changes(
    docs: DataFrame,
    changes: DataFrame,
    paths: list[str] | None = None,
    key: str = "_id",
    outcomes: DataFrame | None = None,
) -> DataFrame:
    """The collection after all inserts, sets and deletes, in ``seq`` order.

    An insert is accepted when its key did not exist just before it (see
    ``change_outcomes``, which may be passed in when already computed). A key
    exists at the end when its last insert or delete was an insert, or when
    it was loaded and never inserted or deleted. Its document is the one of
    its latest accepted insert, or the loaded one, with each path's last set
    applied when that set came after the document was created. Accepted
    inserts are found by ``seq``, which spreads evenly; everything per key is
    a maximum that combines map-side. ``paths`` defaults to every settable
    field of the collection.
    """
    schema = docs.schema
    paths = paths or settable_paths(schema, key)
    fields = [f.name for f in schema.fields if f.name != key]
    if outcomes is None:
        outcomes = change_outcomes(docs, changes, key)
    accepted = outcomes.where((F.col("op") == "insert") & ~F.col("existed")).select("seq")
    # Only inserts meet the accepted ones; all other records go straight to the aggregate.
    inserted = changes.where(F.col("op") == "insert").join(accepted, "seq", "left_semi")
    marked = changes.withColumn("_accepted", F.lit(False)).unionByName(inserted.withColumn("_accepted", F.lit(True)))
    state = marked.groupBy("doc_id").agg(
        F.max(
            F.when(F.col("op").isin("insert", "delete"), F.struct(F.col("seq"), F.col("op")))
        ).alias("_last_turn"),
        F.max(F.when(F.col("_accepted"), F.struct(F.col("seq"), F.col("doc")))).alias("_creator"),
        *_last_set_aggregates(paths),
    )

    base = docs.select(F.col(key).alias("_base_key"), *[F.col(c).alias("_base_" + c) for c in fields])
    joined = base.join(state, base["_base_key"] == state["doc_id"], "full")
    last_turn = F.col("_last_turn.op")
    exists = (last_turn == "insert") | (last_turn.isNull() & F.col("_base_key").isNotNull())
    from_insert = F.col("_creator").isNotNull()
    current = joined.select(
        F.coalesce(F.col("_base_key"), F.col("doc_id")).alias(key),
        *[
            F.when(from_insert, F.col("_creator.doc")[c]).otherwise(F.col("_base_" + c)).alias(c)
            for c in fields
        ],
        F.coalesce(exists, F.lit(False)).alias("_exists"),
        F.when(from_insert, F.col("_creator.seq")).otherwise(F.lit(MIN_SEQ)).alias("_created"),
        *[F.col(_slot(p)) for p in paths],
    )
    return current.where("_exists").select(*_apply_sets(schema, paths, F.col("_created")))


def change_outcomes(docs: DataFrame, changes: DataFrame, key: str = "_id") -> DataFrame:
    """Every change record once (per ``seq``) with ``existed``: whether its key existed just before it.

    A key exists before a record when its latest earlier insert or delete was
    an insert, or, with no earlier insert or delete, when the loaded
    collection holds it.

    Finding each record's latest earlier insert or delete is an ordered scan
    per key. To keep a key with a huge number of records from landing in one
    task, the log is cut into even ranges of ``seq``: a window over ``(key, bucket)``
    finds the latest earlier record inside a range, and a window over the per-range
    summaries (at most one row per range and key) carries in the state left by
    earlier ones. No window ever holds more than an even share of the log.
    """
    bucketed = in_seq_ranges(changes.select("seq", "op", "doc_id"))
    is_turn = F.col("op").isin("insert", "delete")

    summary = bucketed.groupBy("doc_id", "_bucket").agg(
        F.max(F.when(is_turn, F.struct(F.col("seq"), F.col("op")))).alias("_last")
    )
    earlier_buckets = Window.partitionBy("doc_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    loaded = docs.select(F.col(key).alias("doc_id"), F.lit(True).alias("_loaded"))
    # Per (key, bucket): the state carried in from earlier buckets and whether
    # the key was loaded. At most one row per bucket and key.
    carry = summary.select(
        "doc_id", "_bucket",
        F.last(F.col("_last.op"), ignorenulls=True).over(earlier_buckets).alias("_carried"),
    ).join(loaded, "doc_id", "left")
    earlier_in_bucket = Window.partitionBy("doc_id", "_bucket").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The big side is only ever shuffled by (key, bucket).
    with_state = bucketed.withColumn(
        "_in_bucket", F.last(F.when(is_turn, F.col("op")), ignorenulls=True).over(earlier_in_bucket)
    ).join(carry, ["doc_id", "_bucket"], "left")
    previous = F.coalesce(F.col("_in_bucket"), F.col("_carried"))
    existed = F.when(previous.isNull(), F.coalesce(F.col("_loaded"), F.lit(False))).otherwise(
        previous == "insert"
    )
    return with_state.select("seq", "op", "doc_id", existed.alias("existed"))


def change_rejects(
    docs: DataFrame, changes: DataFrame, key: str = "_id", outcomes: DataFrame | None = None
) -> DataFrame:
    """Records that were rejected (``duplicate_id``) or matched no document (``missing_id``)."""
    if outcomes is None:
        outcomes = change_outcomes(docs, changes, key)
    reason = (
        F.when((F.col("op") == "insert") & F.col("existed"), F.lit("duplicate_id"))
        .when(F.col("op").isin("set", "delete") & ~F.col("existed"), F.lit("missing_id"))
    )
    return outcomes.select("seq", "op", "doc_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


__all__ = [
    "SET_PATHS", "settable_paths", "insert_unique", "set_fields", "delete_by_key",
    "apply_changes", "change_outcomes", "change_rejects",
]

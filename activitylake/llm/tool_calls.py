"""Link the tool calls of chats to their results, order, validate and serialise them.

Calls and results meet in a hash join on conversation, call id and occurrence, as a
chat may use an id again. A call whose arguments use another call's result comes
after it, which gives every call a level.
Arguments are checked against the tools' parameters, and each linked call becomes
one canonical JSON text with sorted keys. Everything runs as DataFrame operations,
and no step gathers more of a conversation than what shares a call id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activitylake.sources import files

CALLS = "array<struct<id:string,name:string,arguments:string>>"
RESULT_OF = r'"\$result_of"\s*:\s*"((?:[^"\\]|\\.)*)"'
KEY = ["conv_id", "call_id"]
CALL = [*KEY, "nth"]  # nth: which call with this id in the conversation


def calls_of(turns: DataFrame) -> DataFrame:
    """One row per call, from the turns' ``tool_calls``; calls that share an id are numbered in order."""
    called = turns.where("tool_calls is not null").select("conv_id", "turn", F.posexplode(F.from_json("tool_calls", CALLS)))
    called = called.where("col.id is not null").select("conv_id", F.col("col.id").alias("call_id"), "turn", F.col("pos").alias("place"), "col.name", "col.arguments")
    return called.withColumn("nth", F.row_number().over(Window.partitionBy(KEY).orderBy("turn", "place", "name", "arguments")))


def results_of(turns: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per result, from the turns that carry a ``tool_call_id``, with the number of the call that it answers.

    Each result answers the first call before it that has none yet. Results ahead of
    all calls go to calls that are left without one. ``nth`` is null for surplus
    results, and ``known`` tells whether the conversation has a call with their id.
    """
    answers = turns.where("tool_call_id is not null").select("conv_id", F.col("tool_call_id").alias("call_id"), "turn", F.lit(1).alias("answer"), "text")
    events = answers.union(calls.select(*KEY, "turn", F.lit(0), F.lit(None).cast("string")))
    whole = Window.partitionBy(KEY)
    ordered = whole.orderBy("turn", "answer", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumns({"answers": F.sum("answer").over(so_far), "calls": F.sum(1 - F.col("answer")).over(so_far)})
    events = events.withColumn("surplus", F.greatest(F.lit(0), F.max(F.col("answers") - F.col("calls")).over(so_far)))
    events = events.withColumn("surplus_before", F.coalesce(F.lag("surplus").over(ordered), F.lit(0)))
    events = events.withColumns({"linked": F.max(F.col("answers") - F.col("surplus")).over(whole), "all_calls": F.max("calls").over(whole)})
    early = F.col("linked") + F.col("answers")
    nth = (
        F.when(F.col("surplus") == F.col("surplus_before"), F.col("answers") - F.col("surplus"))
        .when((F.col("calls") == 0) & (early <= F.col("all_calls")), early)
    )
    return events.where("answer = 1").select(
        *KEY, nth.cast("int").alias("nth"), F.col("turn").alias("result_turn"), F.col("text").alias("result"), (F.col("all_calls") > 0).alias("known")
    )


def uses_of(calls: DataFrame) -> DataFrame:
    """(call, used, used_nth): the calls whose results each call's arguments use.

    Of calls that share the used id, it is the last one up to the same turn, or else
    the first. A call that uses its own id means the call before it.
    """
    named = calls.select(*CALL, "turn", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(RESULT_OF), 1))).alias("used"))
    none = F.lit(None)
    rows = named.select("conv_id", "used", "turn", "call_id", "nth", none.cast("int").alias("made")).union(
        calls.select("conv_id", "call_id", "turn", none.cast("string"), none.cast("int"), "nth")
    )
    whole = Window.partitionBy("conv_id", "used")
    up_to_turn = whole.orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"last": F.coalesce(F.max("made").over(up_to_turn), F.lit(1)), "any": F.max("made").over(whole)})
    used_nth = F.when(F.col("used") == F.col("call_id"), F.greatest(F.col("nth") - 1, F.lit(1))).otherwise(F.col("last"))
    return rows.where("call_id is not null and any is not null").select(*CALL, "used", used_nth.alias("used_nth"))


def levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, nth, level): 0 for calls that use no other call of the conversation, else one above the highest used.

    Calls on a cycle, and those that need one, get no row. A call lies some ``steps``
    above each call that it uses, or above 0. In every round it looks through used calls
    that are settled or wait for one call only, and takes over what these use. This
    doubles the steps along a chain, so a chain needs few rounds however long it is.
    """
    spark = calls.sparkSession
    used = ["used", "used_nth", "steps"]
    ground = calls.select(*CALL, F.lit(None).cast("string").alias("used"), F.lit(None).cast("int").alias("used_nth"), F.lit(0).alias("steps"))
    waiting = files.materialize(spark, ground.union(uses_of(calls).select("*", F.lit(1))), "tool_call_uses")
    done = None
    while True:
        on_ground = F.col("used").isNull()
        state = waiting.groupBy(CALL).agg(
            F.count("used").alias("open"), F.max(F.when(on_ground, F.col("steps"))).alias("level"), F.max(F.when(~on_ground, F.struct(used))).alias("next")
        )
        state = files.materialize(spark, state, "tool_call_levels")
        settled = state.where("open = 0").select(*CALL, "level")
        done = settled if done is None else done.union(settled)
        if settled.isEmpty():
            return done
        known = state.where("open > 0").unionByName(done.withColumn("open", F.lit(0)), allowMissingColumns=True)
        met = known.select("conv_id", F.col("call_id").alias("used"), F.col("nth").alias("used_nth"), "open", "level", "next")
        rest = waiting.join(settled, CALL, "left_anti").join(met, ["conv_id", "used", "used_nth"], "left")
        through = F.struct(F.col("next.used"), F.col("next.used_nth"), (F.col("steps") + F.col("next.steps")).alias("steps"))
        above = F.struct(F.lit(None).cast("string").alias("used"), F.lit(None).cast("int").alias("used_nth"), (F.col("steps") + F.col("level")).alias("steps"))
        uses = F.when(F.col("open") == 0, F.array(above)).when(F.col("open") == 1, F.array(through, above)).otherwise(F.array(F.struct(used)))
        waiting = rest.select(*CALL, F.inline(uses)).groupBy(*CALL, "used", "used_nth").agg(F.max("steps").alias("steps"))
        waiting = files.materialize(spark, waiting, "tool_call_uses")


def kind(value: Column) -> Column:
    """The JSON Schema type of a variant value."""
    name = F.schema_of_variant(value)
    return (
        F.when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean")
        .when(name == "BIGINT", "integer")
        .when(name.startswith("ARRAY"), "array")
        .when(name.startswith("OBJECT"), "object")
        .when(name == "VOID", "null")
        .otherwise("number")
    )


def problems(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with ``problems``, an ordered list of what is wrong with each call's name and arguments.

    ``tools`` has one row per tool: its ``name`` and ``parameters``, an array of (name,
    type, required). A dotted name, such as ``filter.year``, stands for a field of an
    object, which is only required where that object is given. An argument that uses
    another call's result has any type and any fields.
    """
    tools = tools.dropDuplicates(["name"]).withColumnRenamed("parameters", "expected")
    checked = calls.join(tools, "name", "left").withColumn("given", F.try_parse_json("arguments"))
    path = lambda name: F.concat(F.lit('$["'), F.replace(name, F.lit("."), F.lit('"]["')), F.lit('"]'))
    at = lambda name: F.try_variant_get("given", path(name), "variant")
    reference = lambda v: kind(v).eqNullSafe("object") & F.to_json(v).rlike(RESULT_OF)
    is_open = lambda name: F.when(name == "", True).otherwise(kind(at(name)).eqNullSafe("object") & ~reference(at(name)))  # "": all arguments
    around = lambda name: F.regexp_extract(name, r"^(.*)\.", 1)
    fits = lambda v, t: (kind(v) == t) | ((t == "number") & (kind(v) == "integer")) | reference(v)
    missing = F.transform(
        F.filter("expected", lambda p: p["required"] & at(p["name"]).isNull() & is_open(around(p["name"]))),
        lambda p: F.concat(F.lit("missing "), p["name"]),
    )
    wrong = F.transform(
        F.filter("expected", lambda p: at(p["name"]).isNotNull() & ~F.coalesce(fits(at(p["name"]), p["type"]), F.lit(False))),
        lambda p: F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"]),
    )
    names = F.transform("expected", lambda p: p["name"])
    objects = F.array_distinct(F.transform(names, around))  # those with known fields
    fields = lambda o: F.json_object_keys(F.when(o == "", F.col("arguments")).otherwise(F.to_json(at(o))))
    named = lambda o: F.transform(fields(o), lambda k: F.when(o == "", k).otherwise(F.concat(o, F.lit("."), k)))
    there = F.flatten(F.transform(F.filter(F.array_union(F.array(F.lit("")), objects), is_open), lambda o: F.coalesce(named(o), F.array().cast("array<string>"))))
    unknown = F.transform(F.array_except(there, F.array_union(names, objects)), lambda n: F.concat(F.lit("unknown "), n))
    keys = F.json_object_keys("arguments")
    often = F.filter(F.array_distinct(keys), lambda k: F.size(F.filter(keys, lambda other: other == k)) > 1)
    repeated = F.transform(often, lambda k: F.concat(F.lit("repeated "), k))
    found = (
        F.when(F.size(repeated) > 0, F.array_sort(repeated))
        .when(F.col("expected").isNull(), F.array(F.lit("unknown tool")))
        .when(keys.isNull() | F.col("given").isNull(), F.array(F.lit("arguments are no object")))
        .otherwise(F.array_sort(F.concat(missing, wrong, unknown)))
    )
    return checked.withColumn("problems", found).drop("expected", "given")


def linked_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Every tool call and every result, linked, validated and serialised.

    ``turns`` has ``conv_id``, ``turn``, ``text``, ``tool_calls`` (a JSON array of
    objects with ``id``, ``name`` and ``arguments``, or null) and ``tool_call_id`` (the
    call that a tool's turn answers, or null). Sorted by ``level``, ``turn`` and
    ``place``, the calls of a conversation come after those whose results they use.
    ``level`` is null for calls on or behind a cycle. ``status`` is ``linked``,
    ``unanswered``, ``early`` (the answer comes before the call), ``uncalled`` (a
    result whose id no call has) or ``repeated`` (one more result than there are calls
    for it). ``message`` is the canonical JSON of a call and its result.
    Rows without a conversation, and calls without an id, are left out.
    """
    turns = turns.where("conv_id is not null")
    calls = files.materialize(turns.sparkSession, calls_of(turns), "tool_calls")
    checked = problems(calls, tools).join(levels(calls), CALL, "left")
    both = checked.withColumn("called", F.lit(True)).join(results_of(turns, calls), CALL, "full_outer")
    status = (
        F.when(F.col("called").isNull(), F.when(F.col("known"), "repeated").otherwise("uncalled"))
        .when(F.col("result_turn").isNull(), "unanswered")
        .when(F.col("result_turn") < F.col("turn"), "early")
        .otherwise("linked")
    )
    arguments = F.to_json(F.try_parse_json("arguments"))
    quoted = lambda c: F.coalesce(F.to_json(F.col(c).cast("variant")), F.lit("null"))
    fields = [F.lit('{"arguments":'), F.coalesce(arguments, F.lit("null")), F.lit(',"id":'), quoted("call_id")]
    fields += [F.lit(',"name":'), quoted("name"), F.lit(',"result":'), quoted("result"), F.lit("}")]
    return both.select(
        *KEY, "level", "turn", "place", "name", arguments.alias("arguments"), "result_turn", "result",
        status.alias("status"), F.coalesce("problems", F.array().cast("array<string>")).alias("problems"), F.concat(*fields).alias("message"),
    )

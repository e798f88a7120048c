"""Chat messages with tool calls, as canonical JSON in a consistent order.

Calls meet their results by a hash join on the conversation and the call's id.
A call may need the results of other calls.  Those of earlier turns come before it
anyway; calls of one turn are ordered so that each comes after all it needs there,
in steps that one join a step resolves.  Arguments are
checked against the tool's parameters.  Everything is DataFrame work, one row a
message, so no conversation has to fit in one task.

Canonical JSON has no blanks between tokens, object keys in order and no
repeated keys.

Result columns: ``conv_id, turn, step, call_id, role, message, problem``.  In the
order of ``turn, step, call_id`` a conversation reads from top to bottom: step 0
is the turn's own text, then each call at an odd step, its result one later.
``problem`` is null or the first of:

* ``id``: the call has no conversation or no id, so it has no result and comes last in its turn;
* ``arguments``: not a JSON object without repeated keys (the text is kept as a string);
* ``tool``: the tool is unknown;
* ``missing`` / ``type`` / ``unexpected``: a parameter is absent or null, of another type, or not known;
* ``needs``: the call waits for an unknown call, one of a later turn, itself or a circle; it comes last in its turn;
* ``result``: the call has none; a result without a call is left out.

Null roles count as ``user``, null texts as empty; rows without a conversation or
turn are kept.  Of calls or results with equal ids the smallest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_folder
from .storage import stored

CALL = ["conv_id", "call_id"]
#: JSON types by the name that Spark gives a parsed value.
TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "DOUBLE": "number", "DECIMAL": "number", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
LAST = 1_000_000_000


def ordered(calls: DataFrame) -> DataFrame:
    """Columns ``conv_id, call_id, depth``: the place of each call in its turn, after all that it needs there.

    What a call needs from an earlier turn is met.  A call that has nothing left to
    wait for is written to the folder of its depth; the next depth follows from
    that, so there are as many steps as the longest chain within one turn has calls.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63)))
    known = calls.select("conv_id", F.col("call_id").alias("need"), turn.alias("need_turn"))
    needs = calls.select(*CALL, turn.alias("turn"), F.explode(F.array_distinct("needs")).alias("need")).join(known, ["conv_id", "need"], "left")
    unmet = stored(needs.filter("need_turn IS NULL OR need_turn >= turn").select(*CALL, "need", (F.col("need_turn") == F.col("turn")).alias("same_turn")), "call-needs")
    waiting = stored(unmet.groupBy(*CALL).agg(F.count("*").alias("open")), "waiting-calls")
    spark, folder, depth = calls.sparkSession, scratch_folder(calls.sparkSession, "call-depths"), 1
    fresh = calls.join(waiting, CALL, "left_anti").select(*CALL)
    while True:
        fresh.write.parquet(f"{folder}/depth={depth}")
        fresh = spark.read.parquet(f"{folder}/depth={depth}")
        if fresh.isEmpty():
            return spark.read.parquet(folder)
        met = unmet.filter("same_turn").join(fresh.withColumnRenamed("call_id", "need"), ["conv_id", "need"]).groupBy(*CALL).agg(F.count("*").alias("met"))
        left = F.col("open") - F.coalesce("met", F.lit(0))
        waiting = stored(waiting.filter("open > 0").join(met, CALL, "left").select(*CALL, left.alias("open")), "waiting-calls")
        fresh, depth = waiting.filter("open = 0").select(*CALL), depth + 1


def argument_problem(arguments: Column, parameters: Column) -> Column:
    """The first fault of parsed arguments against an array of ``name, type, required``."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    kind = lambda v: F.coalesce(*[F.when(F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0) == k, F.lit(t)) for k, t in TYPES.items()])
    present = lambda p: F.coalesce(kind(F.element_at(given, p["name"])), F.lit("null")) != "null"
    fits = lambda p: (kind(F.element_at(given, p["name"])) == p["type"]) | ((p["type"] == "number") & (kind(F.element_at(given, p["name"])) == "integer"))
    names = F.transform(parameters, lambda p: p["name"])
    return (
        F.when(given.isNull(), "arguments")
        .when(parameters.isNull(), "tool")
        .when(F.exists(parameters, lambda p: p["required"] & ~present(p)), "missing")
        .when(F.exists(parameters, lambda p: present(p) & ~fits(p)), "type")
        .when(F.size(F.array_except(F.map_keys(given), names)) > 0, "unexpected")
    )


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Messages ``conv_id, turn, role, text``; calls ``conv_id, turn, call_id, tool, arguments, needs``;
    results ``conv_id, call_id, content``; tools' parameters ``tool, name, type, required``."""
    columns = [*CALL, "turn", "tool", "arguments", "needs"]
    unlinked = calls.filter("conv_id IS NULL OR call_id IS NULL").select(columns)
    calls = calls.filter("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*CALL).agg(F.min(F.struct("turn", "tool", "arguments", "needs")).alias("c")).select(*CALL, "c.*")
    calls = stored(calls, "calls")
    answers = results.groupBy(*CALL).agg(F.coalesce(F.min("content"), F.lit("")).alias("content"))
    tools = parameters.filter("tool IS NOT NULL AND name IS NOT NULL").groupBy("tool").agg(
        F.sort_array(F.collect_set(F.struct("name", F.coalesce("type", F.lit("string")).alias("type"), F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters"))

    linked = calls.join(answers.hint("shuffle_hash"), CALL, "left").join(ordered(calls), CALL, "left")
    linked = linked.unionByName(unlinked, allowMissingColumns=True).join(tools, "tool", "left")
    linked = linked.withColumn("parsed", F.try_parse_json("arguments"))
    unnamed = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "id")
    fault = F.coalesce(unnamed, argument_problem(F.col("parsed"), F.col("parameters")), F.when(F.col("depth").isNull(), "needs"), F.when(F.col("content").isNull(), "result"))
    step = F.coalesce(2 * F.col("depth") - 1, F.lit(LAST))
    argument = F.coalesce(F.to_json("parsed"), _quoted(F.col("arguments")), F.lit("null"))
    call = F.concat(F.lit('{"arguments":'), argument, F.lit(',"id":'), F.coalesce(_quoted(F.col("call_id")), F.lit("null")), F.lit(',"name":'), F.coalesce(_quoted(F.col("tool")), F.lit("null")), F.lit(',"role":"assistant","type":"tool_call"}'))
    answer = F.concat(F.lit('{"content":'), _quoted(F.col("content")), F.lit(',"id":'), _quoted(F.col("call_id")), F.lit(',"role":"tool","type":"tool_result"}'))
    parts = F.array(F.struct(step.alias("step"), F.lit("assistant").alias("role"), call.alias("message"), fault.alias("problem")),
                    F.struct((step + 1).alias("step"), F.lit("tool").alias("role"), answer.alias("message"), F.lit(None).cast("string").alias("problem")))
    called = linked.select(*CALL, "turn", F.inline(parts)).filter("message IS NOT NULL")

    role = F.coalesce("role", F.lit("user"))
    plain = F.concat(F.lit('{"content":'), _quoted(F.coalesce("text", F.lit(""))), F.lit(',"role":'), _quoted(role), F.lit("}"))
    columns = ["conv_id", "turn", "step", "call_id", "role", "message", "problem"]
    own = messages.select("conv_id", "turn", F.lit(0).alias("step"), F.lit(None).cast("string").alias("call_id"), role.alias("role"), plain.alias("message"), F.lit(None).cast("string").alias("problem"))
    return own.select(columns).unionByName(called.select(columns))


def _quoted(text: Column) -> Column:
    """A text as a JSON string; null stays null."""
    return F.when(text.isNotNull(), F.regexp_extract(F.to_json(F.struct(text.alias("v"))), r"(?s)^\{\"v\":(.*)\}$", 1))

"""Linking of tool calls and their results in chats, and their serialisation.

A call names a tool, carries its arguments as JSON text and may follow (``after``) an earlier
call whose result it uses. Results carry the identifier of their call. The two are joined by
conversation and identifier, calls are put in an order in which each comes after the call it
follows, arguments are checked against the tool's parameters, and every call becomes one line
of canonical JSON: keys sorted, no white space, numbers in one form.

Defined results for odd rows: of several results for one call the earliest (``turn``, then
text) counts; results without a call are ignored; equal calls count once, and of different
calls with one identifier the earliest counts; a call without identifier is left out; a call
that follows an unknown call starts a chain; calls that follow each other in a circle come
last, with the problem ``circular``. Null or malformed arguments give ``arguments_not_json``.
Other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.operators.joins import join_small
from fleetwear.operators.ranking import ranked
from fleetwear.session import stage_table

CALL = ["conv_id", "call_id"]
# The types of a parameter and the value types that they accept.
ACCEPTED = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def _first_of(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row for each value of ``keys``: the smallest by ``columns``."""
    return df.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("_first")).select(*keys, "_first.*")


def chain_depths(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, depth`` of each call: 1 for the start of a chain, null in a circle.

    Each round doubles the distance that every call looks back, so a chain of a million calls
    takes twenty rounds.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    linked = calls.select(*CALL, "after").join(known.withColumn("_known", F.lit(True)), ["conv_id", "after"], "left")
    state = linked.select(*CALL, F.when(F.col("_known"), F.col("after")).alias("back"), F.lit(1).cast("long").alias("depth"))
    state = stage_table(state, "call-chains")
    for _ in range(max(1, math.ceil(math.log2(max(2, state.count()))) + 1)):
        if state.filter("back IS NOT NULL").isEmpty():
            break
        earlier = state.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("_back"), F.col("depth").alias("_more"))
        moved = state.join(earlier, ["conv_id", "back"], "left")
        depth = F.col("depth") + F.coalesce(F.col("_more"), F.lit(0))
        state = stage_table(moved.select(*CALL, F.col("_back").alias("back"), depth.alias("depth")), "call-chains")
    return state.select(*CALL, F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """Problems of parsed arguments: missing or badly typed parameters, by name."""
    # Names are keys of a map and not parts of a path, so they may hold any characters.
    values = F.try_variant_get(arguments, "$", "map<string,variant>")

    def wrong(p: Column) -> Column:
        kind = F.schema_of_variant(values[p["name"]])
        accepted = F.lit(False)
        for name, pattern in ACCEPTED.items():
            accepted = accepted | ((p["type"] == name) & kind.rlike(f"^({pattern})$"))
        return F.when(kind.isNull() | (kind == "VOID"), p["required"]).otherwise(~accepted)

    return F.transform(F.filter(parameters, wrong), lambda p: F.concat(F.lit("argument:"), p["name"]))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call with its place in the conversation, problems and canonical JSON.

    ``calls``: ``conv_id, call_id, turn, name, arguments, after``. ``results``: ``conv_id,
    call_id, turn, content``. ``tools``: ``name, parameters`` (array of structs of ``name,
    type, required``). Returns ``conv_id, call_id, position, problems, message``.
    """
    calls = _first_of(calls.filter("conv_id IS NOT NULL AND call_id IS NOT NULL"), CALL, ["turn", "name", "arguments", "after"])
    calls = stage_table(calls, "calls")
    results = _first_of(results, CALL, ["turn", "content"]).select(*CALL, "content", F.lit(True).alias("_answered"))
    linked = calls.join(results, CALL, "left").join(chain_depths(calls), CALL)
    linked = join_small(linked, _first_of(tools, ["name"], ["parameters"]).withColumn("_tool", F.lit(True)), "name", "left")
    linked = linked.withColumn("_arguments", F.try_parse_json("arguments"))
    problem = lambda when, text: F.when(when, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    problems = F.concat(
        problem(F.col("_tool").isNull(), "unknown_tool"),
        problem(F.col("_arguments").isNull(), "arguments_not_json"),
        F.coalesce(argument_problems(F.col("_arguments"), F.col("parameters")), F.array().cast("array<string>")),
        problem(F.col("_answered").isNull(), "no_result"),
        problem(F.col("depth").isNull(), "circular"),
    )
    quoted = lambda c: F.coalesce(F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1), F.lit("null"))
    message = F.concat(
        F.lit('{"arguments":'), F.coalesce(F.to_json("_arguments"), F.lit("null")),
        F.lit(',"id":'), quoted(F.col("call_id")),
        F.lit(',"name":'), quoted(F.col("name")),
        F.lit(',"result":'), quoted(F.col("content")), F.lit("}"),
    )
    linked = linked.select(*CALL, "turn", "depth", problems.alias("problems"), message.alias("message"))
    order = [F.col("depth").asc_nulls_last(), "turn", "call_id"]
    places = ranked(linked.select(*CALL, "turn", "depth"), ["conv_id"], order, "position").select(*CALL, "position")
    return linked.join(places, CALL).select(*CALL, "position", "problems", "message")

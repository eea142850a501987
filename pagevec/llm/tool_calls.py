"""Tool calls and their results as training records in canonical JSON.

Calls and results are hash-joined by conversation and call id, ordered so that
every call follows the one whose result it uses, checked against the tools'
argument schemas, and written as JSON with sorted keys and no spare space. All
of it is DataFrame functions, and no conversation is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagevec.operators.common import bounded_broadcast, delete_intermediate, write_intermediate

_ID = ["conv_id", "call_id"]


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): 0 for a call that uses no other's result, else one more than its parent.

    Rounds double the distance to a known ancestor, so a long chain takes few.
    Depth is null for calls that wait for each other in a circle. A parent that
    isn't there counts as none.
    """
    spark = calls.sparkSession
    parents = calls.select("conv_id", F.col("call_id").alias("up")).distinct()
    linked = (calls.select(*_ID, F.col("parent_id").alias("up"))
              .join(parents.withColumn("there", F.lit(1)), ["conv_id", "up"], "left"))
    state, path = write_intermediate(linked.select(
        *_ID, F.when(F.col("there") == 1, F.col("up")).alias("up"),
        F.coalesce("there", F.lit(0)).cast("long").alias("depth")))
    waiting = state.where("up is not null").count()
    while waiting:
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"),
                             F.col("depth").alias("more"))
        moved = state.join(above, ["conv_id", "up"], "left").select(
            *_ID, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        newer, newer_path = write_intermediate(moved)
        delete_intermediate(spark, path)
        state, path = newer, newer_path
        before, waiting = waiting, state.where("up is not null").count()
        if waiting == before:  # Every round settles some, unless only circles are left.
            break
    return state.select(*_ID, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def canonical_json(text: str) -> Column:
    """The same JSON with sorted keys and no spare space; null if it isn't JSON."""
    return F.to_json(F.try_parse_json(text))


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "BIGINT", "integer")
            .when(kind.startswith("DECIMAL") | (kind == "DOUBLE"), "number").when(kind == "VOID", "null")
            .when(kind.startswith("ARRAY"), "array").otherwise("object"))


def argument_problems(arguments: str, schema: str) -> Column:
    """What is wrong with a call's arguments, in order; empty if nothing is.

    ``schema`` is an array of (argument, type, required); null means that the
    tool is unknown. An integer is also a number.
    """
    given = F.from_json(arguments, "map<string, variant>")
    types = F.transform(F.map_entries(given), lambda e: F.struct(e["key"].alias("argument"),
                                                                 _json_type(e["value"]).alias("type")))

    def named(rows: Column, name: Column) -> Column:
        return F.get(F.filter(rows, lambda r: r["argument"] == name), 0)

    missing = F.transform(F.filter(schema, lambda s: s["required"] & named(types, s["argument"]).isNull()),
                          lambda s: F.concat(F.lit("missing "), s["argument"]))
    wrong = F.transform(
        F.filter(types, lambda t: ~F.coalesce((named(F.col(schema), t["argument"])["type"] == t["type"])
                                              | ((named(F.col(schema), t["argument"])["type"] == "number")
                                                 & (t["type"] == "integer")), F.lit(False))),
        lambda t: F.concat(F.when(named(F.col(schema), t["argument"]).isNull(), "unknown ").otherwise("type of "),
                           t["argument"]))
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(arguments)).startswith("OBJECT"), F.lit(False))
    return (F.when(F.col(schema).isNull(), F.array(F.lit("unknown tool")))
            .when(~is_object, F.array(F.lit("arguments aren't a JSON object")))
            .otherwise(F.array_sort(F.concat(missing, wrong))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result without one: depth, problems, and the call with its result as canonical JSON.

    ``calls`` has conv_id, call_id, parent_id, name and arguments (JSON),
    ``results`` conv_id, call_id and content, ``schemas`` tool, argument, type
    and required. Sorting a conversation by (depth, call_id) puts every call
    after what it uses. Of repeated ids the smallest row counts, which is noted
    as a problem if they differ. A call without a result has a null one, and a
    result without a call has a null name. Arguments that aren't JSON are kept as
    text. Rows without ids give no record.
    """
    known = [F.col(c).isNotNull() for c in _ID]
    calls = (calls.where(known[0] & known[1]).select(*_ID, F.struct("name", "arguments", "parent_id").alias("call"))
             .groupBy(*_ID).agg(F.min("call").alias("call"), (F.min("call") != F.max("call")).alias("calls_differ")))
    calls, _ = write_intermediate(calls.select(*_ID, "call.*", "calls_differ"))
    results = (results.where(known[0] & known[1]).groupBy(*_ID)
               .agg(F.min("content").alias("content"),
                    (F.min("content") != F.max("content")).alias("results_differ")))
    tools = bounded_broadcast(schemas.where("tool is not null").groupBy(F.col("tool").alias("name")).agg(
        F.array_sort(F.collect_set(F.struct("argument", "type", "required"))).alias("schema")))
    linked = (calls.withColumn("called", F.lit(True)).join(call_depths(calls), _ID)
              .join(results.hint("shuffle_hash"), _ID, "full").join(tools, "name", "left"))
    called = F.col("called").isNotNull()
    given = F.variant_get(F.parse_json(F.to_json(F.struct("arguments"))), "$.arguments", "variant")
    noted = [F.when(F.coalesce(F.col(flag), F.lit(False)), F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
             for flag, text in (("calls_differ", "several calls with this id"),
                                ("results_differ", "several results"))]
    circle = F.when(called & F.col("depth").isNull(), F.array(F.lit("waits for itself"))).otherwise(
        F.array().cast("array<string>"))
    record = F.to_json(F.struct(F.coalesce(F.try_parse_json("arguments"), given).alias("arguments"), F.col("call_id").alias("id"), "name",
                                F.col("content").alias("result")), {"ignoreNullFields": "false"})
    problems = F.when(called, argument_problems("arguments", "schema")).otherwise(F.array(F.lit("result without a call")))
    return linked.select(*_ID, "depth", F.concat(problems, *noted, circle).alias("problems"), record.alias("record"))

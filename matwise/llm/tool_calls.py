"""Linking of tool calls with their results in chat data.

Calls and results meet by conversation and identifier. A call may use the result of another; calls
are ordered so that each comes after the one it uses. Arguments are checked
against the tool's schema, and each exchange is written as canonical JSON: keys in
order, no white space, so equal exchanges are equal strings.
"""

from __future__ import annotations

import json
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matwise.llm.storage import share, written

#: JSON types by the names that schemas use.
_TYPES: dict[str, tuple[type, ...]] = {
    "string": (str,), "integer": (int,), "number": (int, float), "boolean": (bool,), "array": (list,), "object": (dict,), "null": (type(None),),
}


def _is(value: Any, kind: str) -> bool:
    return isinstance(value, _TYPES.get(kind, (object,))) and (not isinstance(value, bool) or kind not in ("integer", "number"))


def value_errors(path: str, value: Any, schema: dict[str, Any]) -> list[str]:
    """What is wrong with a value: its type (one, several or any), ``enum``, and its own ``properties`` or ``items``."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return [f"{path} is no {' or '.join(kinds)}"]
    if "enum" in schema and not any(value == known and isinstance(value, bool) == isinstance(known, bool) for known in schema["enum"]):
        return [f"{path} is none of the allowed values"]
    errors = []
    if isinstance(value, dict) and ("properties" in schema or "required" in schema):
        inside = f"{path}." if path else ""
        known = schema.get("properties", {})
        errors += [f"missing {inside}{k}" for k in schema.get("required", []) if k not in value]
        for k, v in sorted(value.items()):
            errors += value_errors(f"{inside}{k}", v, known[k]) if k in known else [f"unexpected {inside}{k}"]
    if isinstance(value, list) and isinstance(schema.get("items"), dict):
        errors += [e for i, v in enumerate(value) for e in value_errors(f"{path}[{i}]", v, schema["items"])]
    return errors


def argument_errors(arguments: Any, schema: dict[str, Any] | None) -> list[str]:
    """What is wrong with a call's arguments by the tool's JSON schema."""
    if schema is None:
        return ["unknown tool"]
    if not isinstance(arguments, dict):
        return ["arguments are no object"]
    return value_errors("", arguments, {"properties": {}, **schema})


def _escaped(text: str) -> str:
    """Halves of a character pair, which JSON may name but no text can hold, stay escaped."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: Any) -> str:
    return _escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def depths(calls: DataFrame) -> DataFrame:
    """``key`` and ``depth``, the number of calls that come before it by use; null in a circle.

    ``calls`` has ``key`` and ``back``, the key of the call it uses. Each round
    doubles the distance looked back, so long chains take few rounds. A call that
    uses an unknown one starts a chain. Where rows of one key use different calls,
    no order is certain: it and those that build on it have no depth either.
    """
    known = calls.groupBy("key").agg(F.min("back").alias("back"), F.max("back").alias("other"), F.count("back").alias("using"), F.count("*").alias("rows"))
    # Such a key is its own circle.
    certain = (F.col("using") == 0) | (F.col("using") == F.col("rows")) & (F.col("back") == F.col("other"))
    known = known.select("key", F.when(certain, F.col("back")).otherwise(F.col("key")).alias("back"))
    ids = known.select(F.col("key").alias("back"))
    # Calls that use none take no part in joins, where they would all meet in one task.
    using = known.where("back IS NOT NULL").join(ids.withColumn("known", F.lit(True)), "back", "left")
    steps = using.select("key", F.when(F.col("known"), F.col("back")).alias("back")).union(known.where("back IS NULL").select("key", "back"))
    steps = written(steps.withColumn("depth", F.col("back").isNotNull().cast("long")), "chains")
    rounds = steps.count().bit_length() + 1
    while rounds and steps.where("back IS NOT NULL").limit(1).count():
        further = steps.select(F.col("key").alias("back"), F.col("back").alias("next"), F.col("depth").alias("more"))
        moved = steps.where("back IS NOT NULL").join(further, "back").select("key", F.col("next").alias("back"), (F.col("depth") + F.col("more")).alias("depth"))
        steps = written(moved.union(steps.where("back IS NULL")), "chains")
        rounds -= 1
    return steps.select("key", F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))


def link(calls: DataFrame, results: DataFrame, schemas: dict[str, dict[str, Any]]) -> DataFrame:
    """Calls with their results: ``conv_id``, ``call_id``, ``turn``, ``depth``, ``answered``, ``conflict``, ``errors`` and ``exchange``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON) and ``after`` (the call
    of the same conversation whose result it uses, or null); ``results`` has ``conv_id``, ``call_id`` and
    ``content``. Ids count within their conversation; rows without a conversation share one. ``depth``
    then ``turn`` is an order in which every call of a conversation can run.

    Equal rows count once. Where calls or results of one id differ, none can be told to belong to
    another: each is a row of its own with ``conflict`` set, and ``answered`` tells whether the id has
    any result. A result without a call is a row of its own as well, without ``turn`` and ``depth``.
    Calls without an id are left out. Other columns are ignored.
    """
    key = lambda name: F.struct("conv_id", F.col(name).alias("call_id"))
    asked = calls.where("call_id IS NOT NULL").select("conv_id", "call_id", "turn", "name", "arguments", "after").distinct()
    asked = asked.withColumn("key", key("call_id")).withColumn("back", F.when(F.col("after").isNotNull(), key("after")))
    asked = written(asked, "calls")
    told = written(results.select(key("call_id").alias("key"), F.coalesce("content", F.lit("")).alias("content")).distinct(), "results")
    # One row per id: how many calls and results it has, and the result if there is a single one.
    sides = asked.select("key", F.lit(1).alias("call"), F.lit(None).cast("string").alias("content")).union(told.select("key", F.lit(0), "content"))
    ids = sides.groupBy("key").agg(F.sum("call").alias("calls"), F.count("content").alias("results"), F.min("content").alias("only"))
    conflict = F.col("key.call_id").isNotNull() & ((F.col("calls") > 1) | (F.col("results") > 1))
    ids = written(ids.withColumn("conflict", conflict), "ids")
    shared = share(calls.sparkSession, schemas)

    @F.arrow_udf("struct<errors: array<string>, exchange: string>")
    def exchange(called: pa.Array, ids: pa.Array, names: pa.Array, arguments: pa.Array, contents: pa.Array) -> pa.Array:
        rows = []
        for is_call, call_id, name, told, content in zip(*(a.to_pylist() for a in (called, ids, names, arguments, contents))):
            try:
                given = json.loads(told or "{}") if is_call else None
                errors = argument_errors(given, shared.value.get(name)) if is_call else ["result without its call"]
            except (ValueError, RecursionError):
                given, errors = told, ["arguments are no JSON"]
            rows.append({"errors": list(map(_escaped, errors)), "exchange": canonical({"id": call_id, "name": name, "arguments": given, "result": content})})
        return pa.array(rows, pa.struct([("errors", pa.list_(pa.string())), ("exchange", pa.string())]))

    linked = asked.join(ids, "key").join(depths(asked), "key").select(
        "key", "turn", "depth", "conflict", (F.col("results") > 0).alias("answered"), F.lit(True).alias("called"), "name", "arguments",
        F.when(~F.col("conflict"), F.col("only")).alias("content"),
    )
    alone = told.join(ids.where("conflict OR calls = 0"), "key").select(
        "key", F.lit(None).cast(linked.schema["turn"].dataType).alias("turn"), F.lit(None).cast("long").alias("depth"), "conflict",
        F.lit(True).alias("answered"), F.lit(False).alias("called"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("arguments"), "content",
    )
    return linked.union(alone).select(
        "key.*", "turn", "depth", "answered", "conflict", exchange("called", "key.call_id", "name", "arguments", "content").alias("x")
    ).select("conv_id", "call_id", "turn", "depth", "answered", "conflict", "x.*")

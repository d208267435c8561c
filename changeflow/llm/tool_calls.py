"""Link the tool calls of conversations to their results and format both for training.

Calls and results meet by identifier. An argument like ``"$call-3"`` stands for
the result of another call, so calls are put in an order in which every result
exists before it is used. Arguments are checked against their tool's schema, and
each call is written with its result as canonical JSON: sorted keys, no spare
white space.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None),
         "integer": int, "number": (int, float)}
KEY = ["conv_id", "call_id"]
NAMED = re.compile(r"\$[A-Za-z_][\w.:-]*")  # meant as a reference; "$20" may well be a price


def is_a(value, kind: str) -> bool:
    """Whether a JSON value has the type; true and false are no numbers."""
    return isinstance(value, TYPES.get(kind, object)) and (kind == "boolean" or not isinstance(value, bool) or kind not in TYPES)


def schema_problems(value, schema: dict, place: str = "arguments", doubts: list | None = None) -> list[str]:
    """Where ``value`` departs from the schema's type, enum, required, properties and items.

    A reference to another call's result fits any type. What is wrong with a
    string unless it is one goes to ``doubts``, as ``(call identifier, problem)``.
    """
    if doubts is not None and references(value) and isinstance(value, str):
        unknown = [f"{place} refers to no call"] if NAMED.fullmatch(value) else []
        doubts += [(value[1:], p) for p in schema_problems(value, schema, place) + unknown]
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_a(value, k) for k in kinds):
        return [f"{place} is not of type {' or '.join(kinds)}"]
    found = [f"{place} is not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{place}.{k} is missing" for k in schema.get("required", []) if k not in value]
        for key, inner in value.items():
            if key not in known and schema.get("additionalProperties") is False:
                found.append(f"{place}.{key} is unknown")
            found += schema_problems(inner, known.get(key, {}), f"{place}.{key}", doubts)
    elif isinstance(value, list):
        for i, inner in enumerate(value):
            found += schema_problems(inner, schema.get("items", {}), f"{place}[{i}]", doubts)
    return found


def references(value) -> set[str]:
    """Identifiers of the calls whose results a JSON value refers to, if there are such calls."""
    if isinstance(value, str):
        return {value[1:]} if value.startswith("$") and len(value) > 1 else set()
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return set().union(*map(references, inner))


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _checked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for name, text, parameters in zip(frame["name"], frame["arguments"], frame["parameters"], strict=True):
            doubts: list[tuple[str, str]] = []
            try:
                value = json.loads(text or "{}")
                problems = schema_problems(value, json.loads(parameters or "{}"), doubts=doubts)
                problems = ["no such tool"] if parameters is None else problems
            except ValueError:
                value, problems, doubts = None, ["arguments are not JSON"], []
            rows.append((canonical(value), sorted(references(value)), problems, [{"need": n, "problem": p} for n, p in doubts]))
        frame[["arguments", "needs", "problems", "doubts"]] = pd.DataFrame(rows, columns=["a", "n", "p", "d"], index=frame.index)
        yield frame[[*KEY, "turn", "name", "arguments", "needs", "problems", "doubts", "result"]]


def _confirmed(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, unmet)``: the doubts about strings that name no call of their conversation."""
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    return (calls.select(*KEY, F.inline("doubts")).join(known, ["conv_id", "need"], "left_anti")
            .groupBy(*KEY).agg(F.sort_array(F.collect_list("problem")).alias("unmet")))


def _steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)``: one more than the last step among the calls needed; none in a circle."""
    waiting = calls.select(*KEY, F.explode("needs").alias("need")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    waiting = staged(waiting.join(known, ["conv_id", "need"], "left_semi").select(*KEY, "need"), "needs")
    ready = calls.select(*KEY).join(waiting, KEY, "left_anti").withColumn("step", F.lit(0))
    found, step, left = ready, 0, waiting.count()
    while left:
        step += 1
        done = ready.select("conv_id", F.col("call_id").alias("need"))
        still = staged(waiting.join(done, ["conv_id", "need"], "left_anti").select(*KEY, "need"), "needs")
        before, left = left, still.count()
        if left == before:
            break
        ready = staged(waiting.select(*KEY).distinct().join(still, KEY, "left_anti").withColumn("step", F.lit(step)), "step")
        found, waiting = found.unionByName(ready), still
    return found


def linked_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return ``(conv_id, call_id, turn, step, problems, message)``, one row per call.

    Takes ``calls(conv_id, turn, call_id, name, arguments)``,
    ``results(conv_id, call_id, turn, content)`` and ``schemas(name, parameters)``
    with JSON texts. In order of ``step`` every result stands before the calls
    that use it; ``step`` is null for calls that wait for each other in a circle.
    ``problems`` lists what is wrong with a call, and is empty if it is sound. A
    string like ``"$call-3"`` is a reference only if its conversation has that call.

    Of several calls or results with one identifier the earliest counts, then the
    smallest text. Rows with a null conversation or identifier are left out, as
    are results without a call. Null arguments count as ``{}``. A tool with
    several schemas takes the smallest text.
    """
    def first(rows: DataFrame, *columns: str) -> DataFrame:
        return (rows.where("conv_id is not null and call_id is not null").groupBy(*KEY)
                .agg(F.min(F.struct(*columns)).alias("x")).select(*KEY, *(f"x.{c}" for c in columns)))

    tools = schemas.where("name is not null").groupBy("name").agg(F.min("parameters").alias("parameters"))
    answers = first(results, "turn", "content").select(*KEY, F.col("content").alias("result"))
    joined = first(calls, "turn", "name", "arguments").join(tools, "name", "left").join(answers, KEY, "left")
    kinds = {f.name: f.dataType.simpleString() for f in joined.schema}
    checked = staged(joined.mapInPandas(_checked, (
        f"conv_id {kinds['conv_id']}, call_id string, turn {kinds['turn']}, name string, arguments string, "
        "needs array<string>, problems array<string>, doubts array<struct<need: string, problem: string>>, result string")), "calls")
    quoted = lambda c: F.coalesce(F.regexp_extract(F.to_json(F.struct(F.col(c).alias("v"))), r'(?s)^\{"v":(.*)\}$', 1), F.lit(""))
    value = lambda c: F.when(F.col(c).isNull(), "null").otherwise(quoted(c))
    message = F.concat(F.lit('{"arguments":'), "arguments", F.lit(',"id":'), value("call_id"), F.lit(',"name":'), value("name"),
                       F.lit(',"result":'), value("result"), F.lit("}"))
    flaws = F.concat("problems", F.coalesce("unmet", F.array().cast("array<string>")), F.when(F.col("result").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
                     F.when(F.col("step").isNull(), F.array(F.lit("circular reference"))).otherwise(F.array().cast("array<string>")))
    return (checked.join(_steps(checked), KEY, "left").join(_confirmed(checked), KEY, "left")
            .select(*KEY, "turn", "step", flaws.alias("problems"), message.alias("message")))

"""Typed projection of one table's records, with the reasons rows are rejected.

For one table the spec is known when the plan is built, so every column is a
literal expression chain (read mode, rule, cast, checks) inside one
``select``: whole-stage code generation covers decoding through typing, and
Catalyst prunes what a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions import cleansing as R
from changeflow.functions import typing as TY
from changeflow.functions.sql import ident, lit
from changeflow.operators.decode import decode_records
from changeflow.plans.spec import ColumnSpec, TableSpec

ORDER_COLUMNS = ("_batch", "_pos")


def _raw(col: ColumnSpec) -> str:
    return f"__raw{col.position}"


def _clean(col: ColumnSpec) -> str:
    return f"__clean{col.position}"


def read_literal(value: str, col: ColumnSpec, spec: TableSpec) -> str:
    """The table's read mode, for one column known at plan time.

    The NULLS mode reads empty as NULL and digit strings (kind ``N``) without
    leading zeros, keeping one digit; other modes read text as sent.
    """
    if not spec.reads_nulls:
        return value
    value = f"nullif({value}, '')"
    return R.numc_read(value) if col.kind == "N" else value


def clean_literal(value: str, col: ColumnSpec, spec: TableSpec) -> str:
    return R.cleanse_literal(read_literal(value, col, spec), col.rule, spec.converting)


def failure_structs(col: ColumnSpec, spec: TableSpec) -> list[str]:
    """SQL structs (column_name, reason, raw_value) for each failing check."""
    raw, clean = _raw(col), _clean(col)
    checks = TY.literal_checks(raw, clean, col.kind, col.rule, spec.converting, col.target_type,
                               col.outputlen, col.precision, col.scale)
    return [f"CASE WHEN {cond} THEN named_struct('column_name', {lit(col.field_name)}, "
            f"'reason', {lit(reason)}, 'raw_value', {raw}) END" for reason, cond in checks]


FIELD_COUNT_FAILURE = ("array(named_struct('column_name', CAST(NULL AS STRING), "
                       f"'reason', {lit(TY.FIELD_COUNT)}, 'raw_value', CAST(NULL AS STRING)))")


def typed_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Records of one table typed to its target columns.

    Input: decoded records (``decode_records``) of any tables; only
    ``spec.table_name`` is kept. Output: the target columns, ``_batch``,
    ``_pos``, ``_received`` (landing time of this copy), ``change_type``,
    ``_failures`` (empty for accepted records) and ``_record``, the record as sent.

    The projection is built in stages (raw values, cleansed values, then
    types and checks), each referring to the previous stage's columns, so
    expression trees stay small however many rules reuse a value; Catalyst
    does not collapse stages that would repeat the expensive parts.
    """
    spec.check_names()
    mine = records.where(F.col("table_name") == spec.table_name)
    source = spec.source_columns

    staged = mine.selectExpr(
        "batch_index AS _batch", "CAST(record_pos AS INT) AS _pos", "received_at AS _received",
        f"field_count = {spec.field_count} AS _fits", "record AS _record",
        *[f"get(fields, {c.position - 1}) AS {_raw(c)}" for c in source])
    staged = staged.selectExpr("*", *[f"{clean_literal(_raw(c), c, spec)} AS {_clean(c)}" for c in source])

    out = ["_batch", "_pos", "_received", "_record"]
    for col in spec.columns:
        if col.rule == R.INSERT_TIMESTAMP:
            typed = "_received"
        else:
            typed = TY.typed(_clean(col), col.target_type)
        out.append(f"CASE WHEN _fits THEN {typed} END AS {ident(col.column_name)}")
    failures = [f for c in source for f in failure_structs(c, spec)]
    failure_array = (f"array_compact(array({', '.join(failures)}))" if failures
                     else "CAST(array() AS ARRAY<STRUCT<column_name: STRING, reason: STRING, raw_value: STRING>>)")
    out.append(f"CASE WHEN _fits THEN {failure_array} ELSE {FIELD_COUNT_FAILURE} END AS _failures")
    op = [c for c in source if c.field_name == R.OPERATION_FIELD]
    operation = _raw(op[0]) if op else "CAST(NULL AS STRING)"
    out.append(f"{R.change_type(f'CASE WHEN _fits THEN {operation} END')} AS change_type")
    return staged.selectExpr(*out)


def table_changes(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode and type the data messages of one table (copies included)."""
    data = messages.where(F.col("table_name") == spec.table_name)
    return typed_changes(decode_records(data), spec)


def first_landed(rows: DataFrame) -> DataFrame:
    """One row per (_batch, _pos): the values of the copy that landed first."""
    others = [c for c in rows.columns if c not in ("_batch", "_pos")]
    first = F.min_by(F.struct(*others), F.col("_received"))
    return rows.groupBy("_batch", "_pos").agg(first.alias("_first")).select("_batch", "_pos", "_first.*")


def accepted_changes(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("_failures") == 0).drop("_failures", "_record")


def rejected_rows(typed: DataFrame, table_name: str) -> DataFrame:
    """One row per (rejected record copy, failing check), with the whole record and its landing time."""
    return typed.where(F.size("_failures") > 0).select(
        F.lit(table_name).alias("table_name"), F.col("_batch").alias("batch_index"),
        F.col("_pos").alias("record_pos"), F.explode("_failures").alias("failure"), "_record", "_received"
    ).select("table_name", "batch_index", "record_pos", "failure.column_name", "failure.reason",
             "failure.raw_value", F.col("_record").alias("record"), F.col("_received").alias("received_at"))


def read_projection(messages: DataFrame, spec: TableSpec, mode: str = R.OPTIMIZE_NULLS) -> DataFrame:
    """Records of one table as a read mode sees them, before any rule.

    The NULLS mode reads empty values as NULL, digit strings (kind ``N``)
    without leading zeros (one digit kept) and integers (kinds ``I``, ``s``)
    as numbers, NULL when not an integer; other text stays as sent.
    """
    nulls = mode == R.OPTIMIZE_NULLS
    data = messages.where(F.col("table_name") == spec.table_name)
    records = decode_records(data).where(F.col("field_count") == spec.field_count)
    out = ["batch_index AS _batch", "CAST(record_pos AS INT) AS _pos", "received_at AS _received"]
    for col in spec.source_columns:
        value = f"get(fields, {col.position - 1})"
        if nulls:
            value = f"nullif({value}, '')"
        if nulls and col.kind in TY.INTEGER_KINDS:
            value = f"CASE WHEN {value} RLIKE {lit(TY.INTEGER_SHAPE)} THEN try_cast({value} AS BIGINT) END"
        elif nulls and col.kind == "N":
            value = R.numc_read(value)
        out.append(f"{value} AS {ident(col.column_name)}")
    return records.selectExpr(*out)

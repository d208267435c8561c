"""Record-level cleansing and checks for every configured table in one plan.

Each table's column metadata is packed into one row (an ordered array of
column structs) and broadcast-joined to the decoded records by table name.
Higher-order functions then cleanse every field by its own rule, collect the
reasons a record does not fit its target and pull out the cleansed key, with
no per-table loop and no shuffle of records. This is the shared input of the reports
that span all tables (rejects, key statistics, operation mix, profiles).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions import cleansing as R
from changeflow.functions import typing as TY
from changeflow.functions.sql import lit
from changeflow.operators.decode import decode_records, spread_out
from changeflow.plans import catalog as CAT
from changeflow.plans.bounded import bounded_broadcast

LIMITS = ("read", "text_limit", "dec_p", "dec_s")  # what the checks of a value need to know of its column
READ = 10  # a column's step and how it is read, in one number: step + READ * read


def _column_struct() -> Column:
    """Per column: names, rule, type, and the checks that apply, precomputed
    so that the per-field pass tests a flag before doing any string work."""
    text_limit = F.when(F.col("kind").isin(*TY.TEXT_KINDS) & (F.col("outputlen") > 0), F.col("outputlen"))
    decimal = (F.col("kind") == "P") & F.col("target_type").startswith("decimal")
    timestamp_check = (F.when(F.col("rule") == R.ISO_TIMESTAMP, F.lit(1))
                       .when((F.col("rule") == R.PACKED_TIMESTAMP) & F.col("converting"), F.lit(2))
                       .otherwise(F.lit(0)))
    return F.struct("position", "field_name", "column_name", "kind", "rule", "target_type",
                    "outputlen", F.col("abaplen").alias("precision"), F.col("decimals").alias("scale"),
                    F.coalesce("is_key", F.lit(False)).alias("is_key"), "matched",
                    text_limit.alias("text_limit"),
                    F.col("kind").isin(*TY.INTEGER_KINDS).alias("int_check"),
                    F.when(decimal, F.col("abaplen")).alias("dec_p"),
                    F.when(decimal, F.coalesce(F.col("decimals"), F.lit(0))).alias("dec_s"),
                    (F.col("kind") == "D").alias("date_check"),
                    timestamp_check.alias("ts_check"),
                    F.expr(_read_code("kind", f"mode = {lit(R.OPTIMIZE_NULLS)}")).alias("read"),
                    F.expr(R.step_of("rule", "converting")).alias("step"))


def _read_code(kind: str, reads_nulls: str) -> str:
    """How a column is read: 0 as sent, 1 empty as NULL, 2 also without leading zeros."""
    return f"CASE WHEN {reads_nulls} AND {kind} = 'N' THEN 2 WHEN {reads_nulls} THEN 1 ELSE 0 END"


def table_plans(fields: DataFrame, dictionary: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per configured table with its ordered source-column structs."""
    plan = CAT.column_plan(fields, dictionary, settings)
    source = plan.where(F.coalesce(F.col("rule"), F.lit("")) != R.INSERT_TIMESTAMP)
    grouped = (source.groupBy("table_name", "mode", "converting", "insert_timestamp",
                              "alpha_conversion", "target_dataset", "target_table")
               .agg(F.sort_array(F.collect_list(_column_struct())).alias("cols"),
                    F.bool_and("matched").alias("complete")))
    n = F.size("cols")
    key_idx = F.filter(F.sequence(F.lit(0), n - 1), lambda i: F.get(F.col("cols"), i)["is_key"])
    names = F.transform("cols", lambda c: c["field_name"])
    place = "named_struct('i', i, " + ", ".join(f"'{limit}', get(cols, i).{limit}" for limit in LIMITS) + ")"
    checked = [f"transform(filter(sequence(0, size(cols) - 1), i -> {applies}), i -> {place})"
               for _, applies, _ in TY.column_checks("", "", "get(cols, i)")]
    return grouped.select(
        "*",
        n.alias("expected_fields"),
        key_idx.alias("key_idx"),
        (F.array_position(names, F.lit(R.OPERATION_FIELD)) - 1).cast("int").alias("op_idx"),
        (F.col("mode") == R.OPTIMIZE_NULLS).alias("reads_nulls"),
        F.expr(f"array({', '.join(checked)})").alias("checked"),
        F.expr(f"transform(cols, c -> c.read * {READ} + c.step)").alias("steps"),
    )


def read_value(value: str, kind: str, reads_nulls: str) -> str:
    """How the table's mode reads a raw value before its rule applies.

    The NULLS mode reads empty as NULL and digit strings (kind ``N``) without
    leading zeros, keeping one digit; other modes read text as sent.
    """
    return (f"CASE WHEN {reads_nulls} AND {value} = '' THEN CAST(NULL AS STRING) "
            f"WHEN {reads_nulls} AND {kind} = 'N' THEN {R.numc_read(value)} ELSE {value} END")


FIELD_COUNT_FAILURE = ("array(named_struct('column_name', CAST(NULL AS STRING), "
                       f"'reason', {lit(TY.FIELD_COUNT)}, 'raw_value', CAST(NULL AS STRING)))")


def _failure_array(raw: str, clean: str, col: str) -> str:
    structs = [f"CASE WHEN {applies} AND {fails} THEN named_struct('column_name', {col}.field_name, "
               f"'reason', {lit(reason)}, 'raw_value', {raw}) END" for reason, applies, fails in TY.column_checks(raw, clean, col)]
    return f"array_compact(array({', '.join(structs)}))"


def _any_failure() -> str:
    """Each check runs over the places of the columns it applies to, and no others."""
    checks = TY.column_checks("get(fields, c.i)", "get(clean, c.i)", "c")
    return " OR ".join(f"exists(get(checked, {n}), c -> coalesce({fails}, FALSE))" for n, (_, _, fails) in enumerate(checks))


def _clean_value(value: str, col: str) -> str:
    filled = f"nullif({value}, '')"
    read = f"CASE WHEN {col}.read = 0 THEN {value} WHEN {col}.read = 1 THEN {filled} ELSE {R.numc_read(filled)} END"
    return R.cleanse_step(read, f"{col}.step")


def _clean_by_step(value: str, step: str) -> str:
    """Same outcome as :func:`_clean_value`; most columns are read as sent, and most of those are left as they are."""
    filled = f"nullif({value}, '')"
    read = f"CASE WHEN {step} < {2 * READ} THEN {filled} ELSE {R.numc_read(filled)} END"
    return f"CASE WHEN {step} < {READ} THEN {R.cleanse_step(value, step)} ELSE {R.cleanse_step(read, f'{step} % {READ}')} END"


def checked_records(records: DataFrame, plans: DataFrame) -> DataFrame:
    """Decoded records of the tables with complete metadata, with ``clean``, ``rejected`` and ``change_type`` as in :func:`annotate`.

    The plans' column structs take far more room than a record, and each record would
    carry its table's along. Only numbers are joined here; what failed, and why, is
    left to :func:`annotate` for the few rejected records.
    """
    few = plans.where("complete").select("table_name", "expected_fields", "op_idx", "checked", "steps")
    joined = records.join(bounded_broadcast(few), "table_name")
    cleansed = f"zip_with(fields, steps, (v, s) -> {_clean_by_step('v', 's')})"
    operation = "CASE WHEN field_count = expected_fields THEN get(fields, op_idx) END"
    staged = joined.selectExpr(*records.columns, "checked", f"{R.change_type(operation)} AS change_type",
                               f"CASE WHEN field_count = expected_fields THEN {cleansed} END AS clean")
    return staged.selectExpr(*records.columns, "clean", "change_type",
                             f"CASE WHEN clean IS NOT NULL THEN {_any_failure()} ELSE TRUE END AS rejected")


def annotate(records: DataFrame, plans: DataFrame) -> DataFrame:
    """Decoded records of configured tables with cleansed values and checks.

    Adds: fits (field count as expected), clean (cleansed text per field),
    rejected, failures (column_name, reason, raw_value; built only for
    rejected records), raw_key, clean_key (empty as NULL), operation,
    change_type.

    Every field is cleansed once. Values are handled one by one, so what depends
    on the column alone (its rule, how it is read, which checks apply) is worked out
    in the plans, and the failure details, which allocate, are only built for the few
    records that fail. Key parts are cleansed from their raw values, so key reports
    do not need the whole record.
    """
    joined = records.join(bounded_broadcast(plans), "table_name")
    cleansed = f"zip_with(fields, cols, (v, c) -> {_clean_value('v', 'c')})"
    staged = joined.selectExpr("*", "field_count = expected_fields AS fits",
                               f"CASE WHEN field_count = expected_fields THEN {cleansed} END AS clean")
    key_clean = f"nullif({_clean_value('get(fields, i)', 'get(cols, i)')}, '')"
    operation = "CASE WHEN fits THEN get(fields, op_idx) END"
    checked = staged.selectExpr(
        "*",
        f"CASE WHEN fits THEN {_any_failure()} ELSE TRUE END AS rejected",
        "transform(key_idx, i -> get(fields, i)) AS raw_key",
        f"CASE WHEN fits THEN transform(key_idx, i -> {key_clean}) "
        "ELSE transform(key_idx, i -> CAST(NULL AS STRING)) END AS clean_key",
        f"{operation} AS operation",
        f"{R.change_type(operation)} AS change_type",
    )
    pairs = "zip_with(fields, clean, (v, x) -> named_struct('raw', v, 'clean', x))"
    failures = f"flatten(zip_with({pairs}, cols, (p, col) -> {_failure_array('p.raw', 'p.clean', 'col')}))"
    return checked.selectExpr(
        "*", f"CASE WHEN NOT fits THEN {FIELD_COUNT_FAILURE} WHEN rejected THEN {failures} "
             "ELSE array() END AS failures")


def annotated_records(messages: DataFrame, fields: DataFrame, dictionary: DataFrame,
                      settings: DataFrame) -> DataFrame:
    """Decode and annotate the data messages of all configured tables."""
    return annotate(decode_records(spread_out(messages)), table_plans(fields, dictionary, settings))


def accepted(annotated: DataFrame) -> DataFrame:
    """Records that fit their target and belong to a table that can replicate."""
    return annotated.where(F.col("complete") & ~F.col("rejected"))


def keyed(annotated: DataFrame) -> DataFrame:
    """Records of complete tables with at least one key column."""
    return annotated.where(F.col("complete") & (F.size("key_idx") > 0))

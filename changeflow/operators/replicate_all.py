"""All configured tables from one message feed, in one decoding pass.

Records of every table are decoded and annotated once (rules and checks read
from the broadcast per-table plans) and staged, partitioned by table. The
quarantine reads the staged records, and each target takes its changes from its
own staged partition and merges them with what it holds, so that runs over all
tables and over single ones can follow each other in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions import cleansing as R
from changeflow.functions import csv as CSV
from changeflow.functions import typing as TY
from changeflow.functions.sql import expr, ident, lit
from changeflow.operators import annotate as A
from changeflow.operators import messages as M
from changeflow.operators import quality as Q
from changeflow.operators.decode import dealt_out, decode_records
from changeflow.plans import catalog as CAT
from changeflow.plans.bounded import bounded_broadcast
from changeflow.plans.spec import TableSpec, collect_specs
from changeflow.sources.applied import applied_messages, record_applied, unapplied
from changeflow.sources.targets import TargetStore, read_quarantine, release, released_records, state_schema, write_quarantine

Write = Callable[[TableSpec, DataFrame], object]
OK = "ok"
MISSING_METADATA = "missing_metadata"
STAGED = ["table_name", "batch_index", "record_pos", "received_at", "rejected", "clean", "change_type", "record"]


def table_plans_for(fields: DataFrame, dictionary: DataFrame, settings: DataFrame) -> DataFrame:
    return A.table_plans(fields, dictionary, settings)


def replicable_specs(fields: DataFrame, dictionary: DataFrame, settings: DataFrame) -> dict[str, TableSpec]:
    """Specs of the tables with complete metadata; raises if column names of one collide."""
    specs = {name: spec for name, spec in collect_specs(fields, dictionary, settings).items() if spec.complete}
    for spec in specs.values():
        spec.check_names()
    return specs


def stage_records(records: DataFrame, plans: DataFrame, path: str) -> None:
    """Cleanse and check decoded records of every configured table once; write partitioned by table.

    Rebalancing by table keeps the number of files in proportion to the data and
    still spreads a large table over many tasks. Only rejected records keep their text.
    """
    checked = A.checked_records(records, plans).withColumn("record", expr("CASE WHEN rejected THEN record END"))
    checked.select(*STAGED).hint("rebalance", "table_name").write.partitionBy("table_name").parquet(path)


def with_fields(records: DataFrame) -> DataFrame:
    """Stored records, split into their fields again.

    ``fields`` is a generator's output, as in :func:`changeflow.operators.decode.decode_records`:
    otherwise each check of a value would split the record anew.
    """
    place = ["table_name", "batch_index", "record_pos", "received_at", "record"]
    fields = F.array(F.struct(CSV.split_fields(F.col("record")).alias("fields")))
    return records.select(*place, F.inline(fields)).withColumn("field_count", F.size("fields"))


def accepted_rows(staged: DataFrame, table: str) -> DataFrame:
    return staged.where((F.col("table_name") == table) & ~F.col("rejected")).select(
        F.col("batch_index").alias("_batch"), F.col("record_pos").alias("_pos"), F.col("received_at").alias("_received"),
        "clean", "change_type")


def typed_from_clean(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Target columns of one table from its staged cleansed values."""
    out = []
    source_index = {c.position: i for i, c in enumerate(spec.source_columns)}
    for col in spec.columns:
        if col.rule == R.INSERT_TIMESTAMP:
            value = "_received"
        else:
            value = TY.typed(f"get(clean, {source_index[col.position]})", col.target_type)
        out.append(f"{value} AS {ident(col.column_name)}")
    return changes.selectExpr(*out, "_batch", "CAST(_pos AS INT) AS _pos", "_received", "change_type")


def apply_records(records: DataFrame, plans: DataFrame, specs: dict[str, TableSpec], store: TargetStore,
                  quarantine: str, write: Write | None = None) -> None:
    """Apply decoded records of any tables to their targets; rejected ones go to the quarantine.

    ``write`` stores the accepted changes of one table; by default they are merged.
    """
    write = write or store.merge
    spark = records.sparkSession
    staging = f"{store.root}/_staged/{uuid.uuid4().hex}"
    stage_records(records, plans, staging)
    if not any(name.startswith("table_name=") for name in store.fs.list_names(staging)):
        return  # no records at all
    staged = spark.read.parquet(staging)
    write_quarantine(Q.reject_rows(A.annotate(with_fields(staged.where("rejected")), plans)), quarantine)
    touched = {r.table_name for r in staged.select("table_name").distinct().collect()}

    def write_target(spec: TableSpec) -> None:
        store.ensure_table(spec)
        changes = typed_from_clean(accepted_rows(staged, spec.table_name), spec)
        write(spec, changes)

    # Targets are independent: their jobs are submitted concurrently and the
    # scheduler interleaves their tasks.
    run_concurrently(write_target, [spec for name, spec in specs.items() if name in touched])


def apply_batch(messages: DataFrame, plans: DataFrame, specs: dict[str, TableSpec], store: TargetStore,
                quarantine: str, write: Write | None = None) -> None:
    """Apply one batch of messages of any tables to their targets.

    Messages applied before are left out before decoding. Each touched table
    merges its changes with what it holds, whoever wrote that, unless ``write``
    does something else with them. A batch whose application was cut short can be
    applied again.
    """
    with dealt_out(unapplied(messages, store)) as fresh:
        apply_fresh(fresh, plans, specs, store, quarantine, write)


def apply_fresh(fresh: DataFrame, plans: DataFrame, specs: dict[str, TableSpec], store: TargetStore,
                quarantine: str, write: Write | None = None, counted: DataFrame | None = None) -> None:
    """Apply messages that are known not to have been applied before, see :func:`apply_batch`.

    They are read twice, or once if ``counted`` has their :func:`changeflow.operators.messages.message_records`.
    """
    apply_records(decode_records(fresh), plans, specs, store, quarantine, write)
    rejects = read_quarantine(fresh.sparkSession, quarantine) if store.fs.complete_parts(quarantine) else None
    record_applied(fresh if counted is None else counted, rejects, store, list(specs))


def run_concurrently(fn, items, workers: int = 8) -> None:
    """Apply ``fn`` to every item from a thread pool; re-raise the first error."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(fn, item) for item in items]:
            future.result()


def readmit(plans: DataFrame, specs: dict[str, TableSpec], store: TargetStore, quarantine: str, reason: str) -> DataFrame:
    """Take records whose only failing check was ``reason`` back into their targets, now that ``plans`` no longer has it.

    Each takes its own place in send order, so newer changes stay and deleted keys
    are not revived. Readmitted records leave the quarantine once their targets are
    written; a second call finds none of them. Returns ``(table_name, batch_index,
    record_pos, in_force)``: whether the record is its key's last change, always
    true in keyless tables.
    """
    spark = store.spark
    place = ["table_name", "batch_index", "record_pos"]
    only = F.bool_and(F.col("reason") == reason)
    found = (read_quarantine(spark, quarantine, whole=True).groupBy(*place)
             .agg(only.alias("only"), F.first("record").alias("record"), F.first("received_at").alias("received_at")).where("only").drop("only"))
    waiting = f"{store.root}/_staged/{uuid.uuid4().hex}"
    found.write.parquet(waiting)
    records = spark.read.schema(found.schema).parquet(waiting)
    apply_records(with_fields(records), plans, specs, store, quarantine)
    release(records, quarantine)
    keyed = [spec for spec in specs.values() if spec.keys and store.current_path(spec)]
    last = [store.read_state(spec).select(F.lit(spec.table_name).alias("table_name"), F.col("_batch").alias("batch_index"),
                                          F.col("_pos").alias("record_pos"), F.lit(True).alias("last")) for spec in keyed]
    nothing = spark.createDataFrame([], "table_name string, batch_index long, record_pos int, last boolean")
    in_force = F.coalesce("last", ~F.col("table_name").isin([spec.table_name for spec in keyed]))
    return (records.join(reduce(DataFrame.unionByName, last, nothing), place, "left")
            .select(*place, in_force.alias("in_force")))


def outcome_report(settings: DataFrame, specs: dict[str, TableSpec], store: TargetStore, quarantine: str) -> DataFrame:
    """One row per configured table: status, accepted, rejected and live rows.

    The counts cover every run that has written to the store. They describe it
    as it is now, also when they are read later.
    """
    counts = applied_messages(store).groupBy("table_name").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    released = released_records(store.spark, quarantine).groupBy("table_name").agg(F.count("*").alias("released"))
    live = [store.read_current(spec).agg(F.count("*").alias("live_rows")).select(F.lit(name).alias("table_name"), "live_rows")
            for name, spec in specs.items()]
    no_tables = store.spark.createDataFrame([], "table_name string, live_rows long")
    report = settings.select("table_name", "target_table")
    for part in (counts, released, reduce(DataFrame.unionByName, live, no_tables)):
        report = report.join(part, "table_name", "left")
    ok = F.col("table_name").isin(list(specs))
    count = lambda column: F.when(ok, column).cast("long")
    readmitted = F.coalesce("released", F.lit(0))
    return report.select(
        "table_name", "target_table", F.when(ok, F.lit(OK)).otherwise(F.lit(MISSING_METADATA)).alias("status"),
        count(F.coalesce("accepted", F.lit(0)) + readmitted).alias("accepted_changes"),
        count(F.coalesce("rejected", F.lit(0)) - readmitted).alias("rejected_records"),
        count(F.coalesce("live_rows", F.lit(0))).alias("live_rows"))


def replicate_all(messages: DataFrame, fields: DataFrame, dictionary: DataFrame, settings: DataFrame,
                  store: TargetStore, quarantine: str) -> DataFrame:
    """Replicate every configured table; one outcome row per configured table."""
    specs = replicable_specs(fields, dictionary, settings)
    apply_batch(messages, table_plans_for(fields, dictionary, settings), specs, store, quarantine)
    return outcome_report(settings, specs, store, quarantine)


def cleanse_messages(messages: DataFrame, fields: DataFrame, dictionary: DataFrame,
                     settings: DataFrame) -> DataFrame:
    """Each message of a configured table with its body cleansed and re-encoded.

    Markers pass unchanged. In a data message every record with the expected
    field count is cleansed by its columns' rules and written again as CSV
    (quoted only where needed, LF after every record); timestamps produced by
    the rules are written as epoch-microsecond digits, and tables configured
    for it get an INSERT_TS field with the message's landing time. Records
    with a wrong field count are dropped and counted. The whole rewrite is
    per message row, with no shuffle.
    """
    plans = A.table_plans(fields, dictionary, settings)
    joined = messages.join(bounded_broadcast(plans), "table_name")
    clean_value = R.cleanse(A.read_value("v", "c.kind", "reads_nulls"), "c.rule", "converting")
    encode = ("CASE WHEN x IS NULL THEN '' WHEN x RLIKE '[,\"\\r\\n]' "
              "THEN concat('\"', replace(x, '\"', '\"\"'), '\"') ELSE x END")
    insert_ts = "CASE WHEN insert_timestamp THEN array(CAST(unix_micros(received_at) AS STRING)) ELSE array() END"
    record = ("array_join(transform(concat(zip_with(f, cols, (v, c) -> " + clean_value + "), " + insert_ts
              + "), x -> " + encode + "), ',', '')")
    records = ("transform(" + _split_records_sql() + ", r -> " + _split_fields_sql("r") + ")")
    data = ~M.is_marker(F.col("kind"))
    # Records are split once per message row; both the rewritten body and
    # the dropped count read that array.
    split = joined.select("*", F.when(data & F.col("body").isNotNull(), expr(records)).alias("_records"))
    kept = "filter(_records, f -> size(f) = expected_fields)"
    body = f"array_join(transform({kept}, f -> concat({record}, '\\n')), '')"
    return split.select(
        "batch_index", "table_name", "kind",
        F.when(F.col("_records").isNotNull(), expr(body)).otherwise(F.col("body")).alias("body"),
        F.when(data, expr(f"coalesce(size(_records) - size({kept}), 0)")).otherwise(F.lit(0))
        .cast("int").alias("dropped_records"))


def cleansed_feed(messages: DataFrame, fields: DataFrame, dictionary: DataFrame, settings: DataFrame) -> DataFrame:
    """Cleansed messages with all that a separate writer needs to type them.

    Each carries the options it was cleansed with and, unless it is a marker,
    the names and kinds of its body's fields in order; kind ``Z`` marks epoch
    microseconds. Copies of a message share the earliest landing time as
    ``INSERT_TS``. Data messages of tables with incomplete metadata are left
    out, since their fields cannot be described.
    """
    copies = Window.partitionBy("table_name", "batch_index")
    landed = messages.withColumn("received_at", F.min("received_at").over(copies))
    listed = F.sort_array(F.collect_list(F.struct("position", "field_name", "kind_out")))
    described = (CAT.column_plan(fields, dictionary, settings).groupBy("table_name")
                 .agg(F.bool_and("complete").alias("complete"), listed.alias("columns")))
    options = settings.select("table_name", "mode", "alpha_conversion", CAT.alpha_list(settings).alias("alpha_columns"),
                              "insert_timestamp").join(described, "table_name", "left")
    data = ~M.is_marker(F.col("kind"))
    return (cleanse_messages(landed, fields, dictionary, settings).join(bounded_broadcast(options), "table_name")
            .where(~data | F.col("complete"))
            .select("batch_index", "table_name", "kind", "body", "mode", "alpha_conversion", "alpha_columns", "insert_timestamp",
                    F.when(data, F.col("columns.field_name")).alias("field_names"),
                    F.when(data, F.col("columns.kind_out")).alias("field_kinds")))


def _split_records_sql() -> str:
    return f"regexp_extract_all(body, {_sql_pattern(CSV.RECORD_PATTERN)}, 0)"


def _split_fields_sql(record: str) -> str:
    raw = f"regexp_extract_all(concat(',', {record}), {_sql_pattern(CSV.FIELD_PATTERN)}, 1)"
    return ("transform(" + raw + ", x -> CASE WHEN startswith(x, '\"') AND endswith(x, '\"') AND length(x) >= 2 "
            "THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)")


def _sql_pattern(pattern: str) -> str:
    return lit(pattern)

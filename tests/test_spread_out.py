"""Messages that landed in one file are cleansed and checked by many tasks."""

from __future__ import annotations

import datetime as dt

from changeflow.operators import messages as M
from changeflow.operators import replicate_all as RA
from changeflow.operators.annotate import annotate, annotated_records, checked_records
from changeflow.sources.tables import DICTIONARY_SCHEMA, FIELD_SCHEMA, MESSAGE_SCHEMA, SETTINGS_SCHEMA, read_messages
from changeflow.sources.targets import TargetStore, append_changelog
from changeflow.streaming import replicate as ST

NOON = dt.datetime(2026, 3, 4, 12)


def landed_in_one_file(spark):
    """3000 messages of one record each, with their metadata; made up for these tests."""
    names = ["ITEM", "AMOUNT", "TABLE_NAME", "IUUC_OPERATION"]
    kinds = ["C", "I", "C", "C"]
    fields = spark.createDataFrame([("T", i, n, None, k, None, None) for i, (n, k) in enumerate(zip(names, kinds, strict=True), 1)], FIELD_SCHEMA)
    dictionary = spark.createDataFrame([("T", i, n, "X" if n == "ITEM" else "", "CHAR", "", "5", "5") for i, n in enumerate(names[:2], 1)], DICTIONARY_SCHEMA)
    settings = spark.createDataFrame([("T", "Optimize with NULLS", False, "", False, "d", "t")], SETTINGS_SCHEMA)
    amounts = {0: "12", 1: "", 2: "x"}
    rows = [(n, "T", "Update", f"i{n},{amounts[n % 3]},T,U\n", NOON) for n in range(3000)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1), fields, dictionary, settings


def test_one_landed_file_is_shared_out(spark):
    messages, *metadata = landed_in_one_file(spark)

    records = annotated_records(messages, *metadata).select("batch_index", "clean", "rejected", "failures.reason")

    assert records.rdd.getNumPartitions() == 3
    found = {r.batch_index: (r.clean[1], r.rejected, r.reason) for r in records.collect()}
    assert len(found) == 3000
    assert [found[n] for n in range(3)] == [("12", False, []), (None, False, []), ("x", True, ["bad_number"])]


def test_a_micro_batch_of_one_file_is_shared_out(spark, tmp_path, monkeypatch):
    messages, *metadata = landed_in_one_file(spark)
    messages.write.parquet(f"{tmp_path}/inbox")
    store, tasks = TargetStore(spark, f"{tmp_path}/warehouse"), []
    monkeypatch.setattr(ST, "record_traffic", lambda batch, *_: tasks.append(batch.rdd.getNumPartitions()))

    source = read_messages(spark, f"{tmp_path}/inbox", streaming=True)
    ST.replicate_all_stream(source, *metadata, store, f"{tmp_path}/checkpoint", f"{tmp_path}/quarantine").awaitTermination()

    assert tasks == [3]


def test_changelog_partitions_are_shared_out(spark, tmp_path):
    changes = spark.range(40).selectExpr("id AS _batch", "1 AS _pos", "'x' AS item").coalesce(1)
    append_changelog(changes, f"{tmp_path}/log", tasks=4)
    files = [f.name for f in tmp_path.glob("log/_batch=*/part-*.parquet")]
    assert len(files) == 40
    assert len({name.split("-")[1] for name in files}) > 1
    assert spark.read.parquet(f"{tmp_path}/log").count() == 40


def test_a_micro_batch_is_counted_once(spark, tmp_path, monkeypatch):
    messages, *metadata = landed_in_one_file(spark)
    messages.write.parquet(f"{tmp_path}/inbox")
    count, counted = M.CSV.count_records, []
    monkeypatch.setattr(M.CSV, "count_records", lambda body: counted.append(body) or count(body))

    source = read_messages(spark, f"{tmp_path}/inbox", streaming=True)
    ST.replicate_all_stream(source, *metadata, TargetStore(spark, f"{tmp_path}/warehouse"), f"{tmp_path}/checkpoint", f"{tmp_path}/quarantine").awaitTermination()

    assert len(counted) == 1


def test_failures_are_only_worked_out_for_rejected_records(spark, tmp_path, monkeypatch):
    messages, *metadata = landed_in_one_file(spark)
    described = []
    monkeypatch.setattr(RA.A, "annotate", lambda records, plans: described.append(records.count()) or annotate(records, plans))

    store = TargetStore(spark, f"{tmp_path}/warehouse")
    report = RA.replicate_all(messages, *metadata, store, f"{tmp_path}/quarantine").first()

    assert described == [1000]
    assert (report.accepted_changes, report.rejected_records, report.live_rows) == (2000, 1000, 2000)
    stored = RA.read_quarantine(spark, f"{tmp_path}/quarantine", whole=True).where("batch_index = 2").first()
    assert (stored.column_name, stored.reason, stored.raw_value, stored.record) == ("AMOUNT", "bad_number", "x", "i2,x,T,U")

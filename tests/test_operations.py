"""Batch loads, streams, backfills, single-table runs and readmissions on one set of targets give what one full replay gives."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalized
from changeflow.functions import typing as TY
from changeflow.jobs import operations, replication
from changeflow.operators import layouts as LAY
from changeflow.operators import metering as MT
from changeflow.operators import replicate as REP
from changeflow.operators import replicate_all as RA
from changeflow.sources import applied
from changeflow.sources.applied import unapplied
from changeflow.sources.targets import TargetStore, read_quarantine


def same(a, b):
    return normalized(a.collect(), a.columns) == normalized(b.collect(), a.columns)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def replay(spark, folder):
    """All messages applied at once."""
    tables = operations.AllTables(spark, folder, "replay")
    tables.load(tables.landing.messages)
    return tables


def rows_of(tables):
    return {name: normalized(df.collect(), df.columns) for name, spec in tables.specs.items() for df in [tables.store.read_current(spec)]}


def test_single_and_all_table_runs_share_their_targets(spark, folder, replay):
    tables = operations.AllTables(spark, folder, "mixed")
    spec = tables.specs[replication.TU_HEAD]
    tables.load(tables.between(None, "2026-03-04 00:00:00"))
    REP.replicate(tables.between("2026-03-05 00:00:00", None), spec, tables.store, tables.quarantine)
    tables.stream(tables.landing.messages)
    assert rows_of(tables) == rows_of(replay)
    assert same(tables.report(), replay.report())
    assert unapplied(tables.landing.messages, tables.store).where("table_name <> 'ZMM_MATERIAL_PL'").count() == 0


def test_a_large_replay_leaves_only_new_messages(spark, folder, monkeypatch):
    tables = operations.AllTables(spark, folder, "large_replay")
    tables.load(tables.between(None, "2026-03-04 00:00:00"))
    few = unapplied(tables.landing.messages, tables.store)
    monkeypatch.setattr(applied, "MAX_BROADCAST_ROWS", 0)
    many = unapplied(tables.landing.messages, tables.store)
    assert few.count() > 0
    assert same(few, many)
    assert "LeftSemi" in many._jdf.queryExecution().optimizedPlan().toString()


def test_handover_gives_the_changes_of_a_full_replay(spark, folder, replay):
    found = operations.initial_load_handover(spark, folder)
    expected = [(name, r._batch, r._pos) for name, spec in replay.specs.items()
                for r in replay.store.read_current(spec, hidden=("_batch", "_pos") if spec.keys else ()).collect()]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_restart_reports_what_batches_report(spark, folder, replay):
    found = operations.replicate_all_stream_restart(spark, folder).cache()
    early = operations.AllTables(spark, folder, "early")
    early.load(early.between(None, operations.RESTART_AT))
    for phase, tables in (("stopped", early), ("finished", replay)):
        assert same(tables.report(), found.where(F.col("phase") == phase))


def test_every_record_of_the_stream_is_accounted_for(spark, folder, replay):
    found = operations.stream_reconciliation(spark, folder).cache()
    assert found.where("records <> repeated_records + held_records + rejected_records + accepted_changes").count() == 0
    assert same(MT.traffic_totals(replay.landing.messages), found)
    reported = replay.report().where("status = 'ok'").select("table_name", "accepted_changes", "rejected_records")
    assert same(reported.join(found.select("table_name"), "table_name"), found.where("held_records = 0"))


def test_readmitted_records_take_their_own_place(spark, folder):
    tables = operations.AllTables(spark, folder, "readmit")
    tables.load(tables.landing.messages)
    fields, dictionary, settings = tables.metadata
    unlimited = dictionary.withColumn("outputlen", F.lit("0"))
    plans = RA.table_plans_for(fields, unlimited, settings)
    before = read_quarantine(spark, tables.quarantine).cache()
    place = ["table_name", "batch_index", "record_pos"]
    only_long = before.groupBy(*place).agg(F.bool_and(F.col("reason") == TY.TOO_LONG).alias("only")).where("only").select(*place)
    found = RA.readmit(plans, tables.specs, tables.store, tables.quarantine, TY.TOO_LONG).cache()
    assert found.count() > 0 and same(only_long, found)
    after = read_quarantine(spark, tables.quarantine)
    assert same(before.join(only_long, place, "left_anti"), after)
    assert RA.readmit(plans, tables.specs, tables.store, tables.quarantine, TY.TOO_LONG).count() == 0

    free = operations.AllTables(spark, folder, "unlimited")
    RA.apply_batch(free.landing.messages, plans, free.specs, free.store, free.quarantine)
    assert rows_of(tables) == rows_of(free)
    assert same(free.report(), tables.report())
    last = {(name, r._batch, r._pos) for name, spec in free.specs.items()
            for r in (free.store.read_state(spec) if spec.keys else free.store.read_current(spec)).collect()}
    assert all(r.in_force == ((r.table_name, r.batch_index, r.record_pos) in last) for r in found.collect())


LISTS = {  # two made-up field lists; the second has a new field in the middle and a wider number
    1: [("ID", "C", 0, "X", 4), ("QTY", "P", 1, "", 5), ("TABLE_NAME", "C", 0, "", 0), ("IUUC_OPERATION", "C", 0, "", 0)],
    2: [("ID", "C", 0, "X", 4), ("NOTE", "C", 0, "", 6), ("QTY", "P", 2, "", 8), ("TABLE_NAME", "C", 0, "", 0), ("IUUC_OPERATION", "C", 0, "", 0)],
}


def test_records_are_read_by_their_own_list(spark):
    fields = [("T", n, i, name, kind, decimals, key, "CHAR" if kind == "C" else "DEC", "", size, size)
              for n, listed in LISTS.items() for i, (name, kind, decimals, key, size) in enumerate(listed, 1)]
    layouts = spark.createDataFrame(fields, "table_name string, layout_no int, position int, field_name string, kind string, decimals int, "
                                            "keyflag string, abaptype string, md_domname string, abaplen int, outputlen int")
    settings = spark.createDataFrame([("T", "Optimize", False, "", False, "d", "t")],
                                     "table_name string, mode string, alpha_conversion boolean, alpha_conversion_fields string, "
                                     "insert_timestamp boolean, target_dataset string, target_table string")
    sent = [(1, 1, "a,1.5,T,I\nb,2.5,T,I\nc,3.5,T,I\n"), (3, 2, "a,new,10.25,T,U\nb,1.0,T,U\n,note,1,T,I\n"), (2, 1, "a,9.5,T,U\nc,9.5,T,D\n"),
            (4, 9, "d,1.5,T,I\n"), (3, 2, "a,new,10.25,T,U\nb,1.0,T,U\n,note,1,T,I\n"), (5, 1, "e,1,2.5,T,I\n")]
    messages = spark.createDataFrame([(b, "T", "Table", body, n) for b, n, body in sent],
                                     "batch_index long, table_name string, kind string, body string, layout_no int")
    messages = messages.withColumn("received_at", F.timestamp_seconds(F.monotonically_increasing_id() % 1000))
    root = tempfile.mkdtemp(prefix="layouts-test-")
    store, specs = TargetStore(spark, f"{root}/warehouse"), LAY.layout_specs(layouts, settings)
    target = LAY.replicate_layouts(messages.where("layout_no = 1"), {1: specs[1]}, store, f"{root}/q")
    target = LAY.replicate_layouts(messages, specs, store, f"{root}/q", target)
    rows = store.read_current(target).select("ID", "NOTE", F.col("QTY").cast("string")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("a", "new", "10.25"), ("b", None, "2.50"), (None, "note", "1.00")], key=str)
    rejected = read_quarantine(spark, f"{root}/q").select("batch_index", "record_pos", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(3, 2, "field_count"), (4, 1, "field_count"), (5, 1, "field_count")]

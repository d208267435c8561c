"""Replication jobs: incremental equals full replay, replays add nothing, layout."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import normalized
from changeflow.jobs import replication as J
from changeflow.operators import replicate as REP
from changeflow.sources.tables import Landing
from changeflow.sources.targets import TargetStore, cluster_layout


def same(a, b):
    return normalized(a.collect(), a.columns) == normalized(b.collect(), b.columns)


def test_incremental_merge_equals_full_replay(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert same(J.incremental_merge(spark, folder), J.replicate_tu_head(spark, folder))


def test_clustered_write_layout(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    land = Landing(spark, folder)
    spec = J.table_spec(land, J.TU_HEAD)
    store = TargetStore(spark, tempfile.mkdtemp(prefix="cluster-test-"))
    run = REP.replicate(land.messages, spec, store)
    assert same(store.read_current(spec), J.replicate_tu_head(spark, folder))
    files = cluster_layout(run.target_path, spark, list(spec.cluster_columns)).orderBy("min_TU_NUM").collect()
    assert store.read_definition(spec)["cluster_columns"] == ["MANDT", "TU_NUM"]
    for left, right in zip(files, files[1:]):
        assert (left.max_MANDT, left.max_TU_NUM) <= (right.min_MANDT, right.min_TU_NUM) or left.max_MANDT is None


def test_replayed_batch_appends_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    land = Landing(spark, folder)
    spec = J.table_spec(land, J.EVENT_LOG)
    store = TargetStore(spark, tempfile.mkdtemp(prefix="append-test-"))
    REP.replicate(land.messages, spec, store)
    first = store.read_current(spec).count()
    some = land.messages.where(F.col("table_name") == J.EVENT_LOG).limit(3)
    REP.replicate(some, spec, store)
    assert store.read_current(spec).count() == first


def test_changelog_keeps_every_change_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    log = J.changelog_append(spark, folder)
    assert log.count() == log.select("_batch", "_pos").distinct().count()
    stats = J.key_change_stats(spark, folder)
    assert log.count() == stats.agg(F.sum("changes")).first()[0]


def test_staleness_read_serves_snapshot_or_merges(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    served = J.bounded_staleness_read(spark, folder).cache()
    fresh = served.where(F.col("read_at") == J.utc("2026-03-05 12:10:00"))
    stale = served.where(F.col("read_at") == J.utc("2026-03-05 18:00:00"))
    assert served.count() == fresh.count() + stale.count()
    assert {r.served_from for r in fresh.select("served_from").distinct().collect()} == {"snapshot"}
    assert {r.served_from for r in stale.select("served_from").distinct().collect()} == {"merged"}
    land = Landing(spark, folder)
    spec = J.table_spec(land, J.TU_HEAD)
    upto = land.messages.where(F.col("received_at") <= J.utc("2026-03-05 18:00:00"))
    assert same(stale.drop("served_from", "read_at"), REP.current_table(upto, spec))
    upto_snapshot = land.messages.where(F.col("received_at") <= J.utc("2026-03-05 12:00:00"))
    assert same(fresh.drop("served_from", "read_at"), REP.current_table(upto_snapshot, spec))


def test_quarantine_is_written_once(spark, data_root):
    from changeflow.sources.targets import read_quarantine
    folder = os.path.join(data_root, "sf0.01")
    land = Landing(spark, folder)
    spec = J.table_spec(land, J.TU_HEAD)
    root = tempfile.mkdtemp(prefix="quarantine-test-")
    store = TargetStore(spark, os.path.join(root, "wh"))
    REP.replicate(land.messages, spec, store, quarantine=os.path.join(root, "q"))
    first = read_quarantine(spark, os.path.join(root, "q")).count()
    assert first > 0
    REP.replicate(land.messages, spec, store, quarantine=os.path.join(root, "q"))
    assert read_quarantine(spark, os.path.join(root, "q")).count() == first

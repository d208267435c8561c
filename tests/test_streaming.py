"""Streams give the batch result, also after a stop and restart."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalized
from changeflow.jobs import replication
from changeflow.operators import metering as MT
from changeflow.operators import replicate as REP
from changeflow.plans.spec import collect_spec
from changeflow.sources.tables import Landing, read_messages
from changeflow.sources.targets import TargetStore
from changeflow.streaming import replicate as ST


def land_in_parts(spark, source_dir, landing, parts):
    """Write the feed as ``parts`` files in landing-time order; return their folders."""
    messages = Landing(spark, source_dir).messages
    ranked = messages.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "batch_index")))
    staged = os.path.join(landing, "_staged")
    ranked.write.partitionBy("_part").parquet(staged)
    return [os.path.join(staged, f"_part={i}") for i in range(1, parts + 1)]


def release(part_dir, inbox, i):
    for name in os.listdir(part_dir):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(part_dir, name), os.path.join(inbox, f"{i:03d}-{name}"))


def test_replicate_stream_restart_equals_batch(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    parts = land_in_parts(spark, source, work, 4)
    landing = Landing(spark, source)
    spec = collect_spec(landing.fields, landing.dictionary, landing.settings, replication.TU_HEAD)
    store = TargetStore(spark, os.path.join(work, "warehouse"))
    checkpoint = os.path.join(work, "checkpoint")

    for i, part in enumerate(parts[:2]):
        release(part, inbox, i)
    stream = read_messages(spark, inbox, streaming=True, max_files_per_trigger=1)
    ST.replicate_stream(stream, spec, store, checkpoint).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        release(part, inbox, i)
    stream = read_messages(spark, inbox, streaming=True, max_files_per_trigger=1)
    ST.replicate_stream(stream, spec, store, checkpoint).awaitTermination()

    streamed = store.read_current(spec)
    batch = replication.replicate_tu_head(spark, source)
    assert normalized(streamed.collect(), streamed.columns) == normalized(batch.collect(), batch.columns)
    assert len(store.versions(spec)) >= 2


def test_running_throughput_equals_batch_totals(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = Landing(spark, source)
    stream = read_messages(spark, landing.messages_path, streaming=True)
    ST.running_throughput(stream, os.path.join(work, "totals"), os.path.join(work, "cp")).awaitTermination()
    totals = ST.read_totals(spark, os.path.join(work, "totals")).first()
    batch = MT.traffic_totals(landing.messages).agg(F.sum("records").alias("r"), F.sum("kib").alias("k")).first()
    assert totals.records == batch.r
    assert abs(totals.kib - batch.k) < 1e-6


def test_batch_load_stream_and_backfill_equal_full_replay(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="handover-test-")
    parts = land_in_parts(spark, source, work, 4)
    landing = Landing(spark, source)
    spec = collect_spec(landing.fields, landing.dictionary, landing.settings, replication.TU_HEAD)
    store = TargetStore(spark, os.path.join(work, "warehouse"))
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)

    def stream():
        messages = read_messages(spark, inbox, streaming=True, max_files_per_trigger=1)
        ST.replicate_stream(messages, spec, store, os.path.join(work, "checkpoint")).awaitTermination()

    REP.replicate(read_messages(spark, parts[1]), spec, store)
    release(parts[2], inbox, 2)
    stream()
    REP.replicate(read_messages(spark, parts[0]), spec, store)
    release(parts[3], inbox, 3)
    stream()
    current, replay = store.read_current(spec), replication.replicate_tu_head(spark, source)
    assert normalized(current.collect(), current.columns) == normalized(replay.collect(), replay.columns)

    versions = store.versions(spec)
    markers = landing.messages.where("kind = 'Element'").coalesce(1)
    markers.write.parquet(os.path.join(work, "markers"))
    release(os.path.join(work, "markers"), inbox, 4)
    stream()
    assert store.versions(spec) == versions

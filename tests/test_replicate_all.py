"""All tables in one pass agree with the single-table jobs, batch and stream."""

from __future__ import annotations

import os

from compare import normalized
from changeflow.jobs import replication, streams


def test_all_tables_agree_with_single_table_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    report = {r.table_name: r for r in replication.replicate_all_tables(spark, folder).collect()}
    assert len(report) == 43
    singles = {
        "/NRD/TU_HEAD": replication.replicate_tu_head,
        "ZSD_ORD_HDR": replication.replicate_order_headers,
        "ZMM_MATERIAL": replication.replicate_material_passthrough,
        "/NRD/EVT_LOG": replication.append_event_log,
    }
    for table, job in singles.items():
        assert report[table].status == "ok"
        assert report[table].live_rows == job(spark, folder).count(), table
    assert report["ZMM_MATERIAL_PL"].status == "missing_metadata"
    assert report["ZMM_MATERIAL_PL"].live_rows is None


def test_stream_report_equals_batch_report(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    batch = replication.replicate_all_tables(spark, folder)
    stream = streams.replicate_all_stream(spark, folder)
    assert normalized(stream.collect(), stream.columns) == normalized(batch.collect(), batch.columns)

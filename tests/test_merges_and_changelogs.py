"""Scheduled merges log what merging step by step would do; compacted changelogs still rebuild every later state."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from changeflow.jobs import operations
from changeflow.operators import merges as MG

TABLES = ("/NRD/TU_HEAD", "ZSD_ORD_HDR")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def merged_step_by_step(changes):
    """(merge time, changes, inserted, updated, deleted, live rows), by merging into a dictionary at each quarter hour."""
    due = defaultdict(list)
    for landed, *change in changes:
        due[(landed // 900 + 1) * 900].append(change)
    state, log = {}, []
    for time in sorted(due):
        before = dict(state)
        for batch, pos, key, kind in due[time]:
            state[key] = max(state.get(key, (-1, -1, "")), (batch, pos, kind))
        live = {side: {k for k, v in rows.items() if v[2] == "UPSERT"} for side, rows in (("before", before), ("after", state))}
        updated = sum(before[k] != state[k] for k in live["before"] & live["after"])
        log.append((time, len(due[time]), len(live["after"] - live["before"]), updated, len(live["before"] - live["after"]), len(live["after"])))
    return log


def entries(log, table):
    rows = log.where(F.col("table_name") == table).select(F.unix_seconds("merged_at"), "changes", "inserted", "updated", "deleted", "live_rows")
    return sorted(map(tuple, rows.collect()))


def test_a_key_may_turn_often_within_one_merge(spark, folder):
    spec = operations.AllTables(spark, folder, "keys").specs["ZSD_ORD_HDR"]
    rng = random.Random(5)
    changes = [(rng.randrange(9000), batch, pos, (rng.choice(["a", "b", None]),), rng.choice(["UPSERT", "DELETE"]))
               for batch in range(40) for pos in (1, 2)]
    rows = spark.createDataFrame([(*row[:3], row[3][0], row[4]) for row in changes], "landed long, _batch long, _pos int, k string, change_type string")
    rows = rows.select("*", F.timestamp_seconds("landed").alias("_received"), *(F.col("k").alias(key) for key in spec.keys))
    assert entries(MG.merge_outcomes(None, rows.union(rows), spec), spec.table_name) == merged_step_by_step(changes)

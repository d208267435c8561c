"""Skew-safe change sequences equal a per-key sequential model."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from changeflow.operators.quality import change_sequences

SCHEMA = "table_name string, clean_key array<string>, _batch bigint, _pos int, change_type string, landed timestamp"


def model(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], tuple(r[1])), []).append(r)
    for items in by_key.values():
        items.sort(key=lambda r: (r[2], r[3]))
        for i, r in enumerate(items):
            prev = items[i - 1][4] if i else None
            later = [x[5] for x in items[i + 1:]]
            out[(r[0], tuple(r[1]), r[2], r[3])] = (prev, bool(later) and r[5] > min(later))
    return out


def test_blocks_do_not_change_the_result(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for batch in range(1, 400):
        for pos in range(1, 3):
            key = ["100", rnd.choice(["1", "1", "1", "2", "3"])]
            landed = base + dt.timedelta(minutes=batch + rnd.choice([0, 0, 0, -30, 45]))
            rows.append(("T", key, batch * 1000, pos, rnd.choice(["UPSERT", "DELETE"]), landed))
    df = spark.createDataFrame(rows, SCHEMA)
    expected = model(rows)
    for block in (7_000, 50_000, 10**12):
        got = {(r.table_name, tuple(r.clean_key), r._batch, r._pos): (r.prev_type, r.late)
               for r in change_sequences(df, ["table_name", "clean_key"], F.floor(F.col("_batch") / block)).collect()}
        assert got == expected

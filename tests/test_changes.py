"""Change application equals a sequential model, whatever the batch splits."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from changeflow.operators import changes as CH

SCHEMA = "k1 string, k2 string, v string, _batch bigint, _pos int, _received timestamp, change_type string"


def ordered(rows):
    return sorted(rows, key=lambda t: tuple((x is None, x or "") for x in t))


def model(changes):
    table = {}
    for k1, k2, v, batch, pos, _, kind in sorted(changes, key=lambda c: (c[3], c[4])):
        if kind == "DELETE":
            table.pop((k1, k2), None)
        else:
            table[(k1, k2)] = v
    return ordered((k1, k2, v) for (k1, k2), v in table.items())


def random_changes(seed, n=120):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2)
    changes = []
    for batch in range(1, n // 4):
        for pos in range(1, rnd.randint(1, 6)):
            k1 = rnd.choice(["100", "200", None])
            k2 = rnd.choice(["1", "2", "3", None])
            kind = rnd.choice(["UPSERT", "UPSERT", "DELETE"])
            value = None if kind == "DELETE" or rnd.random() < 0.1 else f"v{batch}.{pos}"
            changes.append((k1, k2, value, batch, pos, base + dt.timedelta(seconds=batch), kind))
    copies = [c for c in changes if rnd.random() < 0.1]
    return changes + copies


def live(df):
    rows = CH.live_rows(df, ["k1", "k2", "v"]).collect()
    return ordered((r.k1, r.k2, r.v) for r in rows)


def test_full_replay_matches_model(spark):
    for seed in range(3):
        changes = random_changes(seed)
        df = spark.createDataFrame(changes, SCHEMA)
        assert live(CH.latest_per_key(df, ["k1", "k2"])) == model(changes)


def test_incremental_in_any_split_matches_model(spark):
    rnd = random.Random(7)
    changes = random_changes(11)
    shuffled = changes[:]
    rnd.shuffle(shuffled)
    cut = len(shuffled) // 3
    parts = [shuffled[:cut], shuffled[cut:2 * cut], shuffled[2 * cut:]]
    state = None
    for part in parts:
        state = CH.apply_changes(state, spark.createDataFrame(part, SCHEMA), ["k1", "k2"])
        state = spark.createDataFrame(state.collect(), state.schema)
    assert live(state) == model(changes)


def test_replayed_part_changes_nothing(spark):
    changes = random_changes(5)
    df = spark.createDataFrame(changes, SCHEMA)
    once = CH.latest_per_key(df, ["k1", "k2"])
    twice = CH.apply_changes(once, df, ["k1", "k2"])
    assert live(twice) == live(once) == model(changes)


def test_key_stats_count_copies_once(spark):
    changes = random_changes(3)
    df = spark.createDataFrame(changes, SCHEMA)
    stats = {(r.k1, r.k2): r for r in CH.key_change_stats(df, ["k1", "k2"]).collect()}
    unique = {(c[0], c[1], c[3], c[4]): c for c in changes}
    for key, row in stats.items():
        mine = [c for c in unique.values() if (c[0], c[1]) == key]
        assert row.changes == len(mine)
        assert row.deletes == sum(c[6] == "DELETE" for c in mine)
        last = max(mine, key=lambda c: (c[3], c[4]))
        assert row.live == (last[6] == "UPSERT")


def test_null_key_parts_compare_equal(spark):
    t = dt.datetime(2026, 3, 2)
    rows = [(None, "1", "a", 1, 1, t, "UPSERT"), (None, "1", "b", 2, 1, t, "UPSERT")]
    out = CH.latest_per_key(spark.createDataFrame(rows, SCHEMA), ["k1", "k2"])
    assert out.where(F.col("k1").isNull()).count() == 1
    assert out.first().v == "b"

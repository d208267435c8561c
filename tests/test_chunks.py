"""Greedy size-capped chunking against a sequential model."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.functions.sql import expr
from changeflow.operators.chunks import chunk_ids


def model(sizes, cap):
    chunks, chunk, total = [], 0, 0
    for i, size in enumerate(sizes):
        if i == 0:
            chunk, total = 0, size
        elif size > cap or total > cap or total + size > cap:
            chunk, total = chunk + 1, size
        else:
            total += size
        chunks.append(chunk)
    return chunks


def spark_chunks(spark, sizes, cap):
    df = spark.createDataFrame([(sizes,)], "sizes array<bigint>")
    return list(df.select(expr(chunk_ids("sizes", cap), "c")).first()["c"])


def test_example(spark):
    assert spark_chunks(spark, [6, 6, 6, 3, 12, 1], 10) == [0, 1, 2, 2, 3, 4]


def test_oversized_first_record(spark):
    assert spark_chunks(spark, [15, 2, 3], 10) == [0, 1, 1]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=25))
def test_matches_model(spark, sizes, cap):
    assert spark_chunks(spark, sizes, cap) == model(sizes, cap)

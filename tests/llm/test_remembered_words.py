"""Scoring texts with ever new words takes bounded memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from changeflow.llm.toxicity import Comparison, Differences


def test_new_words_take_little_memory_beside_the_models():
    nothing = np.empty(0, np.int64), np.empty(0)
    known = Differences(pa.table({"part": ["w"], "adds": [0.5]}), pa.table({"word": pa.array([], pa.string()), "adds": pa.array([], pa.float64())}), *nothing)
    tracemalloc.start()
    try:
        models = Comparison(known)
        # Words made up for this test.
        scores = [models.features(" ".join(f"w{n}" for n in range(start, start + 50_000))) for start in range(0, 600_000, 50_000)]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 60e6
    assert all(score == scores[0] for score in scores)
    assert abs(scores[0][0] - 0.5) < 1e-9

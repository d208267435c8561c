"""Language identification, hard negatives and manifests against plain versions of the same rules, on rows made here."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import hard_negatives, language, manifest

WORDS = {  # a few common words of two languages; the texts below are made up from them
    "en": "the and of that with this from which have were there their would about".split(),
    "de": "der und nicht eine über auch für wird können durch schön größer dass zwischen".split(),
}


def made_up_text(lang: str, seed: int, words: int = 40) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


def test_languages_of_unseen_texts(spark):
    schema = "doc_id long, text string, lang string, lang_pred string"
    rows = [(i, made_up_text(lang, i), lang, "clashing") for i, lang in enumerate(["en", "de"] * 40)]
    unseen = [(100 + i, made_up_text(lang, 1000 + i), lang, None) for i, lang in enumerate(["en", "de"] * 20)]
    odd = [(200, None, "en", None), (201, "", None, None), (202, "123 !? ²", "de", None), (None, "und nicht für", None, None),
           (203, "the and of " * 40_000, None, None), (203, "der \x00 über", None, None)]
    docs = spark.createDataFrame(unseen + odd, schema)
    found = language.with_language(docs, spark.createDataFrame(rows + odd[:1], schema)).collect()
    assert len(found) == len(unseen) + len(odd)
    by_id = {r.doc_id: r for r in found}
    right = [by_id[i].lang_pred == lang for i, _, lang, _ in unseen]
    assert sum(right) >= 0.95 * len(right)
    assert all((by_id[i].lang_pred, by_id[i].score) == ("und", 0.0) for i in (200, 201, 202))
    assert by_id[None].lang_pred == "de"
    assert sorted(r.lang_pred for r in found if r.doc_id == 203) == ["de", "en"]
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_labelled_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "the and")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.with_language(docs, nothing).collect()] == [(1, "und", 0.0)]
    assert language.with_language(docs.limit(0), nothing).count() == 0


def test_gradients_agree_with_small_steps():
    random_source = np.random.default_rng(3)
    net = language.Network.new(3, 4, random_source)
    for weights in (net.inputs, net.states):
        weights[:] = [w.astype(np.float64) for w in weights]
    windows = np.zeros((5, language.WINDOW), np.uint8)
    windows[:, :9] = random_source.integers(97, 101, (5, 9))
    windows[2, 4:] = 0
    labels = np.array([0, 1, 2, 1, 0])
    _, slopes = language.gradients(net, windows, labels)
    for weight, slope in zip(net.weights, slopes, strict=True):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        step, middle = 1e-2, weight[place]
        weight[place] = middle + step
        above = language.gradients(net, windows, labels)[0]
        weight[place] = middle - step
        below = language.gradients(net, windows, labels)[0]
        weight[place] = middle
        assert (above - below) / (2 * step) == pytest.approx(slope[place], rel=0.03)


def plain_negatives(rows, is_anchor):
    sound = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, label, vector in sound:
        if is_anchor(anchor):
            ranked = sorted((-score(vector, v), i, other) for i, other, v in sound)
            for p, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
                fit = [(-s, i) for s, i, other in ranked if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
                found += [(anchor, positive, n, i, -p, s) for n, (s, i) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.2, 1.5])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", (60, 60))
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    source = np.random.default_rng(5)
    centre = source.normal(size=12)
    rows = [(i, int(source.integers(0, 3)), [float(x) for x in (centre + spread * source.normal(size=12)) * source.uniform(0.2, 2)])
            for i in range(200)]
    rows += [(300 + i, i % 3, rows[10][2]) for i in range(30)]  # ties
    rows += [(400, 1, [0.0] * 12), (401, None, rows[0][2]), (402, 1, None), (403, 1, [math.nan] * 12), (404, 1, [None] + [0.1] * 11),
             (405, 2, [math.inf] * 12), (410, 2, rows[0][2][:5]), (420, 1, []), (None, 1, rows[0][2])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, rank string")
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run, place = nodes[at[i] // 16 * 16:][:16], at[i] % 16
            path.append(("".join(run[:place]), "".join(run[place + 1:])))
            at[i] //= 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 1, "": 16, "a": 17, "é": 256, "hot": 4_400, "z": 257}
    rows = [(i * 7 % 10_007, group, f"text {i}" if i % 9 else None) for group, size in sizes.items() for i in range(size)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, path string")
    leaf = manifest.row_digest([F.col("doc_id"), F.col("text")])
    altered = manifest.row_digest([F.col("doc_id"), F.when(F.col("doc_id") % 5 == 0, "changed").otherwise(F.col("text"))])
    found = manifest.manifest(docs, "doc_id", "source", leaf, altered)
    found = found.select("doc_id", "leaf", "subroot", "root", manifest.path_digest("path"), F.col("root") == manifest.folded("presented", "path"))

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, group, text in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(group, []).append((doc_id, digest(written(doc_id) + written(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([d for _, d in groups[g]]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    expected = [(doc_id, own, trees[g][0], root, digest("".join(b + a for b, a in path + up)), doc_id % 5 != 0)
                for g, up in zip(order, above) for (doc_id, own), path in zip(groups[g], trees[g][1])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_manifest_of_few_rows(spark):
    one = spark.createDataFrame([(None, None, None)], "doc_id long, source string, text string")
    leaf = manifest.row_digest([F.col("doc_id"), F.col("text")])
    row = manifest.manifest(one, "doc_id", "source", leaf).first()
    assert (row.leaf, row.subroot, row.root, row.path) == (digest("--"),) * 3 + ([],)
    assert manifest.manifest(one.limit(0), "doc_id", "source", leaf).count() == 0
    twice = manifest.manifest(one.unionByName(one), "doc_id", "source", leaf).collect()
    assert len(twice) == 2 and twice[0].root == digest(digest("--") * 2)

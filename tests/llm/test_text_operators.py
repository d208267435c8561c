"""Text operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import random

import numpy as np
import pytest

from changeflow.llm import (contamination, embeddings, line_runs, packing, repeats, simhash, tool_calls, toxicity,
                            url_rules, warc)
from changeflow.llm.components import connected_components
from changeflow.llm.staging import staging_folder

DOCS = "doc_id long, text string, name string"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, a shared passage, empty, null and repeated rows, a null id."""
    passage = "\n".join(words(i, 20) for i in range(90, 94))
    long = words(1, 300)
    rows = [(1, long), (2, long), (3, long + " more"), (4, f"{words(4, 30)}\n{passage}\n{words(5, 9)}"),
            (5, f"{words(6, 12)}\n{passage}"), (6, ""), (7, None), (8, "é a  b \n c"), (9, words(9, 2500)), (9, words(9, 2500)),
            (10, "a" * 350), (None, long)]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (2, 2), (None, 1)], "src long, dst long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(3, 3), (4, 3), (5, 3), (9, 3), (7, 7), (8, 7)}


def test_near_duplicates_equal_all_pairs(spark, docs):
    rng = random.Random(3)
    base = rng.getrandbits(63)
    prints = {base} | {base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 7))) for _ in range(120)}
    rows = list(enumerate(prints))
    links = simhash.close_fingerprints(spark.createDataFrame([(p, i) for i, p in rows], "fingerprint long, node long"), 4)
    assert {frozenset(r) for r in links.collect()} == {
        frozenset((i, j)) for i, p in rows for j, q in rows if i < j and (p ^ q).bit_count() <= 4}
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert groups[2] == groups[1] == groups[None] == 1 and groups[7] == groups[6] == 6 and groups[4] == 4


def test_repeated_line_runs(docs):
    cut = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_runs.without_repeated_runs(docs).collect()}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert cut[2] == ("", 1) and cut[5] == (before[5].split("\n")[0], 4)
    assert all(cut[i] == (before[i], 0) for i in (1, 3, 4, 6, 7, 8, 9, 10, None))


def test_line_runs_equal_brute_force(spark):
    rng = random.Random(7)
    lines = [words(i, n) if n else "" for i, n in enumerate([0, 0, 1, 3, 8, 10, 10, 25, 49, 50, 60, 120])]
    passages = [[rng.choice(lines) for _ in range(rng.randint(2, 9))] for _ in range(12)]
    texts = [[lines[10], lines[5]], [lines[10], lines[5]]]
    texts += [[x for _ in range(rng.randint(1, 4)) for x in (*rng.choice(passages), words(rng.random(), 5))] for _ in range(60)]
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        gone = set()
        for start in range(len(text)):
            for stop in range(start + 1, len(text) + 1):
                run = tuple(text[start:stop])
                if sum(len(x.split()) for x in run) >= 50:
                    if run in seen:
                        gone.update(range(start, stop))
                    seen.add(run)
        expected[doc] = ("\n".join(x for i, x in enumerate(text) if i not in gone), len(gone))
    rows = [(i, "\n".join(t), "x") for i, t in enumerate(texts)]
    found = line_runs.without_repeated_runs(spark.createDataFrame(rows + rows[::5], DOCS)).collect()
    assert len(found) == len(rows + rows[::5]) and expected[1] == ("", 2)
    assert {r["doc_id"]: (r["text"], r["lines_removed"]) for r in found} == expected


def test_repeated_bytes_equal_brute_force(docs):
    seen, expected = set(), {}
    for doc, text in sorted({(r["doc_id"], r["text"] or "") for r in docs.collect() if r["doc_id"] is not None}):
        data = text.encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        expected[doc] = bytes(b for i, b in enumerate(data) if i not in gone)
    found = repeats.without_repeats(docs).collect()
    assert len(found) == docs.count()
    assert all(bytes(r["kept"]) == expected[r["doc_id"]] for r in found if r["doc_id"] is not None)


def test_contained_items(spark, docs):
    text = docs.where("doc_id = 9").first()["text"].split()
    items = spark.createDataFrame([(1, " ".join(text[700:740]).upper()), (2, " ".join(text[5:35] + ["new"] * 3)),
                                   (3, " ".join(text[5:15] + ["new"] * 9)), (4, "a b"), (5, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in contamination.contained_items(docs, items).collect()}
    assert set(found) == {(8, 4), (9, 1), (9, 2)} and found[9, 1] == found[8, 4] == 1.0
    assert contamination.without_contaminated(docs, items).count() == docs.count() - 3


def test_packing_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    pieces = packing.packed_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path).toPandas()
    tokenizer = packing.PartEncoder(path).tokenizer
    for row in docs.where("doc_id is not null").collect():
        own = pieces[pieces.doc_id == row["doc_id"]].sort_values("piece")
        assert own.length.sum() == len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids) + 1
        assert list(own.length[1:]) == [2048] * (len(own) - 1)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048


def test_parts_encode_like_whole_texts():
    encoder = packing.PartEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces = ["a", "b ", " ", "\n", "\t", "é", "e\u0301", "\u00a0", "\u3000", "\x1c", "\x85", "<|endoftext|>", "'s", "'", "1", "²", "…", "_", "中", "  "]
    rng = random.Random(2)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(5000)]
    expected = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(encoder.encode(texts)) == expected


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 101, 60)
        bins, _, left = packing.best_fit_decreasing(lengths, 100)
        assert np.array_equal(100 - np.bincount(bins, lengths), left)
        assert -(-lengths.sum() // 100) <= packing.least_bins(lengths, 100) <= len(left)


def test_toxicity_of_unseen_texts(spark):
    rows = [(i, words(i % 40, 40) + (" " + " ".join(random.Random(i).sample(["vilest", "vileness", "foulest"], 2)) if i % 3 == 0 else ""))
            for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(docs, labels).collect()}
    assert len(scores) == 402 and min(scores[i] for i in range(300, 400) if i % 3 == 0) > max(scores[i] for i in range(300, 402) if i % 3 or i > 399)
    assert {r["toxicity"] for r in toxicity.with_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}


def test_linked_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    vectors = [centres[i % 20] + rng.normal(size=16) * 0.02 for i in range(100)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(100, rows[0][1], 0), (101, rows[0][1], None), (102, [0.0] * 16, 0), (103, None, 0), (104, [None] * 16, 0), (105, [float("nan")] * 16, 0)]
    found = {r["vec_id"]: r for r in embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    for i in range(100):
        same = [j for j in range(100) if j % 20 == i % 20] + [100] * (i % 20 == 0)
        assert (found[i]["n_links"], found[i]["component_id"]) == (len(same) - 1, min(same))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(101, 106))


def test_archives_round_trip_and_salvage(spark):
    texts = ["<p>é</p>" * 40, "<p>é</p>" * 40, "short", "short", None, "", "other" * 50]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    folder = staging_folder(spark, "archives")
    warc.write_archives(pages, folder)
    stored = {r["page_id"]: r for r in warc.stored_pages(warc.read_archives(spark, folder)).collect()}
    assert len(stored) == len(texts) and stored[1]["refers_to"] == 0 and stored[3]["record_type"] == "response"
    assert all(stored[i]["payload_digest"] == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts))
    assert all(stored[i]["payload_bytes"] == len((t or "").encode()) for i, t in enumerate(texts))

    plain = [warc.record(i, "u", b"x" * 200, hashlib.sha256(b"x" * 200).hexdigest(), i) for i in range(3)]
    plain[1] = plain[1].replace(b"x" * 9, b"y" * 9, 1)  # deliberately corrupted
    found = list(warc.salvage(b"junk" + b"".join(plain)))
    gaps = [(r["position"], r["length"]) for r in found if "problem" in r]
    assert gaps == [(0, 4), (4 + len(plain[0]), len(plain[1]))]
    assert [r["record_id"] for r in found if "record_id" in r] == ["<urn:page:0>", "<urn:page:2>"]


def test_salvage_inside_members():
    """Archives compressed as one member, deliberately damaged."""
    rng = random.Random(4)
    bodies = [rng.randbytes(3000).hex().encode() for _ in range(6)]
    plain = [warc.record(i, "u", b, hashlib.sha256(b).hexdigest(), i) for i, b in enumerate(bodies)]
    ids = lambda data: [r["record_id"][10:-1] for r in warc.salvage(data) if "problem" not in r]
    gaps = lambda data: [r["problem"] for r in warc.salvage(data) if "problem" in r]
    broken = gzip.compress(b"".join([*plain[:2], plain[2].replace(bodies[2][:9], b"y" * 9), *plain[3:]]))
    assert ids(broken) == list("01345") and len(gaps(broken)) == 1
    whole = gzip.compress(b"".join(plain))
    cut = whole[:len(whole) * 7 // 12]
    assert ids(cut) == list("012") and gaps(cut) == ["unfinished gzip member"]
    assert ids(cut + gzip.compress(plain[5])) == list("0125")
    assert ids(whole[:-8] + b"\0" * 8) == list("012345") and len(gaps(whole[:-8] + b"\0" * 8)) == 1
    assert ids(whole) == list("012345") and gaps(whole) == []


def test_url_rules_and_aliases(spark):
    link = '<link href="http://bad.example/x/1" rel="canonical">'
    rows = [(1, "http://Bad.example/x/1#a", ""), (2, "https://mirror.example/1", link), (3, "http://good.example/1", link),
            (4, "http://other.example", None), (5, None, None), (6, "nothing", ""), (7, "http://sub.bad.example/y", "")]
    rules = spark.createDataFrame([("bad.example/x/", "block"), ("good.example/", "allow")], "rule string, action string")
    found = {r["page_id"]: r for r in url_rules.judged_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {i for i, r in found.items() if r["verdict"] == "block"} == {1, 2}
    assert (found[1]["host"], found[1]["path"], found[3]["rule"]) == ("bad.example", "/x/1", "good.example/")
    assert len(found) == 7 and (found[5]["host"], found[5]["path"]) == ("", "")


def test_tool_calls(spark):
    calls = spark.createDataFrame([  # made-up chat turns
        ("c", 1, "a", "add", '{"y": 2, "x": 1}'), ("c", 3, "b", "add", '{"x": "$a", "y": true}'), ("c", 5, "d", "none", "{"),
        ("c", 7, "e", "add", '{"x": "$f", "y": 1}'), ("c", 9, "f", "add", '{"x": "$e", "y": 1}')],
        "conv_id string, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([("c", i, "abdef"[i], 'say "3"') for i in range(5)], "conv_id string, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", '{"type":"object","required":["x"],"properties":{"y":{"type":"integer"}}}')], "name string, parameters string")
    found = {r["call_id"]: r for r in tool_calls.linked_calls(calls, results, schemas).collect()}
    assert found["a"]["message"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"say \\"3\\""}'
    assert json.loads(found["a"]["message"])["result"] == 'say "3"'
    assert [found[i]["step"] for i in "abdef"] == [0, 1, 0, None, None]
    assert found["b"]["problems"] == ["arguments.y is not of type integer"] and found["e"]["problems"] == ["circular reference"]


def test_only_names_of_calls_are_references(spark):
    calls = spark.createDataFrame([  # made-up chat turns
        ("c", 1, "a", "buy", '{"price": "$20"}'), ("c", 2, "b", "buy", '{"price": "$a", "note": "$20 or less"}'),
        ("c", 3, "d", "buy", '{"price": 1, "more": ["$gone"]}'), ("e", 1, "f", "buy", '{"price": "$a"}')],
        "conv_id string, turn long, call_id string, name string, arguments string")
    results = calls.select("conv_id", "call_id", "turn", calls.name.alias("content"))
    schemas = spark.createDataFrame([("buy", '{"properties":{"price":{"type":"number"},"note":{"type":"string"}}}')], "name string, parameters string")
    found = {r["call_id"]: r["problems"] for r in tool_calls.linked_calls(calls, results, schemas).collect()}
    assert found == {"a": ["arguments.price is not of type number"], "b": [], "d": ["arguments.more[0] refers to no call"],
                     "f": ["arguments.price is not of type number", "arguments.price refers to no call"]}


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    for result in (simhash.near_duplicates(no_docs), line_runs.without_repeated_runs(no_docs), repeats.without_repeats(no_docs),
                   contamination.contained_items(no_docs, items), toxicity.with_toxicity(no_docs, labels),
                   packing.packed_documents(no_docs, path)):
        assert result.count() == 0

"""Short benchmark items, scripts without spaces, clashing columns, damaged archives and aliases. All texts are made up."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import time

import pytest

from changeflow.llm import contamination, line_runs, toxicity, url_rules, warc
from changeflow.llm.staging import staging_folder

UNSPACED = "[\u4e00-\u9fff]"


def plain_words(text):
    return [w for w in re.split(r"[\W_]+", re.sub(f"({UNSPACED})", r" \1 ", (text or "").lower())) if w]


def plain_containment(text, item):
    words, wanted = plain_words(text), plain_words(item)
    size = min(5, len(wanted))
    shingles = lambda ws: {tuple(ws[i:i + size]) for i in range(len(ws) - size + 1)} if size else set()
    return len(shingles(wanted) & shingles(words)) / len(shingles(wanted)) if wanted else 0


def test_items_of_any_length_are_found(spark):
    items = {1: "Zebra", 2: "blue whale", 3: "one two three four", 4: "首都在哪里？它是北京。", 5: "a b c d e f g h i j k l", 6: "", 7: "!?", 8: "é"}
    docs = {1: "a zebra runs", 2: "the Blue, whale", 3: "one two four three", 4: "问：首都在哪里它是北京吗", 5: "x a b c d e f g h i j k y", 6: "a b c d e f x h i j k l",
            7: None, 8: "", 9: "首都是北京", 10: "zebras and blue", 11: "one two three four " * 3_000}
    found = contamination.contained_items(
        spark.createDataFrame([*docs.items()], "doc_id long, text string"), spark.createDataFrame([*items.items()], "item_id long, text string"))
    expected = {(d, i): plain_containment(text, item) for d, text in docs.items() for i, item in items.items()}
    assert {(r.doc_id, r.item_id): pytest.approx(r.containment) for r in found.collect()} == {k: v for k, v in expected.items() if v >= 0.8}


def test_clashing_columns_stay(spark):
    names = ["_doc", "_leaked", "_text", "_lines", "doc", "version", "runs", "row", "lines", "lines_removed", "item", "words"]
    line = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, line, *(f"{n}{i}" for n in names)) for i in (1, 2)],
                                 ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    cut = {r.doc_id: r for r in line_runs.without_repeated_runs(docs).collect()}
    assert (cut[1].text, cut[2].text, cut[2].lines_removed, cut[2].row) == (line, "", 1, "row2")
    item = spark.createDataFrame([(1, "nothing like it at all here")], "item_id long, text string")
    kept = contamination.without_contaminated(docs, item)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))


def member(page: int, payload: bytes) -> bytes:
    return gzip.compress(warc.record(page, "http://a/", payload, hashlib.sha256(payload).hexdigest(), page))


def test_reading_time_grows_with_the_archive():
    def seconds(records):
        data = member(1, b"some page " * 40) * records
        start = time.process_time()
        assert sum(1 for _ in warc.salvage(data)) == records
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 10 * seconds(4_000)


def test_pages_around_damage_are_read(spark):
    parts = [member(i, f"page {i} ".encode() * 300) for i in range(20)]
    parts[5] = parts[5][:len(parts[5]) // 2] + b"\x00" * 40 + parts[5][len(parts[5]) // 2 + 40:]  # deliberately damaged
    parts[11] = parts[11][:30]
    found = list(warc.salvage(b"".join(parts)))
    assert {r["record_id"] for r in found if "problem" not in r} == {f"<urn:page:{i}>" for i in range(20) if i not in (5, 11)}
    assert sum("problem" in r for r in found) >= 2


def test_archives_keep_first_pages_of_equal_payloads(spark):
    same = "x" * 100
    rows = [(3, "u", same), (1, None, same), (2, "u", same[1:]), (4, "u", same[1:]), (5, "u", None), (6, "u", "é" * 70_000)]
    folder = staging_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    full = warc.read_archives(spark, folder)
    for records in (full, warc.read_archives(spark, folder, payloads=False)):
        found = {r.page_id: tuple(r)[1:] for r in warc.stored_pages(records).collect()}
        assert found == {i: (len((t or "").encode()), hashlib.sha256((t or "").encode()).hexdigest(),
                             "revisit" if i == 3 else "response", 1 if i == 3 else None) for i, _, t in rows}
    assert full.where("record_type = 'response'").count() == 5
    empty = staging_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.stored_pages(warc.read_archives(spark, empty)).count() == 0


def test_only_addresses_have_aliases_and_only_immediate_refreshes_make_them(spark):
    canonical = '<link rel="canonical" href="{}">'
    refresh = '<meta http-equiv="refresh" content="{}; url=http://bad.net/">'
    pages = spark.createDataFrame([
        (1, "nothing", None), (2, "a:b://q/1", canonical.format("http://bad.net/")), (3, None, None), (4, "http://ok.org/", refresh.format(900)),
        (5, "http://gone.org/", refresh.format(0)), (6, "://x", canonical.format("http://bad.net/")), (7, "https://GONE.org/#top", None)],
        "page_id long, url string, html string")
    rules = spark.createDataFrame([("net/", "block")], "rule string, action string")
    verdicts = {r.page_id: r.verdict for r in url_rules.judged_urls(pages, rules).collect()}
    assert verdicts == {1: "allow", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "block", 7: "block"}


def test_a_phrase_of_ordinary_words_is_found(spark):
    """Two ordinary words that are toxic only side by side. All texts are made up."""
    words = [f"w{i}" for i in range(30)]

    def text(i, toxic):
        rng = random.Random(i)
        rest = rng.choices(words, k=20)
        place = rng.randrange(1, 9)
        return " ".join([*rest[:place], "red", "rag", *rest[place:]] if toxic else [*rest[:place], "rag", *rest[place:place + 6], "red", *rest[place + 6:]])

    rows = [(i, text(i, i % 3 == 0), "row", "x") for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, "", "y"), (900, "", None, None)], "doc_id long, text string, row string, _text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.with_toxicity(docs, labels)
    assert found.columns == [*docs.columns, "toxicity"] and found.count() == len(rows) + 2
    unseen = {r.doc_id: r.toxicity for r in found.where("doc_id between 400 and 600").collect()}
    toxic, ordinary = ([s for i, s in unseen.items() if (i % 3 == 0) == kind] for kind in (True, False))
    assert sum(t > o for t in toxic for o in ordinary) > 0.9 * len(toxic) * len(ordinary)

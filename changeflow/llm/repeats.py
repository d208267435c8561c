"""Remove byte strings that occurred before, wherever they begin.

The longest previous factor at a byte is the longest string from there on that
also starts earlier. In suffix order it is found next to the suffix: at the
nearest neighbours with a smaller position. Only factors of a fixed length
matter here, so suffixes that agree for that length are kept together, ordered
by position, and all but the first have a long enough previous factor.

Not every byte's suffix has to be sorted. Each window of that length is assigned
to the substring in it with the smallest hash, its anchor; equal windows have
equal anchors. Neighbouring windows mostly share an anchor, and the stretch of
text they cover is sorted as one. Only where stretches around equal anchors
differ, at the edges of repeated passages, are windows sorted one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm.staging import staged

WINDOW = 100  # bytes; a repeat is at least this long
ANCHOR = 32  # bytes
BLOCK = 1 << 20  # bytes whose hashes are held at once
SORTED_AT_ONCE = 1 << 20
FILTER_BITS = 27  # the filter of ambiguous stretches takes 16 MB whatever the input's size
FILTER_MASK = (1 << FILTER_BITS) - 1
POSITION_BITS = 22  # enough for a block and a window
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], "<u8")
PLACED = "anchor long, doc long, version int, start long, windows int, settled boolean"
PLACE = ["doc", "version", "start"]


def _mixed(*parts: np.ndarray) -> np.ndarray:
    """One 64-bit hash of several; the order of the parts matters."""
    total = parts[0] * FACTORS[0]
    for part, factor in zip(parts[1:], FACTORS[1:], strict=False):
        total += part * factor
    total ^= total >> np.uint64(31)
    total *= FACTORS[1]
    total ^= total >> np.uint64(29)
    return total


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and of the 64 bytes from each position on."""
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    sixteen = _mixed(eight[:-8], eight[8:])
    half = _mixed(sixteen[:-16], sixteen[16:])
    return half, _mixed(half[:-32], half[32:])


def _anchors(half: np.ndarray) -> np.ndarray:
    """For each window the position of its anchor, the first of equal ones."""
    position = np.uint64((1 << POSITION_BITS) - 1)
    keys = (half & ~position) | np.arange(len(half), dtype="<u8")
    size, wanted = 1, WINDOW - ANCHOR + 1
    while size * 2 <= wanted:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return (np.minimum(keys[:len(keys) - (wanted - size)], keys[wanted - size:]) & position).astype(np.int64)


def _stretches(data: np.ndarray, ends: np.ndarray):
    """Anchor hash, content hash, start and number of windows of each stretch, and the hashes of 64 bytes.

    ``data`` holds texts one after another; ``ends`` are their ends.
    """
    half, whole = _hashes(data)
    at = _anchors(half)
    first = np.arange(len(at))
    text = np.searchsorted(ends, first, "right")
    inside = first + WINDOW <= ends[np.minimum(text, len(ends) - 1)]
    opens = inside & np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]])
    closes = inside & np.concatenate([opens[1:] | ~inside[1:], [True]])
    start, windows = np.flatnonzero(opens), np.flatnonzero(closes) - np.flatnonzero(opens) + 1
    last = start + windows - 1 + WINDOW - 64
    shape = (windows << 8 | at[start] - start).astype("<u8")
    return half[at[start]], _mixed(whole[start], whole[(start + last) // 2], whole[last], shape), start, windows, whole


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of some texts, their ends, and for each its id, version and the offset of its first byte here."""
    docs, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    texts = batch.column(2).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], "<i8")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(docs):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, "right")) - 1)
        begin, end = offsets[row], offsets[stop]
        if stop > row + 1 or end - begin <= 2 * BLOCK:
            if end - begin >= WINDOW:
                yield data[begin:end], offsets[row + 1:stop + 1] - begin, docs[row:stop], versions[row:stop], begin - offsets[row:stop]
        else:
            for piece in range(begin, end - WINDOW + 1, BLOCK):
                cut = data[piece:min(end, piece + BLOCK + WINDOW - 1)]
                yield cut, np.array([len(cut)]), docs[row:stop], versions[row:stop], np.array([piece - begin])
        row = stop


def _runs(rows: dict[str, np.ndarray], *same: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """``rows`` in order of place, and where runs of rows begin that follow each other and are equal in ``same``."""
    order = np.lexsort([rows[c] for c in ("start", "version", "doc")])
    rows = {c: v[order] for c, v in rows.items()}
    follows = np.logical_and.reduce([rows["start"][1:] == (rows["start"] + rows["windows"])[:-1],
                                     *(rows[c][1:] == rows[c][:-1] for c in ("doc", "version", *same))])
    return rows, np.flatnonzero(np.concatenate([[True], ~follows])[:len(order)])


def _first_of_each(rows: dict[str, np.ndarray], listed: bool) -> pa.RecordBatch:
    """Settle all but the first place of equal contents; join neighbouring settled rows.

    If ``listed``, neighbouring windows with the same anchor share a row that lists their contents.
    """
    order = np.lexsort([rows[c] for c in ("start", "version", "doc", "content", "anchor")])
    rows = {c: v[order] for c, v in rows.items()}
    same = lambda *columns: np.logical_and.reduce([rows[c][1:] == rows[c][:-1] for c in columns])
    repeat = np.concatenate([[False], same("anchor", "content")])
    again = np.concatenate([[False], same("anchor", "content", *PLACE)])  # the same document a second time
    leader = np.maximum.accumulate(np.where(repeat, 0, np.arange(len(repeat))))
    own = np.logical_and.reduce([rows[c] == rows[c][leader] for c in PLACE])
    later = repeat & ~own & ~again
    settled, opens = _runs({c: v[later] for c, v in rows.items()})
    stop = settled["start"] + settled["windows"]
    joined = {c: v[opens] for c, v in settled.items()}
    if len(opens):
        joined["windows"] = stop[np.append(opens[1:], len(stop)) - 1] - joined["start"]
    firsts = {c: v[~repeat] for c, v in rows.items()}
    if listed:
        firsts, opens = _runs(firsts, "anchor")
        ends = np.concatenate([opens, np.full(len(joined["doc"]) + 1, len(firsts["doc"]))]).astype(np.int32)
        content = pa.ListArray.from_arrays(pa.array(ends), pa.array(firsts["content"].view("<i8")))
        firsts = {c: v[opens] for c, v in firsts.items()}
    columns = {c: np.concatenate([v, joined[c]]) for c, v in firsts.items()}
    return pa.RecordBatch.from_pydict({
        "anchor": columns["anchor"].view("<i8"), "doc": columns["doc"], "version": columns["version"].astype(np.int32),
        "start": columns["start"], "windows": columns["windows"].astype(np.int32),
        "settled": np.arange(len(columns["doc"])) >= len(firsts["doc"]),
        "content": content if listed else columns["content"].view("<i8")})


def _sorted_parts(choose: Callable, listed: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Collect what ``choose`` makes of each block and let equal contents of a task meet before the shuffle."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def settle() -> pa.RecordBatch:
            return _first_of_each({c: np.concatenate([h[c] for h in held]) for c in held[0]}, listed)

        for batch in batches:
            for data, ends, docs, versions, shift in _blocks(batch):
                found = _stretches(data, ends)
                text = np.searchsorted(ends, found[2], "right")
                anchor, content, start, windows = choose(*found, (docs[text], found[2] + shift[text]))
                text = np.searchsorted(ends, start, "right")
                held.append({"anchor": anchor, "content": content, "doc": docs[text], "version": versions[text],
                             "start": start + shift[text], "windows": windows})
                rows += len(start)
                if rows > SORTED_AT_ONCE:
                    yield settle()
                    held, rows = [], 0
        if rows:
            yield settle()
    return of


def _stretch_rows(anchor, content, start, windows, whole, place):
    return anchor, content, start, windows


def _window_rows(filter_words) -> Callable:
    """Single windows of the stretches whose place is in the filter."""
    def of(anchor, content, start, windows, whole, place):
        bit = ((place[0] & FILTER_MASK) * 40503 + place[1] & FILTER_MASK).astype("<u8")
        wanted = (filter_words.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        windows = windows[wanted]
        first = np.repeat(start[wanted] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        head, tail = whole[first], whole[first + WINDOW - 64]
        return np.repeat(anchor[wanted], windows), _mixed(head, tail), first, np.ones(len(first), np.int64)
    return of


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Settle what has an equal content at an earlier place anywhere; tell which anchors have several contents.

    Rows with the same anchor are in one partition already.
    """
    equal = Window.partitionBy("anchor", "content", "settled")
    near = Window.partitionBy("anchor")
    first = F.min(F.struct(*PLACE)).over(equal)
    open_content = F.when(~F.col("settled"), F.col("content"))
    return (rows.withColumn("later", F.col("settled") | (F.struct(*PLACE) > first))
            .withColumn("ambiguous", ~F.col("settled") & (F.min(open_content).over(near) < F.max(open_content).over(near))))


def repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of windows that also start earlier: ``(doc, version, start, windows)``.

    Bytes ``start`` to ``start + windows + 99`` are to be removed, the last one excluded.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("version"), text_col)
    sorted_texts = texts.mapInArrow(_sorted_parts(_stretch_rows, listed=False), f"{PLACED}, content long")
    stretches = staged(_with_repeats(sorted_texts.repartition("anchor")).where("later or ambiguous")
                       .select(*PLACE, "windows", "later"), "stretches")
    # A stretch that is settled needs no closer look; what else was kept is ambiguous.
    bit = (F.col("doc").bitwiseAND(FILTER_MASK) * 40503 + F.col("start")).bitwiseAND(FILTER_MASK)
    words = (stretches.where("not later").select(F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow().to_pandas())
    ambiguous = np.zeros(1 << FILTER_BITS - 6, "<u8")
    ambiguous[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view("<u8")
    found = stretches.where("later")
    if len(words):
        shared = docs.sparkSession.sparkContext.broadcast(ambiguous)
        listed = texts.mapInArrow(_sorted_parts(_window_rows(shared), listed=True), f"{PLACED}, content array<long>")
        single = (listed.repartition("anchor").select("*", F.posexplode_outer("content").alias("i", "one"))
                  .select("anchor", "doc", "version", (F.col("start") + F.when(F.col("settled"), 0).otherwise(F.col("i"))).alias("start"),
                          "windows", "settled", F.col("one").alias("content")))
        windows = _with_repeats(single).where("later")
        found = found.unionByName(windows, allowMissingColumns=True)
    return found.select(*PLACE, "windows")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last two columns, text and stretches, by the removed spans and the bytes that stay."""
    for batch in batches:
        spans, kept = [], []
        for text, runs in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1), strict=True):
            data = (text.as_py() or "").encode()
            joined: list[dict] = []
            if runs.is_valid:
                start, windows = (np.asarray(runs.values.field(i)) for i in (0, 1))
                order = np.argsort(start, kind="stable")
                start, stop = start[order], np.maximum.accumulate((start + windows + WINDOW - 1)[order])
                opens = np.flatnonzero(np.concatenate([[True], start[1:] > stop[:-1]]))
                closes = np.append(opens[1:], len(start)) - 1
                joined = [{"start": a, "stop": b} for a, b in zip(start[opens].tolist(), stop[closes].tolist(), strict=True)]
            edges = [0, *(e for s in joined for e in (s["start"], s["stop"])), len(data)]
            spans.append(joined)
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
             pa.array(kept, pa.binary())], names=[*batch.schema.names[:-2], "removed", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id_col, removed, kept)`` for each row: the byte spans taken out, and the UTF-8 bytes left.

    A byte goes if it lies in a string of 100 bytes that also starts earlier: in
    a smaller id, or further up in the same text. Matches stay within one text,
    and overlapping ones count. Ids are integers. Null texts count as empty.
    Rows with a null id are left as they are. Rows that repeat both id and text
    are one document; different texts under one id are ordered by a checksum.
    """
    runs = repeated_bytes(docs, id_col, text_col).groupBy("doc", "version").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"))
    texts = docs.select(id_col, F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("version"),
                        F.col(text_col).alias("text"))
    joined = texts.join(runs, ["doc", "version"], "left").select(id_col, "text", "runs")
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
    return joined.mapInArrow(_cut, T.StructType([
        docs.schema[id_col], T.StructField("removed", span), T.StructField("kept", T.BinaryType())]))

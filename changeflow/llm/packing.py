"""Pack documents into as few training sequences of a fixed length as possible.

Documents are dealt over partitions, and each partition packs its own by
best-fit decreasing. Dual-feasible functions give a lower bound on the number of
sequences that any packing of the same documents needs. A partition that meets
its bound is settled but for its emptiest sequence; partitions with a gap, and
those emptiest sequences, exchange their documents and are packed again in
fewer, fresh partitions.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
SPACE = "\u0120"  # how the vocabulary spells a space
PIECES_PER_PARTITION = 50_000
ROUNDS = 3
REMEMBERED_PARTS = 400_000
PART = re.compile(r" ?[^\W_]+|[\W_]+?(?= [^\W_])|[\W_]+[^\W_]*")
TEXTS_AT_ONCE = 256


class PartEncoder:
    """Ids of texts as bytes of 32-bit integers, remembering those of frequent parts.

    The tokenizer never joins a letter or digit to another character behind it,
    nor a word's own space to what stands before it, so a text can be encoded in
    parts that begin or end there. Only special tokens could be torn apart: a
    text that holds one is encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [str(token) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, parts: set[str]) -> None:
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        new = parts.difference(self.known)
        # Words behind one space each are encoded as one text, which is faster; their first ids tell them apart.
        words = [p for p in new if p[0] == " " and p[1:].isalnum()]
        if words:
            ids, = self.ids(["".join(words)])
            begins = (4 * np.flatnonzero(self.opens_word[np.frombuffer(ids, "<u4")])).tolist()
            self.known.update(zip(words, map(ids.__getitem__, map(slice, begins, [*begins[1:], len(ids)])), strict=True))
        others = list(new.difference(words))
        self.known.update(zip(others, self.ids(others), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for begin in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[begin:begin + TEXTS_AT_ONCE]
            split = [None if any(s in text for s in self.special) else PART.findall(text) for text in some]
            self.learn(set().union(*(parts for parts in split if parts)))
            for text, parts in zip(some, split, strict=True):
                yield self.ids([text])[0] if parts is None else b"".join(map(self.known.__getitem__, parts))


_ENCODERS: dict[str, PartEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode each text, end it with id 0 and cut it into pieces that fit a sequence.

    Returns ``(id_col, piece, start, length, ids_crc32)``. Only texts longer
    than ``capacity`` are cut; all pieces but the first are full. Null texts
    count as empty: one piece that holds the end mark alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer_path) or _ENCODERS.setdefault(tokenizer_path, PartEncoder(tokenizer_path))
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows, row = [], []
            for i, ids in enumerate(encoder.encode([t or "" for t in batch.column(1).to_pylist()])):
                ids += end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + ((total - start) % capacity or capacity)
                    row.append(i)
                    rows.append((piece, start, stop - start, zlib.crc32(memoryview(ids)[4 * start:4 * stop])))
                    start, piece = stop, piece + 1
            table = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(table[:, 0].astype(np.int32)),
                 *(pa.array(table[:, i]) for i in (1, 2, 3))], names=[id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and the space left in each bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left: list[int] = []
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set if a bin has s tokens left
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = spaces >> need
        if fitting:
            space = need + (fitting & -fitting).bit_length() - 1
            b = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, b = capacity, len(left)
            left.append(capacity)
        bins[i], offsets[i] = b, capacity - space
        left[b] = space - need
        if left[b]:
            with_space[left[b]].append(b)
            spaces |= 1 << left[b]
    return bins, offsets, np.array(left, np.int64)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """No packing of these lengths needs fewer bins.

    For each threshold t up to half the capacity a dual-feasible function
    counts lengths over capacity - t as a full bin and those under t as nothing.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    long = number[-1] - number[capacity - t]
    middle = tokens[capacity - t] - np.where(t > 0, tokens[np.maximum(t - 1, 0)], 0)
    return int((long + -(-middle // capacity)).max())


def _packer(columns: list[str], capacity: int, turn: int, final: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one partition and tells which pieces stay where they are."""
    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].to_numpy()
        bins, offsets, left = best_fit_decreasing(lengths, capacity)
        gap = len(left) > least_bins(lengths, capacity)
        frame["sequence_id"] = (turn << 56) + (frame["_part"].to_numpy(np.int64) << 24) + bins
        frame["offset"] = offsets
        frame["_settled"] = final | ~(gap | (bins == left.argmax()))
        return frame[[*columns, "sequence_id", "offset", "_settled"]]

    return packed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(..., length)``, lengths from 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps. Each partition holds a
    bounded number of pieces, whatever the input's size.
    """
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    pool, settled = pieces, []
    for turn in range(ROUNDS):
        parts = max(1, -(-pool.count() // PIECES_PER_PARTITION))
        final = parts == 1 or turn == ROUNDS - 1

        dealt = pool.withColumn("_part", F.pmod(F.xxhash64(F.lit(turn), *columns), F.lit(parts)).cast("long"))
        done = staged(dealt.groupBy("_part").applyInPandas(
            _packer(columns, capacity, turn, final), f"{schema}, sequence_id long, offset long, _settled boolean"), "packed")
        settled.append(done.where("_settled").drop("_settled"))
        if final:
            break
        pool = done.where("not _settled").select(*columns)
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result


def packed_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """:func:`token_pieces` of ``docs`` with their places in sequences from :func:`pack`."""
    return pack(staged(token_pieces(docs, tokenizer_path, id_col, text_col, capacity), "pieces"), capacity)

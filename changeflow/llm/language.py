"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, once forwards and once
backwards, and labels every byte with the probability of each language. The mean
over all bytes of the whole text is the document's probability. It is trained in
numpy by backpropagation through time on windows from a bounded sample of
labelled texts; the trained weights, a few kilobytes, go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 64  # bytes that the network reads at once; no state is carried further
HIDDEN = 8
TEXTS_PER_LANGUAGE = 600  # labelled texts that are learned from at most
WINDOWS_PER_TEXT = 8
STEPS = 300
BATCH = 256
WINDOWS_AT_ONCE = 2048
UNDETERMINED = "und"
SEED = 11


@dataclass
class Network:
    """Weights of both directions: ``inputs[d]`` (3H, 256), ``states[d]`` (3H, H), and of the output layer."""

    inputs: list[np.ndarray]
    states: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: int, hidden: int, random: np.random.Generator) -> Network:
        def some(*shape):
            return (random.normal(size=shape) / np.sqrt(shape[-1])).astype(np.float32)

        return cls([some(3 * hidden, 256) * 4 for _ in range(2)], [some(3 * hidden, hidden) for _ in range(2)],
                   some(languages, 2 * hidden), np.zeros((languages, 1), np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.states, self.output, self.bias]


def _run(inputs: np.ndarray, states: np.ndarray, steps: np.ndarray, remember: list | None = None) -> np.ndarray:
    """Hidden states (time, H, windows) of one direction over ``steps`` (time, windows) of bytes.

    Each state moves towards a candidate as far as the update gate opens; the
    reset gate decides how much of the last state the candidate sees.
    """
    hidden, count = states.shape[1], steps.shape[1]
    last = np.zeros((hidden, count), np.float32)
    found = np.empty((len(steps), hidden, count), np.float32)
    given, both = np.empty((2, 3 * hidden, count), np.float32)
    gates, inner = both[:2 * hidden], both[2 * hidden:]
    for time, read in enumerate(steps.astype(np.intp)):
        np.take(inputs, read, axis=1, out=given, mode="clip")
        np.matmul(states, last, out=both)
        gates += given[:2 * hidden]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        recurrent = inner.copy() if remember is not None else None
        inner *= gates[hidden:]
        inner += given[2 * hidden:]
        np.tanh(inner, out=inner)
        if remember is not None:
            remember.append((last, gates[:hidden].copy(), gates[hidden:].copy(), inner.copy(), recurrent))
        inner -= last
        inner *= gates[:hidden]
        last = np.add(last, inner, out=found[time])
    return found


def byte_probabilities(net: Network, windows: np.ndarray, remember: tuple[list, list] | None = None):
    """Probability of each language at every byte, (time, languages, windows), and both directions' states."""
    steps = windows.T
    forward, backward = remember or (None, None)
    ahead = _run(net.inputs[0], net.states[0], steps, forward)
    behind = _run(net.inputs[1], net.states[1], steps[::-1], backward)[::-1]
    hidden = ahead.shape[1]
    scores = net.output[:, :hidden] @ ahead + net.output[:, hidden:] @ behind + net.bias
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores, ahead, behind


def _back_through_time(states: np.ndarray, remembered: list, given: np.ndarray, steps: np.ndarray):
    """Gradients of one direction's input and state weights from ``given``, those of its hidden states."""
    hidden = states.shape[1]
    later = np.zeros_like(given[0])
    of_states = np.zeros_like(states)
    of_inputs = np.empty((len(steps), 3 * hidden, steps.shape[1]), np.float32)
    for time in range(len(steps) - 1, -1, -1):
        last, update, reset, candidate, recurrent = remembered[time]
        now = given[time] + later
        inner = now * update * (1 - candidate * candidate)
        gate = 2 * now * (candidate - last) * update * (1 - update)
        through = 2 * inner * recurrent * reset * (1 - reset)
        of_inputs[time] = np.concatenate([gate, through, inner])
        moved = np.concatenate([gate, through, inner * reset])
        of_states += moved @ last.T
        later = now * (1 - update) + states.T @ moved
    known, place = np.unique(steps, return_inverse=True)
    one_hot = np.zeros((steps.size, len(known)), np.float32)
    one_hot[np.arange(steps.size), place.reshape(-1)] = 1
    found = np.zeros((3 * hidden, 256), np.float32)
    found[:, known] = of_inputs.transpose(1, 0, 2).reshape(3 * hidden, -1) @ one_hot
    return found, of_states


def gradients(net: Network, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all bytes (padding left out) and its gradient for each of ``net.weights``."""
    remember: tuple[list, list] = ([], [])
    chances, ahead, behind = byte_probabilities(net, windows, remember)
    real = (windows.T > 0)[:, None, :] / max(1, np.count_nonzero(windows))
    right = np.arange(chances.shape[1])[:, None] == labels
    loss = -float((np.log(chances + 1e-9) * right * real).sum())
    wrong = ((chances - right) * real).astype(np.float32)
    hidden, steps = ahead.shape[1], windows.T
    both = np.concatenate([ahead, behind], axis=1)
    of_output = np.einsum("tkn,thn->kh", wrong, both, optimize=True)
    back = net.output.T @ wrong
    first = _back_through_time(net.states[0], remember[0], back[:, :hidden], steps)
    second = _back_through_time(net.states[1], remember[1], back[::-1, hidden:], steps[::-1])
    return loss, [first[0], second[0], first[1], second[1], of_output, wrong.sum((0, 2))[:, None]]


def train(windows: np.ndarray, labels: np.ndarray, languages: int, hidden: int = HIDDEN, steps: int = STEPS) -> Network:
    """Fit a network to ``windows`` (one row of bytes each) by Adam steps over shuffled batches."""
    random = np.random.default_rng(SEED)
    net = Network.new(languages, hidden, random)
    means = [np.zeros_like(w) for w in net.weights]
    squares = [np.zeros_like(w) for w in net.weights]
    order = np.empty(0, int)
    for step in range(1, steps + 1):
        if not len(order):
            order = random.permutation(len(windows))
        some, order = order[:BATCH], order[BATCH:]
        _, slopes = gradients(net, windows[some], labels[some])
        rate = 0.02 * (1 - step / (steps + 1)) + 0.0005
        for weight, slope, mean, square in zip(net.weights, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return net


def windows_of(text: str) -> np.ndarray:
    """The lower-case text's bytes in rows of :data:`WINDOW`, the last one filled up with zeros."""
    data = text.lower().replace("\x00", " ").encode("utf-8", "replace")
    return np.frombuffer(data + bytes(-len(data) % WINDOW), np.uint8).reshape(-1, WINDOW)


def labelled_windows(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int):
    """``(windows, labels, languages)`` from at most ``per_language`` texts of each language, chosen by a hash of their id.

    Of longer texts up to :data:`WINDOWS_PER_TEXT` windows are taken, evenly spread over the whole text.
    """
    ids = docs.where(F.col(id_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = ids.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_language).select("id").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, parts = [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = windows_of(text.as_py() or "")
                for i in np.unique(np.linspace(0, len(rows) - 1, min(len(rows), WINDOWS_PER_TEXT)).astype(int)):
                    langs.append(lang)
                    parts.append(rows[i].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.binary())], names=["lang", "bytes"])

    found = (texts.join(F.broadcast(chosen), "id", "left_semi").select("lang", "text").mapInArrow(cut, "lang string, bytes binary")
             .orderBy("lang", "bytes").toArrow())
    languages = sorted(set(found["lang"].to_pylist()))
    labels = np.array([languages.index(lang) for lang in found["lang"].to_pylist()], int)
    windows = np.frombuffer(b"".join(found["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return windows, labels, languages


def pooled(net: Network, texts: Sequence[str]) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zeros for an empty one."""
    sums = np.zeros((len(texts), len(net.bias)))
    sizes = np.ones(len(texts))
    waiting: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def read():
        windows, owner = np.concatenate(waiting), np.concatenate(owners)
        for begin in range(0, len(windows), WINDOWS_AT_ONCE):
            some = windows[begin:begin + WINDOWS_AT_ONCE]
            chances = byte_probabilities(net, some)[0]
            chances *= (some.T > 0)[:, None, :]
            np.add.at(sums, owner[begin:begin + WINDOWS_AT_ONCE], chances.sum(0).T)
        waiting.clear()
        owners.clear()

    for i, text in enumerate(texts):
        rows = windows_of(text)
        sizes[i] = max(1, np.count_nonzero(rows))
        waiting.append(rows)
        owners.append(np.full(len(rows), i))
        if sum(map(len, waiting)) >= WINDOWS_AT_ONCE:
            read()
    if waiting:
        read()
    return sums / sizes[:, None]


def with_language(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """Return ``(id_col, lang_pred, score)`` for each row of ``docs``.

    The network learns from ``labelled(id_col, text_col, lang_col)``, at most
    ``per_language`` texts of each language; rows with a null in one of the three
    are left out. ``lang_pred`` is the language with the highest mean
    probability over the whole text and ``score`` that probability. Null texts
    and texts without a letter are ``und`` with score 0, and so is every text if
    nothing is labelled. Rows with a null or repeated id are kept.
    """
    windows, labels, languages = labelled_windows(labelled, id_col, text_col, lang_col, per_language)
    kind = docs.schema[id_col].dataType.simpleString()
    if not len(windows):
        return docs.select(id_col, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    net = train(windows, labels, len(languages))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t and any(map(str.isalpha, t)) else "" for t in batch.column(1).to_pylist()]
            chances = pooled(net, texts)
            best = chances.argmax(1)
            names = [languages[b] if t else UNDETERMINED for b, t in zip(best, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.minimum(chances.max(1), 1.0))],
                                             names=[id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(label, f"`{id_col}` {kind}, lang_pred string, score double")

"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The field weighs features of the line and of its two
neighbours, and how likely a line's label follows the label before it. The
document's quality is the probability that a character of it stands in a good
line: the lines' marginals from the forward-backward algorithm, weighted by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm import text_arrays as ta
from dimflow.llm.rows import release_memory, with_columns

#: Shares are told apart at these values.
_SHARES = np.array([1e-9, 0.01, 0.03, 0.06, 0.12, 0.25, 0.5, 0.75])
_BINS = 16
#: Bytes counted for each line: capitals, small letters, digits, sentence marks, other marks, white space.
_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:?'-", "!\"#$%&()*+/<=>@[\\]^_`{|}~", " \t"]


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(firsts, sizes, bins): text i has lines firsts[i] to firsts[i + 1]; a size and a row of feature bins for each line."""
    starts, ends, firsts = ta.lines(data, offsets)
    sizes = ends - starts
    shares = []
    for chars in _CLASSES:
        member = np.zeros(256, bool)
        member[list(chars.encode())] = True
        sums = np.concatenate([[0], np.cumsum(member[data], dtype=np.int32)])
        shares.append((sums[ends] - sums[starts]) / np.maximum(sizes, 1))
    word_starts, word_ends, _ = ta.words(data, offsets)
    hashes = ta.hash_segments(data, word_starts, word_ends)
    again = np.zeros(len(hashes) + 1, np.int32)
    for back in (1, 2, 3):
        again[back + 1 :] |= hashes[back:] == hashes[:-back]
    again = np.cumsum(again)
    low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    words = high - low
    shares.append((again[high] - again[low]) / np.maximum(words, 1))
    whole = ta.hash_segments(data, starts, ends)
    seen = np.zeros(len(whole), bool)
    for back in (1, 2):
        seen[back:] |= whole[back:] == whole[:-back]
    bins = [np.digitize(s, _SHARES) for s in shares]
    bins += [np.minimum(np.log2(sizes + 1), _BINS - 2), np.minimum(sizes / np.maximum(words, 1), _BINS - 2), seen]
    return firsts, sizes, np.stack(bins, axis=1).astype(np.uint8)


def _with_neighbours(firsts: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The place of each of a line's features in the weights: its own, the line's before it and the line's after it."""
    lines, features = bins.shape
    before = np.full_like(bins, _BINS - 1)
    before[1:] = bins[:-1]
    before[firsts[:-1]] = _BINS - 1
    after = np.full_like(bins, _BINS - 1)
    after[:-1] = bins[1:]
    after[firsts[1:] - 1] = _BINS - 1
    return np.hstack([bins, before, after]).astype(np.int32) + np.arange(3 * features, dtype=np.int32) * _BINS


@dataclass
class LineField:
    """weights: log-odds that a feature gives a line for being good; follow[a, b]: log-weight of label b after label a."""

    weights: np.ndarray
    follow: np.ndarray

    def marginals(self, firsts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(probability of each line to be good, expected number of each pair of labels in a row)."""
        odds = np.clip(self.weights[places].sum(axis=1), -30, 30)
        good = 1 / (1 + np.exp(-odds))
        emit = np.stack([1 - good, good], axis=1)
        step = np.exp(self.follow)
        counts = np.diff(firsts)
        order = np.argsort(-counts, kind="stable")
        heads, counts = firsts[:-1][order], counts[order]
        longest = int(counts[0]) if len(counts) else 0
        active = np.searchsorted(-counts, -np.arange(longest), side="left")  # texts with more than t lines
        forward, backward = emit.copy(), np.ones_like(emit)
        for t in range(longest):
            here = heads[: active[t]] + t
            now = emit[here] * (forward[here - 1] @ step) if t else emit[here]
            forward[here] = now / now.sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            here = heads[: active[t + 1]] + t
            now = (emit[here + 1] * backward[here + 1]) @ step.T
            backward[here] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        inner = np.ones(len(emit), bool)
        inner[firsts[:-1]] = False
        to = np.flatnonzero(inner)
        pairs = forward[to - 1][:, :, None] * step * (emit[to] * backward[to])[:, None, :]
        pairs /= np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)
        return both[:, 1] / np.maximum(both.sum(axis=1), 1e-300), pairs.sum(axis=0)

    def quality(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        firsts, sizes, bins = line_features(data, offsets)
        good, _ = self.marginals(firsts, _with_neighbours(firsts, bins))
        sizes = sizes + 1.0
        return np.add.reduceat(good * sizes, firsts[:-1]) / np.add.reduceat(sizes, firsts[:-1])


def _fit(firsts: np.ndarray, bins: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.08, shrink: float = 2.0) -> LineField:
    """Maximise the likelihood of the labels, every line having its document's, by gradient steps of adapted size.

    A document's lines count as one document together, however many it has.
    """
    places = _with_neighbours(firsts, bins)
    counts = np.diff(firsts)
    truth = np.repeat(labels, counts).astype(float)
    share = np.repeat(1 / counts, counts)
    inner = np.maximum(counts - 1, 0)
    seen = np.diag([inner[labels == 0].sum(), inner[labels == 1].sum()]).astype(float)
    field = LineField(np.zeros(bins.shape[1] * 3 * _BINS), np.zeros((2, 2)))
    size = len(field.weights)
    mean, square = np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, steps + 1):
        good, pairs = field.marginals(firsts, places)
        error = np.repeat(((truth - good) * share)[:, None], places.shape[1], axis=1)
        slope = np.bincount(places.ravel(), error.ravel(), minlength=size) - shrink * field.weights
        turn = (seen - pairs) * len(labels) / max(len(truth), 1) - shrink * field.follow
        slope = np.concatenate([slope, turn.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        field.weights += move[:size]
        field.follow += move[size:].reshape(2, 2)
    return field


def fit_line_field(docs: DataFrame, labels: DataFrame, most: int = 6000, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> LineField:
    """Learn a field from labelled documents (label 1: good, 0: bad).

    Learns from at most ``most`` of them, those first in the order of a hash of
    their ids; only their features reach the driver. Rows without an id or a
    label are left out, and with no labelled document every score is one half.
    """
    sample = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    sample = sample.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most)
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")

    def features(batch: pa.RecordBatch) -> list[pa.Array]:
        firsts, _, bins = line_features(*ta.text_buffer(batch.column("text")))
        return [pa.array([bins[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)], pa.binary())]

    rows = with_columns(chosen, "bins binary", features).select("id", "label", "bins").collect()
    rows.sort(key=lambda r: (r.id, r.bins))
    width = len(_CLASSES) + 4
    if not rows:
        return LineField(np.zeros(width * 3 * _BINS), np.zeros((2, 2)))
    bins = np.frombuffer(b"".join(r.bins for r in rows), np.uint8).reshape(-1, width)
    firsts = np.concatenate([[0], np.cumsum([len(r.bins) // width for r in rows])])
    field = _fit(firsts, bins, np.array([r.label for r in rows]))
    release_memory()
    return field


def score_quality(docs: DataFrame, field: LineField, text: str = "text", score: str = "score") -> DataFrame:
    """docs and a column ``score`` from 0 to 1 (higher: better), which replaces one of that name.

    Whole texts are read, row by row: order, repeated rows and other columns have
    no influence. A NULL or empty text has the score of one empty line.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = ta.text_buffer(batch.column(batch.schema.get_field_index(text)))
        scores = [field.quality(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in ta.slices(offsets)]
        return [pa.array(np.concatenate(scores) if scores else np.zeros(0))]

    return with_columns(docs, f"{score} double", compute)

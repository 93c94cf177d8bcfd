"""Find benchmark items in documents, also rewritten ones, by latent semantic retrieval.

Passages are windows of words, weighted by TF-IDF over the words of the benchmark.
A word weighs as much as its rarity in documents or among the items gives it, so an
item that very many documents hold doesn't make its own words worthless.
A randomised singular value decomposition of passages gives a latent space in
which windows and items are compared by cosine. What comes close is checked word
by word: a good part of the item must appear in order, and so must most of its
rarest words, which carry the answer.

The benchmark is held in memory by every task; it may have some ten thousand
items. Documents of any number are read once for counts and once for the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm import text_arrays as ta
from dimflow.llm.rows import release_memory, stored, with_columns

#: Words in more than one of so many passages say little about a benchmark.
_COMMON = 50
#: Pairs of up to so many terms are counted in an array (32 MB), those of more terms piece by piece.
_DENSE = 2000
#: A window has two strides of words, so a passage is never cut in the middle of every window.
STRIDE = 25


@dataclass
class Terms:
    """The benchmark's words, as sorted hashes, and which first 20 bits of a hash occur among them."""

    hashes: np.ndarray
    known: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray) -> Terms:
        known = np.zeros(1 << 20, bool)
        known[hashes >> np.uint64(44)] = True
        return Terms(np.unique(hashes), known)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places of the words that are terms, their numbers)."""
        at = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[number] == hashes[at]
        return at[same], number[same]


def _strides(firsts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first stride of each text, stride of each word place), numbered through all texts; a text has one at least."""
    strides = np.concatenate([[0], np.cumsum(np.maximum(-(-np.diff(firsts) // STRIDE), 1))])
    text = np.searchsorted(firsts, at, side="right") - 1
    return strides, strides[text] + (at - firsts[text]) // STRIDE


def _lcs(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; one bit for each member of a."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        match = row & places.get(x, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _words(text: pa.Array, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(firsts, hashes) of the words of texts, for so many bytes of text at a time."""
    data, offsets = ta.text_buffer(text)
    for a, b in ta.slices(offsets, most):
        part = ta.small_letters(data[offsets[a] : offsets[b]])
        yield ta.hashed_words(part, offsets[a : b + 1] - offsets[a])[2:]


@dataclass
class LatentIndex:
    """Items of a benchmark in a latent space, with all that a search needs."""

    ids: list
    words: list[list[int]]
    rare: list[set[int]]
    terms: Terms
    space: np.ndarray
    items: np.ndarray
    telling: np.ndarray  # terms that are among the rarest of some item; every find has some

    def search(self, firsts: np.ndarray, hashes: np.ndarray, cosine: float, in_order: float) -> list[list[dict]]:
        """For each text the items that it holds: item, cosine, in_order (share of the item's words) and word (place in the text)."""
        found: list[dict[int, dict]] = [{} for _ in firsts[1:]]
        at, number = self.terms.find(hashes)
        strides, of_word = _strides(firsts, at)
        hits = np.bincount(of_word, self.telling[number], minlength=strides[-1])
        hits[:-1] += np.where(np.isin(np.arange(1, strides[-1]), strides), 0, hits[1:])
        chosen = np.flatnonzero(hits > 0)
        low = np.searchsorted(of_word, chosen)
        last = np.isin(chosen, strides[1:] - 1)
        high = np.searchsorted(of_word, chosen + np.where(last, 1, 2))
        for part in range(0, len(chosen), 2000):
            rows = np.arange(part, min(part + 2000, len(chosen)))
            sizes = high[rows] - low[rows]
            ends = np.cumsum(sizes)
            members = np.arange(ends[-1]) + np.repeat(low[rows] - (ends - sizes), sizes)
            vectors = np.add.reduceat(self.space[number[members]], ends - sizes)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            near = vectors @ self.items.T
            for row, item in zip(*np.nonzero(near >= cosine), strict=True):
                stride = chosen[rows[row]]
                text = int(np.searchsorted(strides, stride, side="right")) - 1
                first = firsts[text] + (stride - strides[text]) * STRIDE
                wanted = self.words[item]
                around = hashes[max(firsts[text], first - len(wanted)) : min(firsts[text + 1], first + 2 * STRIDE + len(wanted))].tolist()
                if 2 * len(self.rare[item].intersection(around)) < len(self.rare[item]):
                    continue
                share = _lcs(wanted, around) / len(wanted)
                if share >= in_order:
                    old = found[text].get(int(item))
                    if old is None or share > old["in_order"]:
                        found[text][int(item)] = {"item": self.ids[item], "cosine": float(near[row, item]), "in_order": share, "word": int(first - firsts[text])}
        return [[f[i] for i in sorted(f)] for f in found]


def _counts(docs: DataFrame, terms: Terms) -> tuple[np.ndarray, int, DataFrame]:
    """(strides of all documents that hold each term, number of strides, products of terms).

    A product is how often two terms stand in one stride of any document, as rows
    (``a``, ``b``, ``n``) with a <= b; there are never more rows than pairs of terms.
    """
    size = len(terms.hashes)
    # keys behind those of the pairs: the strides that hold a term, and the number of all strides
    held_by, all_strides = size * size, size * size + size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(all_strides + 1 if size <= _DENSE else 0, np.int64)
        for batch in batches:
            for firsts, hashes in _words(batch.column(0), 1 << 18):
                at, number = terms.find(hashes)
                strides, of_word = _strides(firsts, at)
                keys = [number * (size + 1), held_by + np.unique(of_word * size + number) % size]
                for apart in range(1, STRIDE):
                    near = np.flatnonzero(of_word[apart:] == of_word[:-apart])
                    one, other = number[near], number[near + apart]
                    keys.append(np.minimum(one, other) * size + np.maximum(one, other))
                    keys.append(keys[-1][one == other])  # a word that is there twice meets itself both ways
                if len(total):
                    total += np.bincount(np.concatenate(keys), minlength=len(total))
                    total[all_strides] += int(strides[-1])
                else:
                    key, n = np.unique(np.concatenate(keys), return_counts=True)
                    yield _counted(np.append(key, all_strides), np.append(n, int(strides[-1])))
        found = np.flatnonzero(total)
        yield _counted(found, total[found])

    sums = stored(docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "benchmark_terms")
    found = np.zeros(size + 1, np.int64)
    for row in sums.where(F.col("key") >= held_by).collect():
        found[row.key - held_by] = row.n
    a = F.expr(f"key div {size}")
    return found[:-1], int(found[-1]), sums.where(F.col("key") < held_by).select(a.alias("a"), (F.col("key") % size).alias("b"), "n")


def _counted(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n, pa.int64())], ["key", "n"])


def _latent_space(products: DataFrame, used: np.ndarray, idf: np.ndarray, own: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Right singular vectors of the TF-IDF rows of all passages and of the items (``own``), a row for each term that is used.

    Randomised: random directions are multiplied by the products of the terms, which
    are those of the matrix of passages with its transpose, and made orthogonal
    again, so that those with large singular values are left.
    """
    rank = min(rank, len(idf))
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(idf), rank)))[0]
    place = np.where(used, np.cumsum(used) - 1, -1)
    products = products.coalesce(4)
    for _ in range(rounds):

        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                a, b, n = (c.to_numpy() for c in batch.columns)
                a, b = place[a], place[b]
                kept = (a >= 0) & (b >= 0)
                a, b, n = a[kept], b[kept], n[kept]
                weight = n * idf[a] * idf[b]
                apart = a != b
                for to, by, w in ((a, b, weight), (b[apart], a[apart], weight[apart])):
                    if len(to):
                        order = np.argsort(to, kind="stable")
                        held, starts = np.unique(to[order], return_index=True)
                        total[held] += np.add.reduceat(basis[by[order]] * w[order, None], starts)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        parts = [np.frombuffer(r.total).reshape(basis.shape) for r in products.mapInArrow(multiply, "total binary").collect()]
        basis = np.linalg.qr(own.T @ (own @ basis) + sum(parts))[0]
    release_memory()
    return basis


def build_index(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text", rank: int = 256) -> LatentIndex | None:
    """An index of the benchmark; None if no item has a word.

    Word weights and the latent space come from the items and all documents.
    """
    rows = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null").distinct().orderBy("id", "text").collect()
    words = [hashes for r in rows for _, hashes in _words(pa.array([r.text], pa.string()))]
    kept = [i for i, of_item in enumerate(words) if len(of_item)]
    if not kept:
        return None
    words = [words[i] for i in kept]
    hashes = np.concatenate(words)
    terms = Terms.of(hashes)
    texts = docs.select(F.col(text).alias("text"))
    counts, passages, products = _counts(texts, terms)
    idf = np.log((passages + 2) / (counts + 1))
    rare = []
    for of_item in words:
        distinct = np.unique(of_item)
        order = np.argsort(-idf[np.searchsorted(terms.hashes, distinct)], kind="stable")
        rare.append(distinct[order[: max(1, len(distinct) // 4)]])
    held = np.bincount(np.searchsorted(terms.hashes, np.concatenate([np.unique(w) for w in words])), minlength=len(idf))
    weight = np.maximum(idf - np.log(_COMMON), np.log((len(words) + 1) / held))
    # words common in both only count where an item has no others
    used = (weight > 0.1) | np.isin(terms.hashes, np.concatenate(rare))
    terms, idf = Terms.of(terms.hashes[used]), np.maximum(weight[used], 0.1)
    own = np.zeros((len(kept), len(idf)))
    for row, of_item in zip(own, words, strict=True):
        np.add.at(row, terms.find(of_item)[1], 1.0)
    space = _latent_space(products, used, idf, own * idf, rank) * idf[:, None]
    items = own @ space
    items /= np.maximum(np.linalg.norm(items, axis=1, keepdims=True), 1e-9)
    telling = np.isin(terms.hashes, np.concatenate(rare))
    rare = [set(r.tolist()) for r in rare]
    return LatentIndex([rows[i].id for i in kept], [w.tolist() for w in words], rare, terms, space.astype(np.float32), items.astype(np.float32), telling)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.35, in_order: float = 0.6, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """docs and ``leaks``: an array of (item, cosine, in_order, word) for the benchmark items found in the text.

    An item counts as found if at least ``in_order`` of its words appear in the
    text in order and close together, and half of its rarest words are among
    them. Words are compared without regard to the case of A-Z. Texts that are
    NULL or empty hold nothing, and neither do items that are. Rows are looked at
    one by one and all stay; a column named leaks is replaced.
    """
    index = build_index(docs, benchmark, item_id, text)
    kind = benchmark.schema[item_id].dataType.simpleString()
    added = f"leaks array<struct<item: {kind}, cosine: double, in_order: double, word: bigint>>"
    if index is None:
        return docs.drop("leaks").withColumn("leaks", F.array().cast(added.removeprefix("leaks ")))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batch: pa.RecordBatch) -> list[pa.Array]:
        leaks = []
        for firsts, hashes in _words(batch.column(batch.schema.get_field_index(text))):
            leaks += shared.value.search(firsts, hashes, cosine, in_order)
        item = pa.int32() if kind == "int" else pa.string() if kind == "string" else pa.int64()
        return [pa.array(leaks, pa.list_(pa.struct([("item", item), ("cosine", pa.float64()), ("in_order", pa.float64()), ("word", pa.int64())])))]

    return with_columns(docs, added, search)

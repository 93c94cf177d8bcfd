"""Score texts with a byte model: context-tree weighting over the running text.

A text is its words, one space after each, and an end. A byte is eight binary
decisions. Each decision has an estimate (by Krichevsky and Trofimov) in every
context from none to the last ``DEPTH`` bytes, which reach across words; their
mixture is weighted by how well each context explained the training data.

Tasks count the byte strings of their own texts and send the distinct ones to
shards, each of which holds whole subtrees of contexts. Counts are summed in
levels, subtrees are weighted where their strings lie, and blocks of documents
ask the shards for the code lengths of their own strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimflow.llm import text_arrays as ta
from dimflow.llm.rows import BLOCK, stored

#: Bytes of context; with the byte itself they are a key of 56 bits, the nearest context byte first.
DEPTH = 6
#: The byte that ends each text; it can't occur in one.
_END = np.uint8(0xFF)
#: Bytes of text whose distinct strings are sent at once.
_BLOCK_BYTES = 8 << 20
#: Bytes of text that are cut into strings at a time, and strings that are weighted at a time.
_SLICE_BYTES, _TREE_STRINGS = 1 << 18, 1 << 18
#: Blocks for each shard, the most shards (contexts of two bytes stay whole), and messages that are merged at a time.
_BLOCKS_A_SHARD, _SHARDS, _MERGED = 5, 1024, 32


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(keys, n_keys, words, n_words) of texts, with the numbers for each text.

    There is a key for every byte of a text, made of the byte and those before
    it (zeros and a space before the first), and a hash for every word and end.
    """
    starts, ends, firsts = ta.words(data, offsets)
    hashes = ta.hash_segments(data, starts, ends)
    end = ta.hash_segments(np.array([_END]), np.array([0]), np.array([1]))[0]
    hashes = np.insert(hashes, firsts[1:], end) >> np.uint64(1)
    # before each text its lead, and after it the end
    data = np.append(data, np.array([0] * (DEPTH - 1) + [_END], np.uint8))
    n, texts = len(data), len(offsets) - 1
    at = np.repeat(firsts, 2)[1:-1]
    starts, ends = np.insert(starts, at, [n - DEPTH, n - 1] * texts), np.insert(ends, at, [n - 1, n] * texts)
    stream = ta.LOWER[ta.joined(data, starts, ends)]
    sizes = np.add.reduceat(ends - starts + 1, firsts[:-1] + 2 * np.arange(texts))
    stops = np.cumsum(sizes)
    wanted = np.ones(len(stream), bool)
    wanted[((stops - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
    wanted[stops - 1] = False
    # the eight bytes from each place on, as one number; its lowest DEPTH bytes are the context of the byte after them
    eights = np.ndarray(len(stream) - DEPTH, "<u8", np.append(stream, np.zeros(8, np.uint8)), strides=(1,))
    keys = eights << np.uint64(8 * (8 - DEPTH))
    keys >>= np.uint64(8 * (7 - DEPTH))
    keys |= stream[DEPTH:]
    return keys[wanted[DEPTH:]], sizes - DEPTH - 1, hashes, np.diff(firsts) + 1


def _heads(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _distinct(every: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, counts) in order, from keys whose lowest bit tells whether an occurrence counts; ``every`` is overwritten."""
    every.sort()
    # a run for the occurrences of a key that count and one for the others, so that nothing else is as long as the input
    heads = _heads(every)
    keys, counts = every[heads], np.diff(heads, append=len(every)).astype(np.uint64)
    counts *= keys & np.uint64(1)
    keys >>= np.uint64(1)
    heads = _heads(keys)
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def _block_keys(texts: pa.ChunkedArray, train: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The distinct byte strings and the distinct words of some texts, with their numbers in those to train on."""
    data, offsets = ta.text_buffer(texts)
    # a text has a string for each byte at most, and two more for a last space and the end
    strings, words, n = np.empty(len(data) + 2 * len(texts), np.uint64), [np.zeros(0, np.uint64)], 0
    for a, b in ta.slices(offsets, _SLICE_BYTES):
        keys, n_keys, hashes, n_words = byte_strings(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        counts = train[a:b].astype(np.uint64)
        strings[n : n + len(keys)] = keys << np.uint64(1) | np.repeat(counts, n_keys)
        n += len(keys)
        words.append(hashes << np.uint64(1) | np.repeat(counts, n_words))
    return _distinct(strings[:n]), _distinct(np.concatenate(words))


def _dealt(keys: np.ndarray, groups: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, bounds): keys[order[bounds[s]:bounds[s + 1]]] are those of shard s, in their own order."""
    shard = (ta.mix(groups) % np.uint64(shards)).astype(np.uint16)
    return np.argsort(shard, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=shards))])


def _deal_both(strings: np.ndarray, words: np.ndarray, shards: int) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    return _dealt(strings, strings >> np.uint64(8 * (DEPTH - 1)), shards), _dealt(words, words, shards)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes of equal rank side by side, which compress well."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    every = every[order]
    heads = _heads(every)
    return every[heads], np.add.reduceat(np.concatenate(counts)[order], heads) if len(heads) else every


class _Places:
    """Finds places in an array of distinct keys in order, mostly with one look at a table."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.bits = keys, max(4, int(4 * len(keys)).bit_length())
        self.table = np.zeros(1 << self.bits, np.int32)
        self.table[self._slots(keys)] = np.arange(len(keys), dtype=np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        at = self.table[self._slots(wanted)]
        others = np.flatnonzero(self.keys[at] != wanted)
        at[others] = np.searchsorted(self.keys, wanted[others])
        return at


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma for x of one half or more, by Stirling's series above 8."""
    shift = np.zeros_like(x)
    for k in range(8):
        shift += np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the probability that the estimator gives to a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _weighted(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ln of the weighted probability, weight of the node's own estimate), from the sum over longer contexts."""
    own = _log_estimate(zeros, ones)
    both = np.logaddexp(own, below) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


class Subtrees:
    """Contexts of two bytes and more, for one of the eight bits; all keys that share their first two bytes must be there."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bit: int) -> None:
        symbol = keys & np.uint64(255)
        node = np.uint64(1 << bit) | symbol >> np.uint64(8 - bit)
        place = node << np.uint64(8 * DEPTH) | keys >> np.uint64(8)
        # in this order the keys of a context stand together at every depth
        self.order = np.argsort(place, kind="stable")
        place, counts = place[self.order], counts[self.order]
        self.node = node[self.order].astype(np.int64)
        self.one = (symbol[self.order] >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
        self.nearest = (keys[self.order] >> np.uint64(8 * DEPTH)).astype(np.int64)
        self.levels = []  # from the longest context: (group of each key, zeros, ones, weight of the own estimate)
        below = first = None
        for depth in range(DEPTH, 1, -1):
            context = place >> np.uint64(8 * (DEPTH - depth))
            new = np.append(True, context[1:] != context[:-1])
            head, group = np.flatnonzero(new), np.cumsum(new) - 1
            zeros, ones = np.add.reduceat(counts * ~self.one, head), np.add.reduceat(counts * self.one, head)
            if below is None:
                weighted, own = _log_estimate(zeros, ones), np.ones(len(head))
            else:
                weighted, own = _weighted(zeros, ones, np.bincount(group[first], below, minlength=len(head)))
            self.levels.append((group, zeros, ones, own))
            below, first = weighted, head
        self.heads, self.log_weighted = first, below

    def tops(self) -> np.ndarray:
        """Rows of (nearest byte, node, zeros, ones, ln of the weighted probability), one for each context of two bytes."""
        _, zeros, ones, _ = self.levels[-1]
        return np.stack([self.nearest[self.heads], self.node[self.heads], zeros, ones, self.log_weighted])

    def log_probability(self, mixed: np.ndarray, rest: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        """ln of the probability of each key's bit; the arguments say by (nearest byte, node) what shorter contexts give.

        Contexts without training data have no say: their weight stays with the
        longest one that has some.
        """
        at = self.nearest, self.node
        mix, left, last = mixed[at], rest[at].copy(), nearest[at]
        for group, zeros, ones, own in reversed(self.levels):
            seen = (zeros + ones > 0)[group]
            estimate = ((ones + 0.5) / (zeros + ones + 1))[group]
            share = np.where(seen, own[group], 0)
            mix = mix + left * share * estimate
            left *= 1 - share
            last = np.where(seen, estimate, last)
        one = np.clip(mix + left * last, 1e-12, 1 - 1e-12)
        found = np.empty(len(one))
        found[self.order] = np.log(np.where(self.one, one, 1 - one))
        return found


def _short_contexts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What no context and one byte of context give: (mixed probability of a one, weight left, estimate) by (byte, node)."""
    zeros, ones, below = (np.zeros((256, 256)) for _ in range(3))
    at = rows[0].astype(int), rows[1].astype(int)
    zeros[at], ones[at], below[at] = rows[2], rows[3], rows[4]
    weighted, own = _weighted(zeros, ones, below)
    seen = zeros + ones > 0
    root_zeros, root_ones = zeros.sum(axis=0), ones.sum(axis=0)
    _, root_own = _weighted(root_zeros, root_ones, np.where(seen, weighted, 0).sum(axis=0))
    root = (root_ones + 0.5) / (root_zeros + root_ones + 1)
    nearest = np.where(seen, (ones + 0.5) / (zeros + ones + 1), root)
    own = np.where(seen, own, 0)
    return root_own * root + (1 - root_own) * own * nearest, (1 - root_own) * (1 - own), nearest


_MESSAGE = "strings binary, counts binary, words binary, word_counts binary"


def _messages(number: int, strings: tuple, words: tuple, shards: int, counted: bool = True) -> pa.Table:
    """One row for each shard with the distinct strings and words that belong there, and their numbers if ``counted``."""
    rows = []
    dealt = _deal_both(strings[0], words[0], shards)
    for s in range(shards):
        row = []
        for (keys, counts), (order, bounds) in zip((strings, words), dealt, strict=True):
            chosen = order[bounds[s] : bounds[s + 1]]
            row += [_packed_keys(keys[chosen]), _packed(counts[chosen]) if counted else b""]
        rows.append(row)
    columns = [pa.array(c, pa.binary()) for c in zip(*rows, strict=True)]
    return pa.table([pa.array([number] * shards, pa.int32()), pa.array(range(shards), pa.int32()), *columns], [BLOCK, "shard", "strings", "counts", "words", "word_counts"])


def _training_counts(docs: DataFrame, blocks: int, shards: int) -> DataFrame:
    """A row for each shard with all its strings and words and their numbers in the training texts; docs: (id, train, text)."""

    def sent(number: int, held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        return _messages(number, *_block_keys(table["text"], table["train"].to_numpy()), shards).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId(), [], 0
        for batch in batches:
            _, offsets = ta.text_buffer(batch.column(1))
            for a, b in ta.slices(offsets, _BLOCK_BYTES // 4):
                held.append(batch.slice(a, b - a))
                size += int(offsets[b] - offsets[a])
                if size >= _BLOCK_BYTES:
                    yield from sent(number, held)
                    held, size = [], 0
        if held:
            yield from sent(number, held)

    def merge(table: pa.Table) -> pa.Table:
        columns = []
        for keys, counts in (("strings", "counts"), ("words", "word_counts")):
            found = _summed([_unpacked_keys(x) for x in table[keys].to_pylist()], [_unpacked(x) for x in table[counts].to_pylist()])
            columns += [pa.array([_packed_keys(found[0])], pa.binary()), pa.array([_packed(found[1])], pa.binary())]
        totals = [pa.array([int(x)], pa.int64()) for x in (found[1].sum(), (found[1] > 0).sum())]
        return pa.table([table[BLOCK][:1], table["shard"][:1], *columns, *totals], [*table.column_names[:6], "tokens", "known"])

    merged, groups = docs.select("train", "text").mapInArrow(count, f"{BLOCK} int, shard int, {_MESSAGE}"), blocks
    while groups > 1 or "tokens" not in merged.columns:
        groups = ceil(groups / _MERGED)
        part = merged.select(F.pmod(BLOCK, F.lit(groups)).cast("int").alias(BLOCK), "shard", "strings", "counts", "words", "word_counts")
        merged = part.groupBy("shard", BLOCK).applyInArrow(merge, f"{BLOCK} int, shard int, {_MESSAGE}, tokens long, known long")
    return stored(merged.drop(BLOCK), "byte_strings")


def _with_code_lengths(counted: DataFrame) -> DataFrame:
    """The shards' rows with ln of the probability of each string's last byte after the bytes before it."""

    def subtrees(batch: pa.RecordBatch, row: int) -> Iterator[Iterator[Subtrees]]:
        """The trees of all eight bits for some contexts of two bytes at a time."""
        keys, counts = (batch.column(batch.schema.get_field_index(c))[row].as_py() for c in ("strings", "counts"))
        keys, counts = _unpacked_keys(keys), _unpacked(counts)
        bounds = np.append(_heads(keys >> np.uint64(8 * (DEPTH - 1))), len(keys))
        for a, b in ta.slices(bounds, _TREE_STRINGS):
            part = slice(bounds[a], bounds[b])
            yield (Subtrees(keys[part], counts[part].astype(float), bit) for bit in range(8))

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                for tree in chain.from_iterable(subtrees(batch, row)):
                    found = tree.tops()
                    columns = [pa.array(found[0].astype(np.int32)), pa.array(found[1].astype(np.int32)), *map(pa.array, found[2:])]
                    yield pa.RecordBatch.from_arrays(columns, ["nearest", "node", "zeros", "ones", "below"])

    # at most 256 x 255 rows, whatever the corpus
    found = counted.select("strings", "counts").mapInArrow(tops, "nearest int, node int, zeros double, ones double, below double")
    found = found.groupBy("nearest", "node").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).collect()
    short = _short_contexts(np.array(found, float).reshape(-1, 5).T)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                parts = [np.sum([tree.log_probability(*short) for tree in trees], axis=0, dtype=np.float32) for trees in subtrees(batch, row)]
                log_p = np.concatenate([np.zeros(0, np.float32), *parts])
                yield batch.slice(row, 1).drop_columns(["counts"]).append_column("log_p", pa.array([log_p.tobytes()], pa.binary()))

    columns = counted.select("shard", "strings", "counts", "words", "word_counts")
    return stored(columns.mapInArrow(lengths, "shard int, strings binary, words binary, word_counts binary, log_p binary"), "code_lengths")


def score_texts(docs: DataFrame, train: str = "train", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability of every text under a model of the texts for which the boolean column ``train`` is true.

    Words are the runs between white space, with A-Z taken as a-z; an end
    follows the last one and counts as a token. Returns for each row, in columns
    ``doc_id`` and ``train`` by their names and

    - n_tokens, n_known: tokens, and those that the training texts have;
    - train_tokens: tokens of the training texts;
    - base_score: log10 of the probability from smoothed token counts alone;
    - score: log10 of the probability from the context tree;
    - bits_a_byte: code length of the text by the tree for each of its bytes.

    A NULL or empty text has the end alone. A NULL in ``train`` counts as false.
    Repeated rows count as often as they occur. Other columns aren't returned.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(train), F.lit(False)).alias("train"), F.coalesce(text, F.lit("")).alias("text"))
    # an empty text takes room too
    blocks = ceil((docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1) / _BLOCK_BYTES)
    shards = min(blocks // _BLOCKS_A_SHARD + 1, _SHARDS)
    counted = _training_counts(docs, blocks, shards)
    tokens, known = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("known")).first())
    total = np.log10(tokens + 0.5 * (known + 1))
    model = _with_code_lengths(counted)
    dealt = docs.withColumn(BLOCK, F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def requests(table: pa.Table) -> pa.Table:
        strings, words = _block_keys(table["text"], np.zeros(len(table), bool))
        return _messages(table[BLOCK][0].as_py(), strings, words, shards, counted=False).drop_columns(["counts", "word_counts"])

    def replies(key: tuple, asked: pa.Table, model: pa.Table) -> pa.Table:
        """For each block's strings and words, in their order: ln of the probability, and the training count."""
        if not len(asked):
            return pa.table([pa.array([], t) for t in (pa.int32(), pa.int32(), pa.binary(), pa.binary())], [BLOCK, "shard", "log_p", "counts"])
        strings, words = (_unpacked_keys(model[c][0].as_py()) for c in ("strings", "words"))
        log_p, counts = np.frombuffer(model["log_p"][0].as_py(), np.float32), _unpacked(model["word_counts"][0].as_py())
        rows = []
        for own_strings, own_words in zip(asked["strings"], asked["words"], strict=True):
            found = log_p[np.searchsorted(strings, _unpacked_keys(own_strings.as_py()))]
            rows.append((found.tobytes(), _packed(counts[np.searchsorted(words, _unpacked_keys(own_words.as_py()))])))
        return pa.table([asked[BLOCK], asked["shard"], *[pa.array(c, pa.binary()) for c in zip(*rows, strict=True)]], [BLOCK, "shard", "log_p", "counts"])

    def score(key: tuple, table: pa.Table, replied: pa.Table) -> pa.Table:
        (strings, _), (words, _) = _block_keys(table["text"], np.zeros(len(table), bool))
        replied = replied.sort_by("shard")
        log_p, counts = np.empty(len(strings), np.float32), np.empty(len(words), np.uint64)
        (by_string, _), (by_word, _) = _deal_both(strings, words, shards)
        log_p[by_string] = np.concatenate([np.frombuffer(x, np.float32) for x in replied["log_p"].to_pylist()])
        counts[by_word] = np.concatenate([_unpacked(x) for x in replied["counts"].to_pylist()])
        string_places, word_places = _Places(strings), _Places(words)
        data, offsets = ta.text_buffer(table["text"])
        rows = []
        for a, b in ta.slices(offsets, _SLICE_BYTES):
            keys, n_keys, hashes, n_words = byte_strings(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            first_key, first_word = np.cumsum(n_keys) - n_keys, np.cumsum(n_words) - n_words
            lengths = np.add.reduceat(log_p[string_places(keys)].astype(float), first_key) / np.log(10)
            found = counts[word_places(hashes)]
            base = np.add.reduceat(np.log10(found + 0.5), first_word) - n_words * total
            rows.append((n_words, np.add.reduceat((found > 0).astype(np.int64), first_word), base, lengths, -lengths / np.log10(2) / n_keys))
        n, seen, base, lengths, bits = (np.concatenate(c) for c in zip(*rows, strict=True))
        columns = [table["id"], table["train"], pa.array(n), pa.array(seen), pa.array(np.full(len(n), tokens)), pa.array(base), pa.array(lengths), pa.array(bits)]
        return pa.table(columns, names)

    result = StructType([docs.schema["id"], docs.schema["train"]]).add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long")
    result = result.add("base_score", "double").add("score", "double").add("bits_a_byte", "double")
    names = result.names
    # a shard answers some blocks at a time, each time in a task of its own
    asked = dealt.groupBy(BLOCK).applyInArrow(requests, f"{BLOCK} int, shard int, strings binary, words binary")
    asked = asked.withColumn("part", F.floor(F.col(BLOCK) / _MERGED).cast("int"))
    model = model.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit((blocks - 1) // _MERGED))))
    replied = asked.groupBy("shard", "part").cogroup(model.groupBy("shard", "part"))
    replied = replied.applyInArrow(replies, f"{BLOCK} int, shard int, log_p binary, counts binary")
    scored = dealt.groupBy(BLOCK).cogroup(replied.groupBy(BLOCK)).applyInArrow(score, result)
    return scored.withColumnsRenamed({"id": doc_id, "train": train})

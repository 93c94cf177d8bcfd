"""Counts of the phrases of a corpus, by tries of word ids with hash tables for leaves.

Each task counts the phrases that start at every word in a trie. Its upper levels
branch on word ids; below hang hash tables of whole phrases, and a table that grows too
large bursts into a level of its own. When a task's tries are full, their largest
subtrees leave as sorted runs, in which a phrase comes right before those it begins.
Runs are cut by the first words of their phrases, and a second step merges all runs of
such a prefix partition. There is one partition for every few megabytes of text, so
each fits in a task's memory; a phrase that is frequent takes one entry in a run,
however often it occurs.

Words and pairs are counted first. A longer phrase can only be frequent if all pairs in
it are, so the second pass adds no others to its tries. It knows the frequent pairs from
a bit map of a fixed size, in which a rare pair may pass for a frequent one; that costs
time, but changes no count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.rows import stored

#: Words in the longest phrase.
LONGEST = 4
#: Words of a phrase that decide its prefix partition.
PREFIX = 3
#: Bytes of text for each prefix partition.
PARTITION_BYTES = 4 << 20

#: Phrases in a hash table before it bursts, and in all tables of a task before some leave as a run.
TABLE_SIZE, TASK_SIZE = 1 << 16, 1 << 19
#: Branches of a level; words go by the last digits of their ids.
BRANCHES = 64
#: Words that a task keeps ids for (fewer than 2^21), and bytes of text that it splits at once.
WORDS, SLICE = 1 << 20, 1 << 20

#: Bits in the map of frequent pairs; Spark builds it in pieces of 2^15.
PAIR_BITS, PIECE_BITS = 1 << 27, 1 << 15

# A byte that UTF-8 never uses stands for the ends of pieces.
END = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\v\f\r" + bytes(range(65, 91)), END * 10 + bytes(range(97, 123)))

RUN = "lang string, part long, phrases binary, lengths binary, counts binary"


class Trie:
    """One level of branches, or a hash table of phrases written as ``LONGEST`` word ids each."""

    def __init__(self, level: int = 0) -> None:
        self.level = level
        self.table: Counter | None = Counter()
        self.branches: dict[int, Trie] = {}
        self.size = 0

    def add(self, phrases: np.ndarray, times: np.ndarray | None = None) -> None:
        """Count each phrase once; with ``times``, phrases that differ, as often as it says."""
        if self.table is None:
            way = phrases[:, self.level] % BRANCHES
            order = np.argsort(way, kind="stable")
            ends = np.cumsum(np.bincount(way, minlength=BRANCHES)).tolist()
            for w, (start, end) in enumerate(zip([0, *ends], ends)):
                if end > start:
                    some = order[start:end]
                    branch = self.branches.setdefault(w, Trie(self.level + 1))
                    branch.add(phrases[some], None if times is None else times[some])
            self.size = sum(branch.size for branch in self.branches.values())
            return
        keys = np.ascontiguousarray(phrases, np.int32).view(f"V{4 * LONGEST}").ravel().tolist()
        self.table.update(keys if times is None else dict(zip(keys, times.tolist())))
        self.size = len(self.table)
        if self.size > TABLE_SIZE and self.level < LONGEST:
            table, self.table = self.table, None
            self.add(_ids(table), _counts(table))

    def tables(self) -> Iterator[Counter]:
        if self.table is not None:
            yield self.table
        for branch in self.branches.values():
            yield from branch.tables()


def _ids(table: Counter) -> np.ndarray:
    return np.frombuffer(b"".join(table), np.int32).reshape(-1, LONGEST)


def _counts(table: Counter) -> np.ndarray:
    return np.fromiter(table.values(), np.int64, len(table))


def _mixed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of some words and one more, from their hashes."""
    mixed = (before ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)


def _hash(word: bytes | str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(word))


class PhraseCounter:
    """The tries of one task, one for each language, for phrases of ``shortest`` to ``longest`` words.

    With ``pairs``, the bit map of frequent pairs, phrases end before a rare one.
    """

    def __init__(self, parts: int, shortest: int = 0, longest: int = LONGEST, pairs: np.ndarray | None = None) -> None:
        self.parts, self.sizes, self.pairs = parts, range(shortest, longest + 1), pairs
        self.tries: dict[str, Trie] = defaultdict(Trie)
        self._forget_words()

    def _forget_words(self) -> None:
        self.ids = defaultdict(count(1).__next__, {END: 0})
        self.hashes = np.zeros(1, np.uint64)

    def _hash_new_words(self) -> None:
        new = islice(reversed(self.ids), len(self.ids) - len(self.hashes))
        self.hashes = np.concatenate([self.hashes, np.array([xxhash.xxh64_intdigest(word) for word in new], np.uint64)[::-1]])

    def phrases_from(self, ids: np.ndarray, lang: str) -> np.ndarray:
        """The longest phrase that starts at each word but the last few; 0 ends a piece and fills phrases cut by it."""
        phrases = np.lib.stride_tricks.sliding_window_view(ids, LONGEST).copy()
        phrases[:, self.sizes[-1]:] = 0
        if self.pairs is not None:
            hashes = self.hashes[ids]
            slots = _mixed(_mixed(_hash(lang), hashes[:-1]), hashes[1:]) % np.uint64(PAIR_BITS)
            rare = self.pairs[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 0
            for k in range(1, LONGEST):
                phrases[rare[k - 1:len(phrases) + k - 1], k] = 0
        for k in range(1, LONGEST):
            phrases[phrases[:, k - 1] == 0, k] = 0
        return phrases[phrases[:, max(0, self.sizes[0] - 1)] > 0]

    def add(self, lang: str, texts: list[bytes]) -> Iterator[tuple]:
        """Count the phrases of some texts; runs that leave the tries meanwhile are returned."""
        text = END.join(texts).translate(_PIECES)
        carried, at = np.zeros(0, np.int32), 0
        while at < len(text):
            end = min((i for i in (text.find(b" ", at + SLICE), text.find(END, at + SLICE)) if i >= 0), default=len(text))
            words = text[at:end].replace(END, b" \xff ").split()
            ids = np.fromiter(map(self.ids.__getitem__, words), np.int32, len(words))
            self._hash_new_words()
            ids, at = np.concatenate([carried, ids]), end
            if at == len(text):
                ids = np.concatenate([ids, np.zeros(LONGEST - 1, np.int32)])
            if len(ids) >= LONGEST:
                self.tries[lang].add(self.phrases_from(ids, lang))
            carried = ids[-(LONGEST - 1):]
            if len(self.ids) > WORDS:
                yield from self.runs(0)
                words = list(self.ids)
                last = [words[i] for i in carried]
                self._forget_words()
                carried = np.array([self.ids[word] for word in last], np.int32)
                self._hash_new_words()
            elif sum(trie.size for trie in self.tries.values()) > TASK_SIZE:
                yield from self.runs(TASK_SIZE // 2)

    def runs(self, keep: int) -> Iterator[tuple]:
        """Take the largest subtrees out as runs until no more than ``keep`` phrases are left."""
        left = sum(trie.size for trie in self.tries.values())
        subtrees = [(branch.size, lang, way) for lang, trie in self.tries.items() for way, branch in (trie.branches or {None: trie}).items()]
        leaving = defaultdict(list)
        for size, lang, way in sorted(subtrees, key=lambda s: s[0], reverse=True):
            if left <= keep:
                break
            trie = self.tries[lang]
            leaving[lang].append(trie if way is None else trie.branches.pop(way))
            trie.size -= size
            left -= size
            if way is None:
                del self.tries[lang]
        words = list(self.ids) if leaving else []
        for lang, tries in leaving.items():
            tables = [table for trie in tries for table in trie.tables()]
            ids = np.concatenate([_ids(table) for table in tables])
            counts = np.concatenate([_counts(table) for table in tables])
            if len(ids):
                yield from self._sorted_run(lang, ids, counts, words)

    def _sorted_run(self, lang: str, ids: np.ndarray, counts: np.ndarray, words: list[bytes]) -> Iterator[tuple]:
        """A row for each prefix partition, with its phrases in order and how often each occurs."""
        used = np.zeros(len(words), bool)
        used[ids] = used[0] = True
        used = np.flatnonzero(used)
        names = pa.array([b"", *(words[i] for i in used[1:])], pa.large_binary())  # id 0 is no word, and comes first
        by_name = pc.sort_indices(names)
        names, used = names.take(by_name), used[by_name.to_numpy()]
        rank = np.zeros(len(words), np.int64)
        rank[used] = np.arange(len(used))
        ranks = rank[ids]
        order = np.lexsort([ranks[:, 3], ranks[:, 2] | ranks[:, 1] << 21 | ranks[:, 0] << 42])
        ranks, counts = ranks[order], counts[order]

        phrases, sums, parted, position = [], [], [], []
        starts = np.zeros(len(ranks), bool)
        starts[0] = True
        part = np.full(len(ranks), _hash(lang))
        for k in range(self.sizes[-1] + 1):
            if k:
                starts[1:] |= ranks[1:, k - 1] != ranks[:-1, k - 1]
                if k <= PREFIX:
                    part = _mixed(part, self.hashes[used[ranks[:, k - 1]]])
            if k not in self.sizes:
                continue
            first = np.flatnonzero(starts)
            total = np.add.reduceat(counts, first)
            present = ranks[first, k - 1] > 0 if k else np.ones(len(first), bool)
            first, total = first[present], total[present]
            columns = [names.take(pa.array(ranks[first, i])) for i in range(k)]
            joined = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary())) if k else pa.array([b""], pa.large_binary())
            phrases.append(joined)
            sums.append(total)
            parted.append((part[first] % np.uint64(self.parts)).astype(np.int64))
            position.append(first * (LONGEST + 1) + k)
        parted, position, sums = map(np.concatenate, (parted, position, sums))
        order = np.lexsort([position, parted])
        phrases = pa.concat_arrays(phrases).take(pa.array(order))
        parted, sums = parted[order], sums[order]
        ends = np.frombuffer(phrases.buffers()[1], np.int64)[: len(phrases) + 1]
        text = memoryview(phrases.buffers()[2])
        lengths = np.diff(ends).astype(np.uint32)
        cuts = [0, *(np.flatnonzero(np.diff(parted)) + 1), len(parted)]
        zstd = pa.Codec("zstd", compression_level=1)
        for a, b in zip(cuts, cuts[1:]):
            packed = (text[ends[a]:ends[b]], lengths[a:b].tobytes(), sums[a:b].tobytes())
            yield (lang, int(parted[a]), *(len(p).to_bytes(8, "little") + zstd.compress(p, asbytes=True) for p in packed))


def _unpacked(packed: bytes) -> pa.Buffer:
    return pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"))


def merged(runs: list[pa.Table]) -> pa.Table:
    """One row for each phrase of some runs, with the sum of its counts."""
    return pa.concat_tables(runs).group_by("phrase").aggregate([("n", "sum")]).rename_columns(["phrase", "n"])


def pair_map(pairs: DataFrame) -> np.ndarray:
    """The bit map of some phrases of two words, given with their place in it as ``slot``."""
    pieces = pairs.groupBy(F.expr("bitmap_bucket_number(slot + 1)").alias("piece")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot + 1))").alias("bits")).collect()
    found = np.zeros(PAIR_BITS // 8, np.uint8)
    for piece in pieces:
        start = (piece["piece"] - 1) * PIECE_BITS // 8
        found[start:start + PIECE_BITS // 8] = np.frombuffer(piece["bits"], np.uint8)
    return found


def pair_slot(lang: str, phrase: str) -> int:
    """The place of a phrase of two words in the bit map."""
    first, second = map(_hash, phrase.encode().split(b" "))
    with np.errstate(over="ignore"):
        return int(_mixed(_mixed(_hash(lang), first), second) % np.uint64(PAIR_BITS))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to four words that occurs ``least`` times in its language.

    ``docs`` has ``lang`` and ``text``, neither NULL. The empty phrase counts all words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PARTITION_BYTES + 1
    short = stored(_counted(docs, least, parts, 0, 2), "short_phrases")
    pairs = docs.sparkSession.sparkContext.broadcast(pair_map(short.where("slot IS NOT NULL")))
    longer = stored(_counted(docs, least, parts, 3, LONGEST, pairs), "long_phrases")
    return short.unionByName(longer).drop("slot")


def _counted(docs: DataFrame, least: int, parts: int, shortest: int, longest: int, pairs=None) -> DataFrame:
    """Frequent phrases of some sizes; pairs also have their ``slot`` in the bit map."""

    def rows(runs: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*runs), kinds)], ["lang", "part", "phrases", "lengths", "counts"])

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(parts, shortest, longest, pairs.value if pairs else None)
        for batch in batches:
            texts, sizes = defaultdict(list), Counter()
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                texts[lang].append(text)
                sizes[lang] += len(text)
                if sizes[lang] > SLICE:
                    if runs := list(counter.add(lang, texts.pop(lang))):
                        yield rows(runs)
                    sizes[lang] = 0
            for lang, some in texts.items():
                if runs := list(counter.add(lang, some)):
                    yield rows(runs)
        if runs := list(counter.runs(0)):
            yield rows(runs)
        pa.default_memory_pool().release_unused()

    def merge(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, waiting, size = None, [], 0
        for batch in runs:
            for lang, _, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                text, lengths, counts = map(_unpacked, packed)
                ends = np.concatenate([[0], np.cumsum(np.frombuffer(lengths, np.uint32), dtype=np.int64)])
                phrases = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), text])
                waiting.append(pa.table([phrases, pa.Array.from_buffers(pa.int64(), len(phrases), [None, counts])], ["phrase", "n"]))
                size += len(phrases)
                if size > 2 * waiting[0].num_rows + TASK_SIZE:
                    waiting = [merged(waiting)]
                    size = waiting[0].num_rows
        found = merged(waiting)
        found = found.filter(pc.greater_equal(found["n"], least))
        phrases = found["phrase"].to_pylist()
        slots = [pair_slot(lang, phrase.decode()) if phrase.count(b" ") == 1 else None for phrase in phrases]
        columns = [pa.array([lang] * len(phrases), pa.string()), pa.array([p.decode() for p in phrases], pa.string()),
                   found["n"].combine_chunks(), pa.array(slots, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n", "slot"])
        pa.default_memory_pool().release_unused()

    runs = docs.select("lang", "text").mapInArrow(count_phrases, RUN)
    return runs.groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, n long, slot long")

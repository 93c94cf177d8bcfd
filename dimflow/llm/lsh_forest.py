"""Join near-duplicate texts by n-gram Jaccard similarity, through a MinHash forest.

Each tree of the forest is a prefix trie of signatures, and texts with the same
prefix in a tree form a group. The longest prefixes are those with which all trees
together find a pair at the similarity limit with the target recall. From there a
matched prefix is shortened for as long as few texts share it: where texts are
unlike each other this finds almost every pair, and crowds keep their long prefixes.
Texts that share a longest prefix also agree on where it is shortened to, so that
no pair is lost by it. All pairs of a group are compared on their whole sets of n-grams.

Copies with the same words are one text to the join. A large group is cut into
blocks, and every two blocks are compared in a group of rows of their own, so its
work spreads over tasks. Only the number of links of each text and as many links
as connect it leave a comparison, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm import text_arrays as ta
from dimflow.llm.rows import stored, with_columns

#: Trees of the forest, and the lengths to which a prefix is shortened and from which.
_TREES, _SHORTEST, _DEPTH = 18, 4, 6
#: Texts that may share a prefix which is shortened to.
_FEW = 50
#: Texts, and runs of words in them, that a block of a group has on average at most.
_BLOCK_TEXTS, _BLOCK_RUNS = 250, 1 << 20
#: Columns of a table of texts by members that are multiplied at a time.
_TILE = 2048
#: Bits that mark texts with a candidate partner.
_BITS = 1 << 22


def _multipliers(n: int) -> np.ndarray:
    return ta.mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, firsts) of all runs of so many words; a shorter text has one with all its words."""
    _, _, firsts, hashes = ta.hashed_words(data, offsets)
    counts = np.diff(firsts)
    own = np.maximum(counts - words + 1, 1)
    starts = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(starts[-1]) + np.repeat(firsts[:-1] - starts[:-1], own)
    end = np.repeat(firsts[1:], own)
    hashes = np.append(hashes, np.zeros(words, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for j, by in enumerate(_multipliers(words)):
        total += np.where(at + j < end, hashes[at + j], np.uint64(0)) * by
    return ta.mix(total), starts


def _keyed_shingles(text: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(keys, hashes, firsts) for some texts at a time: a key for each text that is equal for equal words, and its shingles."""
    data, offsets = ta.text_buffer(text)
    for a, b in ta.slices(offsets):
        hashes, firsts = shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
        place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(firsts[:-1], np.diff(firsts)).astype(np.uint64)
        yield np.add.reduceat(ta.mix(hashes + place * np.uint64(0xD6E8FEB86659FD93)), firsts[:-1]), hashes, firsts


def prefix_lengths(similarity: float, recall: float) -> range:
    """From the shortest to the longest; with the latter the trees find a pair of that similarity with that probability."""
    fitting = [k for k in range(1, _DEPTH + 1) if 1 - (1 - similarity**k) ** _TREES >= recall]
    longest = max(fitting, default=1)
    return range(min(_SHORTEST, longest), longest + 1)


def tree_prefixes(text: pa.Array, words: int, lengths: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, sizes, prefixes): each text's key, its number of shingles, and hashes of its prefixes of each length in every tree."""
    keys, sizes, prefixes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros((0, _TREES * len(lengths)), np.uint64)]
    for own, hashes, firsts in _keyed_shingles(text, words):
        keys.append(own)
        sizes.append(np.diff(firsts))
        found = []
        for tree, by in enumerate(_multipliers(_TREES * _DEPTH).reshape(_TREES, _DEPTH)):
            total = np.full(len(own), tree, np.uint64)
            for length in range(1, lengths[-1] + 1):
                least = np.minimum.reduceat(hashes * by[length - 1] >> np.uint64(32), firsts[:-1])
                total = ta.mix(total + least * np.uint64(0x9E3779B97F4A7C15))
                if length in lengths:
                    found.append(total)
        prefixes.append(np.stack(found, axis=1))
    return np.concatenate(keys), np.concatenate(sizes), np.concatenate(prefixes)


def matched_prefixes(texts: DataFrame, lengths: range) -> DataFrame:
    """(key, size, longer, prefixes): each text's prefix in every tree, shortened while few texts share it.

    texts: (key, size, labels), with the hashes of ``tree_prefixes``; longer: by how
    many values each prefix exceeds the shortest length. A prefix is shortened to the
    first one that few texts share, so after the shortest ones only crowds are looked at.
    """
    trees, steps = F.sequence(F.lit(0), F.lit(_TREES - 1)), len(lengths)
    inside = texts.select("key", F.posexplode(F.transform(trees, lambda t: F.slice("labels", t * steps + 1, steps))).alias("tree", "labels"))
    crowds = texts.select("key", F.lit(0).alias("tree")).limit(0)
    for step in range(1, steps):
        at = inside.withColumn("prefix", F.element_at("labels", step))
        crowded = at.groupBy("prefix").count().where(F.col("count") > _FEW).select("prefix")
        inside = stored(at.join(crowded, "prefix").select("key", "tree", "labels"), "crowds")
        crowds = crowds.union(inside.select("key", "tree"))
    crowds = crowds.groupBy("key").agg(F.collect_list("tree").alias("crowds"))
    longer = F.transform(trees, lambda t: F.size(F.filter("crowds", lambda c: c == t)))
    longer = F.when(F.col("crowds").isNull(), F.array_repeat(F.lit(0), _TREES)).otherwise(longer)
    found = texts.join(crowds, "key", "left").select("key", "size", "labels", longer.alias("longer"))
    return found.select("key", "size", "longer", F.transform("longer", lambda n, t: F.get("labels", t * steps + n)).alias("prefixes"))


def _groups(texts: DataFrame) -> DataFrame:
    """(key, groups): the groups of two or more that each text is in, as (prefix, blocks); texts: (key, size, prefixes).

    Groups with the same members in several trees are one.
    """
    rows = texts.select("key", "size", F.explode("prefixes").alias("prefix"))
    sizes = rows.groupBy("prefix").agg(F.count("*").alias("n"), F.bit_xor("key").alias("who"), F.sum("size").alias("size")).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / _BLOCK_TEXTS, F.col("size") / _BLOCK_RUNS)).cast("int")
    groups = sizes.groupBy("n", "who").agg(F.min("prefix").alias("prefix"), F.max(blocks).alias("blocks"))
    return rows.join(groups, "prefix").groupBy("key").agg(F.collect_set(F.struct("prefix", "blocks")).alias("groups"))


def _sets(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(key, members): the distinct shingles of each text whose key is wanted.

    A table of ``_BITS`` bits, of one size for any input, tells tasks which
    texts can't be wanted, so that few others are hashed and moved.
    """
    bit = F.col("key").bitwiseAND(_BITS - 1)
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(31).cast("int"))
    marks = wanted.groupBy(F.shiftright(bit, 5).alias("word")).agg(F.bit_or(mark).alias("bits"))
    table = np.zeros(_BITS // 32, np.uint32)
    for word, bits in marks.collect():
        table[word] = bits

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, hashes, firsts in _keyed_shingles(batch.column(0), words):
                at = (keys & np.uint64(_BITS - 1)).astype(np.int64)
                chosen = np.flatnonzero(table[at >> 5] >> (at & 31).astype(np.uint32) & np.uint32(1))
                found = [np.unique(hashes[firsts[i] : firsts[i + 1]]).view(np.int64) for i in chosen]
                yield pa.RecordBatch.from_arrays([pa.array(keys[chosen].view(np.int64)), pa.array(found, pa.list_(pa.int64()))], ["key", "members"])

    return texts.mapInArrow(members, "key long, members array<long>").join(wanted, "key", "left_semi").dropDuplicates(["key"])


def _shared(values: np.ndarray, of_text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each text of ``left`` shares with each of ``right``; a text has a value once."""
    _, number, counts = np.unique(values, return_inverse=True, return_counts=True)
    repeated = counts > 1
    at = np.flatnonzero(repeated[number])
    column = (np.cumsum(repeated) - 1)[number[at]]
    order = np.argsort(column, kind="stable")
    column, text = column[order], of_text[at[order]]
    total = np.zeros((len(left), len(right)), np.float32)
    n = int(max(left.max(), right.max())) + 1
    for first in range(0, int(repeated.sum()), _TILE):
        low, high = np.searchsorted(column, [first, first + _TILE])
        table = np.zeros((n, min(_TILE, int(column[high - 1]) - first + 1)), np.float32)
        table[text[low:high], column[low:high] - first] = 1
        total += table[left] @ table[right].T
    return total


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column a row that links lead to, the same for all that links connect; -1 without a link."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if rows[start] < 0:
            rows[start] = start
            reached = np.array([start])
            while len(reached):
                new = np.flatnonzero(linked[reached].any(axis=0) & (columns < 0))
                columns[new] = start
                reached = np.flatnonzero(linked[:, new].any(axis=1) & (rows < 0))
                rows[reached] = start
    return rows, columns


def _links(texts: DataFrame, least: float) -> DataFrame:
    """(a, b, n): text a has n links in a comparison of blocks, and they connect it to b; texts: (key, groups, members).

    A pair that meets in several groups is counted in the first of them only.
    """
    group = F.explode("groups").alias("group")
    own = F.pmod(F.xxhash64("key"), F.col("group.blocks")).cast("int").alias("own")
    met = texts.select("key", F.col("groups.prefix").alias("prefixes"), "members", group).select("*", own)
    met = met.select("*", F.explode(F.sequence(F.lit(0), F.col("group.blocks") - 1)).alias("other"))
    met = met.select(F.col("group.prefix").alias("prefix"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "key", "prefixes", "members")

    def compare(table: pa.Table) -> pa.Table:
        keys, block = table["key"].to_numpy(), table["own"].to_numpy()
        prefix, low, high = (table[c][0].as_py() for c in ("prefix", "low", "high"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        a, b, n = keys[:0], keys[:0], keys[:0]
        if len(left) and len(right):
            members, prefixes = (table[c].combine_chunks() for c in ("members", "prefixes"))
            sizes, others = (x.value_lengths().to_numpy() for x in (members, prefixes))
            shared = _shared(members.flatten().to_numpy(), np.repeat(np.arange(len(keys)), sizes), left, right).astype(float)
            linked = shared / (sizes[left][:, None] + sizes[right] - shared) >= least
            others, of_text = prefixes.flatten().to_numpy(), np.repeat(np.arange(len(keys)), others)
            linked &= _shared(others[others < prefix], of_text[others < prefix], left, right) == 0
            if low == high:
                np.fill_diagonal(linked, False)
            rows, columns = _roots(linked)
            a, b, n = keys[left], keys[left][rows], linked.sum(axis=1)
            # within a block, each text is a row and a column, and its links count once
            a, b = np.append(a, keys[right]), np.append(b, keys[left][columns])
            n = np.append(n, linked.sum(axis=0) * (low != high))
            found = np.append(rows, columns) >= 0
            a, b, n = a[found], b[found], n[found]
        return pa.table([pa.array(a), pa.array(b), pa.array(n.astype(np.int64))], ["a", "b", "n"])

    return met.groupBy("prefix", "low", "high").applyInArrow(compare, "a long, b long, n long")


def components(links: DataFrame) -> DataFrame:
    """(key, root) for every key in links (a, b): the root is the same for all keys that links connect.

    Each round hangs every key under its smallest neighbour and goes on with the
    links between the keys above, until none is left.
    """
    roots = None
    links = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    while not links.isEmpty():
        above = stored(links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("key"), F.least("a", "b").alias("up")), "above")
        if roots is None:
            roots = above.withColumnRenamed("up", "root")
        else:
            moved = roots.join(above.withColumnRenamed("key", "root"), "root", "left")
            roots = stored(moved.select("key", F.coalesce("up", "root").alias("root")), "roots")
        links = links.join(above.select(F.col("key").alias("a"), F.col("up").alias("up_a")), "a")
        links = links.join(above.select(F.col("key").alias("b"), F.col("up").alias("up_b")), "b")
        links = stored(links.where("up_a != up_b").select(F.col("up_a").alias("a"), F.col("up_b").alias("b")).distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("key"), F.col("b").alias("root"))


def near_duplicate_classes(docs: DataFrame, text: str = "text", words: int = 5, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """docs with ``class_id``, equal for documents that links connect, and ``n_links``, the number of links of its text.

    A link joins two different texts whose sets of runs of ``words`` words have a
    Jaccard similarity of ``similarity`` or more. Words are compared without
    regard to the case of A-Z. Copies share a text, so they have the same class
    without a link. Texts shorter than a run are one run; NULL, empty and blank
    texts are copies of each other. A link at the limit is found with a
    probability of ``recall`` or more, and others more surely. Every row stays;
    columns class_id and n_links are replaced, and _key is reserved.
    """
    lengths = prefix_lengths(similarity, recall)

    def sign(batch: pa.RecordBatch) -> list[pa.Array]:
        keys, sizes, prefixes = tree_prefixes(batch.column(batch.schema.get_field_index("text")), words, lengths)
        ends = np.arange(len(keys) + 1, dtype=np.int32) * prefixes.shape[1]
        return [pa.array(keys.view(np.int64)), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends), pa.array(prefixes.view(np.int64).ravel()))]

    def key(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [keys for keys, _, _ in _keyed_shingles(batch.column(batch.schema.get_field_index(text)), words)]
        return [pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))]

    keyed = with_columns(docs.drop("class_id", "n_links"), "_key long", key)
    signed = with_columns(docs.select(F.col(text).alias("text")), "key long, size long, labels array<long>", sign)
    texts = stored(signed.select("key", "size", "labels").dropDuplicates(["key"]), "signatures")
    groups = stored(_groups(matched_prefixes(texts, lengths)), "groups")
    sets = _sets(docs.select(F.col(text).alias("text")), groups.select("key"), words)
    links = stored(_links(groups.join(sets, "key"), similarity), "links")
    degrees = links.groupBy(F.col("a").alias("_key")).agg(F.sum("n").alias("n_links"))
    classes = components(links).withColumnRenamed("key", "_key").join(degrees, "_key")
    joined = keyed.join(classes, "_key", "left")
    return joined.select(*docs.drop("class_id", "n_links").columns, F.coalesce("root", "_key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each_class(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The document with the lowest id of each class, without the class columns; docs: from ``near_duplicate_classes``.

    Rows without an id are kept only if no row of their class has one. Of several
    rows with the lowest id, one stays.
    """
    lowest = docs.groupBy(F.col("class_id").alias("_class")).agg(F.min(doc_id).alias("_lowest"))
    kept = docs.join(lowest, (docs["class_id"] == lowest["_class"]) & docs[doc_id].eqNullSafe(lowest["_lowest"])).drop("_class", "_lowest")
    # repeated ids are rare, and only then are whole rows moved again
    if kept.groupBy("class_id").count().where("count > 1").isEmpty():
        return kept.drop("class_id", "n_links")
    return kept.dropDuplicates(["class_id"]).drop("class_id", "n_links")

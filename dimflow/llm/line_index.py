"""Drop lines that many documents repeat, by probing a compact index of line counts.

Every distinct line of the corpus is a key of a minimal perfect hash, sharded by
the line's hash: each key has a slot of its own and no slot stays empty, so a
shard is two plain arrays (a short fingerprint and a count for each slot) and a
few bits a key to find the slot. Blocks of documents send the hashes of their
distinct lines to the shards, which answer with the frequent ones among them;
lines themselves are never joined or moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dimflow.llm import text_arrays as ta
from dimflow.llm.rows import BLOCK, in_blocks, release_memory

#: Blocks whose lines meet in one shard of the index.
_BLOCKS_A_SHARD = 32


class LineIndex:
    """A minimal perfect hash over 64-bit keys with a fingerprint and a count for each.

    Keys that share a slot with another at one level go on to the next level,
    which has a hash function of its own; a key's index is the rank of its slot
    among the taken ones.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """keys: distinct; counts: one for each key, kept up to 2**32 - 1."""
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.fingerprints = np.zeros(len(keys), np.uint16)
        self.counts = np.zeros(len(keys), np.uint32)
        left, base = np.arange(len(keys)), 0
        while len(left):
            slots = 2 * len(left) + 64
            slot = self._slots(keys[left], slots)
            taken = np.bincount(slot, minlength=slots) == 1
            bits = np.packbits(taken, bitorder="little")
            ranks = base + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]])
            self.levels.append((slots, bits, ranks))
            alone = taken[slot]
            index = self._rank(bits, ranks, slot[alone])
            self.fingerprints[index] = self._fingerprint(keys[left[alone]])
            self.counts[index] = np.minimum(counts[left[alone]], 2**32 - 1)
            base += int(alone.sum())
            left = left[~alone]

    def _slots(self, keys: np.ndarray, slots: int) -> np.ndarray:
        return self._level_slots(keys, len(self.levels) + 1, slots)

    @staticmethod
    def _level_slots(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        return (ta.mix(keys + np.uint64(level * 0xD1B54A32D192ED03 & (1 << 64) - 1)) % np.uint64(slots)).astype(np.int64)

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (ta.mix(~keys) >> np.uint64(48)).astype(np.uint16)

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, slot: np.ndarray) -> np.ndarray:
        below = bits[slot >> 3] & ((1 << (slot & 7)) - 1).astype(np.uint8)
        return ranks[slot >> 3] + np.bitwise_count(below)

    def count(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key; 0 for one that isn't in the index (but for one in 65,536 of these)."""
        found = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for level, (slots, bits, ranks) in enumerate(self.levels, 1):
            slot = self._level_slots(keys[left], level, slots)
            here = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
            index = self._rank(bits, ranks, slot[here])
            same = self.fingerprints[index] == self._fingerprint(keys[left[here]])
            found[left[here]] = np.where(same, self.counts[index], 0)
            left = left[~here]
        return found


def _line_keys(text: pa.ChunkedArray, min_chars: int) -> tuple[np.ndarray, ...]:
    """(data, starts, ends, firsts, hashes, counted) of all lines; counted: if the stripped line is long enough."""
    data, offsets = ta.text_buffer(text)
    parts, firsts = [], [np.zeros(1, np.int64)]
    for a, b in ta.slices(offsets):
        base = offsets[a]
        part, own = data[base : offsets[b]], offsets[a : b + 1] - base
        starts, ends, of_text = ta.lines(part, own)
        low, high = ta.strip(part, own, starts, ends)
        chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        parts.append((starts + base, ends + base, ta.hash_segments(part, low, high), chars[high] - chars[low] >= max(1, min_chars)))
        firsts.append(of_text[1:] + firsts[-1][-1])
    starts, ends, hashes, counted = (np.concatenate(x) for x in zip(*parts, strict=True))
    return data, starts, ends, np.concatenate(firsts), hashes, counted


def drop_repeated_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1, by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """docs without the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z. Lines shorter than ``min_chars`` characters (and empty
    ones) always stay. A line counts once for each document, every row being a
    document of its own, repeated rows too. Columns ``n_lines`` (before
    dropping) and ``n_dropped`` are added and replace columns of these names;
    ``_block`` is reserved. A NULL text has one empty line and stays NULL; a
    text that loses all its lines becomes empty.

    ``by`` names columns that, with the text, spread the rows over blocks.
    """
    dealt, blocks = in_blocks(docs.drop("n_lines", "n_dropped"), *by, text)
    shards = blocks // _BLOCKS_A_SHARD + 1

    def requests(table: pa.Table) -> pa.Table:
        release_memory()
        _, _, _, firsts, hashes, counted = _line_keys(table[text], min_chars)
        doc = np.repeat(np.arange(len(table)), np.diff(firsts))[counted]
        hashes = hashes[counted]
        order = np.lexsort((doc, hashes))
        hashes, doc = hashes[order], doc[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
        keys, counts = np.unique(hashes[new], return_counts=True)
        shard = keys % np.uint64(shards)
        found = [(int(s), keys[shard == s], counts[shard == s]) for s in np.unique(shard)]
        block = table[BLOCK][0].as_py()
        return pa.table({
            BLOCK: pa.array([block] * len(found), pa.int32()),
            "shard": pa.array([s for s, _, _ in found], pa.int32()),
            "keys": pa.array([k.tobytes() for _, k, _ in found], pa.binary()),
            "counts": pa.array([c.astype(np.uint32).tobytes() for _, _, c in found], pa.binary()),
        })

    def answers(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        keys, where = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()])
        index = LineIndex(keys, np.bincount(where, counts).astype(np.int64))
        return pa.table({BLOCK: table[BLOCK], "frequent": pa.array([k[index.count(k) >= min_docs].tobytes() for k in asked], pa.binary())})

    def rewrite(table: pa.Table, frequent: pa.Table) -> pa.Table:
        release_memory()
        data, starts, ends, firsts, hashes, counted = _line_keys(table[text], min_chars)
        repeated = np.frombuffer(b"".join(frequent["frequent"].to_pylist()), np.uint64)
        drop = counted & np.isin(hashes, repeated)
        dropped = np.concatenate([[0], np.cumsum(drop)])
        n_dropped = dropped[firsts[1:]] - dropped[firsts[:-1]]
        whole = data.tobytes()
        shorter = [b"\n".join([whole[starts[i] : ends[i]] for i in range(firsts[d], firsts[d + 1]) if not drop[i]]).decode() for d in np.flatnonzero(n_dropped)]
        column = table[text].combine_chunks() if isinstance(table[text], pa.ChunkedArray) else table[text]
        column = pc.replace_with_mask(column, pa.array(n_dropped > 0), pa.array(shorter, column.type))
        table = table.set_column(table.schema.get_field_index(text), text, column).drop_columns([BLOCK])
        return table.append_column("n_lines", pa.array(np.diff(firsts), pa.int64())).append_column("n_dropped", pa.array(n_dropped, pa.int64()))

    asked = dealt.groupBy(BLOCK).applyInArrow(requests, f"{BLOCK} int, shard int, keys binary, counts binary")
    found = asked.groupBy("shard").applyInArrow(answers, f"{BLOCK} int, frequent binary")
    schema = StructType(dealt.drop(BLOCK).schema.fields + StructType.fromDDL("n_lines long, n_dropped long").fields)
    return dealt.groupBy(BLOCK).cogroup(found.groupBy(BLOCK)).applyInArrow(rewrite, schema)

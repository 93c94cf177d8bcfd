"""Pack items into as few bins as possible by best fit, first locally and then up a tree.

Each partition packs its own items, largest first, into the fullest bin that
still has room. Bins that are nearly full are final. The others become items
themselves: they meet in fewer groups and are packed again, until one group
held them all or nothing fits together any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dimflow.sources.fs import workspace

#: Underfull bins that meet in one task.
_GROUP = 20_000


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each size, taken from the largest to the smallest."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: dict[int, list[int]] = {}
    rooms, count = 0, 0  # bit r of rooms: some bin has room for exactly r more
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if size > capacity:
            raise ValueError(f"an item of {size} doesn't fit into {capacity}")
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item], offsets[item] = chosen, capacity - room
        left = by_room.setdefault(room - size, [])
        if not left:
            rooms |= 1 << (room - size)
        left.append(chosen)
    return bins, offsets


def _packed(fill: np.ndarray, members: pa.StructArray, counts: np.ndarray, offsets: np.ndarray, capacity: int) -> pa.RecordBatch:
    """Pack items that hold ``counts`` members each, at ``offsets`` inside the item."""
    bins, at = best_fit(fill, capacity)
    of_member = np.repeat(bins, counts)
    order = np.argsort(of_member, kind="stable")
    held = pa.StructArray.from_arrays([members.take(pa.array(order)), pa.array((offsets + np.repeat(at, counts))[order], pa.int64())], ["item", "offset"])
    ends = np.concatenate([[0], np.cumsum(np.bincount(of_member, minlength=bins.max() + 1 if len(bins) else 0))]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(np.bincount(bins, fill).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), held)], ["fill", "members"])


def pack(items: DataFrame, size: str = "length", capacity: int = 2048, slack: int = 0) -> DataFrame:
    """items with ``sequence_id`` (of the bin) and ``offset`` (the place in it, without gaps).

    Bins with at most ``slack`` free places are final at once. Sizes from 1 to
    ``capacity`` are expected and a larger one is an error; a NULL size counts
    as 0. Columns named sequence_id or offset are replaced. An empty table gives
    an empty result, and repeated rows are packed one by one.
    """
    workspace(items.sparkSession)
    items = items.drop("sequence_id", "offset")
    member = StructType([StructField("item", items.schema), StructField("offset", LongType())])
    schema = f"fill long, members array<{member.simpleString()}>"

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and len(table):
            table = table.combine_chunks()
            sizes = table[size].fill_null(0).to_numpy().astype(np.int64)
            held = table.to_struct_array().combine_chunks()
            yield _packed(sizes, held, np.ones(len(sizes), np.int64), np.zeros(len(sizes), np.int64), capacity)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and len(table):
            bins = table["members"].combine_chunks()
            held = bins.flatten()
            yield _packed(table["fill"].to_numpy(), held.field("item"), bins.value_lengths().to_numpy(), held.field("offset").to_numpy(), capacity)

    bins = items.mapInArrow(first, schema).checkpoint()
    final = bins.where(F.col("fill") >= capacity - slack)
    open_bins = bins.where(F.col("fill") < capacity - slack)
    count = open_bins.count()
    while count > 1:
        groups = ceil(count / _GROUP)
        bins = open_bins.repartition(groups, F.xxhash64("fill", F.col("members")[0])).mapInArrow(again, schema).checkpoint()
        final = final.unionByName(bins.where(F.col("fill") >= capacity - slack))
        open_bins = bins.where(F.col("fill") < capacity - slack)
        before, count = count, open_bins.count()
        if groups == 1 or count > 0.99 * before:
            break
    placed = final.unionByName(open_bins).withColumn("sequence_id", F.monotonically_increasing_id())
    return placed.select("sequence_id", F.inline("members")).select("item.*", "sequence_id", "offset")

"""Versioned Parquet tables: keyed tables that stay readable while being replaced.

Plain Parquet cannot be overwritten by a plan that reads it, and an overwrite
that fails halfway leaves nothing behind. A table here is therefore a folder of
immutable snapshots::

    <table>/v000001_b1/part-*.parquet  _COMMITTED
    <table>/v000002_b2/...

Every write goes to a new snapshot folder; the ``_COMMITTED`` marker is created
only after Spark has finished the write, and readers take the newest committed
snapshot. An interrupted write is never visible and the previous state stays
readable. The optional tag after the sequence number records what produced the
snapshot (for example the load batch), which is how a restarted pipeline knows
which steps already completed. There is one writer per table.

A table of versions may be stored so that closed versions are written once: its
snapshots hold the current versions in ``is_closed=false`` and only the versions
that they closed themselves in ``is_closed=true``. The state is then the current part
of one snapshot and the closed parts up to it, back to the last one written anew.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.sources import fs

COMMIT_MARKER = "_COMMITTED"
# Markers of snapshots of versions: all versions written anew, or closed ones added to those of earlier snapshots.
ANEW, ADDED = "_COMMITTED_ANEW", "_COMMITTED_ADDED"
WITHDRAWN = "_WITHDRAWN"
_SNAPSHOT = re.compile(r"^v(\d{6,})(?:_(.+))?$")


class TableNotFound(Exception):
    """Nothing exists at the table location: the caller may start an initial load."""


class NotAKeyedTable(Exception):
    """Something exists at the location but it holds no committed snapshot."""


@dataclass(frozen=True)
class Snapshot:
    seq: int
    tag: str | None
    path: str
    marker: str | None

    @property
    def committed(self) -> bool:
        return self.marker is not None


def snapshots(spark: SparkSession, path: str) -> list[Snapshot]:
    """All snapshot folders of a table, oldest first, committed or not."""
    out = []
    entries = fs.list_dir(spark, path)
    done = fs.children(spark, f"{path}/*/{COMMIT_MARKER}*") if entries else {}
    for name, is_dir in entries:
        m = _SNAPSHOT.match(name)
        if is_dir and m:
            out.append(Snapshot(int(m.group(1)), m.group(2), f"{path}/{name}", max(done.get(name, ()), default=None)))
    return sorted(out, key=lambda s: s.seq)


def committed_tags(spark: SparkSession, path: str) -> set[str]:
    return {s.tag for s in snapshots(spark, path) if s.committed and s.tag is not None}


def latest_snapshot(spark: SparkSession, path: str, tag: str | None = None) -> Snapshot:
    """Newest committed snapshot, optionally the newest one carrying ``tag``.

    Raises TableNotFound when the location does not exist and NotAKeyedTable
    when it exists but holds no committed snapshot (a corrupt or foreign
    folder), so that only true absence can trigger an initial load.
    """
    if not fs.exists(spark, path):
        raise TableNotFound(path)
    done = [s for s in snapshots(spark, path) if s.committed and (tag is None or s.tag == tag)]
    if not done:
        what = f"snapshot tagged {tag!r}" if tag is not None else "committed snapshot"
        raise NotAKeyedTable(f"{path} holds no {what}")
    return done[-1]


def read_table(spark: SparkSession, path: str, tag: str | None = None) -> DataFrame:
    """Latest complete state of a keyed table (or of the snapshot with ``tag``)."""
    return spark.read.parquet(*_state_folders(spark, path, latest_snapshot(spark, path, tag)))


def _state_folders(spark: SparkSession, path: str, snapshot: Snapshot) -> list[str]:
    """The folders that together hold the state of a snapshot."""
    if snapshot.marker == COMMIT_MARKER:
        return [snapshot.path]
    found = fs.children(spark, f"{path}/*/is_closed=*")
    out = [f"{snapshot.path}/is_closed=false"] if "is_closed=false" in found.get(snapshot.path.rsplit("/", 1)[1], ()) else []
    for s in reversed([s for s in snapshots(spark, path) if s.committed and s.seq <= snapshot.seq]):
        if "is_closed=true" in found.get(s.path.rsplit("/", 1)[1], ()):
            out.append(f"{s.path}/is_closed=true")
        if s.marker == ANEW:
            break
    return out


def read_current_part(spark: SparkSession, path: str) -> DataFrame | None:
    """The current versions alone, or None if the table doesn't store them apart."""
    snapshot = latest_snapshot(spark, path)
    folder = f"{snapshot.path}/is_closed=false"
    return spark.read.parquet(folder) if snapshot.marker != COMMIT_MARKER and fs.exists(spark, folder) else None


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table, or None when nothing exists at ``path``.

    Any other problem (a folder without committed snapshots, unreadable files,
    permissions) raises instead of being taken for absence.
    """
    try:
        return read_table(spark, path)
    except TableNotFound:
        return None


def write_table(df: DataFrame, path: str, tag: str | None = None) -> str:
    """Store ``df`` as the new state of the table and return the snapshot folder.

    The snapshot number is one above every existing folder, committed or not,
    so an interrupted earlier write is never reused or overwritten.
    """
    snap_path = _next_snapshot(df.sparkSession, path, tag)
    df.write.mode("errorifexists").parquet(snap_path)
    fs.touch(df.sparkSession, f"{snap_path}/{COMMIT_MARKER}")
    return snap_path


def _next_snapshot(spark: SparkSession, path: str, tag: str | None) -> str:
    existing = snapshots(spark, path)
    seq = (existing[-1].seq if existing else 0) + 1
    return f"{path}/v{seq:06d}" + (f"_{tag}" if tag else "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from a folder of its own in the workspace: computed once, however often it is used."""
    path = fs.new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_versions(df: DataFrame, path: str, closed: Column, tag: str | None = None, added: bool = False) -> str:
    """Store versions as the next state, the ``closed`` ones apart from the current ones.

    With ``added``, ``df`` holds all current versions but only the newly closed
    ones; those that earlier snapshots closed stay where they are.
    """
    spark = df.sparkSession
    snap_path = _next_snapshot(spark, path, tag)
    df.withColumn("is_closed", F.coalesce(closed, F.lit(True))).write.mode("errorifexists").partitionBy("is_closed").parquet(snap_path)
    if not added and not fs.children(spark, f"{snap_path}/is_closed=*"):
        return write_table(df, path, tag)  # a table without rows needs its columns stored
    fs.touch(spark, f"{snap_path}/{ADDED if added else ANEW}")
    return snap_path


# Append-only tables written one micro-batch at a time.
#
# ``<table>/mb000000012-<attempt>/`` holds the rows of streaming micro-batch 12;
# its ``_COMMITTED`` marker makes it visible. A micro-batch replayed after a
# failure finds its committed folder and writes nothing, or, when the earlier
# attempt never committed, writes a fresh attempt folder; uncommitted attempts
# are never read. A part can be withdrawn, after which it is neither read nor
# written again.
_PART = re.compile(r"^mb(\d{9,})-[0-9a-f]+$")


def committed_parts(spark: SparkSession, path: str, withdrawn: bool = False) -> dict[int, str]:
    """Folders of the committed parts by micro-batch, on request also of those withdrawn later."""
    out = {}
    if not fs.exists(spark, path):
        return out
    for name, markers in fs.children(spark, f"{path}/*/_*").items():
        m = _PART.match(name)
        if m and COMMIT_MARKER in markers and (withdrawn or WITHDRAWN not in markers):
            out[int(m.group(1))] = f"{path}/{name}"
    return out


def withdraw_part(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Take a committed part out of the table by one marker; False if it isn't in there (any more)."""
    part = committed_parts(spark, path).get(batch_id)
    if part:
        fs.touch(spark, f"{part}/{WITHDRAWN}")
    return part is not None


def append_part(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> bool:
    """Commit ``df`` as micro-batch ``batch_id`` of an append-only table; False if it was already committed.

    ``partition_by`` names a column whose values get folders of their own within the part.
    """
    spark = df.sparkSession
    if batch_id in committed_parts(spark, path, withdrawn=True):
        return False
    part = f"{path}/mb{batch_id:09d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(part)
    fs.touch(spark, f"{part}/{COMMIT_MARKER}")
    return True


def read_parts(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """All committed micro-batches of an append-only table (optionally only those before ``before``)."""
    parts = [p for b, p in sorted(committed_parts(spark, path).items()) if before is None or b < before]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)

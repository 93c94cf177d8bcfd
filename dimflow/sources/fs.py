"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work for any store Spark can write to (local disk, HDFS, object stores),
because they go through the same Hadoop configuration as the Parquet writer.
Only metadata operations live here: existence checks, listings and empty
marker files. Data always moves through Spark.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) for every entry of a folder; empty if it does not exist."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def files_below(spark: SparkSession, path: str) -> list[str]:
    """Every file under a folder, or the file itself; names that start with ``_`` or ``.`` are left out, as Spark does."""
    p, fs = _jvm_path(spark, path)
    found, out = fs.listFiles(p, True), []
    while found.hasNext():
        file = found.next().getPath()
        if not file.getName().startswith(("_", ".")):
            out.append(file.toString())
    return sorted(out)


def first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """The beginning of a file."""
    p, fs = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def glob_parents(spark: SparkSession, pattern: str) -> set[str]:
    """Names of the folders holding a file that matches ``pattern`` (one listing call)."""
    p, fs = _jvm_path(spark, pattern)
    found = fs.globStatus(p)
    return {s.getPath().getParent().getName() for s in found} if found is not None else set()


def file_versions(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """(path, length, modification time) of a file, or of the files of a folder: different once any of them changed."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return ()
    files = fs.listStatus(p)
    return tuple(sorted((f.getPath().toString(), int(f.getLen()), int(f.getModificationTime())) for f in files))


def children(spark: SparkSession, pattern: str) -> dict[str, set[str]]:
    """Names of the files and folders that match ``pattern``, by the name of their folder (one listing call)."""
    p, fs = _jvm_path(spark, pattern)
    out: dict[str, set[str]] = {}
    for s in fs.globStatus(p) or ():
        out.setdefault(s.getPath().getParent().getName(), set()).add(s.getPath().getName())
    return out


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    p, fs = _jvm_path(spark, path)
    fs.create(p, False).close()


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _jvm_path(spark, path)
    fs.mkdirs(p)


def workspace(spark: SparkSession) -> str:
    """Shared folder for intermediate and stored tables.

    This is the session's ``spark.checkpoint.dir``, which on a cluster names a
    folder every executor can reach. Only a local-mode session without that
    setting gets a fresh temporary folder of its own; on a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current
        elif sc.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="dimflow-")
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for dimflow tables")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run has used, under the workspace."""
    return f"{workspace(spark)}/dimflow/{name}-{uuid.uuid4().hex[:12]}"

"""Raw file readers and the curated-table Parquet sink."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dimflow.sources import fs
from dimflow.sources.landing import one_json_array


#: Longest header line that is told apart from others.
HEADER_BYTES = 1 << 16
#: Text that stands for no field's value: a field is NULL only if it is empty and unquoted.
NO_VALUE = "\0"


def header_line(spark: SparkSession, file: str) -> str:
    """A file's first line, read without the rest of the file."""
    start = fs.first_bytes(spark, file, HEADER_BYTES).removeprefix(b"\xef\xbb\xbf")
    return start.splitlines()[0].decode("utf-8", "replace") if start else ""


def read_csv(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Header CSV as all-string columns named by the header.

    Each file is read by its own header, so columns may be in another order or
    missing (NULL) in some files; a file without one of the ``required`` columns
    fails the read. An empty field is NULL, a quoted empty one is an empty text,
    and a doubled quote inside a quoted field is one quote; values are not trimmed.
    """
    files = fs.files_below(spark, path)
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: header_line(spark, file), files))
    groups: dict[str, list[str]] = {}
    for file, header in zip(files, headers):
        groups.setdefault(header, []).append(file)
    options = {"header": True, "inferSchema": False, "escape": '"', "multiLine": True, "nullValue": NO_VALUE,
               "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    tables = []
    for header, some in sorted(groups.items()):
        table = spark.read.options(**options).csv(some) if header else spark.createDataFrame([], StructType())
        if absent := {c.lower() for c in required} - {c.lower() for c in table.columns}:
            raise ValueError(f"no column {', '.join(sorted(absent))} in {some[0]}")
        tables.append(table)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables) if tables else spark.createDataFrame([], StructType())


def read_json_array(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Files holding one JSON array of objects each, one row per element, with string columns.

    A file that holds anything else fails the read instead of yielding no or
    NULL rows, so a broken delivery can never replace a curated table.
    """
    element = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    rows = one_json_array(F.regexp_replace("value", "^\ufeff", ""), element)
    broken = F.raise_error(F.concat(F.lit("not one JSON array of objects: "), F.col("_metadata.file_path")))
    return files.select(F.inline(F.coalesce(rows, broken.cast(ArrayType(element)))))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Plain Parquet write that replaces whatever is at ``path``.

    For tables that must stay readable while being replaced, use the
    versioned store in :mod:`dimflow.sources.tables` instead.
    """
    df.write.mode("overwrite").parquet(path)

"""Helpers that carry whole rows through functions on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimflow.sources.fs import new_run_dir

BLOCK = "_block"


def release_memory() -> None:
    """Give what Arrow and numpy have freed back to the system, as a Python worker lives on and shares its executor's memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_columns(df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """df and the columns that ``compute`` gives for each batch of rows.

    ``added`` names them with their types, as in "score double, n long". Columns
    of df that already have one of these names are replaced.
    """
    new = StructType.fromDDL(added)
    kept = df.drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], [*batch.schema.names, *new.names])
            release_memory()

    return kept.mapInArrow(run, StructType(kept.schema.fields + new.fields))


def in_blocks(df: DataFrame, *by: str, rows: int = 3000) -> tuple[DataFrame, int]:
    """df with a block number for each row, and the number of blocks.

    Blocks are dealt by a hash of the columns ``by`` and hold about ``rows``
    rows each, however large the table is, so that one fits in a task's memory.
    """
    blocks = max(1, ceil(df.count() / rows))
    return df.withColumn(BLOCK, F.pmod(F.xxhash64(*by), F.lit(blocks)).cast("int")), blocks


def stored(df: DataFrame, name: str) -> DataFrame:
    """df as a Parquet table in the shared workspace: computed once, and still there when an executor is lost."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)

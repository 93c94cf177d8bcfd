"""Ingest delivered files exactly once, as they arrive.

A file stream over the landing folder feeds ``foreachBatch``. The stream's
checkpoint records which files were taken; each micro-batch drops records
already ingested (by record key, against the committed micro-batches before
it) and commits the rest as its own folder of the raw table. A micro-batch
replayed after a stop is recognised by its id and writes nothing twice, so
stopping anywhere and restarting from the checkpoint gives the same raw table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimflow.sources.tables import append_part, read_parts


def new_records(batch: DataFrame, ingested: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Records of ``batch`` not yet in ``ingested``, one per key.

    Only the ingested rows whose first key occurs in the batch are compared,
    so a micro-batch of a few files reads few row groups of the raw table.
    """
    # records are dealt out first, so that they are sorted once and not also before the shuffle
    fresh = batch.repartition(*keys).dropDuplicates(list(keys))
    touched = batch.select(keys[0]).distinct()
    seen = ingested.join(touched, keys[0], "left_semi").select(*keys)
    return fresh.join(seen, list(keys), "left_anti").select(*batch.columns)


def ingest_once(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    raw_table: str,
    checkpoint: str,
    keys: Sequence[str] = ("file_id", "line_no"),
    files_per_trigger: int | None = None,
) -> None:
    """Process every file now in ``landing_dir`` (available-now trigger) and return when done."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        ingested = read_parts(spark, raw_table, schema, before=batch_id)
        append_part(new_records(batch, ingested, list(keys)), raw_table, batch_id)

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def ingested(spark: SparkSession, raw_table: str, schema: StructType) -> DataFrame:
    """The raw table: every committed micro-batch."""
    return read_parts(spark, raw_table, schema)

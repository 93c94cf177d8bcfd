"""Maintain a Type 2 dimension from a feed read as a stream.

Rows of one load batch may arrive over several days. Every micro-batch's new
records (a file delivered twice adds nothing) are first committed to a
staging table; then each staged load batch that is
complete and not yet applied is curated and applied to the stored dimension,
in batch order. A batch is complete once the stream has seen a delivery at or
after its close time (load time plus the delivery window), or when the caller
declares the input finished. Applied batches are recorded as the dimension's
snapshot tags, so a restart never applies a batch twice, and rows arriving
for a batch that was already applied stop the job instead of being lost or
applied out of order.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimflow.operators.curate import CurationSpec, curate
from dimflow.operators.scd2 import Scd2Spec
from dimflow.plans import property_sales as ps
from dimflow.plans.history import apply_batch, batch_tag
from dimflow.sources.tables import append_part, committed_parts, committed_tags, read_parts
from dimflow.streaming.ingest import new_records

DELIVERY_WINDOW = timedelta(days=4)


class LateDelivery(Exception):
    """Rows arrived for a load batch that has already been applied."""


def applied_batches(spark: SparkSession, dim_table: str) -> set[int]:
    return {int(t[1:]) for t in committed_tags(spark, dim_table) if t.startswith("b") and t[1:].isdigit()}


def apply_complete_batches(
    spark: SparkSession,
    staging: str,
    schema: StructType,
    dim_table: str,
    curation: CurationSpec,
    spec: Scd2Spec,
    clock: Callable[[int], datetime] = ps.load_clock,
    as_of: Callable[[int], date] = ps.load_day,
    window: timedelta = DELIVERY_WINDOW,
    end_of_input: bool = False,
) -> list[int]:
    """Apply, in order, every staged batch that is complete and not yet applied; returns the batches applied."""
    staged = read_parts(spark, staging, schema)
    batches = sorted(int(r["batch_no"]) for r in staged.select("batch_no").distinct().collect())
    if not batches:
        return []
    closed = staged.agg(
        *[(F.max("delivered_at") >= F.lit(clock(b) + window)).alias(f"closed_{b}") for b in batches]
    ).first()
    done = applied_batches(spark, dim_table)
    out = []
    for b in batches:
        if b in done:
            continue
        if done and b < max(done):
            raise LateDelivery(f"batch {b} arrived after batch {max(done)} was applied")
        if not (end_of_input or closed[f"closed_{b}"]):
            break
        rows = staged.where(F.col("batch_no") == F.lit(b))
        apply_batch(spark, dim_table, curate(rows, curation, clock(b)), spec, as_of(b), batch_tag(b))
        done.add(b)
        out.append(b)
    return out


def maintain_dimension_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    staging: str,
    dim_table: str,
    checkpoint: str,
    curation: CurationSpec,
    spec: Scd2Spec,
    end_of_input: bool = False,
    clock: Callable[[int], datetime] = ps.load_clock,
    as_of: Callable[[int], date] = ps.load_day,
    window: timedelta = DELIVERY_WINDOW,
    keys: tuple[str, ...] = ("file_id", "line_no"),
) -> None:
    """Stage every file now in ``landing`` and apply the batches that became complete (available-now trigger)."""
    stream = spark.readStream.schema(schema).parquet(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in committed_parts(spark, staging):
            fresh = new_records(batch, read_parts(spark, staging, schema, before=batch_id), list(keys)).persist()
            done = applied_batches(spark, dim_table)
            arriving = {int(r["batch_no"]) for r in fresh.select("batch_no").distinct().collect()}
            late = arriving & done
            if late:
                raise LateDelivery(f"new rows arrived for applied batches {sorted(late)}")
            append_part(fresh, staging, batch_id)
            fresh.unpersist()
        apply_complete_batches(spark, staging, schema, dim_table, curation, spec, clock, as_of, window)

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if end_of_input:
        apply_complete_batches(spark, staging, schema, dim_table, curation, spec, clock, as_of, window, end_of_input=True)

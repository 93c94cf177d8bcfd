"""Keep the latest version of every sale current while deliveries stream in.

Each micro-batch is curated (renamed, NULL ids dropped) and appended as a part of
its own; earlier parts are neither read nor rewritten. Reading keeps, per
``transaction_id``, the row of the highest load batch and within one batch the
curation survivor, so the result does not depend on arrival order. A replayed
micro-batch finds its part committed and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimflow.operators.curate import rename, require_keys
from dimflow.operators.merge import latest_per_key
from dimflow.plans import property_sales as ps
from dimflow.plans.sales_jobs import batch_clock
from dimflow.sources.tables import append_part, committed_parts


def curated_sales(rows: DataFrame) -> DataFrame:
    """Raw sale rows renamed, NULL ids dropped and stamped with their batch's load time."""
    spec = ps.TRANSACTIONS
    out = require_keys(rename(rows, spec.renames), spec.keys)
    return out.select(*spec.columns, batch_clock(F.col("batch_no")).alias("updated_date"))


def upsert_sales_stream(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str) -> None:
    """Append every sale file now in ``landing`` to ``table`` (available-now trigger) and return when done."""
    stream = spark.readStream.schema(schema).parquet(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_part(latest_sales(curated_sales(batch)), table, batch_id)

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def latest_sales(rows: DataFrame) -> DataFrame:
    """Per transaction id: the latest load time, then the curation survivor order."""
    return latest_per_key(rows, ["transaction_id"], "updated_date", ps.TRANSACTIONS.order_by)


def latest_sales_table(spark: SparkSession, table: str) -> DataFrame:
    """The upserted state: one row for each sale over all micro-batches taken so far."""
    return latest_sales(spark.read.parquet(*committed_parts(spark, table).values()))

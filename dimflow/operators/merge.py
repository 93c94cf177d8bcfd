"""Key-based merges: semi joins and the keyed upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def restrict_to_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other``, each once however many matches (a left semi join)."""
    return df.join(other.select(*keys), list(keys), "left_semi").select(*df.columns)


def latest_per_key(batch: DataFrame, key: Sequence[str], order_col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest ``order_col``, then the smallest ``tiebreak`` values (NULLs last)."""
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*key).orderBy(*order)
    return batch.withColumn("_upsert_rank", F.row_number().over(w)).where("_upsert_rank = 1").drop("_upsert_rank")


def upsert(
    stored: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    order_col: str,
    tiebreak: Sequence[str] = (),
    unique: bool = False,
) -> DataFrame:
    """Merged state of a keyed table.

    Incoming rows replace stored rows with the same key (even when equal),
    other incoming rows are inserted and untouched stored rows stay. Within
    the batch the greatest ``order_col`` wins, then ``tiebreak``. The result is
    ``stored ANTI JOIN batch ∪ batch``; write it as a new snapshot, never over
    the files it reads. ``unique=True`` states that the batch already holds
    each key once, which saves the ranking shuffle. Batches grow like the table, so
    their keys are shuffled and never collected on the driver to be broadcast.
    """
    incoming = batch if unique else latest_per_key(batch, key, order_col, tiebreak)
    if stored is None:
        return incoming
    kept = stored.join(incoming.select(*key).hint("merge"), list(key), "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))

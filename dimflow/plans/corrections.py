"""Corrections of stored histories: a delivery that comes late, a delivery withdrawn, ids spelled in several ways.

A history is corrected by replaying the deliveries of the entities concerned, and of
no others. All deliveries of one entity are folded in order within one row; there is
one for each load batch, so a row stays small. Versions that come out as they were
stored keep their keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.columns import CLOSED, CURRENT, OPEN_END, any_differs
from dimflow.operators.keys import assign_keys, max_key_value
from dimflow.operators.scd2 import Scd2Spec
from dimflow.plans import property_sales as ps
from dimflow.plans.deliveries import curated_deliveries
from dimflow.plans.history import batch_tag, build_history, dimension_after
from dimflow.plans.sales_jobs import batch_clock, incremental_fact_sql, maintain_fact, read_fact
from dimflow.sources import fs
from dimflow.sources.tables import committed_tags, read_table, withdraw_part, write_table, write_versions


def replayed(deliveries: DataFrame, spec: Scd2Spec) -> DataFrame:
    """All versions, without surrogate keys, that some curated deliveries open when applied in order of ``batch_no``."""
    values = spec.tracked + spec.carried
    row = F.struct("batch_no", *values)
    entities = deliveries.groupBy(*spec.natural_keys).agg(F.array_sort(F.collect_list(row)).alias("sent"))

    def take(versions: Column, sent: Column) -> Column:
        last = F.get(versions, F.size(versions) - 1)
        opens = (F.size(versions) == 0) | any_differs([(sent[c], last[c]) for c in spec.tracked], spec.null_safe)
        return F.when(opens, F.concat(versions, F.array(sent))).otherwise(versions)

    versions = entities.withColumn("versions", F.aggregate("sent", F.slice("sent", 1, 0), take))
    opened = versions.select(*spec.natural_keys, "versions", F.posexplode("versions").alias("place", "version"))
    end = batch_clock(F.get("versions", F.col("place") + 1).batch_no).cast("date")
    return opened.select(
        *spec.natural_keys, *[F.col("version")[c].alias(c) for c in values],
        batch_clock(F.col("version.batch_no")).cast("date").alias("start_date"),
        F.coalesce(end, F.lit(OPEN_END).cast("date")).alias("end_date"),
        F.when(end.isNull(), CURRENT).otherwise(CLOSED).alias("is_current"),
    )


def with_corrected(stored: DataFrame, versions: DataFrame, replaced: DataFrame, spec: Scd2Spec) -> DataFrame:
    """``stored`` with ``versions`` in place of those of the entities in ``replaced``.

    A version stored before under the same id and start date keeps its key; the
    others get keys above all in use.
    """
    same = [*spec.natural_keys, "start_date"]
    keyed = versions.join(stored.select(*same, spec.surrogate_key), same, "left").checkpoint()
    new = assign_keys(keyed.where(F.col(spec.surrogate_key).isNull()).drop(spec.surrogate_key), spec.surrogate_key, same,
                      max_key_value(stored, spec.surrogate_key))
    kept = stored.join(replaced, list(spec.natural_keys), "left_anti")
    known = keyed.where(F.col(spec.surrogate_key).isNotNull())
    return kept.select(*spec.columns).unionByName(known.select(*spec.columns)).unionByName(new.select(*spec.columns))


def apply_late_batch(spark: SparkSession, path: str, feed: DataFrame, dimension: str, batch: int) -> str:
    """Work a batch of ``feed`` into a stored dimension that already has later ones; applied again, it changes nothing."""
    feed_name, spec = ps.DIMENSIONS[dimension]
    if batch_tag(batch) not in committed_tags(spark, path):
        deliveries = curated_deliveries(feed, ps.CURATION[feed_name])
        touched = deliveries.where(F.col("batch_no") == batch).select(*spec.natural_keys)
        versions = replayed(deliveries.join(touched, list(spec.natural_keys), "left_semi"), spec)
        corrected = with_corrected(read_table(spark, path), versions, touched, spec)
        write_versions(corrected, path, F.col("is_current") != CURRENT, batch_tag(batch))
    return path


def history_with_late_batch(spark: SparkSession, source_dir: str, late: int = 3) -> DataFrame:
    """The property history after all batches, of which one came last."""
    feed = ps.read_feed(spark, source_dir, ps.LISTING_FEED)
    path = fs.new_run_dir(spark, "dim_property_late")
    on_time = [b for b in ps.feed_batches(feed) if b != late]
    build_history(spark, feed, ps.PROPERTIES, ps.DIM_PROPERTY, path, on_time)
    return read_table(spark, apply_late_batch(spark, path, feed, "property", late))


def fact_without_batch(spark: SparkSession, source_dir: str, wrong: int = 4) -> DataFrame:
    """The maintained fact after a sales delivery was taken back out.

    Each delivery is a part of its own, and a withdrawn part is skipped from then
    on, so the rows that it had replaced return.
    """
    path = maintain_fact(spark, source_dir, fs.new_run_dir(spark, "fact_withdrawn"))
    withdraw_part(spark, path, wrong)
    return read_fact(spark, path)


def clean_id(column: str) -> Column:
    """An id without spaces and tabs around it, in capital letters (A to Z only)."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.btrim(F.col(column), F.lit(" \t")), letters, letters.upper())


def merge_spellings(spark: SparkSession, path: str, feed: DataFrame, batches: Iterable[int]) -> str:
    """Correct a stored property history so that ids with the same clean form are one property.

    The replaced ids are listed with their clean form in the table ``<path>_replaced``.
    Merged again, nothing changes.
    """
    spec, tag = ps.DIM_PROPERTY, "merged"
    if tag in committed_tags(spark, path):
        return path
    stored = read_table(spark, path)
    named = stored.select("property_id", clean_id("property_id").alias("clean_id")).distinct()
    replaced = named.where(F.col("property_id") != F.col("clean_id"))
    write_table(replaced, f"{path}_replaced", tag)
    merged = replaced.select(F.col("clean_id").alias("property_id")).distinct()

    feed = feed.where(F.col("batch_no").isin(list(batches))).withColumn("propertyId", clean_id("propertyId"))
    deliveries = curated_deliveries(feed, ps.PROPERTIES).join(merged, "property_id", "left_semi")
    gone = named.join(merged.withColumnRenamed("property_id", "clean_id"), "clean_id", "left_semi").select("property_id")
    corrected = with_corrected(stored, replayed(deliveries, spec), gone, spec)
    write_versions(corrected, path, F.col("is_current") != CURRENT, tag)
    return path


def history_with_merged_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The property history after all batches, with differently spelled ids of one property merged."""
    path = fs.new_run_dir(spark, "dim_property_merged")
    write_table(dimension_after(spark, source_dir, "property"), path)
    feed = ps.read_feed(spark, source_dir, ps.LISTING_FEED)
    return read_table(spark, merge_spellings(spark, path, feed, ps.feed_batches(feed)))


# Reference SQL (DuckDB): the fact without the sales of batch 4.
FACT_WITHOUT_BATCH_SQL = incremental_fact_sql([1, 2, 3, 5, 6])

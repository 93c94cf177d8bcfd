"""Dimension histories: apply every delivery of a feed, in batch order, to a stored dimension.

The dimension is stored between batches as a versioned table whose snapshots
are tagged with the batch that produced them (``b1``, ``b2`` …). The tags are the
progress record: a restarted build skips the batches already committed, a
batch is never applied twice, and the state after any batch ``k`` stays
readable as the snapshot tagged ``bk``.

Within one Spark application, a build of the same source folder and variant is
reused by later queries instead of being rebuilt, as long as the feed's files
stay as they were.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.columns import CURRENT
from dimflow.operators.curate import CurationSpec, curate
from dimflow.operators.keys import max_key_value
from dimflow.operators.scd2 import Scd2Spec, scd2_apply
from dimflow.plans import property_sales as ps
from dimflow.plans.concurrency import run_concurrently
from dimflow.sources import fs
from dimflow.sources.tables import committed_tags, read_current_part, read_table, read_table_if_exists, write_versions


def batch_tag(batch: int) -> str:
    return f"b{batch}"


def apply_batch(
    spark: SparkSession, table_path: str, curated: DataFrame, spec: Scd2Spec, as_of: date, tag: str
) -> str:
    """Apply one curated batch to the dimension stored at ``table_path`` and commit the new state.

    Only a truly absent table starts an initial load; any other read problem
    raises. Reapplying a batch whose rows equal the current versions changes
    nothing. Versions that an earlier batch closed are neither read nor written.
    """
    stored = read_table_if_exists(spark, table_path)
    current = None if stored is None else read_current_part(spark, table_path)
    highest = max_key_value(stored, spec.surrogate_key)
    state = scd2_apply(stored if current is None else current, curated, spec, as_of, highest)
    return write_versions(state, table_path, F.col("is_current") != CURRENT, tag, added=current is not None)


def build_history(
    spark: SparkSession,
    feed: DataFrame,
    curation: CurationSpec,
    spec: Scd2Spec,
    table_path: str,
    batches: Iterable[int] | None = None,
    clock: Callable[[int], datetime] = ps.load_clock,
    as_of: Callable[[int], date] = ps.load_day,
) -> str:
    """Curate and apply each batch of ``feed`` in order (default: all it holds); resume from the last committed batch."""
    batches = ps.feed_batches(feed) if batches is None else list(batches)
    done = committed_tags(spark, table_path)
    for i, b in enumerate(batches):
        if batch_tag(b) in done:
            continue
        later = [x for x in batches[i + 1:] if batch_tag(x) in done]
        if later:
            raise RuntimeError(f"batch {later[0]} of {table_path} was applied before batch {b}")
        curated = curate(ps.batch_rows(feed, b), curation, clock(b))
        apply_batch(spark, table_path, curated, spec, as_of(b), batch_tag(b))
    return table_path


_BUILT: dict[tuple, object] = {}
_LOCKS: dict[tuple, threading.RLock] = {}


def _lock(*of) -> threading.RLock:
    """One lock for each stored table, so that different ones are built side by side."""
    return _LOCKS.setdefault(of, threading.RLock())


def _memo_key(spark: SparkSession, source_dir: str, feeds: Iterable[str], *variant) -> tuple:
    """What a stored build depends on: the application, the feeds' files as they are now, and its variant."""
    files = tuple(fs.file_versions(spark, f"{source_dir.rstrip('/')}/{feed}.parquet") for feed in feeds)
    return (spark.sparkContext.applicationId, files, *variant)


def stored_once(spark: SparkSession, source_dir: str, feeds: Iterable[str], name: str, build: Callable[[], str]) -> str:
    """The path of a table that ``build`` stores from some feeds, built again only when their files have changed."""
    key = _memo_key(spark, source_dir, feeds, name)
    with _lock(key):
        if key not in _BUILT:
            _BUILT[key] = build()
        return _BUILT[key]


def forget_builds() -> None:
    """Drop the in-process record of stored builds (the tables themselves stay)."""
    _BUILT.clear()


def dimension_after(
    spark: SparkSession, source_dir: str, dimension: str, batch: int | None = None, null_safe: bool = False, carried: tuple = ()
) -> DataFrame:
    """The stored dimension as it stood after load batch ``batch`` (None: the last one delivered), all versions.

    Only this dimension's feed is read, and only up to that batch; a later call
    for a later batch goes on from there. ``carried`` names further columns to
    take along.
    """
    feed_name, spec = ps.DIMENSIONS[dimension]
    spec = spec.with_null_safe(null_safe).with_carried(*carried)
    feed = ps.read_feed(spark, source_dir, feed_name)
    with _lock(source_dir, dimension, null_safe, carried):
        key = _memo_key(spark, source_dir, [feed_name], "batches")
        if key not in _BUILT:
            _BUILT[key] = ps.feed_batches(feed)
        batches = _BUILT[key]
        batch = batches[-1] if batch is None else batch
        path = stored_once(spark, source_dir, [feed_name], f"{dimension} {null_safe} {carried}", lambda: fs.new_run_dir(spark, f"dim_{dimension}"))
        done = _memo_key(spark, source_dir, [feed_name], path, batch)
        if done not in _BUILT:
            build_history(spark, feed, ps.CURATION[feed_name], spec, path, [b for b in batches if b <= batch])
            _BUILT[done] = path
    return read_table(spark, path, tag=batch_tag(max(b for b in batches if b <= batch)))


def dimensions_after(spark: SparkSession, source_dir: str, batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The property and the broker dimension after a load batch, built side by side."""
    return tuple(run_concurrently([
        lambda dimension=dimension: dimension_after(spark, source_dir, dimension, batch) for dimension in ("property", "broker")
    ]))


def curated(spark: SparkSession, source_dir: str, feed_name: str, batch: int) -> DataFrame:
    """Curated rows of one batch of a raw feed."""
    return ps.curate_batch(ps.read_feed(spark, source_dir, feed_name), ps.CURATION[feed_name], batch)


# Reference SQL (DuckDB) for the histories: curated rows per batch, then a
# recursive walk over the batches that carries every entity's current version.
CURATED_BROKERS_ALL_BATCHES_SQL = (
    "SELECT b, broker_id, broker_name, company_name FROM ("
    "SELECT batch_no AS b, trim(broker_id, ' ') AS broker_id, trim(broker_name, ' ') AS broker_name, "
    "trim(company_name, ' ') AS company_name, row_number() OVER (PARTITION BY batch_no, trim(broker_id, ' ') "
    "ORDER BY trim(broker_name, ' ') ASC NULLS LAST, trim(company_name, ' ') ASC NULLS LAST) AS rn "
    "FROM broker_feed WHERE broker_id IS NOT NULL) WHERE rn = 1"
)

CURATED_PROPERTIES_ALL_BATCHES_SQL = (
    "SELECT b, property_id, broker_id, property_type, bedrooms, city, price, listing_date, remarks FROM ("
    "SELECT batch_no AS b, propertyId AS property_id, brokerId AS broker_id, type AS property_type, bedrooms, city, "
    "price, listingDate AS listing_date, remarks, row_number() OVER (PARTITION BY batch_no, propertyId ORDER BY "
    "brokerId ASC NULLS LAST, type ASC NULLS LAST, bedrooms ASC NULLS LAST, city ASC NULLS LAST, price ASC NULLS LAST, "
    "listingDate ASC NULLS LAST, remarks ASC NULLS LAST) AS rn FROM listing_feed WHERE propertyId IS NOT NULL) "
    "WHERE rn = 1"
)


def history_cte(name: str, curated_sql: str, spec: Scd2Spec, last: int = 6) -> str:
    """CTEs (for ``WITH RECURSIVE``) defining ``name`` as the dimension after batch ``last``."""
    nk = spec.natural_keys[0]
    attrs = spec.tracked + spec.carried
    if spec.null_safe:
        diff = " OR ".join(f"(n.{c} IS DISTINCT FROM s.{c})" for c in spec.tracked)
    else:
        diff = " OR ".join(f"coalesce(n.{c} <> s.{c}, false)" for c in spec.tracked)
    sk = spec.surrogate_key
    attr_nulls = ", ".join(f"NULL::VARCHAR AS {c}" for c in attrs)
    attr_pick = ", ".join(f"CASE WHEN chg THEN n_{c} ELSE {c} END AS {c}" for c in attrs)
    n_cols = ", ".join(f"n.{c} AS n_{c}" for c in attrs)
    s_cols = ", ".join(f"s.{c}" for c in attrs)
    attr_list = ", ".join(attrs)
    return f"""
{name}_n AS ({curated_sql}),
{name}_st(b, {nk}, present, {attr_list}, {sk}, start_b, maxkey) AS (
  SELECT 0, {nk}, false, {attr_nulls}, NULL::BIGINT, NULL::INTEGER, 0::BIGINT
  FROM (SELECT DISTINCT {nk} FROM {name}_n WHERE b <= {last})
  UNION ALL
  SELECT b, {nk}, present OR chg, {attr_pick},
    CASE WHEN chg THEN maxkey + row_number() OVER (PARTITION BY chg ORDER BY {nk}) ELSE {sk} END,
    CASE WHEN chg THEN b ELSE start_b END,
    maxkey + sum(CASE WHEN chg THEN 1 ELSE 0 END) OVER ()
  FROM (
    SELECT s.b + 1 AS b, s.{nk}, s.present, {s_cols}, s.{sk}, s.start_b, s.maxkey, {n_cols},
      (n.{nk} IS NOT NULL AND (NOT s.present OR {diff})) AS chg
    FROM {name}_st s LEFT JOIN {name}_n n ON n.{nk} = s.{nk} AND n.b = s.b + 1
    WHERE s.b < {last}
  )
),
{name}_v AS (
  SELECT DISTINCT {sk}, {nk}, {attr_list}, start_b FROM {name}_st WHERE present
),
{name} AS (
  SELECT {sk}, {nk}, {attr_list}, make_date({ps.LOAD_YEAR}, start_b, 1) AS start_date,
    coalesce(make_date({ps.LOAD_YEAR}, lead(start_b) OVER (PARTITION BY {nk} ORDER BY start_b), 1), DATE '9999-12-31') AS end_date,
    CASE WHEN lead(start_b) OVER (PARTITION BY {nk} ORDER BY start_b) IS NULL THEN 'Y' ELSE 'N' END AS is_current
  FROM {name}_v
)"""


def broker_history_cte(name: str = "dim_broker_history", last: int = 6, null_safe: bool = False) -> str:
    return history_cte(name, CURATED_BROKERS_ALL_BATCHES_SQL, ps.DIM_BROKER.with_null_safe(null_safe), last)


def property_history_cte(name: str = "dim_property_history", last: int = 6, null_safe: bool = False) -> str:
    return history_cte(name, CURATED_PROPERTIES_ALL_BATCHES_SQL, ps.DIM_PROPERTY.with_null_safe(null_safe), last)


DIM_BROKER_HISTORY_SQL = f"WITH RECURSIVE {broker_history_cte()} SELECT * FROM dim_broker_history"
DIM_PROPERTY_HISTORY_SQL = f"WITH RECURSIVE {property_history_cte()} SELECT * FROM dim_property_history"
DIM_BROKER_HISTORY_NULL_SAFE_SQL = f"WITH RECURSIVE {broker_history_cte(null_safe=True)} SELECT * FROM dim_broker_history"
DIM_PROPERTY_HISTORY_NULL_SAFE_SQL = (
    f"WITH RECURSIVE {property_history_cte(null_safe=True)} SELECT * FROM dim_property_history"
)

DIM_PROPERTY_WITH_REMARKS_SQL = (
    "WITH RECURSIVE "
    + history_cte("dim_property_history", CURATED_PROPERTIES_ALL_BATCHES_SQL, ps.DIM_PROPERTY.with_carried("remarks"))
    + " SELECT * FROM dim_property_history"
)

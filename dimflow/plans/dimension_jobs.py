"""Jobs over the broker and property dimensions: single-batch applications, full histories and the SCD2 steps.

The single-step jobs show each stage of an SCD2 load on a real batch: the
incoming rows are the curated deliveries of a batch, the stored side is the
dimension as it stood after the batch before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.keys import assign_keys, distinct_keys, high_water_mark, max_key_value
from dimflow.operators.merge import restrict_to_keys
from dimflow.operators.scd2 import (
    change_flags,
    close_version,
    current_rows,
    match_current,
    old,
    open_version,
    scd2_apply,
    scd2_changes,
    scd2_expire,
    scd2_initial,
    scd2_open,
)
from dimflow.plans import property_sales as ps
from dimflow.plans.history import (
    CURATED_BROKERS_ALL_BATCHES_SQL,
    CURATED_PROPERTIES_ALL_BATCHES_SQL,
    broker_history_cte,
    curated,
    dimension_after,
    property_history_cte,
)
from dimflow.sources import fs
from dimflow.sources.tables import read_table, write_table

BROKER_VALUES = ("broker_id", "broker_name", "company_name")


def _apply_one(spark: SparkSession, source_dir: str, dimension: str, batch: int) -> DataFrame:
    feed_name, spec = ps.DIMENSIONS[dimension]
    path = fs.new_run_dir(spark, f"dim_{dimension}_b{batch}")
    stored = dimension_after(spark, source_dir, dimension, batch - 1) if batch > 1 else None
    new_state = scd2_apply(stored, curated(spark, source_dir, feed_name, batch), spec, ps.load_day(batch))
    write_table(new_state, path, f"b{batch}")
    return read_table(spark, path)


def dim_broker(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """The stored broker dimension after applying curated batch ``batch`` to the state after ``batch - 1``."""
    return _apply_one(spark, source_dir, "broker", batch)


def dim_property(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """The stored property dimension after applying curated batch ``batch`` to the state after ``batch - 1``."""
    return _apply_one(spark, source_dir, "property", batch)


def dim_broker_history(spark: SparkSession, source_dir: str, last: int = 6) -> DataFrame:
    """Broker dimension built from no table by applying batches 1..last in order."""
    return dimension_after(spark, source_dir, "broker", last)


def dim_property_history(spark: SparkSession, source_dir: str, last: int = 6) -> DataFrame:
    """Property dimension built from no table by applying batches 1..last in order."""
    return dimension_after(spark, source_dir, "property", last)


def dim_broker_history_null_safe(spark: SparkSession, source_dir: str, last: int = 6) -> DataFrame:
    """Broker history where NULL against a value counts as a change."""
    return dimension_after(spark, source_dir, "broker", last, null_safe=True)


def dim_property_history_null_safe(spark: SparkSession, source_dir: str, last: int = 6) -> DataFrame:
    """Property history where NULL against a value counts as a change."""
    return dimension_after(spark, source_dir, "property", last, null_safe=True)


def dim_property_with_remarks(spark: SparkSession, source_dir: str, last: int = 6) -> DataFrame:
    """Property history that also carries the listing ``remarks`` (untracked) into every version."""
    return dimension_after(spark, source_dir, "property", last, carried=("remarks",))


def initial_property_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the property dimension from curated batch 1; keys 1..n by property id."""
    return scd2_initial(curated(spark, source_dir, ps.LISTING_FEED, 1), ps.DIM_PROPERTY, ps.load_day(1))


def _broker_changes(spark: SparkSession, source_dir: str, batch: int, null_safe: bool) -> DataFrame:
    spec = ps.DIM_BROKER.with_null_safe(null_safe)
    new = curated(spark, source_dir, ps.BROKER_FEED, batch)
    return scd2_changes(dimension_after(spark, source_dir, "broker", batch - 1), new, spec)


def broker_changes(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """New and changed brokers of ``batch`` beside their stored values (NULL is never a difference)."""
    ch = _broker_changes(spark, source_dir, batch, False)
    return ch.select(*BROKER_VALUES, *[old(c) for c in BROKER_VALUES])


def broker_changes_null_safe(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """New and changed brokers of ``batch`` where exactly one NULL is a difference."""
    ch = _broker_changes(spark, source_dir, batch, True)
    return ch.select(*BROKER_VALUES, *[old(c) for c in BROKER_VALUES])


def expired_brokers(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """Current broker versions closed by the changes of ``batch``."""
    dim = dimension_after(spark, source_dir, "broker", batch - 1)
    changes = _broker_changes(spark, source_dir, batch, False)
    return scd2_expire(dim, changes, ps.DIM_BROKER, ps.load_day(batch))


def new_broker_versions(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """Fresh versions for the changes of ``batch``, keyed above the stored high-water mark."""
    dim = dimension_after(spark, source_dir, "broker", batch - 1)
    changes = _broker_changes(spark, source_dir, batch, False)
    return scd2_open(changes, ps.DIM_BROKER, ps.load_day(batch), max_key_value(dim, "broker_key"))


def closed_and_new_brokers(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """Bag union, by column name, of the closed and the new broker versions of ``batch``."""
    closed = expired_brokers(spark, source_dir, batch)
    opened = new_broker_versions(spark, source_dir, batch).select(
        "is_current", "end_date", "start_date", "company_name", "broker_name", "broker_id", "broker_key"
    )
    return closed.unionByName(opened)


def current_properties(spark: SparkSession, source_dir: str, last: int = 6) -> DataFrame:
    """Current version of every property after batch ``last``."""
    return current_rows(dimension_after(spark, source_dir, "property", last))


def property_change_flags(spark: SparkSession, source_dir: str, batch: int = 3) -> DataFrame:
    """Per curated listing of ``batch``: new, changed, and changed under NULL-safe comparison."""
    new = curated(spark, source_dir, ps.LISTING_FEED, batch)
    pairs = match_current(new, dimension_after(spark, source_dir, "property", batch - 1), ps.DIM_PROPERTY)
    plain = change_flags(ps.DIM_PROPERTY)
    safe = change_flags(ps.DIM_PROPERTY.with_null_safe())
    return pairs.select("property_id", plain["is_new"].alias("is_new"), plain["changed"].alias("changed"),
                        safe["changed"].alias("changed_null_safe"))


def changed_property_ids(spark: SparkSession, source_dir: str, batch: int = 3) -> DataFrame:
    """Distinct property ids changed by ``batch``."""
    flags = property_change_flags(spark, source_dir, batch)
    return distinct_keys(flags.where("changed"), ["property_id"])


def property_high_water_mark(spark: SparkSession, source_dir: str, last: int = 6) -> DataFrame:
    """Highest property key over all versions after batch ``last``."""
    return high_water_mark(dimension_after(spark, source_dir, "property", last), "property_key")


def broker_keys_above(spark: SparkSession, source_dir: str, batch: int = 3, start_after: int = 1000) -> DataFrame:
    """Curated brokers of ``batch`` keyed ``start_after`` + rank of broker id."""
    rows = curated(spark, source_dir, ps.BROKER_FEED, batch).select(*BROKER_VALUES)
    return assign_keys(rows, "broker_key", ["broker_id"], start_after)


def broker_validity_stamps(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """Curated brokers of ``batch`` stamped open, and the current versions before it stamped closed."""
    as_of = ps.load_day(batch)
    opened = open_version(curated(spark, source_dir, ps.BROKER_FEED, batch).select(*BROKER_VALUES), as_of)
    closed = close_version(current_rows(dimension_after(spark, source_dir, "broker", batch - 1)), as_of)
    cols = ("kind",) + BROKER_VALUES + ("start_date", "end_date", "is_current")
    return opened.withColumn("kind", F.lit("open")).select(*cols).unionByName(
        closed.withColumn("kind", F.lit("close")).select(*cols)
    )


def current_brokers_changed(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """Current broker versions whose id occurs in the change set of ``batch``, each once."""
    cur = current_rows(dimension_after(spark, source_dir, "broker", batch - 1))
    return restrict_to_keys(cur, _broker_changes(spark, source_dir, batch, False), ["broker_id"])


def brokers_beside_current(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """Each curated broker of ``batch`` with its current stored version, if any."""
    new = curated(spark, source_dir, ps.BROKER_FEED, batch)
    pairs = match_current(new, dimension_after(spark, source_dir, "broker", batch - 1), ps.DIM_BROKER)
    return pairs.select(*BROKER_VALUES, "old_broker_key", "old_broker_name", "old_company_name", "old_start_date")


# Reference SQL (DuckDB).
_BROKERS_B2 = f"SELECT * EXCLUDE (b) FROM ({CURATED_BROKERS_ALL_BATCHES_SQL}) WHERE b = 2"
_PROPERTIES_B3 = f"SELECT * EXCLUDE (b) FROM ({CURATED_PROPERTIES_ALL_BATCHES_SQL}) WHERE b = 3"
_BROKER_PAIRS_B2 = (
    f"WITH RECURSIVE {broker_history_cte('h1', last=1)}, n AS ({_BROKERS_B2}), "
    "o AS (SELECT * FROM h1 WHERE is_current = 'Y'), "
    "pairs AS (SELECT n.broker_id, n.broker_name, n.company_name, o.broker_key AS old_broker_key, "
    "o.broker_id AS old_broker_id, o.broker_name AS old_broker_name, o.company_name AS old_company_name, "
    "o.start_date AS old_start_date FROM n LEFT JOIN o ON n.broker_id = o.broker_id), "
    "changes AS (SELECT * FROM pairs WHERE old_broker_id IS NULL OR coalesce(broker_name <> old_broker_name, false) "
    "OR coalesce(company_name <> old_company_name, false)), "
    "changes_ns AS (SELECT * FROM pairs WHERE old_broker_id IS NULL OR broker_name IS DISTINCT FROM old_broker_name "
    "OR company_name IS DISTINCT FROM old_company_name), "
    "expired AS (SELECT broker_key, broker_id, broker_name, company_name, start_date, DATE '2024-02-01' AS end_date, "
    "'N' AS is_current FROM o WHERE broker_id IN (SELECT broker_id FROM changes)), "
    "opened AS (SELECT (SELECT coalesce(max(broker_key), 0) FROM h1) + row_number() OVER (ORDER BY broker_id) "
    "AS broker_key, broker_id, broker_name, company_name, DATE '2024-02-01' AS start_date, DATE '9999-12-31' "
    "AS end_date, 'Y' AS is_current FROM changes) "
)

BROKER_CHANGES_SQL = _BROKER_PAIRS_B2 + (
    "SELECT broker_id, broker_name, company_name, old_broker_id, old_broker_name, old_company_name FROM changes"
)
BROKER_CHANGES_NULL_SAFE_SQL = _BROKER_PAIRS_B2 + (
    "SELECT broker_id, broker_name, company_name, old_broker_id, old_broker_name, old_company_name FROM changes_ns"
)
EXPIRED_BROKERS_SQL = _BROKER_PAIRS_B2 + "SELECT * FROM expired"
NEW_BROKER_VERSIONS_SQL = _BROKER_PAIRS_B2 + "SELECT * FROM opened"
CLOSED_AND_NEW_BROKERS_SQL = _BROKER_PAIRS_B2 + "SELECT * FROM expired UNION ALL SELECT * FROM opened"
CURRENT_BROKERS_CHANGED_SQL = _BROKER_PAIRS_B2 + (
    "SELECT * FROM o WHERE broker_id IN (SELECT broker_id FROM changes)"
)
BROKERS_BESIDE_CURRENT_SQL = _BROKER_PAIRS_B2 + (
    "SELECT broker_id, broker_name, company_name, old_broker_key, old_broker_name, old_company_name, old_start_date "
    "FROM pairs"
)
BROKER_VALIDITY_STAMPS_SQL = _BROKER_PAIRS_B2 + (
    "SELECT 'open' AS kind, broker_id, broker_name, company_name, DATE '2024-02-01' AS start_date, "
    "DATE '9999-12-31' AS end_date, 'Y' AS is_current FROM n UNION ALL "
    "SELECT 'close', broker_id, broker_name, company_name, start_date, DATE '2024-02-01', 'N' FROM o"
)
DIM_BROKER_SQL = _BROKER_PAIRS_B2 + (
    "SELECT * FROM h1 WHERE broker_key NOT IN (SELECT broker_key FROM expired) "
    "UNION ALL SELECT * FROM expired UNION ALL SELECT * FROM opened"
)
DIM_PROPERTY_SQL = f"WITH RECURSIVE {property_history_cte(last=2)} SELECT * FROM dim_property_history"

_PROPERTY_PAIRS_B3 = (
    f"WITH RECURSIVE {property_history_cte('h2', last=2)}, n AS ({_PROPERTIES_B3}), "
    "o AS (SELECT * FROM h2 WHERE is_current = 'Y'), "
    "flags AS (SELECT n.property_id, o.property_id IS NULL AS is_new, "
    "o.property_id IS NULL OR " + " OR ".join(
        f"coalesce(n.{c} <> o.{c}, false)" for c in ps.DIM_PROPERTY.tracked
    ) + " AS changed, o.property_id IS NULL OR " + " OR ".join(
        f"n.{c} IS DISTINCT FROM o.{c}" for c in ps.DIM_PROPERTY.tracked
    ) + " AS changed_null_safe FROM n LEFT JOIN o ON n.property_id = o.property_id) "
)
PROPERTY_CHANGE_FLAGS_SQL = _PROPERTY_PAIRS_B3 + "SELECT * FROM flags"
CHANGED_PROPERTY_IDS_SQL = _PROPERTY_PAIRS_B3 + "SELECT DISTINCT property_id FROM flags WHERE changed"

CURRENT_PROPERTIES_SQL = f"WITH RECURSIVE {property_history_cte()} SELECT * FROM dim_property_history WHERE is_current = 'Y'"
PROPERTY_HIGH_WATER_MARK_SQL = (
    f"WITH RECURSIVE {property_history_cte()} "
    "SELECT coalesce(max(property_key), 0)::BIGINT AS max_key FROM dim_property_history"
)
INITIAL_PROPERTY_VERSIONS_SQL = (
    f"SELECT row_number() OVER (ORDER BY property_id) AS property_key, property_id, broker_id, property_type, bedrooms, "
    f"city, price, listing_date, DATE '2024-01-01' AS start_date, DATE '9999-12-31' AS end_date, 'Y' AS is_current "
    f"FROM ({CURATED_PROPERTIES_ALL_BATCHES_SQL}) WHERE b = 1"
)
BROKER_KEYS_ABOVE_SQL = (
    f"SELECT 1000 + row_number() OVER (ORDER BY broker_id) AS broker_key, broker_id, broker_name, company_name "
    f"FROM ({CURATED_BROKERS_ALL_BATCHES_SQL}) WHERE b = 3"
)

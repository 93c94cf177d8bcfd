"""The batch warehouse run: curated tables, both dimensions and the sales fact, batch by batch.

Layout under the output root::

    curated/broker_master  curated/property_master  curated/property_transactions
    dimensions/dim_broker  dimensions/dim_property
    facts/fact_property_sales  stored once, or
    facts/maintained_sales     upserted with each batch
    landing                    the files of a delivery folder
    quarantine  violations     what was left out of landing files, and broken rules of the dimensions
    _steps/                one empty marker per completed step, e.g. ``b003.dim_broker``

Every table is a versioned table (see :mod:`dimflow.sources.tables`), so a stop
at any point leaves the previous complete state readable. A step's marker is
written only after its table is committed; a restart skips the steps that
have markers and resumes with the first one that has none, so no batch is
applied twice. Rerunning completed batches changes nothing. Within a batch the
broker chain, the property chain and the sales curation are independent and
run as concurrent jobs; the fact load waits for all three. A feed that a batch
brings no rows of keeps its tables as they are. After the last batch both
dimensions are checked; broken rules are stored, and then fail the run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.curate import curate
from dimflow.operators.facts import build_sales_fact
from dimflow.operators.invariants import InvariantViolation, dimension_violations
from dimflow.operators.scd2 import Scd2Spec
from dimflow.plans import property_sales as ps
from dimflow.plans.concurrency import run_concurrently
from dimflow.plans.history import apply_batch, batch_tag
from dimflow.plans.landing_jobs import FEED_TABLES, landing_feeds, quarantined
from dimflow.sources import fs
from dimflow.sources.files import read_csv, read_json_array
from dimflow.sources.tables import append_part, committed_tags, read_table, read_table_if_exists, write_table

STEPS = ("curate_brokers", "curate_properties", "curate_transactions", "dim_broker", "dim_property", "fact")
# Steps of one batch that depend only on their own chain; the chains run concurrently, the fact after them.
BRANCHES = {
    ps.BROKER_FEED: ("curate_brokers", "dim_broker"),
    ps.LISTING_FEED: ("curate_properties", "dim_property"),
    ps.TRANSACTION_FEED: ("curate_transactions",),
}


@dataclass(frozen=True)
class WarehouseLayout:
    root: str

    @property
    def curated_brokers(self) -> str:
        return f"{self.root}/curated/broker_master"

    @property
    def curated_properties(self) -> str:
        return f"{self.root}/curated/property_master"

    @property
    def curated_transactions(self) -> str:
        return f"{self.root}/curated/property_transactions"

    @property
    def dim_broker(self) -> str:
        return f"{self.root}/dimensions/dim_broker"

    @property
    def dim_property(self) -> str:
        return f"{self.root}/dimensions/dim_property"

    @property
    def fact(self) -> str:
        return f"{self.root}/facts/fact_property_sales"

    @property
    def maintained_fact(self) -> str:
        return f"{self.root}/facts/maintained_sales"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def violations(self) -> str:
        return f"{self.root}/violations"

    def step_marker(self, batch: int, step: str) -> str:
        return f"{self.root}/_steps/b{batch:03d}.{step}"


def completed(spark: SparkSession, layout: WarehouseLayout, batch: int, step: str) -> bool:
    return fs.exists(spark, layout.step_marker(batch, step))


def run_step(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    layout: WarehouseLayout,
    batch: int,
    step: str,
    clock: Callable[[int], datetime] = ps.load_clock,
    as_of: Callable[[int], date] = ps.load_day,
) -> None:
    """Run one step of one batch and record it; a step already recorded is skipped."""
    if completed(spark, layout, batch, step):
        return
    tag = batch_tag(batch)
    curation = {
        "curate_brokers": (ps.BROKER_FEED, ps.BROKERS, layout.curated_brokers),
        "curate_properties": (ps.LISTING_FEED, ps.PROPERTIES, layout.curated_properties),
        "curate_transactions": (ps.TRANSACTION_FEED, ps.TRANSACTIONS, layout.curated_transactions),
    }
    if step in curation:
        feed_name, spec, path = curation[step]
        write_table(curate(ps.batch_rows(feeds[feed_name], batch), spec, clock(batch)), path, tag)
    elif step == "dim_broker":
        apply_batch(spark, layout.dim_broker, read_table(spark, layout.curated_brokers, tag), ps.DIM_BROKER,
                    as_of(batch), tag)
    elif step == "dim_property":
        apply_batch(spark, layout.dim_property, read_table(spark, layout.curated_properties, tag), ps.DIM_PROPERTY,
                    as_of(batch), tag)
    elif step == "fact":
        if read_table_if_exists(spark, layout.fact) is None:
            fact = build_sales_fact(
                read_table(spark, layout.curated_transactions, tag),
                read_table(spark, layout.dim_property),
                read_table(spark, layout.dim_broker),
            )
            write_table(fact, layout.fact, tag)
    elif step == "maintained_fact":
        # a dimension that no batch has brought yet has no rows
        dims = [read_table_if_exists(spark, path) or empty_dimension(spark, spec)
                for path, spec in ((layout.dim_property, ps.DIM_PROPERTY), (layout.dim_broker, ps.DIM_BROKER))]
        append_part(build_sales_fact(read_table(spark, layout.curated_transactions, tag), *dims), layout.maintained_fact, batch)
    else:
        raise ValueError(f"unknown warehouse step {step!r}")
    fs.touch(spark, layout.step_marker(batch, step))


def empty_dimension(spark: SparkSession, spec: Scd2Spec) -> DataFrame:
    types = {spec.surrogate_key: "bigint", "start_date": "date", "end_date": "date"}
    return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'string')}" for c in spec.columns))


def check_dimensions(spark: SparkSession, layout: WarehouseLayout, tag: str) -> None:
    """Store the list of broken rules of both dimensions, and fail if there are any."""
    dims = [read_table_if_exists(spark, path) for path in (layout.dim_property, layout.dim_broker)]
    if None in dims or tag in committed_tags(spark, layout.violations):
        return
    write_table(dimension_violations(*dims), layout.violations, tag)
    if found := read_table(spark, layout.violations).limit(5).collect():
        raise InvariantViolation(f"{layout.violations} lists broken rules, for example {found}")


def run_warehouse(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    root: str,
    batches: Iterable[int] | None = None,
    clock: Callable[[int], datetime] = ps.load_clock,
    as_of: Callable[[int], date] = ps.load_day,
    maintain: bool = False,
) -> WarehouseLayout:
    """Take every batch from raw feed rows to curated tables, dimensions and the fact, in order.

    ``feeds`` maps the feed names (``broker_feed``, ``listing_feed``,
    ``transaction_feed``) to DataFrames of raw rows with a ``batch_no``;
    ``root`` is the output location and ``clock``/``as_of`` give each batch's
    load time and as-of date. ``batches`` defaults to all that the feeds hold;
    naming them saves reading the feeds once more, which counts if these are files to parse.
    With ``maintain``, every batch's sales are upserted into the fact; otherwise the
    first batch's sales are stored once. Safe to call again after a stop, or with
    more batches.
    """
    layout = WarehouseLayout(root.rstrip("/"))
    found = {feed: set(ps.feed_batches(rows)) for feed, rows in feeds.items()} if batches is None else None
    done = None
    for b in sorted(set().union(*found.values())) if batches is None else batches:
        held = found or {feed: {b} for feed, rows in feeds.items() if not ps.batch_rows(rows, b).isEmpty()}
        run_concurrently([
            lambda chain=chain: [run_step(spark, feeds, layout, b, step, clock, as_of) for step in chain]
            for feed, chain in BRANCHES.items() if b in held.get(feed, ())
        ])
        if b in held.get(ps.TRANSACTION_FEED, ()):
            run_step(spark, feeds, layout, b, "maintained_fact" if maintain else "fact", clock, as_of)
        done = b
    if done is not None:
        check_dimensions(spark, layout, batch_tag(done))
    return layout


def feed_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The three raw feed tables of an input folder."""
    return {name: ps.read_feed(spark, input_dir, name) for name in (ps.BROKER_FEED, ps.LISTING_FEED, ps.TRANSACTION_FEED)}


def batch_folders(spark: SparkSession, input_dir: str, feed: str) -> dict[int, str]:
    """The folders ``<feed>/<batch number>`` (or ``<feed>/<name>=<batch number>``) of a feed by batch; none if it has no files."""
    folders = sorted(name for name, is_dir in fs.list_dir(spark, f"{input_dir}/{feed}") if is_dir)
    return {int(name.split("=")[-1]): f"{input_dir}/{feed}/{name}" for name in folders if not name.startswith(("_", "."))}


def delivered_batches(spark: SparkSession, input_dir: str) -> list[int]:
    """The batches that any feed has a folder for, in order."""
    return sorted({batch for feed in ps.FEED_KEYS for batch in batch_folders(spark, input_dir, feed)})


def delivered_feeds(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The three feeds as delivered: CSV files of brokers and transactions, and JSON arrays of listings.

    A broken file fails the batch that reads it, as does one without its feed's
    key column, and the tables stay as they were.
    """
    listing = ", ".join(f"{f} string" for f in ps.LISTING_FIELDS)
    found = {}
    for name, key in ps.FEED_KEYS.items():
        parts = [
            (read_json_array(spark, path, listing) if name == ps.LISTING_FEED else read_csv(spark, path, [key])).withColumn("batch_no", F.lit(batch))
            for batch, path in batch_folders(spark, input_dir, name).items()
        ]
        if parts:
            found[name] = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return found


def delivered_bodies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every file of a delivery folder as a landing row, whose ``file_id`` is its path."""
    files = spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    table, batch = (F.regexp_extract(path, rf"/({'|'.join(FEED_TABLES.values())})/(?:[^/=]*=)?([0-9]+)/", i) for i in (1, 2))
    feed = F.coalesce(*[F.when(table == name, feed) for feed, name in FEED_TABLES.items()])
    return files.select(path.alias("file_id"), feed.alias("feed"), batch.cast("int").alias("batch_no"), F.col("value").alias("body"))


def run_warehouse_from_landing(spark: SparkSession, files: DataFrame, root: str, **options) -> WarehouseLayout:
    """Run the warehouse on all that is sound in some landing files; what isn't is listed in its ``quarantine``.

    ``options`` are those of :func:`run_warehouse`.
    """
    layout = WarehouseLayout(root.rstrip("/"))
    if read_table_if_exists(spark, layout.quarantine) is None:
        write_table(quarantined(files), layout.quarantine)
    return run_warehouse(spark, landing_feeds(files), root, **({"batches": ps.feed_batches(files)} | options))


def run_warehouse_from_deliveries(spark: SparkSession, input_dir: str, root: str, **options) -> WarehouseLayout:
    """Run the warehouse on the sound files of a delivery folder, in folders ``<feed>/<batch number>``.

    The many small files are gathered in one table first, from which each batch
    reads its own. ``options`` are those of :func:`run_warehouse`.
    """
    layout = WarehouseLayout(root.rstrip("/"))
    if read_table_if_exists(spark, layout.landing) is None:
        write_table(delivered_bodies(spark, input_dir), layout.landing)
    return run_warehouse_from_landing(spark, read_table(spark, layout.landing), root, **options)


def run_warehouse_from_folder(
    spark: SparkSession,
    input_dir: str,
    root: str,
    batches: Iterable[int] | None = None,
    clock: Callable[[int], datetime] = ps.load_clock,
    as_of: Callable[[int], date] = ps.load_day,
) -> WarehouseLayout:
    """Entry point: input location, output location and clock as arguments."""
    return run_warehouse(spark, feed_tables(spark, input_dir), root, batches, clock, as_of)


def warehouse_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact after running every batch of the raw feed tables through the warehouse."""
    layout = run_warehouse_from_folder(spark, source_dir, fs.new_run_dir(spark, "warehouse"))
    return read_table(spark, layout.fact)


def landing_warehouse_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact after running every batch of the parsed landing drop through the warehouse."""
    files = ps.read_feed(spark, source_dir, ps.LANDING_FILES)
    layout = run_warehouse_from_landing(spark, files, fs.new_run_dir(spark, "landing_warehouse"))
    return read_table(spark, layout.fact)

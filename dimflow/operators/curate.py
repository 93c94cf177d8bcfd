"""Curation: turn one raw delivery into one row per natural key.

A curation spec names the source-to-warehouse renames, the columns to trim, the
natural key, the survivor order among duplicate keys and the audit column. The
steps are pure DataFrame transformations; storing the result is the caller's
business.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.columns import ascending_nulls_last, spaces_trimmed


@dataclass(frozen=True)
class CurationSpec:
    """How one feed is curated.

    ``columns`` are the warehouse columns in output order (after renaming);
    ``order_by`` decides which row survives among rows of one key, ascending
    with NULLs last.
    """

    columns: tuple[str, ...]
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    renames: Mapping[str, str] = field(default_factory=dict)
    trimmed: tuple[str, ...] = ()
    audit_column: str = "updated_date"


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a source-to-target mapping.

    Source names match whatever their case; names that match no column are
    skipped. Other columns keep their name and position.
    """
    wanted = {src.lower(): dst for src, dst in mapping.items()}
    actual = {c: wanted[c.lower()] for c in df.columns if c.lower() in wanted and c != wanted[c.lower()]}
    return df.withColumnsRenamed(actual) if actual else df


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from the chosen columns."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: spaces_trimmed(c) for c in present}) if present else df


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Quality gate: drop rows whose key has a NULL part. Blank keys are kept."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def dedup(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by`` (default: the other columns, ascending, NULLs last).

    Planned as ``row_number() = 1``, which Spark evaluates with a partial group
    limit before the shuffle, so a hot key is reduced to one row per input
    partition before it is exchanged.
    """
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_dedup_rank", F.row_number().over(w)).where(F.col("_dedup_rank") == 1).drop("_dedup_rank")


def stamp(df: DataFrame, name: str, at: datetime | None = None) -> DataFrame:
    """Add the load time as an audit column: one literal for the whole run, or the query's clock."""
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(name, value)


def select_spec_columns(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), keep_others: bool = False) -> DataFrame:
    """Project to ``columns`` by name, whatever its case.

    A column that the delivery lacks becomes NULL text, but one of ``keys`` must
    be there: without it every row would be dropped and an empty table stored.
    ``keep_others`` appends the delivery's other columns.
    """
    present = {c.lower(): c for c in df.columns}
    if absent := [k for k in keys if k.lower() not in present]:
        raise ValueError(f"the delivery has no column {', '.join(absent)}; it has {', '.join(df.columns)}")
    chosen = [F.col(present[c.lower()]).alias(c) if c.lower() in present else F.lit(None).cast("string").alias(c) for c in columns]
    others = [c for c in df.columns if c.lower() not in {x.lower() for x in columns}] if keep_others else []
    return df.select(*chosen, *others)


def curate(df: DataFrame, spec: CurationSpec, at: datetime | None = None, keep_others: bool = False) -> DataFrame:
    """Rename, trim, drop NULL keys, keep one row per key and stamp the load time.

    Columns that the spec doesn't name are dropped, or kept with ``keep_others``.
    """
    out = select_spec_columns(rename(df, spec.renames), spec.columns, spec.keys, keep_others)
    out = trim_columns(out, spec.trimmed)
    out = require_keys(out, spec.keys)
    others = [c for c in out.columns if c not in spec.columns]
    out = dedup(out, spec.keys, ascending_nulls_last((*spec.order_by, *others)))
    return stamp(out, spec.audit_column, at)

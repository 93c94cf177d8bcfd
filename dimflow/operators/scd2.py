"""Type 2 slowly changing dimensions.

A dimension row is one version of an entity: surrogate key, natural key,
tracked attributes (a difference opens a new version), carried attributes
(taken from the incoming row when a version opens, never compared), and the
validity columns ``start_date``, ``end_date`` and ``is_current``. Validity is
``[start_date, end_date)``; the open version ends on 9999-12-31 and is 'Y'.
Entities missing from a batch stay current; nothing is deleted.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.columns import CLOSED, CURRENT, OPEN_END, any_differs
from dimflow.operators.keys import assign_keys, max_key_value
from dimflow.operators.merge import restrict_to_keys, upsert

VALIDITY = ("start_date", "end_date", "is_current")


@dataclass(frozen=True)
class Scd2Spec:
    natural_keys: tuple[str, ...]
    tracked: tuple[str, ...]
    surrogate_key: str
    carried: tuple[str, ...] = ()
    null_safe: bool = False

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.natural_keys + self.tracked + self.carried

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.surrogate_key,) + self.attributes + VALIDITY

    def with_null_safe(self, null_safe: bool = True) -> "Scd2Spec":
        return Scd2Spec(self.natural_keys, self.tracked, self.surrogate_key, self.carried, null_safe)

    def with_carried(self, *extra: str) -> "Scd2Spec":
        return Scd2Spec(self.natural_keys, self.tracked, self.surrogate_key, self.carried + tuple(extra), self.null_safe)


def old(name: str) -> str:
    return f"old_{name}"


def current_rows(dim: DataFrame) -> DataFrame:
    """The current version of every entity; compares with the 'Y' literal so Parquet can skip row groups."""
    return dim.where(F.col("is_current") == F.lit(CURRENT))


def open_version(df: DataFrame, as_of: date) -> DataFrame:
    return df.withColumns(
        {
            "start_date": F.lit(as_of).cast("date"),
            "end_date": F.lit(OPEN_END).cast("date"),
            "is_current": F.lit(CURRENT),
        }
    )


def close_version(df: DataFrame, as_of: date) -> DataFrame:
    """Close versions on ``as_of``; their attributes, key and start date are kept."""
    return df.withColumns({"end_date": F.lit(as_of).cast("date"), "is_current": F.lit(CLOSED)})


def match_current(batch: DataFrame, dim: DataFrame | None, spec: Scd2Spec) -> DataFrame:
    """Each incoming row beside the current version of its entity (``old_*`` columns), NULLs when there is none.

    The dimension grows, so it is shuffled and never collected on the driver to be broadcast.
    """
    stored_cols = (spec.surrogate_key,) + spec.attributes + ("start_date",)
    new = batch.select(*spec.attributes)
    if dim is None:
        types = {spec.surrogate_key: "bigint", "start_date": "date"}
        return new.select("*", *[F.lit(None).cast(types.get(c, "string")).alias(old(c)) for c in stored_cols])
    cur = current_rows(dim).select(*[F.col(c).alias(old(c)) for c in stored_cols])
    cond = None
    for k in spec.natural_keys:
        c = new[k] == cur[old(k)]
        cond = c if cond is None else cond & c
    return new.join(cur.hint("merge"), cond, "left")


def change_flags(spec: Scd2Spec) -> dict[str, Column]:
    """``is_new`` and ``changed`` (under the spec's NULL rule) over a :func:`match_current` result."""
    is_new = F.col(old(spec.surrogate_key)).isNull()
    pairs = [(F.col(c), F.col(old(c))) for c in spec.tracked]
    return {"is_new": is_new, "changed": is_new | any_differs(pairs, spec.null_safe)}


def scd2_changes(dim: DataFrame | None, batch: DataFrame, spec: Scd2Spec) -> DataFrame:
    """New and changed entities with incoming and stored values side by side."""
    matched = match_current(batch, dim, spec)
    return matched.where(change_flags(spec)["changed"])


def scd2_expire(dim: DataFrame, changes: DataFrame, spec: Scd2Spec, as_of: date) -> DataFrame:
    """Close the current versions of changed entities (new entities have none)."""
    superseded = restrict_to_keys(current_rows(dim), changes, spec.natural_keys)
    return close_version(superseded, as_of).select(*spec.columns)


def scd2_open(changes: DataFrame, spec: Scd2Spec, as_of: date, start_after: int) -> DataFrame:
    """A fresh open version per change, keyed ``start_after`` + rank of the natural key."""
    keyed = assign_keys(changes.select(*spec.attributes), spec.surrogate_key, spec.natural_keys, start_after)
    return open_version(keyed, as_of).select(*spec.columns)


def scd2_initial(batch: DataFrame, spec: Scd2Spec, as_of: date) -> DataFrame:
    """First load: every curated row opens a version, keys 1..n by natural key."""
    return scd2_open(batch, spec, as_of, 0)


def scd2_delta_parts(
    dim: DataFrame | None, batch: DataFrame, spec: Scd2Spec, as_of: date, start_after: int | None = None
) -> tuple[DataFrame | None, DataFrame]:
    """Closed versions (None for a first load) and new versions of one batch.

    The closed rows are built from the stored side of the same join that
    detects changes, so the dimension is joined once per batch. The change set
    is checkpointed (to the shared checkpoint folder): it is used for the
    surrogate keys and for the closed rows, and is small next to the stored
    dimension, which is then read again only by the final merge. ``start_after``
    is the highest key in use, if ``dim`` doesn't hold all versions.
    """
    changes = scd2_changes(dim, batch, spec).checkpoint(eager=True)
    start_after = max_key_value(dim, spec.surrogate_key) if start_after is None else start_after
    opened = scd2_open(changes, spec, as_of, start_after)
    if dim is None:
        return None, opened
    closed = changes.where(F.col(old(spec.surrogate_key)).isNotNull()).select(
        F.col(old(spec.surrogate_key)).cast("bigint").alias(spec.surrogate_key),
        *[F.col(old(c)).alias(c) for c in spec.attributes],
        F.col(old("start_date")).alias("start_date"),
    )
    return close_version(closed, as_of).select(*spec.columns), opened


def scd2_delta(dim: DataFrame | None, batch: DataFrame, spec: Scd2Spec, as_of: date) -> DataFrame:
    """Closed versions and new versions of one batch: the rows to upsert by surrogate key."""
    closed, opened = scd2_delta_parts(dim, batch, spec, as_of)
    return opened if closed is None else closed.unionByName(opened)


def scd2_apply(
    dim: DataFrame | None, batch: DataFrame, spec: Scd2Spec, as_of: date, start_after: int | None = None
) -> DataFrame:
    """The dimension after one curated batch: the keyed upsert of the closed and new versions.

    Given only the current versions, the result has these and the newly closed ones.

    New versions carry keys above every stored key, so only the closed
    versions can replace stored rows: the stored dimension is anti-joined with
    the closed keys alone and the new versions are appended.
    """
    closed, opened = scd2_delta_parts(dim, batch, spec, as_of, start_after)
    if closed is None:
        return opened
    stored = dim.select(*spec.columns)
    kept = upsert(stored, closed, [spec.surrogate_key], "start_date", unique=True)
    return kept.unionByName(opened)

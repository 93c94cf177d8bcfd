"""Left joins that stay balanced when many rows have no key.

Spark sends all rows with a NULL key to one task of a shuffled join, although
they match nothing. In a sales table that can be a third of all rows. Here such
rows get a key of their own that no lookup row has, so they spread like others.
A single frequent key needs no help: Spark splits its partition while the query
runs (``spark.sql.adaptive.skewJoin``). Lookup tables grow with the warehouse, so
they are shuffled and never collected on the driver to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, extra: Column | None = None) -> DataFrame:
    """``df LEFT JOIN lookup ON df[left_key] = lookup[right_key] [AND extra]``, with rows without a key spread out.

    Keys are strings, and the column names of the two sides must not overlap.
    """
    present = F.col(left_key).isNotNull()
    apart = F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string"))
    cond = (F.coalesce(F.col(left_key), apart) == F.col(right_key)) & present
    return df.join(lookup.hint("merge"), cond if extra is None else cond & extra, "left")

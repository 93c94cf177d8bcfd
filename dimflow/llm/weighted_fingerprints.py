"""Document fingerprints by consistent weighted sampling, in Spark's own expressions.

A text is a set of terms (words), a term weighing 1 + ln(its count). Each term
draws gamma-distributed values from its hash, which give a quantised weight and
a rank; the term with the lowest rank is the sample. Two texts take the same
sample as often as their generalised Jaccard similarity says: the sum of the
terms' smaller weights over the sum of the larger ones. Terms are dealt into 64
groups with a sample each, so every term is drawn once.
"""

from __future__ import annotations

from math import ceil, exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 64
#: Values that a term can draw from each distribution, and counts told apart.
_LEVELS = 1024
#: Ranks lie between -20 and 40 and are whole numbers in units of one part in this many.
_UNIT = 1 << 26
#: Knots of the id distribution that are looked up for each row.
_KNOTS = 256


def _gamma_quantiles() -> list[float]:
    """The gamma distribution of shape 2 as equally likely values, by halving intervals."""
    found = []
    for k in range(_LEVELS):
        low, high = 0.0, 40.0
        for _ in range(50):
            x = (low + high) / 2
            low, high = (x, high) if 1 - (1 + x) * exp(-x) < (k + 0.5) / _LEVELS else (low, x)
        found.append(low)
    return found


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """df with a fingerprint of a text column that isn't NULL: an array of ints, a group's number and its sample in each.

    Texts with equal words have equal fingerprints; an empty text has one for its
    one empty word. Columns _hashes, _firsts and _ranked are reserved.
    """
    gamma = _gamma_quantiles()
    tables = {
        "shape": gamma,  # r
        "rank": [(log(c) + 20) * _UNIT for c in gamma],  # ln c
        "part": [(k + 0.5) / _LEVELS for k in range(_LEVELS)],  # b, uniform
        "weight": [log(1 + log(max(n, 1))) for n in range(_LEVELS)],  # ln of the weight for a count
    }
    tables = {k: F.lit(v) for k, v in tables.items()}
    hashes, firsts = F.col("_hashes"), F.col("_firsts")

    def drawn(i: Column, k: Column) -> Column:
        """Group, rank and sample in one number, so that sorting numbers finds the lowest rank of each group."""
        term = F.get(hashes, i)
        r, c, b = (F.get(tables[t], F.shiftright(term, at).bitwiseAND(_LEVELS - 1).cast("int")) for t, at in (("shape", 6), ("rank", 16), ("part", 26)))
        count = F.coalesce(F.get(firsts, k + 1), F.size(hashes)) - i
        group = F.shiftleft(term.bitwiseAND(GROUPS - 1), 48)
        tag = F.shiftright(term, 36)
        level = F.floor(F.get(tables["weight"], F.least(count, F.lit(_LEVELS - 1))) / r + b)
        heavy = F.shiftleft((c - r * (level - b + 1) * _UNIT).cast("long"), 16) + (tag + level * 40503).bitwiseAND(65535)
        light = F.shiftleft((c - r * (1 - b) * _UNIT).cast("long"), 16) + tag.bitwiseAND(65535)  # a weight of 1 has level 0
        return group + F.when(count == 1, light).otherwise(heavy)

    df = df.withColumn("_hashes", F.sort_array(F.transform(F.split(text, r"\s+"), lambda w: F.xxhash64(w))))
    df = df.withColumn("_firsts", F.expr("filter(sequence(0, size(_hashes) - 1), i -> i = 0 or _hashes[i] != _hashes[i - 1])"))
    df = df.withColumn("_ranked", F.sort_array(F.transform(firsts, drawn)))
    lowest = "filter(_ranked, (x, i) -> i = 0 or shiftright(x, 48) != shiftright(_ranked[i - 1], 48))"
    df = df.withColumn(name, F.expr(f"transform({lowest}, x -> int(shiftleft(shiftright(x, 48), 16) + (x & 65535)))"))
    return df.drop("_hashes", "_firsts", "_ranked")


def likeness(a: str, b: str) -> Column:
    """The share of groups with equal samples among those in which either fingerprint has one, from 0 to 1."""
    groups = f"size(array_union(transform({a}, x -> shiftright(x, 16)), transform({b}, x -> shiftright(x, 16))))"
    return F.expr(f"size(array_intersect({a}, {b})) / {groups}")


def in_ranges(df: DataFrame, key: str, text: str, rows: int = 6000) -> DataFrame:
    """df dealt into ranges of an integer key for ``with_next``, each with a copy of the row that follows its last one.

    Rows are in descending order of the key, those with equal keys in descending
    order of the text, and those without a key last; the first follows the last.
    Columns _part and _guest are reserved.
    """
    parts = max(1, ceil(df.count() / rows))
    knots = min(parts, _KNOTS)
    found = df.select(F.percentile_approx(key, [i / knots for i in range(knots + 1)], 10 * _KNOTS)).first()[0]
    knots = F.array(*[F.lit(x).cast("bigint") for x in sorted(set(found or [0]))])
    at = F.size(F.filter(knots, lambda x: x <= F.col(key)))
    low, high = F.get(knots, at - 1), F.get(knots, at)
    inner = F.coalesce(F.floor((F.col(key) - low) * ceil(parts / _KNOTS) / (high - low)), F.lit(0))
    part = F.when(F.col(key).isNull(), F.lit(-1)).otherwise(at * ceil(parts / _KNOTS) + inner).cast("bigint")
    df = df.withColumn("_part", part).withColumn("_guest", F.lit(0))

    # the highest key of each range, whose row goes as a guest to the range before it
    heads = df.groupBy("_part").agg(F.max(key).alias("_head"))
    down = Window.orderBy(F.col("_part").desc())
    heads = heads.select("_part", "_head", F.coalesce(F.lag("_part").over(down), F.min("_part").over(Window.partitionBy())).alias("_to"))
    same = (df[key].eqNullSafe(heads["_head"])) & (df["_part"] == heads["_part"])
    firsts = df.join(F.broadcast(heads), same).groupBy("_to").agg(F.max(F.struct(text, *[c for c in df.columns if c not in (text, "_part", "_guest")])).alias("_row"))
    guests = firsts.select("_row.*", F.col("_to").alias("_part"), F.lit(1).alias("_guest"))
    return df.unionByName(guests)


def with_next(df: DataFrame, key: str, text: str, names: dict[str, str]) -> DataFrame:
    """Rows from ``in_ranges`` with values of the row that follows each; ``names`` gives columns and the names of their values."""
    ordered = Window.partitionBy("_part").orderBy("_guest", F.col(key).desc_nulls_last(), F.col(text).desc_nulls_last())
    df = df.withColumns({new: F.lead(old).over(ordered) for old, new in names.items()})
    return df.where("_guest = 0").drop("_part", "_guest")


def hexadecimal(fingerprint: str) -> Column:
    """A fingerprint as a string: six digits for each group that has a sample."""
    return F.expr(f"array_join(transform({fingerprint}, x -> lpad(hex(x), 6, '0')), '')")

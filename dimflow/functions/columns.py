"""Column expressions shared by the operators.

Everything is a Spark built-in, so it stays inside whole-stage code
generation. Text comparisons are binary (UTF-8 byte order equals code point
order), and parsers are strict: they return NULL instead of raising under ANSI
mode.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open end of a version's validity.
OPEN_END = "9999-12-31"
CURRENT = "Y"
CLOSED = "N"


def spaces_trimmed(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def ascending_nulls_last(cols: Iterable[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def differs(new: Column, old: Column, null_safe: bool) -> Column:
    """True when two values differ.

    Without ``null_safe`` a NULL on either side is never a difference (plain
    ``!=``, NULL treated as false); with it, exactly one NULL is a difference
    and two NULLs are equal.
    """
    if null_safe:
        return ~new.eqNullSafe(old)
    return F.coalesce(new != old, F.lit(False))


def any_differs(pairs: Sequence[tuple[Column, Column]], null_safe: bool) -> Column:
    out = F.lit(False)
    for new, old in pairs:
        out = out | differs(new, old, null_safe)
    return out


def digits_to_long(text: Column | str, strip_commas: bool = True, max_digits: int = 18) -> Column:
    """Integer text such as ``12,300,000`` as a bigint; NULL unless 1..max_digits ASCII digits remain."""
    c = F.col(text) if isinstance(text, str) else text
    if strip_commas:
        c = F.regexp_replace(c, ",", "")
    return F.when(c.rlike(r"^[0-9]{1,%d}\z" % max_digits), c.cast("bigint"))


def small_int(text: Column | str, max_digits: int = 3) -> Column:
    """Count text such as `` 3 `` as an int after trimming spaces; NULL unless 1..max_digits digits."""
    c = spaces_trimmed(text)
    return F.when(c.rlike(r"^[0-9]{1,%d}\z" % max_digits), c.cast("int"))


def strict_date(text: Column | str, pattern: str, shape: str) -> Column:
    """A date written exactly as ``pattern`` naming a real calendar day, else NULL.

    ``shape`` is the regular expression of the accepted text (two-digit day and
    month, four-digit year), so unpadded or ISO forms are rejected before the
    calendar check rejects impossible days such as 31-02-2024.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def day_month_year(text: Column | str, sep: str) -> Column:
    """Strict ``dd<sep>MM<sep>yyyy``."""
    return strict_date(text, f"dd{sep}MM{sep}yyyy", r"^[0-9]{2}%s[0-9]{2}%s[0-9]{4}\z" % (sep, sep))


def money_amount(text: Column | str) -> Column:
    """Amount text of digits with an optional one- or two-digit fraction as decimal(20,2)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[0-9]{1,18}(\.[0-9]{1,2})?\z"), c.cast("decimal(20,2)"))


def five_percent_floor(amount: Column) -> Column:
    """floor(amount * 0.05) computed exactly in decimal arithmetic, as a bigint."""
    return F.floor(amount.cast("decimal(20,0)") * F.lit(5) / F.lit(100)).cast("bigint")

"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill(c: str | Column, default, dtype: T.DataType | None = None) -> Column:
    """Replace NULL, and an exactly empty string, by ``default``.

    Blanks are not trimmed: ``' '`` stays ``' '``. Non-string columns only
    replace NULL.
    """
    c = col(c)
    lit = F.lit(default) if dtype is None else F.lit(default).cast(dtype)
    if isinstance(default, str):
        return F.coalesce(F.nullif(c, F.lit("")), lit)
    return F.coalesce(c, lit)


def flag01(c: str | Column) -> Column:
    """A boolean as 1 for true, else 0 (NULL gives 0)."""
    c = col(c)
    return F.when(c.cast("boolean"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def cut_ms(c: str | Column) -> Column:
    """A timestamp cut down to whole milliseconds."""
    return F.date_trunc("millisecond", col(c))


def rounded_mean(c: str | Column, precision: int) -> Column:
    """Mean of money or scores with two places, rounded half up once, away from zero.

    Whole cents are summed and divided as integers; ``avg`` would round to six
    places first, which can lift a mean just below half a cent over it.
    """
    cents = (F.sum(col(c)) * 100).cast(T.DecimalType(36, 0))
    count = F.count(col(c)).cast(T.DecimalType(20, 0))
    whole = F.call_function("div", F.abs(cents) * 2 + count, F.nullif(count * 2, F.lit(0)))
    return (F.signum(cents).cast("int") * whole * F.lit(Decimal("0.01"))).cast(T.DecimalType(precision, 2))


def country(c: str | Column) -> Column:
    """A country code trimmed and upper-cased; empty after trimming reads 'XX'."""
    cleaned = F.upper(F.trim(col(c)))
    return F.coalesce(F.nullif(cleaned, F.lit("")), F.lit("XX"))


def code_point_length(c: str | Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(col(c))


# Four dot-separated decimal numbers, each 0-255, without signs or blanks.
IPV4_PATTERN = r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\z"


def is_ipv4(c: str | Column) -> Column:
    return col(c).rlike(IPV4_PATTERN)


def yyyymm(c: str | Column) -> Column:
    """Storage month of a timestamp as year * 100 + month (UTC session)."""
    c = col(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def epoch_ms(c: str | Column) -> Column:
    return F.unix_millis(col(c))


def is_multiple_of(c: str | Column, unit) -> Column:
    """True when a positive decimal is an exact multiple of ``unit``, cents included."""
    c = col(c)
    u = F.lit(Decimal(str(unit))).cast(T.DecimalType(20, 2))
    return (c > 0) & ((c % u) == 0)

"""Guarded arithmetic and rounding used by the report operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column, default=None) -> Column:
    """num / den as double; ``default`` (null unless given) when den is 0 or null."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    out = F.when(den.isNotNull() & (den != 0), value)
    if default is not None:
        out = F.coalesce(out, F.lit(default).cast("double"))
    return out


def pct(num: Column, den: Column, default=None) -> Column:
    value = ratio(num, den)
    out = value * F.lit(100.0)
    if default is not None:
        out = F.coalesce(out, F.lit(default).cast("double"))
    return out


def whole_dollars(amount: Column) -> Column:
    """Half-even rounding of an exact decimal to whole dollars, as bigint."""
    return F.bround(amount, 0).cast("bigint")


def cents_half_even(value: Column) -> Column:
    """Half-even rounding to 2 places of an exact value, as double."""
    return F.bround(value, 2).cast("double")


def decimal_ratio(num: Column, den: Column) -> Column:
    """Exact decimal quotient, null when den is 0 or null."""
    return F.when(den.isNotNull() & (den != 0),
                  F.try_divide(num.cast("decimal(38,10)"), den.cast("decimal(38,10)")))

"""Per-row parsing of exported text: money, counts, instants and labels.

Every rule works row by row, so one malformed value never changes how its
neighbours parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(18,3)"

# A plain decimal number: optional sign, digits, optional point and digits,
# white space around it allowed.  No grouping commas, symbols or exponents.
_PLAIN_DECIMAL = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"
# An integer with an optional sign, white space around it allowed.
_PLAIN_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"
# ISO-8601 date-time with 'T' or space, optional fraction, and 'Z' or a
# numeric offset.  Impossible dates pass this test and fail the cast.
_ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
                r"(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def text(col: str | Column) -> Column:
    """Text column with null read as ''."""
    return F.coalesce(_c(col).cast("string"), F.lit(""))


def readable_money(col: str | Column) -> Column:
    """Dollar text to decimal(18,2), half-up to cents; anything else is null."""
    # A string-to-decimal cast rounds half-up to the target scale.
    return F.regexp_extract(_c(col), _PLAIN_DECIMAL, 1).try_cast(MONEY)


def money(col: str | Column) -> Column:
    """Dollar text to decimal(18,2), half-up to cents; anything else is 0."""
    return F.coalesce(readable_money(col), F.lit(0).cast(MONEY))


def readable_integer(col: str | Column) -> Column:
    """Integer text to bigint; anything else is null."""
    return F.regexp_extract(_c(col), _PLAIN_INTEGER, 1).try_cast("bigint")


def integer(col: str | Column) -> Column:
    """Integer text to bigint; anything else is 0."""
    return F.coalesce(readable_integer(col), F.lit(0).cast("bigint"))


def instant(col: str | Column) -> Column:
    """ISO-8601 text with a zone to a timestamp; anything else is null."""
    c = _c(col)
    return F.when(c.rlike(_ISO_INSTANT), c.try_cast("timestamp"))


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col

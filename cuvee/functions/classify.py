"""Product and order classification expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title words that mark a line as not wine (upper-case substrings).
NON_WINE_TERMS = ("TASTING", "TASTE", "GIFT CARD", "MEMBERSHIP", "SHIPPING",
                  "EVENT", "TICKET", "MERCH")
# Format substrings (upper-case) that mark a magnum.
MAGNUM_FORMAT_TERMS = ("1.5", "MAG")
# Title substring and title pattern (upper-case) that mark a magnum.
MAGNUM_TITLE_TERM = "MAGNUM"
MAGNUM_TITLE_PATTERN = r"1\.5\s*L"
# A standalone 19xx or 20xx year, not inside a longer run of letters or digits.
VINTAGE_PATTERN = r"(?<![\p{L}\p{N}])(?:19|20)[0-9]{2}(?![\p{L}\p{N}])"

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_wine(title: Column, terms=NON_WINE_TERMS) -> Column:
    upper = F.upper(F.coalesce(title, F.lit("")))
    cond = F.lit(True)
    for term in terms:
        cond = cond & ~upper.contains(term)
    return cond


def is_magnum(title: Column, fmt: Column) -> Column:
    ut = F.upper(F.coalesce(title, F.lit("")))
    uf = F.upper(F.coalesce(fmt, F.lit("")))
    cond = ut.contains(MAGNUM_TITLE_TERM) | ut.rlike(MAGNUM_TITLE_PATTERN)
    for term in MAGNUM_FORMAT_TERMS:
        cond = cond | uf.contains(term)
    return cond


def effective_vintage(title: Column, vintage: Column) -> Column:
    """First standalone year in the title, else the trimmed vintage column."""
    found = F.regexp_substr(F.coalesce(title, F.lit("")), F.lit(VINTAGE_PATTERN))
    return F.coalesce(F.nullif(found, F.lit("")),
                      strip_space(F.coalesce(vintage, F.lit(""))))


def is_shipped(state: Column) -> Column:
    """A destination state that is not blank once white space is removed."""
    return F.regexp_replace(F.coalesce(state, F.lit("")), r"[\s]", "") != ""


def coarse_bucket(bottles: Column) -> Column:
    return (F.when(bottles < 12, "<12").when(bottles <= 14, "12-14")
            .when(bottles <= 23, "15-23").otherwise("24+"))


def fine_bucket(bottles: Column) -> Column:
    return (F.when(bottles <= 0, "0").when(bottles <= 3, "1-3")
            .when(bottles <= 6, "4-6").when(bottles <= 11, "7-11")
            .when(bottles <= 14, "12-14").when(bottles <= 23, "15-23")
            .otherwise("24+"))


FINE_BUCKETS = ("0", "1-3", "4-6", "7-11", "12-14", "15-23", "24+")
COARSE_BUCKETS = ("<12", "12-14", "15-23", "24+")
SUMMER_MONTHS = (6, 7, 8, 9)

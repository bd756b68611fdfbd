"""Probing drifting JSON documents held as Variant values.

Field names and value types of order documents vary between API versions.
These helpers resolve a column from an ordered list of candidate paths, each
with the presence rule the column needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def path(p: str) -> str:
    return "$." + p if not p.startswith("$") else p


def get(v: Column, p: str) -> Column:
    """The value at a path as Variant; null when absent."""
    return F.try_variant_get(v, path(p), "variant")


def kind(v: Column) -> Column:
    """First character of the value's compact JSON text: '{' object,
    '[' array, '"' string, 't'/'f' boolean, 'n' null, else a number; null
    when the value is absent.  Cheaper than ``schema_of_variant``, which
    walks a whole nested value to describe it."""
    return F.substring(F.to_json(v), 1, 1)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v) == "{", F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v) == "[", F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == '"', F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike("^[-0-9]$"), F.lit(False))


def as_text(v: Column) -> Column:
    """A scalar as text: strings as they are, numbers in plain digits; null
    for JSON null or a missing value."""
    return F.try_variant_get(v, "$", "string")


def first_text(v: Column, paths, default: str = "") -> Column:
    """First path that exists and is not JSON null, as text; '' counts."""
    return F.coalesce(*[as_text(get(v, p)) for p in paths], F.lit(default))


def first_nonempty_text(v: Column, paths, default: str = "") -> Column:
    return F.coalesce(*[F.nullif(as_text(get(v, p)), F.lit("")) for p in paths], F.lit(default))


def number(v: Column) -> Column:
    """A JSON number as decimal; null for anything else (numeric strings,
    booleans and objects included)."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "decimal(38,6)"))


def first_number(v: Column, paths) -> Column:
    """First path holding a JSON number; zero wins."""
    return F.coalesce(*[number(get(v, p)) for p in paths])


def cents_to_dollars(amount: Column) -> Column:
    """Integer cents to dollars, half-up to cents; null beyond 16 digits."""
    return F.round(amount / F.lit(100), 2).try_cast("decimal(18,2)")


def integer(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def elements(v: Column) -> Column:
    """An array's elements as array<variant>; null when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def fields(v: Column) -> Column:
    """An object's fields as map<string, variant>; null when not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_nonempty_object(v: Column) -> Column:
    return is_object(v) & (F.coalesce(F.cardinality(fields(v)), F.lit(0)) > 0)

"""Helpers for array columns, where the array or any element may be null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_list,
    explode,
    lit,
    named_struct,
    sort_array,
)


def evaluate_once(expr: Column) -> Column:
    """Force `expr` to be evaluated once per row by exploding a single-element array.

    With a plain projection, Catalyst inlines the expression into every downstream filter on it.
    """
    return explode(array(expr))


def or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def distinct_members(values: Column | str) -> Column:
    """Return the distinct non-null elements in order of first occurrence; never null."""
    return or_empty(array_except(values, array(lit(None))))


def as_set(values: Column | str) -> Column:
    """Return the distinct non-null elements, sorted so that equal sets compare equal as arrays."""
    return sort_array(distinct_members(values))


def collect_in_order(value: Column | str, position: Column | str) -> Column:
    """Collect a group's values into an array ordered by `position`. Group size must be bounded."""
    pairs = named_struct(lit("position"), position, lit("value"), value)
    return sort_array(collect_list(pairs))["value"]

"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def floor_div(value: Column, divisor: int) -> Column:
    """Divide `value` by a positive `divisor`, rounding to negative infinity, without doubles."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide `value` by a positive `divisor`, rounding to positive infinity."""
    return floor_div(value + (divisor - 1), divisor)

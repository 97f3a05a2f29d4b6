"""Strict and overflow-safe integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_subtract, when

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_integer_text(text: Column) -> Column:
    """Check whether the text consists only of an optional sign followed by ASCII digits."""
    return text.rlike(INTEGER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse the text as a BIGINT, or return null if it is malformed or out of range.

    A cast alone is too lenient: it accepts surrounding spaces and newlines.
    """
    return when(is_integer_text(text), text.try_cast("bigint"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact over the full BIGINT range."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def is_within_distance(start: Column, end: Column, max_distance: int) -> Column:
    """Check whether ``end - start <= max_distance``; false on null input or overflow."""
    return coalesce(try_subtract(end, start) <= max_distance, lit(False))


def exact_sum(column: str) -> Column:
    """Sum as DECIMAL(38,0) to avoid overflow: a single response size can be the maximum BIGINT."""
    return F.sum(col(column).cast("decimal(38,0)"))


def sum_if(condition: Column, column: str) -> Column:
    """Sum the column over rows that match the condition; 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))

"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
)

# Words are separated by ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("bigint")


def matches(text: Column | str, pattern: str) -> Column:
    """Extract all matches of a regex, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def record(**fields: Column | int | bool) -> Column:
    """Build a struct column from the given fields."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]

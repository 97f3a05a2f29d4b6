"""Format-preserving pseudonymisation of personal identifiers (PII) in text.

Card, account, social security and phone numbers, IPv4 addresses, dates and email addresses are
matched by regex and validated. A keyed permutation replaces each valid value with another valid
value in the same format. Equal values get equal pseudonyms across documents regardless of
punctuation, so they remain linkable without a lookup table or a shuffle. Anyone with the key can
reverse the mapping. Query plans expose a digest equivalent to the key, so protect the event logs as
you would the key itself.

Values that fail validation and all other text are left unchanged. Null texts stay null and have no
findings. Texts may have any length. This is a column function, so other columns, duplicate rows and
empty tables pass through.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    transform,
    when,
    zip_with,
)

from logweir.llm.expressions import let, matches, record
from logweir.llm.feistel import permute
from logweir.llm.identifiers import FORMATS, IdentifierFormat

# Do not match inside a longer word or number. A date may be followed by a T and a time.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?:(?![0-9A-Za-z]|\.[0-9])|(?=T[0-9]{2}:))"

# Every identifier contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"


def pseudonymise(
    text: Column,
    key: str,
    formats: Sequence[IdentifierFormat] = FORMATS,
    inverse: bool = False,
) -> Column:
    """Return a struct of the pseudonymised ``text`` and the ``kinds`` of replaced values, in order.

    With ``inverse``, restore the original values. This is exact unless a pseudonym also matches an
    earlier format, as the day-first date 05/06/2001 does.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(dict.fromkeys(fmt.pattern for fmt in formats))}){_RIGHT_BOUNDARY}"

    def classify(value: Column) -> Column:
        conditions = [
            when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))
            for fmt in formats
        ]
        return record(
            value=value,
            format=_case_when(conditions, [lit(i) for i in range(len(formats))]),
        )

    def dispatch_by_format(
        finding: Column, build_expr: Callable[[IdentifierFormat], Column]
    ) -> Column:
        conditions = [finding["format"] == i for i in range(len(formats))]
        return _case_when(conditions, [build_expr(fmt) for fmt in formats])

    def get_kind(finding: Column) -> Column:
        return get(lit([fmt.kind for fmt in formats]), finding["format"])

    def build_replacement(finding: Column) -> Column:
        value = finding["value"]
        digits = dispatch_by_format(finding, lambda fmt: fmt.digits(value))
        permuted = let(
            dispatch_by_format(finding, lambda fmt: fmt.radices(value)),
            lambda radices: permute(digits, radices, key, get_kind(finding), inverse),
        )
        formatted = let(
            permuted,
            lambda new_digits: dispatch_by_format(
                finding, lambda fmt: fmt.written(value, new_digits)
            ),
        )
        return when(isnull(finding["format"]), value).otherwise(formatted)

    def replace_findings(findings: Column) -> Column:
        segments = zip_with(
            split(text, pattern),
            findings,
            lambda prefix, finding: concat_ws("", prefix, build_replacement(finding)),
        )
        kinds = F.filter(transform(findings, get_kind), isnotnull)
        return record(text=array_join(segments, ""), kinds=kinds)

    pseudonymised = let(transform(matches(text, pattern), classify), replace_findings)
    unchanged = record(text=text, kinds=array().cast("ARRAY<STRING>"))
    return when(text.rlike(_PREFILTER_PATTERN), pseudonymised).otherwise(unchanged)


def _case_when(conditions: Sequence[Column], results: Sequence[Column]) -> Column:
    first, *rest = zip(conditions, results)
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first))

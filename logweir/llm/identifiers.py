"""Formats of personal identifiers (PII), with rules to detect, validate, parse and render each."""

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    format_string,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    to_csv,
    transform,
    when,
    zip_with,
)

from logweir.llm.expressions import let, matches

# English month names.
_MONTHS = (
    "January February March April May June July August September October November December"
).split()

_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"


class IdentifierFormat(NamedTuple):
    """Rules for detecting and rewriting identifiers in one format.

    ``digits`` extracts the replaceable payload of a valid value, with each digit less than its
    entry in ``radices``. ``written`` renders any such payload as a valid identifier in the original
    value's layout. Formats of the same ``kind`` share a permutation.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    digits: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    written: Callable[[Column, Column], Column]


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return matches(value, pattern).cast("ARRAY<INT>")


def _replace_matches(value: Column, pattern: str, parts: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``parts``."""
    segments = zip_with(
        split(value, pattern),
        parts.cast("ARRAY<STRING>"),
        lambda a, b: concat_ws("", a, b),
    )
    return array_join(segments, "")


def _decimal_radices(
    extract_digits: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda value: array_repeat(lit(10), size(extract_digits(value)))


def _card_format() -> IdentifierFormat:
    """Build the payment card format: keep the first digit and recompute the Luhn check digit."""

    def add_check_digit(value: Column, payload: Column) -> Column:
        def luhn_term(digit: Column, i: Column) -> Column:
            return (
                when(i % 2 == 1, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        body = array_prepend(payload, _extract_numbers(value)[0])
        total = aggregate(
            transform(reverse(body), luhn_term), lit(0), lambda a, b: a + b
        )
        return array_append(body, pmod(-total, lit(10)))

    def extract_digits(value: Column) -> Column:
        return let(
            _extract_numbers(value), lambda digits: F.slice(digits, 2, size(digits) - 2)
        )

    return IdentifierFormat(
        "card",
        r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        lambda value: add_check_digit(value, extract_digits(value))
        == _extract_numbers(value),
        extract_digits,
        _decimal_radices(extract_digits),
        lambda value, payload: _replace_matches(
            value, "[0-9]", add_check_digit(value, payload)
        ),
    )


def _iban_format() -> IdentifierFormat:
    """Build the IBAN format: keep the letters and recompute the mod-97 check digits."""

    def mod97(value: Column) -> Column:
        def accumulate(acc: Column, char: Column) -> Column:
            number = conv(char, 36, 10).cast("int")
            return (acc * when(number < 10, 10).otherwise(100) + number) % 97

        rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
        return aggregate(matches(rotated, "[^ ]"), lit(0), accumulate)

    def extract_digits(value: Column) -> Column:
        return _extract_numbers(substr(value, lit(5)))

    def set_check_digits(value: Column) -> Column:
        return overlay(value, lpad((98 - mod97(value)).cast("string"), 2, "0"), 3)

    return IdentifierFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        lambda value: (length(value) >= 15) & (mod97(value) == 1),
        extract_digits,
        _decimal_radices(extract_digits),
        lambda value, payload: let(
            _replace_matches(value, "[0-9]", concat(lit([0, 0]), payload)),
            set_check_digits,
        ),
    )


def _phone_format() -> IdentifierFormat:
    """Build the phone format: keep the country code, assuming two digits if it is ambiguous."""
    north_american = (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    )
    international = r"\+[1-9](?:(?:[ .-]| ?\(|\) ?)?[0-9]){7,14}"
    country_code = r"^(?:\+[17]|1(?=[^0-9])|\+[0-9]{2,3}(?![0-9])|\+[0-9]{1,2})"

    def strip_country_code(value: Column) -> Column:
        return regexp_replace(value, country_code, "")

    def extract_digits(value: Column) -> Column:
        return _extract_numbers(strip_country_code(value))

    def render(value: Column, payload: Column) -> Column:
        national_number = _replace_matches(strip_country_code(value), "[0-9]", payload)
        return concat(regexp_extract(value, country_code, 0), national_number)

    return IdentifierFormat(
        "phone",
        f"{north_american}|{international}",
        lambda value: ~value.startswith("+1") | (size(extract_digits(value)) == 10),
        extract_digits,
        _decimal_radices(extract_digits),
        render,
    )


def _ssn_format() -> IdentifierFormat:
    """Build the SSN format: no part may be all zeros, and the area may not be 666 or above 899."""

    def extract_digits(value: Column) -> Column:
        area, group, serial = (_extract_numbers(value, "[0-9]+")[i] for i in range(3))
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def render(_: Column, payload: Column) -> Column:
        area = payload[0] + 1 + (payload[0] + 1 >= 666).cast("int")
        return format_string("%03d-%02d-%04d", area, payload[1] + 1, payload[2] + 1)

    return IdentifierFormat(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        extract_digits,
        lambda _: lit([898, 99, 9999]),
        render,
    )


def _ipv4_format() -> IdentifierFormat:
    """Build the IPv4 format: preserve the number of digits in each octet."""

    def parse_octets(value: Column) -> Column:
        return _extract_numbers(value, "[0-9]+")

    def lower_bound(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def radix(octet: Column) -> Column:
        return when(octet < 10, 10).when(octet < 100, 90).otherwise(156)

    def render(value: Column, payload: Column) -> Column:
        def render_octet(original: Column, digit: Column) -> Column:
            octet = lower_bound(original.cast("int")) + digit
            return lpad(octet.cast("string"), length(original), lit("0"))

        return array_join(
            zip_with(matches(value, "[0-9]+"), payload, render_octet), "."
        )

    return IdentifierFormat(
        "ip",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        lambda value: array_max(parse_octets(value)) < 256,
        lambda value: transform(
            parse_octets(value), lambda octet: octet - lower_bound(octet)
        ),
        lambda value: transform(parse_octets(value), radix),
        render,
    )


def _date_format(pattern: str, layout: str) -> IdentifierFormat:
    """Build a date format for 1900 to 2099, encoding its 17 * 4,297 days as two digits."""
    high_radix = 17
    low_radix = 4297
    min_date = "1900-01-01"

    def to_day_offset(value: Column) -> Column:
        # Parse field by field because Spark's parser raises an error on some invalid dates.
        fields = matches(value, "[0-9A-Za-z]+")
        field_order = sorted("yMd", key=layout.index)
        year, month, day_of_month = (
            fields[field_order.index(letter)] for letter in "yMd"
        )
        month = array_position(lit(_MONTHS), month) if "MMMM" in layout else month
        date = concat_ws("-", year, month.cast("string"), day_of_month).try_cast("date")
        return datediff(date, lit(min_date).cast("date"))

    def render(_: Column, payload: Column) -> Column:
        date = date_add(lit(min_date).cast("date"), payload[0] * low_radix + payload[1])
        # Unlike date_format, to_csv does not convert through the session time zone.
        return to_csv(struct(date), {"dateFormat": layout, "sep": "|"})

    return IdentifierFormat(
        "date",
        pattern,
        lambda value: to_day_offset(value).between(0, high_radix * low_radix - 1),
        lambda value: let(
            to_day_offset(value),
            lambda n: array((n / low_radix).cast("int"), n % low_radix),
        ),
        lambda _: lit([high_radix, low_radix]),
        render,
    )


def _email_format() -> IdentifierFormat:
    """Build the email format: rewrite the local part, preserving character class and case."""
    local_char = "[0-9A-Za-z](?=.*@)"

    def alphabet(char: Column) -> Column:
        letters = when(char < "a", string.ascii_uppercase).otherwise(
            string.ascii_lowercase
        )
        return when(char < "A", string.digits).otherwise(letters)

    def map_chars(value: Column, fn: Callable[[Column], Column]) -> Column:
        return transform(matches(value, local_char), fn)

    def render(value: Column, payload: Column) -> Column:
        chars = zip_with(
            map_chars(value, alphabet), payload, lambda a, i: substring(a, i + 1, 1)
        )
        return _replace_matches(value, local_char, chars)

    return IdentifierFormat(
        "email",
        r"\w[\w.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        lambda value: ~value.contains(".@"),
        lambda value: map_chars(value, lambda char: position(char, alphabet(char)) - 1),
        lambda value: map_chars(value, lambda char: length(alphabet(char))),
        render,
    )


# Order matters: a value is assigned the first format in which it is valid.
FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    _ipv4_format(),
    _phone_format(),
    _date_format("[0-9]{4}-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd"),
    _date_format(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "dd.MM.yyyy"),
    _date_format("[0-9]{2}/[0-9]{2}/[0-9]{4}", "MM/dd/yyyy"),
    _date_format("[0-9]{2}/[0-9]{2}/[0-9]{4}", "dd/MM/yyyy"),
    _date_format(f"{_MONTH_PATTERN} [1-9][0-9]?, [0-9]{{4}}", "MMMM d, yyyy"),
    _date_format(f"[1-9][0-9]? {_MONTH_PATTERN} [0-9]{{4}}", "d MMMM yyyy"),
)

KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

"""Parse, validate and format access log lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    split,
    try_validate_utf8,
    when,
)

from logweir.schemas import TEXT_FIELDS

# The log line format. Its seven groups capture the text fields; one trailing line feed is allowed.
LINE_PATTERN = r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})\s+-\s+-\s+\[([^\]]+)\]\s+"(\w+)\s+(https?://[^/]+/[^ ]*?)\s+HTTP/(\d\.\d)"\s+(\d+)\s+(\d+)'

# The same format with an optional scheme and host, for lines with relative URLs.
RELATIVE_URL_PATTERN = LINE_PATTERN.replace("https?://[^/]+", "(?:https?://[^/]+)?")

# Publisher output format: IP address, timestamp, method, URL, status and response size.
LINE_TEMPLATE = '%s - - [%s] "%s %s HTTP/1.1" %s %s'

# Java's shorthand character classes are ASCII-only; the line format needs these Unicode versions.
_UNICODE_CLASSES = {
    r"\d": r"\p{Nd}",
    r"\w": r"[\p{L}\p{N}_]",
    r"\s": r"[\p{IsWhite_Space}\x1c-\x1f]",
}

# Maps each part of a line, from left to right, to the regex fragment that ends it in the pattern.
_PART_ENDS = {
    "ip": r"\d{1,3})",
    "dashes": r"-\s+-",
    "timestamp": r"+)\]",
    "method": r"(\w+)",
    "url": "HTTP/",
    "http_version": r'\d)"',
    "status": r"(\d+)",
    "byte": r"(\d+)\s+(\d+)",
}

# The URL tail pattern and its linear-time equivalent. The rewrite is safe because printable ASCII
# never terminates the URL, and the URL never ends in whitespace.
_URL_TAIL = "[^ ]*?"
_LINEAR_URL_TAIL = r"(?>[!-~]*)[^ ]*?(?<!\s)"

# Only the URL can contain a closing bracket, so putting it last makes "]" a safe delimiter.
_CAPTURE_ORDER = (*(field for field in TEXT_FIELDS if field != "url"), "url")

# Nearly every line is single-spaced printable ASCII, where splitting is faster than regex capture.
_FAST_PATH_PATTERN = (
    r'\A\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3} - - \[[!-Z]+\] "\w+ https?://[!-.0-~]+/[!-~]* '
    r'HTTP/\d\.\d" \d+ \d+\n?\z'
)

# The substring_index (delimiter, count) steps that extract each field on the fast path.
# A positive count keeps the text left of the delimiter; a negative count keeps the right.
_FAST_PATH_SPLITS = {
    "ip": [(" ", 1)],
    "timestamp": [("]", 1), ("[", -1)],
    "method": [(" ", 5), ('"', -1)],
    "url": [(" ", -4), (" ", 1)],
    "http_version": [("/", -1), ('"', 1)],
    "status": [(" ", -2), (" ", 1)],
    "byte": [(" ", -1), ("\n", 1)],
}


def _java(pattern: str) -> str:
    pattern = pattern.replace(_URL_TAIL, _LINEAR_URL_TAIL)
    for shorthand, unicode_class in _UNICODE_CLASSES.items():
        pattern = pattern.replace(shorthand, unicode_class)
    return pattern


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def is_access_line(text: Column) -> Column:
    """Check whether the entire text is an access log line; false for null."""
    matches = text.rlike(_FAST_PATH_PATTERN) | text.rlike(
        rf"\A{_java(LINE_PATTERN)}\n?\z"
    )
    return coalesce(matches, lit(False))


def line_captures(value_col: str, pattern: str = LINE_PATTERN) -> Column:
    """Return the capture groups for ``line_field``, or null for lines that take the fast path.

    A single regex pass extracts all groups, whereas ``regexp_extract`` would match once per field.
    The groups are empty strings if the value does not match.
    """
    replacement = "]".join(
        f"${TEXT_FIELDS.index(field) + 1}" for field in _CAPTURE_ORDER
    )
    catch_all_pattern = rf"\A(?:{_java(pattern)}\n?\z|(?s:.*))"
    text = coalesce(utf8_text(col(value_col)), lit(""))
    captures = split(
        regexp_replace(text, catch_all_pattern, replacement), "]", len(_CAPTURE_ORDER)
    )
    return when(~col(value_col).cast("string").rlike(_FAST_PATH_PATTERN), captures)


def line_field(value_col: str, captures_col: str, field: str) -> Column:
    """Extract a text field from the raw value or its ``line_captures``; null for invalid lines."""
    substring_expr = f"string({value_col})"
    for delimiter, count in _FAST_PATH_SPLITS[field]:
        substring_expr = f"substring_index({substring_expr}, '{delimiter}', {count})"
    capture_expr = f"nullif({captures_col}[{_CAPTURE_ORDER.index(field)}], '')"
    return expr(f"if({captures_col} IS NULL, {substring_expr}, {capture_expr})")


def first_invalid_part(text: Column) -> Column:
    """Return the name of the first part of a malformed line that fails to match the format."""
    checks = []
    for part, end in _PART_ENDS.items():
        prefix_pattern = LINE_PATTERN[: LINE_PATTERN.index(end) + len(end)]
        checks.append(when(~text.rlike(rf"\A{_java(prefix_pattern)}"), part))
    return coalesce(*checks, lit("line_end"))


def render_line(time_text: Column) -> Column:
    """Format a log line from ip, method, url, status and byte_count, with no trailing newline."""
    values = [
        col("ip"),
        time_text,
        *map(col, ("method", "url", "status", "byte_count")),
    ]
    parts = []
    for literal, value in zip(LINE_TEMPLATE.split("%s"), values):
        parts += [lit(literal), value.cast("string")]
    return concat(*parts)

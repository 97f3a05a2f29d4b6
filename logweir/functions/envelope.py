"""Wrap and unwrap the ``{"log": line}`` JSON envelope used by some producers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    get,
    lit,
    lower,
    md5,
    overlay,
    regexp_extract_all,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ESCAPE_OR_PLAIN_RUN = r"\\u[0-9A-F]{4}|\\.|[^\\]+"

# Fast path: text made of printable ASCII and line feeds needs only these escapes.
_PLAIN_TEXT_PATTERN = r"\A[ -~\n]*+\z"
_PLAIN_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n"}


def wrap_line(line: Column) -> Column:
    """Wrap a line as ASCII JSON, with a space after the colon and lowercase ``\\uXXXX`` escapes."""
    escaped = line
    for character, escape in _PLAIN_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    plain_envelope = concat(lit('{"log": "'), escaped, lit('"}'))
    return when(line.rlike(_PLAIN_TEXT_PATTERN), plain_envelope).otherwise(
        _wrap_any_text(line)
    )


def _wrap_any_text(line: Column) -> Column:
    """Apply ``to_json``, then lowercase escapes, escape U+007F and add a space after the colon."""
    json_text = to_json(
        struct(line.alias("log")), {"writeNonAsciiCharacterAsCodePoint": "true"}
    )
    tokens = regexp_extract_all(json_text, lit(_ESCAPE_OR_PLAIN_RUN), 0)
    normalized = transform(
        tokens, lambda t: when(t.startswith("\\u"), lower(t)).otherwise(t)
    )
    ascii_only = replace(array_join(normalized, ""), lit("\x7f"), lit("\\u007f"))
    return overlay(ascii_only, lit(" "), len('{"log":') + 1, 0)


def unwrap_line(text: Column) -> Column:
    """Extract the ``log`` string, or return null unless the text is exactly one JSON envelope.

    ``from_json`` ignores content after the first value, so the text is parsed as the first element
    of an array, followed by a sentinel holding the text's checksum. The sentinel is parsed as the
    second element only if the text was a single complete value.
    """
    checksum = md5(text)
    json_array = concat(lit("["), text, lit(',{"log":"'), checksum, lit('"}]'))
    parsed = from_json(json_array, "array<struct<log: variant>>", _STRICT_JSON_OPTIONS)

    def extract_log(items: Column) -> Column:
        log = get(items, 0)["log"]
        sentinel = get(items, 1)["log"]
        is_string = schema_of_variant(log) == "STRING"
        return when(
            is_string & (sentinel.cast("string") == checksum), log.cast("string")
        )

    return when(text.rlike(r"\A[ \t\r\n]*\{"), transform(array(parsed), extract_log)[0])

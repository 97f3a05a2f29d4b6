"""Serialize points to line protocol for bulk loading into time-series stores."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, replace, unix_micros

# Maps each field key to its point column, in output order.
FIELD_COLUMNS = {
    "byte": "byte_count",
    "http_version": "http_version",
    "ip": "ip",
    "method": "method",
    "status": "status",
    "timestamp": "timestamp_ns",
    "url": "url",
}
INTEGER_FIELDS = ("byte", "timestamp")


def _escape_chars(column: str, characters: str) -> Column:
    text = col(column)
    for character in characters:
        text = replace(text, lit(character), lit("\\" + character))
    return text


def _format_field(key: str, column: str) -> Column:
    if key in INTEGER_FIELDS:
        return concat(lit(f"{key}="), col(column).cast("string"), lit("i"))
    return concat(lit(f'{key}="'), _escape_chars(column, '\\"'), lit('"'))


def to_line_protocol(keys: Iterable[str] = tuple(FIELD_COLUMNS)) -> Column:
    """Format a point as ``measurement fields time``, with no tags and ingestion time in epoch ns."""
    fields = concat_ws(",", *(_format_field(key, FIELD_COLUMNS[key]) for key in keys))
    epoch_ns = unix_micros("point_time").cast("decimal(19,0)") * 1000
    return concat_ws(
        " ", _escape_chars("measurement", ", "), fields, epoch_ns.cast("string")
    )

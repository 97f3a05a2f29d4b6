"""Parse message bytes into typed points. All steps are map-only and work in batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    expr,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    struct,
    when,
)

from logweir.functions import avro
from logweir.functions.envelope import unwrap_line
from logweir.functions.lines import LINE_PATTERN, line_captures, line_field, utf8_text
from logweir.functions.numbers import parse_integer
from logweir.functions.times import parse_epoch_ns, utc_date
from logweir.schemas import (
    COORDINATES,
    ENCODED_SUFFIX,
    MEASUREMENT,
    POINT_FIELDS,
    TEXT_FIELDS,
)

ACCEPTED = "accepted"
UNPARSED = "unparsed"
BAD_RECORD = "avro"
BAD_TIMESTAMP = "timestamp"
BAD_BYTE = "byte"


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in downstream filters.

    Predicate pushdown inlines a projected expression into each filter, which would parse a
    message several times. Wrapping the expressions in a generator blocks the pushdown.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, inline(array(values)))


def unwrap_envelopes(rows: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add ``was_wrapped`` and ``line``: the envelope's content if any, else the value as text."""
    text = utf8_text(col(value))
    unwrapped = compute_once(rows, content=unwrap_line(text))
    new_cols = {"was_wrapped": isnotnull("content"), "line": coalesce("content", text)}
    return unwrapped.withColumns(new_cols).drop("content")


def parse_lines(
    rows: DataFrame, value: str = "msg_value", pattern: str = LINE_PATTERN
) -> DataFrame:
    """Add the seven text fields of a log line. Unmatched rows are kept with all fields null."""
    matched = compute_once(rows, captures=line_captures(value, pattern))
    fields = {field: line_field(value, "captures", field) for field in TEXT_FIELDS}
    return matched.withColumns(fields).drop("captures")


def encode_lines(messages: DataFrame, unwrap: bool = False) -> DataFrame:
    """Encode each line as Avro. Unparseable values are left unchanged, with ``parsed`` false."""
    rows = messages.select(*COORDINATES, "msg_time", "msg_value")
    parsed = (
        parse_lines(unwrap_envelopes(rows), "line") if unwrap else parse_lines(rows)
    )
    return avro.encode_avro_record(parsed, "record").selectExpr(
        *COORDINATES,
        "msg_time",
        "record IS NOT NULL AS parsed",
        "coalesce(record, msg_value) AS msg_value",
    )


def with_raw_topic(published: DataFrame) -> DataFrame:
    """Rename the encoded topic column to ``out_topic`` and add the raw topic as ``topic``."""
    raw_topic = left("out_topic", length("out_topic") - len(ENCODED_SUFFIX))
    return published.withColumnRenamed("topic", "out_topic").withColumn(
        "topic", raw_topic
    )


def decode_records(rows: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add a ``decoded`` flag and the seven Avro text fields, which are null if decoding fails."""
    all_not_null = " AND ".join(f"{field} IS NOT NULL" for field in TEXT_FIELDS)
    fields = {field: col(field) for field in TEXT_FIELDS}
    records = compute_once(
        avro.decode_avro_record(rows, value), decoded=expr(all_not_null), **fields
    )
    return records.selectExpr(
        *rows.columns,
        "decoded",
        *(f"if(decoded, {f}, NULL) AS {f}" for f in TEXT_FIELDS),
    )


def with_outcome(parsed: DataFrame, unreadable_outcome: str) -> DataFrame:
    """Parse the numeric fields and add ``outcome``, or ``unreadable_outcome`` if fields are null."""
    typed = compute_once(
        parsed,
        timestamp_ns=parse_epoch_ns(col("timestamp")),
        byte_count=parse_integer(col("byte")),
    )
    outcome = (
        when(isnull("ip"), unreadable_outcome)
        .when(isnull("timestamp_ns"), BAD_TIMESTAMP)
        .when(isnull("byte_count"), BAD_BYTE)
        .otherwise(ACCEPTED)
    )
    return typed.withColumn("outcome", outcome)


def validate_lines(
    rows: DataFrame, value: str = "msg_value", pattern: str = LINE_PATTERN
) -> DataFrame:
    """Parse and validate log lines. ``outcome`` is ``accepted`` or names the first failed check."""
    return with_outcome(parse_lines(rows, value, pattern), UNPARSED)


def validate_records(rows: DataFrame, value: str = "msg_value") -> DataFrame:
    """Decode and validate Avro records, adding ``outcome`` as in ``validate_lines``."""
    return with_outcome(decode_records(rows, value), BAD_RECORD)


def prune_columns(
    validated: DataFrame, *metadata_cols: str, value: str = "msg_value"
) -> DataFrame:
    """Select the columns needed for points and quarantine. Only rejected rows keep raw bytes."""
    raw_value = when(col("outcome") != ACCEPTED, col(value)).alias(value)
    return validated.select(*metadata_cols, "outcome", raw_value, *POINT_FIELDS)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation and have all point fields."""
    return validated.where(col("outcome") == ACCEPTED)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with ``outcome`` renamed to ``reason``."""
    return validated.where(col("outcome") != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )


def with_point_date(points: DataFrame) -> DataFrame:
    """Add ``point_date``, the UTC ingestion date used to partition the store."""
    return points.withColumn("point_date", utc_date("point_time"))


def with_ingestion_metadata(
    rows: DataFrame, point_time: Column | None = None
) -> DataFrame:
    """Add the measurement and the ingestion time and date. The time defaults to now."""
    ingestion_time = current_timestamp() if point_time is None else point_time
    points = rows.withColumns(
        {"measurement": lit(MEASUREMENT), "point_time": ingestion_time}
    )
    return with_point_date(points)

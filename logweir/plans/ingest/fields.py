"""Individual ingestion steps run over entire topics, for inspecting each step's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from logweir.functions.lines import is_access_line
from logweir.functions.numbers import is_integer_text, parse_integer
from logweir.functions.times import SECOND_NS, parse_epoch_ns, seoul_text
from logweir.operators.messages import decode_records, unwrap_envelopes, parse_lines
from logweir.schemas import COORDINATES, TEXT_FIELDS
from logweir.sources.datasets import read_dataset


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw message into seven text fields, all null if it is not an access-log line."""
    messages = read_dataset(spark, data_dir, "raw_messages")
    return parse_lines(messages).select(*COORDINATES, *TEXT_FIELDS)


def unwrap_json_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the log line from each plain or JSON-wrapped message and flag whether it parses."""
    kind = when(isnull("line"), "unreadable").when(col("was_wrapped"), "envelope")
    return unwrap_envelopes(read_dataset(spark, data_dir, "raw_messages")).select(
        *COORDINATES,
        kind.otherwise("plain").alias("kind"),
        "line",
        is_access_line(col("line")).alias("parses"),
    )


def decode_avro_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each Avro message into its seven text fields, flagging those that fail to decode."""
    messages = read_dataset(spark, data_dir, "encoded_messages")
    return decode_records(messages).select(*COORDINATES, "decoded", *TEXT_FIELDS)


def _read_deduplicated_field(
    spark: SparkSession, data_dir: str, field: str
) -> DataFrame:
    """Read one field of each decodable record, deduplicating redeliveries after column pruning."""
    records = decode_records(read_dataset(spark, data_dir, "encoded_messages")).where(
        "decoded"
    )
    return records.select(*COORDINATES, col(field).alias(f"{field}_text")).distinct()


def timestamp_to_epoch_ns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's timestamp to epoch nanoseconds and Seoul time; null if invalid."""
    return (
        _read_deduplicated_field(spark, data_dir, "timestamp")
        .withColumn("timestamp_ns", parse_epoch_ns(col("timestamp_text")))
        .withColumn("seoul_text", seoul_text(col("timestamp_ns"), SECOND_NS))
    )


def byte_to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's response size as an integer, or report a syntax or range error."""
    byte_text = col("byte_text")
    error_type = when(is_integer_text(byte_text), "range").otherwise("syntax")
    return (
        _read_deduplicated_field(spark, data_dir, "byte")
        .withColumn("byte_count", parse_integer(byte_text))
        .withColumn("problem", when(isnull("byte_count"), error_type))
    )

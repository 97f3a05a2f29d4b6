"""Test Kafka options and record conversion only, since no connector or broker is available."""

from logweir.schemas import MESSAGE_SCHEMA
from logweir.sources.kafka import KafkaTopics, to_messages, to_records
from logweir.sources.topics import StartingOffsets
from tests.compare import assert_same_rows, frame
from tests.rows import NOON

KAFKA_SOURCE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT"
)


def test_read_options_include_topics_and_starting_offsets(spark):
    topics = KafkaTopics(
        spark, "broker.example:9092", ["a", "b"], {"maxOffsetsPerTrigger": "5"}
    )
    options = topics.read_options(None, StartingOffsets.OLDEST)
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("a,b", "earliest")
    assert options["maxOffsetsPerTrigger"] == "5"

    options = topics.read_options(["c"], StartingOffsets.LATEST)
    assert (options["subscribe"], options["startingOffsets"]) == ("c", "latest")


def test_records_convert_to_messages_and_back_without_key(spark):
    messages_df = to_messages(
        frame(spark, [(b"key", b"value", "user", 2, 9, NOON, 0)], KAFKA_SOURCE_SCHEMA)
    )
    assert_same_rows(
        messages_df,
        frame(spark, [("user", 2, 9, b"key", b"value", NOON, 0)], MESSAGE_SCHEMA),
    )
    expected_df = frame(spark, [("user", b"value")], "topic STRING, value BINARY")
    assert_same_rows(to_records(messages_df), expected_df)

"""Tests for Avro encoding and decoding. Records are synthetic, and many are deliberately corrupted."""

from random import Random

from logweir.functions.avro import RECORD_SCHEMA, decode_avro_record, encode_avro_record
from logweir.operators.messages import validate_records
from logweir.schemas import TEXT_FIELDS
from tests.compare import frame, tuples
from tests.rows import fields, record, encode_varint

TEXT_COLUMNS = ", ".join(f"{field} STRING" for field in TEXT_FIELDS)

# Lengths on both sides of each boundary where the varint grows by a byte.
LENGTHS = [0, 1, 63, 64, 8191, 8192, 70_000, 2**20 - 1, 2**20]
FIELD_OVERRIDES = [{"url": "x" * n} for n in LENGTHS] + [
    {name: "é😀\0" * 11} for name in TEXT_FIELDS
]


def written(spark, overrides: list[dict]) -> list[tuple]:
    df = frame(
        spark,
        [tuple(fields(**override).values()) for override in overrides],
        TEXT_COLUMNS,
    )
    return tuples(encode_avro_record(df, "value"))


def read(spark, values: list) -> dict:
    rows = tuples(
        decode_avro_record(frame(spark, zip(values), "value BINARY"), "value")
    )
    return {
        value: error or (*texts, trailing) for value, *texts, error, trailing in rows
    }


def reference_decode(value: bytes) -> str | tuple:
    texts, offset = [], 0
    for _ in TEXT_FIELDS:
        zigzag = 0
        for byte_index in range(10):
            if offset == len(value):
                return "truncated"
            zigzag = zigzag | (value[offset] & 127) << 7 * byte_index
            offset = offset + 1
            if value[offset - 1] < 128:
                break
        if value[offset - 1] >= 128 or zigzag % 2:
            return "bad_length"
        start, offset = offset, offset + zigzag // 2
        if offset > len(value):
            return "truncated"
        try:
            texts.append(value[start:offset].decode())
        except UnicodeDecodeError:
            return "bad_utf8"
    return (*texts, len(value) - offset)


def test_encode_uses_minimal_length_prefixes(spark):
    assert {row[-1] for row in written(spark, FIELD_OVERRIDES)} == {
        record(**override) for override in FIELD_OVERRIDES
    }


def test_encode_returns_null_for_null_field(spark):
    assert written(spark, [{"url": None}])[0][-1] is None


def test_avro_library_decodes_encoded_records(spark):
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(avro.Schema.Parser().parse(RECORD_SCHEMA))
    for *texts, value in written(spark, FIELD_OVERRIDES):
        decoder = avro.io.DecoderFactory.get().binaryDecoder(bytearray(value), None)
        datum = reader.read(None, decoder)
        assert [datum.get(field).toString() for field in TEXT_FIELDS] == texts
        assert decoder.isEnd()


def test_encode_decode_round_trip(spark):
    expected = {value: (*texts, 0) for *texts, value in written(spark, FIELD_OVERRIDES)}
    assert read(spark, list(expected)) == expected


def test_decode_reports_each_error_type(spark):
    expected = {
        None: "null_value",
        b"": "truncated",
        b"\x02": "truncated",
        b"\xff" * 6: "truncated",
        encode_varint(2**64) + record(): "truncated",
        b"\x01": "bad_length",
        b"\x80" * 10: "bad_length",
        b"\x02\xff\x01": "bad_utf8",
        b"\x06\xed\xa0\x80" + bytes(6): "bad_utf8",
        bytes(9): ("",) * 7 + (2,),
        record(padding=9): (*fields().values(), 0),
    }
    assert read(spark, list(expected)) == expected


def test_decode_matches_reference_on_corrupted_records(spark):
    rng, values = Random(1), []
    for _ in range(5000):
        value = bytearray(record(url="é" * rng.randrange(70), padding=rng.randrange(3)))
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(value))
            value[offset : offset + rng.randrange(3)] = rng.randbytes(1) * rng.choice(
                [0, 1, 1, 9]
            )
        values.append(bytes(value[: rng.choice([None, None, rng.randrange(50)])]))
    assert read(spark, values) == {value: reference_decode(value) for value in values}


def test_validation_reports_first_failed_check(spark):
    expected = {
        record(): "accepted",
        record(ip="", url="no url", http_version="HTTP/1.1", status="OK")
        + b"extra": "accepted",
        record("2023-06-12 12:00:00", byte="many")[:-1]: "avro",
        record("2023-06-12 12:00:00", byte="many"): "timestamp",
        record(byte="many"): "byte",
    }
    validated_df = validate_records(frame(spark, zip(expected), "msg_value BINARY"))
    assert dict(tuples(validated_df.select("msg_value", "outcome"))) == expected

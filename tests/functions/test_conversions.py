from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col, date_from_unix_date, struct

from logweir.functions.numbers import floor_div, parse_integer
from logweir.functions.times import (
    HOUR_US,
    SECOND_NS,
    date_text,
    floor_time,
    format_micros_z,
    parse_epoch_ns,
    seoul_text,
    utc_date,
)
from tests.compare import evaluate
from tests.rows import EPOCH, LONG_MAX, LONG_MIN

JUST_BEFORE_1970 = EPOCH - timedelta(microseconds=1)


def test_parse_epoch_ns_preserves_nanosecond_precision(spark):
    expected = {
        "1970-01-01T00:00:07Z": 7 * 10**9,
        "1970-01-01T09:00:07+09:00": 7 * 10**9,
        "1970-01-01T9:00:07.0000001+09:00": 7 * 10**9 + 100,
        "1970-01-01T0:00:00.1234567Z": 123_456_700,
        "1970-01-01T18:00:00+18:00": 0,
        "1970-01-01T00:00:00-00:00": 0,
        "1970-01-01T00:00:00,5Z": 500_000_000,
        "1970-01-01T00:00:00.12345678999999999999Z": 123_456_789,
        "1969-12-31T23:59:59.999999999Z": -1,
        "2024-02-29T00:00:00Z": 1_709_164_800 * 10**9,
        "2262-04-11T23:47:16.854775807Z": LONG_MAX,
        "1677-09-21T00:12:43.145224192Z": LONG_MIN,
    }
    assert evaluate(spark, parse_epoch_ns(col("value")), expected) == expected


def test_parse_epoch_ns_rejects_malformed_or_out_of_range_timestamps(spark):
    days = [
        "2024-13-01",
        "2023-02-29",
        "2024-04-31",
        "2024-1-01",
        "0000-01-01",
        "٢٠٢٤-01-01",
    ]
    times = ["24:00:00", "00:60:00", "23:59:60", "00:00", "00:0:00", "00:00:00."]
    zones = ["", "z", "+0900", "+09", "+18:01", "+09:60", " Z", "Z ", "Z\n", "UTC"]
    texts = [
        *(f"{day}T00:00:00Z" for day in days),
        *(f"2024-01-01T{time}Z" for time in times),
        *(f"2024-01-01T00:00:00{zone}" for zone in zones),
        *(None, "", "2024-01-01", "2024-01-01 00:00:00Z", "2024-01-01t00:00:00Z"),
        *("2262-04-11T23:47:16.854775808Z", "1677-09-21T00:12:43.145224191Z"),
    ]
    assert evaluate(spark, parse_epoch_ns(col("value")), texts) == dict.fromkeys(texts)


def test_parse_integer_is_strict(spark):
    valid = ["123", "+5", "-7", "-0", "0" * 50 + "7", str(LONG_MAX), str(LONG_MIN)]
    invalid = [
        "",
        "+",
        " 12",
        "12\n",
        "12.5",
        "1e3",
        "0x10",
        "1_000",
        "12L",
        "١٢",
        str(LONG_MAX + 1),
    ]
    expected = {text: int(text) for text in valid} | dict.fromkeys(invalid)
    assert evaluate(spark, parse_integer(col("value")), expected) == expected


def test_floor_div_rounds_down_across_bigint_range(spark):
    expected = {n: n // 1000 for n in (LONG_MIN, -1001, -1000, -1, 0, 999, LONG_MAX)}
    assert (
        evaluate(spark, floor_div(col("value"), 1000), expected, "BIGINT") == expected
    )


def test_seoul_time_has_a_fixed_offset(spark):
    dst_epoch_ns = (
        int(datetime(1988, 7, 1, tzinfo=timezone.utc).timestamp()) * SECOND_NS
    )
    expected = {
        -1: "1970-01-01T08:59:59+09:00",
        dst_epoch_ns: "1988-07-01T09:00:00+09:00",
    }
    assert (
        evaluate(spark, seoul_text(col("value"), SECOND_NS), expected, "BIGINT")
        == expected
    )


def test_format_micros_z_appends_literal_z_in_any_time_zone(spark):
    def format_in_zone(zone: str) -> str:
        formatted = format_micros_z(col("value"), zone)
        return evaluate(spark, formatted, [JUST_BEFORE_1970], "TIMESTAMP")[
            JUST_BEFORE_1970
        ]

    assert format_in_zone("UTC") == "1969-12-31T23:59:59.999999Z"
    assert format_in_zone("Asia/Seoul") == "1970-01-01T08:59:59.999999Z"


def test_dates_and_windows_use_utc_across_epoch_boundary(spark):
    date_and_hour = struct(
        utc_date("value").alias("date"), floor_time("value", HOUR_US).alias("hour")
    )
    assert evaluate(spark, date_and_hour, [JUST_BEFORE_1970, EPOCH], "TIMESTAMP") == {
        JUST_BEFORE_1970: {
            "date": date(1969, 12, 31),
            "hour": EPOCH - timedelta(hours=1),
        },
        EPOCH: {"date": date(1970, 1, 1), "hour": EPOCH},
    }


def test_date_text_matches_spark_string_cast(spark):
    days = [
        0,
        -1,
        19_782,
        -150_000,
        -719_528,
        -719_529,
        2_932_896,
        2_932_897,
        10**8,
        -(10**8),
    ]
    formatted = date_from_unix_date("value").cast("string")
    assert evaluate(spark, formatted, days, "INT") == {
        day: date_text(day) for day in days
    }

"""Tests for access log parsing. Lines are synthetic, and most are deliberately corrupted."""

import re
import time
from random import Random

from pyspark.sql.functions import col

from logweir.functions.lines import (
    LINE_PATTERN,
    RELATIVE_URL_PATTERN,
    first_invalid_part,
    is_access_line,
    utf8_text,
)
from logweir.operators.messages import parse_lines
from logweir.schemas import TEXT_FIELDS
from tests.compare import evaluate, frame, tuples
from tests.rows import fields, line

NULL_FIELDS = (None,) * len(TEXT_FIELDS)
VALID_LINE = line()

ACCEPTED_LINES = [
    VALID_LINE,
    VALID_LINE[:-1],
    line(ip="999.999.1.1"),
    line(ip="١.٢.٣.٤", status="٢٠٠"),
    line(method="GÉT_2"),
    line("any\ntext [at all"),
    line('"'),
    line(url="https://a b/x"),
    line(url='http://h/\t]$1\\"HTTP/1.0"'),
    line(url="https://h/" + "x" * 70_000),
    VALID_LINE.replace(b" ", "\N{NO-BREAK SPACE}".encode()),
    VALID_LINE.replace(b" ", b"\x1c \t"),
]
REJECTED_LINES = [
    None,
    b"",
    b" " + VALID_LINE,
    VALID_LINE + b"\n",
    VALID_LINE + VALID_LINE,
    VALID_LINE[:-1] + b" ",
    VALID_LINE[:-1] + b"\r\n",
    VALID_LINE[:-1] + b"\r",
    VALID_LINE[:-1] + "\N{NEXT LINE}".encode(),
    VALID_LINE.replace(b"- -", b"- frank"),
    VALID_LINE.replace(b"site", b"\xff"),
    line(url="/relative"),
    line(url="https://no.slash"),
    line(url="HTTP://h/"),
    line(http_version="2"),
    line(byte="-"),
    line(ip="::1"),
]


def parsed(spark, values, pattern=LINE_PATTERN) -> dict:
    parsed_df = parse_lines(frame(spark, zip(values), "value BINARY"), "value", pattern)
    return {row[0]: row[1:] for row in tuples(parsed_df)}


def generate_corrupted_lines(count: int) -> list[bytes]:
    rng = Random(1)
    fragments = [
        "",
        " ",
        "\t",
        "\n",
        "]",
        "[",
        '"',
        "/",
        "-",
        "7",
        "é",
        "\u2003",
        ' HTTP/1.0" 1 2',
    ]
    values = []
    for _ in range(count):
        text = line(url=rng.choice(["https://h/a/b", "/a"])).decode()
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(2) :]
            )
        values.append(text.encode())
    return values


def match_with_python_regex(value: bytes, pattern: str) -> tuple:
    match = re.fullmatch(pattern + r"\n?", value.decode())
    return match.groups() if match else NULL_FIELDS


def test_parses_valid_line_into_fields(spark):
    assert parsed(spark, [VALID_LINE]) == {VALID_LINE: tuple(fields().values())}


def test_accepts_valid_edge_case_lines(spark):
    expected = {
        value: match_with_python_regex(value, LINE_PATTERN) for value in ACCEPTED_LINES
    }
    assert NULL_FIELDS not in expected.values()
    assert parsed(spark, ACCEPTED_LINES) == expected


def test_invalid_lines_are_retained_with_null_fields(spark):
    assert parsed(spark, REJECTED_LINES) == dict.fromkeys(REJECTED_LINES, NULL_FIELDS)


def test_parser_matches_python_regex_on_corrupted_lines(spark):
    values = generate_corrupted_lines(5000)
    for pattern in (LINE_PATTERN, RELATIVE_URL_PATTERN):
        assert parsed(spark, values, pattern) == {
            v: match_with_python_regex(v, pattern) for v in values
        }


def test_is_access_line_agrees_with_parser(spark):
    values = ACCEPTED_LINES + REJECTED_LINES + generate_corrupted_lines(2000)
    actual = evaluate(spark, is_access_line(utf8_text(col("value"))), values, "BINARY")
    assert actual == {
        value: parsed_fields != NULL_FIELDS
        for value, parsed_fields in parsed(spark, values).items()
    }


def test_long_whitespace_run_in_url_does_not_stall_parser(spark):
    pathological_line = line(url="https://h/" + "\t" * 500_000 + "x", byte="none")
    start_time = time.monotonic()
    assert parsed(spark, [pathological_line]) == {pathological_line: NULL_FIELDS}
    assert time.monotonic() - start_time < 30


def test_reports_first_invalid_part(spark):
    invalid_part_by_line = {
        b"": "ip",
        VALID_LINE.replace(b"- -", b"- frank"): "dashes",
        line(""): "timestamp",
        line(method="-"): "method",
        line(url="/relative"): "url",
        line(http_version="2"): "http_version",
        line(status="OK"): "status",
        line(byte="-"): "byte",
        VALID_LINE + b"\n": "line_end",
    }
    expected = {value.decode(): part for value, part in invalid_part_by_line.items()}
    assert evaluate(spark, first_invalid_part(col("value")), expected) == expected

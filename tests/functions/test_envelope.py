"""Tests for JSON log envelopes. Envelopes are synthetic, and many are deliberately malformed."""

import json

from pyspark.sql.functions import col

from logweir.functions.envelope import unwrap_line, wrap_line
from tests.compare import evaluate

TEXTS = [
    "",
    'a "quoted" /path\\\n',
    "\\u00E9 is no escape",
    "é\\u00E9\\\\😀\u2028\uffff",
    *(f"a{chr(code)}B" for code in range(0xA2)),
]


def test_envelopes_are_ascii_json_with_lower_case_escapes(spark):
    expected = {text: json.dumps({"log": text}) for text in TEXTS}
    assert evaluate(spark, wrap_line(col("value")), TEXTS) == expected


def test_wrap_unwrap_round_trip(spark):
    round_trip = unwrap_line(wrap_line(col("value")))
    assert evaluate(spark, round_trip, TEXTS) == {text: text for text in TEXTS}


def test_unwrap_returns_last_top_level_log_string(spark):
    expected = {
        ' \t{"log":"a"}\r\n': "a",
        '{"host": {"log": "no"}, "log": " a ", "n": [1e999, null]}': " a ",
        '{"log": 1, "log": "last"}': "last",
        '{"l\\u006fg": "\\/"}': "/",
        '{"log": "{\\"log\\": \\"inner\\"}"}': '{"log": "inner"}',
    }
    assert evaluate(spark, unwrap_line(col("value")), expected) == expected


def test_unwrap_returns_null_for_invalid_envelopes(spark):
    non_string_values = [
        "1",
        "null",
        "true",
        '["a"]',
        '{"log": "a"}',
        '"a", "log": 1',
        '"a", "log": null',
    ]
    malformed_values = [
        '"a",',
        "'a'",
        '"a\nb"',
        '"\\x"',
        '"a", "n": NaN',
        '"a", "n": 01',
        '"a" /* note */',
    ]
    suffixes = ["x", "}", "]", ",", '{"log": "b"}', ', {"log": "b"}', ', {"log": "b"}]']
    texts = [
        *(f'{{"log": {value}}}' for value in non_string_values + malformed_values),
        *('{"log": "a"}' + suffix for suffix in suffixes),
        *(
            None,
            "",
            "{}",
            '{"log": "a"',
            '{"Log": "a"}',
            '{log: "a"}',
            '[{"log": "a"}]',
        ),
        '\N{BYTE ORDER MARK}{"log": "a"}',
    ]
    assert evaluate(spark, unwrap_line(col("value")), texts) == dict.fromkeys(texts)

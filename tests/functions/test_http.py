import re
from itertools import product

from pyspark.sql.functions import col

from logweir.functions.http import (
    ipv4_to_int,
    is_server_error,
    mask_ip_address,
    query_param_names,
    url_path,
    url_query,
    url_route,
)
from tests.compare import evaluate

ORIGINS = ["", "http://", "https://hö.example:8", "HTTP://h", "http:/"]
PARTS = ["", "/", "/12", "3", "😀", "٣", "?", "#", "\n"]
URLS = {
    origin + "".join(parts) for origin in ORIGINS for parts in product(PARTS, repeat=3)
}


def reference_path(url: str) -> str:
    return re.sub(r"\Ahttps?://[^/]*", "", re.split("[?#]", url)[0]) or "/"


def reference_route(url: str) -> str:
    segments = reference_path(url).split("/")
    return "/".join(
        ":id" if segment.isascii() and segment.isdigit() else segment
        for segment in segments
    )


def test_url_path_matches_reference(spark):
    assert evaluate(spark, url_path("value"), URLS) == {
        url: reference_path(url) for url in URLS
    }


def test_url_route_matches_reference(spark):
    assert evaluate(spark, url_route("value"), URLS) == {
        url: reference_route(url) for url in URLS
    }


def test_extracts_distinct_query_param_names(spark):
    expected = {"/": [], "/#?a=1": [], "/?a=1&&b&a=2?c&=3#d": ["a", "b", ""]}
    assert evaluate(spark, query_param_names(url_query("value")), expected) == expected


def test_is_server_error_matches_only_ascii_5xx_codes(spark):
    other_statuses = ["499", "600", "50", "5000", "500\n", "5xx", "٥٠٠", ""]
    expected = {"500": True, "599": True} | dict.fromkeys(other_statuses, False)
    assert evaluate(spark, is_server_error("value"), expected) == expected


def test_ipv4_to_int_converts_only_valid_addresses(spark):
    invalid = ["", "1.2.3", "1.2.3.4.5", "256.0.0.1", "0001.0.0.1", "1.2.3.4\n", "::1"]
    valid = {
        "0.0.0.0": 0,
        "010.000.001.002": 10 * 2**24 + 258,
        "255.255.255.255": 2**32 - 1,
    }
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, ipv4_to_int(col("value")), expected) == expected


def test_ip_masking_keeps_only_network_prefix_and_is_idempotent(spark):
    expected = {
        "192.0.2.77": "192.0.2.0",
        "2001:db8:5:6::7": "2001:db8:5::",
        "2001:db8::7": "2001:db8::",
        "2001:0DB8:0000:0042:0000:8A2E:0370:7334": "2001:db8::",
        "1::3:4:5:6:7:8": "1:0:3::",
        "2000:0:10::": "2000:0:10::",
        "::1": "::",
        "fe80::1%eth0": "fe80::",
        "64:ff9b::192.0.2.77": "64:ff9b::",
        "::ffff:192.0.2.77": "::ffff:192.0.2.0",
        "1::2::3": "",
        "2001:db8:5": "",
        "192.0.2.77, 192.0.2.78": "",
        "laptop.example": "",
    }
    masked = mask_ip_address(col("value"))
    assert evaluate(spark, masked, expected) == expected
    assert evaluate(spark, mask_ip_address(masked), expected) == expected

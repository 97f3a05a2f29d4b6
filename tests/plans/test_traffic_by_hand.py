"""Test traffic reports on small synthetic inputs against hand-computed results."""

from collections import Counter
from datetime import date
from random import Random

from logweir import jobs
from tests.rows import NOON, at, make_point

TODAY = NOON.date()
SECONDS_PER_DAY = 86_400
SERVER_ERROR_FIELDS = {"status": "500"}


def test_cache_ttl_starts_at_cache_miss(report):
    requests = [
        (second, {"byte_count": size})
        for second, size in [(59, 1), (61, 20), (119, 300)]
    ]
    actual = report(
        jobs.cache_hit_potential, requests, "lifetime_seconds", "hits", "bytes_saved"
    )
    assert actual == [(60, 1, 20), (3600, 2, 320)]


def test_cache_hits_match_reference_implementation(report):
    rng = Random(1)
    expiries = {}
    hits = Counter()
    bytes_saved = Counter()
    requests = [
        (
            second,
            {
                "url": rng.choice(["/a?1", "/a?2", "/b"]),
                "byte_count": rng.randrange(99),
            },
        )
        for second in sorted(rng.choices(range(9000), k=900))
    ]
    for second, request in requests:
        if second < expiries.get(request["url"], 0):
            hits[request["url"][:2]] += 1
            bytes_saved[request["url"][:2]] += request["byte_count"]
        else:
            expiries[request["url"]] = second + 60
    columns = "route", "hits", "bytes_saved"
    actual = report(
        jobs.cache_hit_potential, requests, *columns, lifetimes_seconds=[60]
    )
    assert actual == [
        (route, hits[route], bytes_saved[route]) for route in ("/a", "/b")
    ]


def test_error_budget_burn_accumulates_over_period(report):
    first_day = [(0, {"status": "500"}), (1, {}), (3600, {}), (3601, {})]
    actual = report(
        jobs.error_budget_burn,
        first_day + [(SECONDS_PER_DAY, {})] * 4,
        allowed_share=0.5,
    )
    assert actual == [
        ("user_avro", TODAY, 4, 1, 0.5, 1.0, 0.5),
        ("user_avro", date(2025, 3, 21), 4, 0, 0.0, 0.0, 0.75),
    ]


def test_timeline_fills_empty_minutes_and_uses_15_minute_rolling_window(report):
    rows = report(
        jobs.traffic_timeline, [(0, SERVER_ERROR_FIELDS), (59, {}), (14 * 60, {})]
    )
    metrics_by_minute = {start: metrics for _, start, *metrics in rows}
    assert len(metrics_by_minute) == 24 * 60
    assert metrics_by_minute[NOON] == [2, 1, 200, 0.5, 2]
    assert metrics_by_minute[at(minutes=14)] == [1, 0, 100, 0.0, 3]
    assert metrics_by_minute[at(minutes=15)] == [0, 0, 0, None, 1]


def test_totals_are_distinguishable_from_literal_asterisk_method(report):
    rows = report(
        jobs.status_method_totals, [(0, {"method": "*"}), (0, {"status": "20"})]
    )
    assert len(rows) == 14
    assert (1, "user_avro", "*", "*", 1, 1, 100) in rows
    assert (3, "user_avro", "*", "*", 2, 1, 200) in rows
    assert (6, "*", "*", "other", 1, 1, 100) in rows


def test_top_routes_normalize_ids_and_break_ties_by_name(report):
    requests = [(0, {"url": url}) for url in ("/e/1", "https://h/e/22?x", "/b", "/B")]
    actual = report(jobs.top_routes_daily, requests, "place", "route", "request_share")
    assert actual == [(1, "/e/:id", 0.5), (2, "/B", 0.25), (3, "/b", 0.25)]


def test_latest_errors_are_sorted_newest_first_in_seoul_time(report):
    requests = [
        (0.9, SERVER_ERROR_FIELDS),
        (0.9, SERVER_ERROR_FIELDS),
        (5, {"status": "5000"}),
        (-1, SERVER_ERROR_FIELDS),
    ]
    assert report(
        jobs.latest_server_errors, requests, "place", "msg_offset", "seoul_time"
    ) == [
        (1, 1, "2025-03-20T21:00:00+09:00"),
        (2, 0, "2025-03-20T21:00:00+09:00"),
        (3, 3, "2025-03-20T20:59:59+09:00"),
    ]


def test_bad_windows_15_minutes_apart_merge_into_one_incident(report):
    requests = [
        (60 * minute, SERVER_ERROR_FIELDS) for minute in (0, 1, 15, 16, 25, 35, 36)
    ] + [(0, {})] * 8
    columns = "incident_start", "incident_end", "bad_windows", "requests"
    assert report(jobs.error_incidents, requests, *columns) == [
        (NOON, at(minutes=20), 2, 12),
        (at(minutes=35), at(minutes=40), 1, 2),
    ]


def test_anomaly_score_compares_same_hour_across_days(report):
    requests = [
        (day * SECONDS_PER_DAY, {})
        for day, count in enumerate([2, 4, 15])
        for _ in range(count)
    ]
    rows = report(jobs.traffic_anomalies, requests, "requests", "score", "is_anomaly")
    assert rows[-3:] == [(2, -1.0, False), (4, 0.0, False), (15, 5.5, True)]


def test_day_over_day_reports_route_growth_and_presence(report):
    day_urls = [
        (0, "/old"),
        (0, "/both"),
        (1, "/both"),
        (1, "/both"),
        (1, "/new"),
        (3, "/alone"),
    ]
    requests = [(day * SECONDS_PER_DAY, {"url": url}) for day, url in day_urls]
    actual = report(jobs.route_day_over_day, requests, "route", "growth", "presence")
    assert actual == [
        ("/both", 1.0, "both"),
        ("/new", None, "new"),
        ("/old", -1.0, "gone"),
    ]


def test_query_parameters_count_once_per_request_and_ignore_fragments(report):
    requests = [(0, {"url": url}) for url in ("/?q=b&q=a&&flag", "/?q=b=c", "/#?q=a")]
    assert report(jobs.query_parameter_usage, requests) == [
        ("user_avro", "flag", 1, 1, 1, "", 1),
        ("user_avro", "q", 3, 2, 3, "a", 1),
    ]


def test_address_matches_most_specific_network_block(run_on):
    ranges = enumerate([(0, 1000), (256, 511), (300, 299)])
    blocks = [
        {"block_id": n, "first_address": a, "last_address": b} for n, (a, b) in ranges
    ]
    points = [
        make_point(0, ip=ip)
        for ip in ("0.0.1.44", "0.0.001.255", "0.0.2.0", "9.9.9.9", "::1")
    ]
    datasets = {"network_blocks": blocks, "access_points": points}
    assert run_on(
        jobs.traffic_by_network, datasets, "match_kind", "block_id", "requests"
    ) == [
        ("invalid", None, 1),
        ("matched", 0, 1),
        ("matched", 1, 2),
        ("uncovered", None, 1),
    ]

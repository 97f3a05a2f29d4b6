"""Check client reports on small synthetic inputs against hand-computed results."""

from logweir import jobs
from logweir.plans.clients.funnel import SIGN_IN_TO_SENT_MAIL
from tests.rows import NOON, at, epoch_ns

TODAY = NOON.date()
SECONDS_PER_DAY = 86_400


def make_client_requests(ip: str, *paths: str) -> list[tuple[int, dict]]:
    return [(second, {"ip": ip, "url": path}) for second, path in enumerate(paths)]


def test_periodic_clients_detects_only_the_monitor_despite_an_outage(report):
    monitor = [(300 * i + 5000 * (i > 9), {"ip": "monitor"}) for i in range(26)]
    gateway = [(2 * i, {"ip": "gateway"}) for i in range(99)]
    person = [(10 * i**3, {"ip": "person"}) for i in range(23)]
    actual = report(jobs.periodic_clients, monitor + gateway + person)
    assert actual == [("monitor", "user_avro", "/", 25, 300.0, 24 / 25)]


def test_funnel_requires_strict_order_within_30_minutes_of_any_start(report):
    def make_steps(ip: str, *times: float) -> list[tuple[float, dict]]:
        return [
            (
                time,
                {
                    "ip": ip,
                    "topic": topic,
                    "method": method,
                    "url": route.replace(":id", "7"),
                },
            )
            for time, (topic, method, route) in zip(times, SIGN_IN_TO_SENT_MAIL)
        ]

    requests = make_steps("past midnight", 43_000, 43_300, 43_400, 44_800)
    requests += make_steps("second try", 0) + make_steps(
        "second try", 1700, 1900, 2000, 2100
    )
    requests += make_steps("too slow", 0, 1, 2, 1800.001) + make_steps(
        "tied", 5, 5, 6, 7
    )
    assert report(jobs.route_funnel, requests) == [
        (TODAY, 1, 4, None),
        (TODAY, 2, 3, 3 / 4),
        (TODAY, 3, 3, 1.0),
        (TODAY, 4, 2, 2 / 3),
    ]


def test_session_ends_when_inactivity_exceeds_30_minutes(report):
    requests = [(0, {"url": "/in"}), (1800, {"url": "/out"}), (3601, {"url": "/again"})]
    columns = "session_number", "requests", "entry_path", "exit_path"
    assert report(jobs.client_sessions, requests, *columns) == [
        (1, 2, "/in", "/out"),
        (2, 1, "/again", "/again"),
    ]


def test_route_transitions_report_client_counts_and_shares(report):
    requests = make_client_requests("a", "/", "/entry/1", "/") + make_client_requests(
        "b", "/", "/entry/2"
    )
    requests += make_client_requests("c", "/", "/x")
    columns = "from_route", "to_route", "addresses", "move_share"
    assert report(jobs.route_transitions, requests, *columns) == [
        ("/", "/entry/:id", 2, 2 / 3),
        ("/", "/x", 1, 1 / 3),
        ("/entry/:id", "/", 1, 1.0),
    ]


def test_page_depth_is_shortest_path_across_all_clients(report):
    requests = (
        make_client_requests("a", "/", "/1", "/2", "/3")
        + make_client_requests("b", "/", "/2")
        + make_client_requests("c", "/lost", "/")
    )
    actual = report(jobs.page_depth, requests, "path", "depth")
    assert actual == [("/", 0), ("/1", 1), ("/2", 1), ("/3", 2), ("/lost", None)]


def test_only_recent_denials_count_towards_the_next_success(report):
    denials = [(second, {"status": "401"}) for second in (0, 100, 200, 300, 400, 500)]
    columns = "msg_offset", "denials", "first_denied_ns"
    actual = report(
        jobs.denied_then_granted, [*denials, (700, {}), (701, {})], *columns
    )
    assert actual == [(6, 5, epoch_ns(at(seconds=100)))]


def test_scanner_detection_applies_path_count_and_error_rate_thresholds(report):
    def make_probes(
        ip: str, num_paths: int, num_successes: int
    ) -> list[tuple[int, dict]]:
        failures = [
            (0, {"ip": ip, "url": f"/p{n}", "status": "404"}) for n in range(num_paths)
        ]
        return failures + [(0, {"ip": ip})] * num_successes

    requests = (
        make_probes("scanner", 8, 8)
        + make_probes("few", 7, 0)
        + make_probes("busy", 8, 9)
    )
    actual = report(jobs.path_scanners, requests, "ip", "requests", "refused_paths")
    assert actual == [("scanner", 16, 8)]


def test_campaigns_group_ips_connected_by_rare_refused_paths(report):
    probes = [
        ("a", "/1"),
        ("b", "/1"),
        ("b", "/2"),
        ("c", "/2"),
        ("c", "/real"),
        ("d", "/real"),
    ]
    requests = [(0, {"ip": ip, "url": url, "status": "404"}) for ip, url in probes]
    actual = report(
        jobs.scanner_campaigns, [*requests, (0, {"ip": "d", "url": "/real"})]
    )
    assert actual == [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)]


def test_top_clients_reports_cumulative_share(report):
    requests = [(0, {"ip": ip}) for ip in "cbca"]
    actual = report(jobs.top_clients_daily, requests, "place", "ip", "running_share")
    assert actual == [(1, "c", 0.5), (2, "a", 0.75), (3, "b", 1.0)]


def test_cohort_retention_is_reported_for_active_days(report):
    requests = [
        (day * SECONDS_PER_DAY, {"ip": ip})
        for day, ip in [(0, "a"), (0, "b"), (2, "a"), (2, "a")]
    ]
    actual = report(
        jobs.returning_client_cohorts, requests, "days_later", "return_share"
    )
    assert actual == [(0, 1.0), (2, 0.5)]


def test_request_rate_window_includes_ties_and_excludes_60_second_boundary(report):
    requests = [(0, {})] * 19 + [(59.999, {})] * 2 + [(60, {})]
    actual = report(jobs.peak_request_rates, requests)
    assert actual == [("10.0.0.1", 22, 21, epoch_ns(at(seconds=59.999)), 2)]

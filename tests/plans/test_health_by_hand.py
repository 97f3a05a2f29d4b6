"""Check audits and lag reports on small synthetic inputs against hand-computed results."""

from logweir import jobs
from tests.rows import NOON, at, epoch_ns, line, make_message, make_point, record


def make_offset_samples(
    series: dict[tuple[str, int], list[int]], every: int
) -> dict[str, list[dict]]:
    """Build offset scrapes per (group, partition) from noon. An empty group denotes end offsets."""
    samples = [
        {
            "scraped_at": at(seconds=every * i),
            "metric": "committed_offset" if group else "end_offset",
            "topic": "user",
            "msg_partition": partition,
            "consumer_group": group,
            "metric_value": offset,
        }
        for (group, partition), offsets in series.items()
        for i, offset in enumerate(offsets)
    ]
    return {"offset_scrapes": samples}


def test_catch_up_time_is_determined_by_slowest_partition(run_on):
    commits = {
        ("quick", 0): [400, 900],
        ("quick", 1): [700, 800],
        ("stuck", 0): [500, 500],
    }
    end_offsets = {("", partition): [1000, 1000] for partition in (0, 1)}
    assert run_on(
        jobs.consumer_catch_up, make_offset_samples(end_offsets | commits, every=100)
    ) == [
        ("quick", "user", NOON, 300, -600, 0, 200.0),
        ("stuck", "user", NOON, 500, 0, 1, None),
    ]


def test_produce_rate_counts_from_zero_after_offset_reset(run_on):
    end_offsets = make_offset_samples({("", 0): [100, 130, 190, 6]}, every=30)
    actual = run_on(
        jobs.topic_produce_rate, end_offsets, "minute_start", "produced", "resets"
    )
    assert actual == [(NOON, 30, 0), (at(minutes=1), 66, 1)]


def test_lag_per_minute_uses_latest_sample_and_is_never_negative(run_on):
    series = {("", 0): [10, 20], ("", 1): [5, 5], ("g", 0): [0, 17], ("g", 1): [9, -1]}
    actual = run_on(jobs.consumer_lag_per_minute, make_offset_samples(series, every=30))
    assert actual == [("g", "user", NOON, 2, 3, 3, 0)]


def test_consumer_stall_requires_positive_lag(run_on):
    series = {("", 0): [5, 5, 6, 7, 9, 9, 9], ("g", 0): [5, 5, 5, 5, 5, 8, 8]}
    actual = run_on(jobs.consumer_stalls, make_offset_samples(series, every=30))
    assert actual == [("g", "user", 0, at(seconds=60), at(seconds=120), 5, 3, 4, False)]


def test_ledger_counts_each_message_under_its_first_failure(run_on):
    raw_values = [line(), line("noon", byte="9" * 20), line(byte="9" * 20), None]
    datasets = {
        "raw_messages": [
            make_message(offset, value) for offset, value in enumerate(raw_values)
        ],
        "encoded_messages": [make_message(0, record(), "user_avro")] * 2,
    }
    assert run_on(jobs.ingest_outcome_ledger, datasets) == [
        ("encoded", "user_avro", NOON, 2, 1, 0, 0, 0, 1, 0.0),
        ("raw", "user", NOON, 4, 4, 1, 1, 1, 1, 0.75),
    ]


def test_offset_gap_is_bounded_by_first_writes_of_adjacent_offsets(run_on):
    points = [
        make_point(3),
        make_point(4),
        make_point(4, at(hours=1)),
        make_point(8, at(seconds=-1)),
    ]
    actual = run_on(jobs.store_offset_gaps, {"access_points": points})
    assert actual == [("user_avro", 0, 5, 7, 3, NOON, at(seconds=-1))]


def test_retry_duplicates_match_on_partition_timestamp_and_payload(run_on):
    duplicates = [make_message(offset, line()) for offset in (2, 5, 900)]
    distinct = [
        make_message(3, line(), time=at(seconds=1)),
        make_message(4, line(), partition=1),
    ]
    datasets = {
        "raw_messages": [
            *duplicates,
            *distinct,
            make_message(6, None),
            make_message(7, None),
        ]
    }
    columns = "msg_offset", "original_offset", "copy_number"
    assert run_on(jobs.producer_retry_duplicates, datasets, *columns) == [
        (5, 2, 2),
        (900, 2, 3),
    ]


def test_points_with_same_timestamp_are_reported_as_collisions(report):
    requests = [(0, {}), (0, {}), (0, {"topic": "mail_avro"}), (0.000001, {})]
    assert report(jobs.point_time_collisions, requests)[0][1:] == (NOON, 4, 2, 2, 3, 1)


def test_clock_offsets_round_to_nearest_15_minutes(run_on):
    log_times = [at(minutes=-7.5), at(minutes=7.5), at(hours=9), at(hours=9, minutes=2)]
    datasets = {
        "raw_messages": [
            make_message(n, line(time)) for n, time in enumerate(log_times)
        ]
    }
    actual = run_on(jobs.clock_offset_audit, datasets, "shift_minutes", "message_share")
    assert actual == [(0, 0.25), (15, 0.25), (540, 0.5)]


def test_delay_percentiles_are_observed_values(report):
    requests = [
        (0, {"timestamp_ns": epoch_ns(at(seconds=-delay))}) for delay in (-1, 2, 60, 61)
    ]
    actual = report(
        jobs.ingest_delay_percentiles, requests, "p50_us", "p95_us", "early", "late"
    )
    assert actual == [(2_000_000, 61_000_000, 1, 1)]


def test_partition_balance_reports_load_and_out_of_order_messages(run_on):
    messages = [
        make_message(n, line(), time=at(seconds=second))
        for n, second in enumerate([5, 2, 5])
    ]
    datasets = {"raw_messages": [*messages, make_message(0, None, partition=1)]}
    columns = "msg_partition", "load_ratio", "out_of_order", "max_behind_us"
    actual = run_on(jobs.partition_balance, datasets, *columns)
    assert actual == [(0, 1.5, 1, 3_000_000), (1, 0.5, 0, 0)]


def test_reconciliation_classifies_each_mismatch_between_topic_and_store(run_on):
    values = {0: record(), 1: record(), 2: None, 3: record(status="500"), 5: record()}
    datasets = {
        "encoded_messages": [
            make_message(n, value, "user_avro") for n, value in values.items()
        ],
        "access_points": [make_point(offset) for offset in (0, 3, 4, 5, 5)],
    }
    actual = run_on(jobs.reconcile_topics_with_store, datasets, "msg_offset", "finding")
    assert actual == list(
        enumerate(["ok", "lost", "rejected", "differs", "orphan", "duplicated"])
    )

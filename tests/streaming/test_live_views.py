"""Tests for live views with late, anomalous and high-volume messages."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from logweir.schemas import ADDRESS_LABEL_SCHEMA
from logweir.streaming import changes
from logweir.streaming.bot_traffic import BotTraffic
from logweir.streaming.client_state import ClientState
from logweir.streaming.error_alerts import ErrorAlerts
from logweir.streaming.heavy_paths import HeavyHitterPaths
from logweir.streaming.live_sessions import LiveSessions
from logweir.streaming.retries import FailureRetries
from logweir.streaming.runtime import run
from logweir.streaming.status_counts import StatusCounts
from logweir.streaming.unique_sends import MessageDeduplicator
from tests.compare import frame, tuples
from tests.crashes import crash_after_every_commit, restart_until_done
from tests.rows import NOON, at, epoch_ns, line, make_message, record

BATCHES = 3

# Nanoseconds misinterpreted as microseconds, which gives a year beyond 57,000.
OUT_OF_RANGE_TIMESTAMP = epoch_ns(NOON)


@pytest.mark.parametrize("sent", [NOON, OUT_OF_RANGE_TIMESTAMP])
def test_late_successful_requests_retract_alert(spark, feed, work_dir, sent):
    view = ErrorAlerts(spark, work_dir)
    feed.send(
        [make_message(offset, line(status="500"), time=sent) for offset in range(3)]
    )
    run(view.job(feed))
    assert view.read().count() == 5

    feed.send([make_message(offset, line(), time=sent) for offset in range(3, 30)])
    run(view.job(feed))
    assert view.read().isEmpty()


def test_deduplicates_messages_with_out_of_range_timestamps(spark, feed, work_dir):
    deduplicator = MessageDeduplicator(spark, work_dir)
    client_state = ClientState(spark, work_dir)
    for _ in range(2):
        feed.send([make_message(0, record(), "user_avro", time=OUT_OF_RANGE_TIMESTAMP)])
        run(deduplicator.job(feed), client_state.job(feed))
    assert deduplicator.read().count() == client_state.read().first().requests == 1


def test_late_event_merges_sessions_across_midnight(spark, feed, work_dir):
    view = LiveSessions(spark, work_dir)
    before = at(hours=11.5)
    after = at(hours=12.5)
    last_week = at(days=-7)
    feed.send(
        [
            make_message(n, line(time))
            for n, time in enumerate([before, after, last_week])
        ]
    )
    run(view.job(feed))
    assert view.read().count() == 3
    initial_folders = view.sessions.table.folders()

    feed.send([make_message(3, line(at(hours=12)))])
    run(view.job(feed))
    sessions_df = view.read().select("session_start", "session_end", "requests")
    assert sorted(tuples(sessions_df)) == [
        (last_week, last_week, 1),
        (before, after, 3),
    ]
    assert set(initial_folders) < set(view.sessions.table.folders())


@pytest.mark.parametrize(
    "view_type, value",
    [
        (ClientState, record),
        (MessageDeduplicator, record),
        (LiveSessions, line),
        (FailureRetries, line),
    ],
)
def test_rows_written_scale_with_batch_size_not_state_size(
    spark, feed, work_dir, view_type, value
):
    def ingest_and_count_rows(offsets: range) -> int:
        requests = {
            n: {"ip": f"10.0.{n % 7}.{n % 251}", "status": "500"} for n in offsets
        }
        feed.send(
            [
                make_message(n, value(at(seconds=n % 50), **fields))
                for n, fields in requests.items()
            ]
        )
        run(view_type(spark, work_dir).job(feed))
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(work_dir).rglob("*.parquet")
        )

    initial_row_count = ingest_and_count_rows(range(5000))
    assert initial_row_count > 1500
    assert 0 < ingest_and_count_rows(range(5000, 5020)) - initial_row_count <= 100


def test_changes_are_compacted_at_max_writes(spark, feed, work_dir, monkeypatch):
    monkeypatch.setattr(changes, "MAX_WRITES", 4)
    view = LiveSessions(spark, work_dir)
    for offset, minutes in enumerate([0, 50, 25, 200, 60]):
        feed.send([make_message(offset, line(at(minutes=minutes)))])
        run(view.job(feed))
    assert sorted(tuples(view.sessions.table.read().select("requests"))) == [(1,), (4,)]


def test_bot_traffic_uses_label_as_of_message_time(spark, feed, work_dir, monkeypatch):
    labels = [(10, False), (20, None), (30, True), (30, False), (40, True)]
    labels_df = frame(
        spark,
        [("10.0.0.1", at(minutes=m), is_bot) for m, is_bot in labels],
        ADDRESS_LABEL_SCHEMA,
    )
    view = BotTraffic(spark, work_dir, labels_df)
    crash_after_every_commit(monkeypatch)
    for minutes in ([10, 30], [9, 29]):
        feed.send(
            [
                make_message(minute, line(), time=at(minutes=minute))
                for minute in minutes
            ]
        )
        restart_until_done(lambda: run(view.job(feed)))
    assert sorted(tuples(view.read().drop("topic", "hour_start"))) == [
        ("bot", 1, 100, 0.25),
        ("person", 2, 200, 0.5),
        ("unreviewed", 1, 100, 0.25),
    ]


def test_clock_skewed_records_are_routed_to_side_output(spark, feed, work_dir):
    view = StatusCounts(spark, work_dir)
    event_times = [
        at(minutes=-10),
        at(minutes=10),
        at(minutes=10, microseconds=1),
        at(days=-9000),
    ]
    feed.send(
        [
            make_message(n, record(ts), "user_avro", time=NOON)
            for n, ts in enumerate(event_times)
        ]
    )
    run(view.job(feed))
    assert sorted(tuples(view.read().select("minute_start"))) == [
        (event_times[0],),
        (event_times[1],),
    ]
    assert sorted(tuples(view.untimely.read().select("msg_offset"))) == [(2,), (3,)]


def test_detects_heavy_hitter_paths_with_bounded_state(
    spark, feed, work_dir, monkeypatch
):
    """Out of 6,000 requests, paths with at least 60 are reported and those under 30 are not."""
    counts = {"/front": 900, "/just-heavy": 60, "/between": 45, "/light": 29}
    paths = [path for path, count in counts.items() for _ in range(count)]
    paths += [f"/rare-{i // 3}" for i in range(6000 - len(paths))]
    Random(1).shuffle(paths)
    messages = [
        make_message(n, line(url=f"https://h{path}?n={n}"))
        for n, path in enumerate(paths)
    ]

    view = HeavyHitterPaths(spark, work_dir)
    crash_after_every_commit(monkeypatch)
    for batch_index in range(BATCHES):
        feed.send(messages[batch_index::BATCHES])
        restart_until_done(lambda: run(view.job(feed)))
        assert view.counters.read().count() <= 401

    heavy_hitters = {
        path: (total, estimate) for _, path, total, estimate in tuples(view.read())
    }
    assert (
        {"/front", "/just-heavy"}
        <= set(heavy_hitters)
        <= {"/front", "/just-heavy", "/between"}
    )
    for path, (total, estimate) in heavy_hitters.items():
        assert total == 6000 and abs(estimate - counts[path]) <= 30

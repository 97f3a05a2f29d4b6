"""Tests for the ingest stages, using synthetic messages (some intentionally malformed)."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timezone
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from logweir.schemas import COORDINATE_COLUMNS
from logweir.sources.topics import FolderTopics, StartingOffsets
from logweir.streaming.deployment import Deployment
from logweir.streaming.encode import EncodeStage, build_encode_report
from logweir.streaming.runtime import run
from logweir.streaming.store import ResumedStoreStage, StoreStage
from tests.compare import frame, tuples
from tests.crashes import crash_after_every_commit, restart_until_done
from tests.rows import line, make_message, record

ENVELOPE = json.dumps({"log": line().decode()}).encode()


@pytest.fixture
def encoded(spark, work_dir):
    return FolderTopics(spark, f"{work_dir}/encoded_messages")


def column(table, *names: str) -> list:
    rows = sorted(tuples(table.read().select(*names)))
    return rows if len(names) > 1 else [value for (value,) in rows]


def test_encode_routes_lines_without_keys_and_quarantines_unparsed(
    spark, feed, encoded, work_dir
):
    inputs = [
        (line(), "web"),
        (line("no time"), "api"),
        (ENVELOPE, "web"),
        (line(), "unknown"),
    ]
    feed.send([make_message(offset, *args) for offset, args in enumerate(inputs)])
    stage = EncodeStage(
        spark, work_dir, encoded, routes={"web": "pages", "api": "calls"}
    )
    run(*stage.jobs(feed))
    assert column(encoded, "topic", "msg_key", "msg_value") == [
        ("calls", None, record("no time")),
        ("pages", None, record()),
    ]
    quarantined = column(stage.quarantine, "topic", "msg_offset", "msg_value", "reason")
    assert quarantined == [("web", 2, ENVELOPE, "unparsed")]


def test_unwraps_json_envelopes_when_enabled(spark, feed, encoded, work_dir):
    feed.send(
        [
            make_message(0, line()),
            make_message(1, ENVELOPE),
            make_message(2, b'{"log": "no line"}'),
        ]
    )
    stage = EncodeStage(spark, work_dir, encoded, {"user": "user_avro"}, unwrap=True)
    run(*stage.jobs(feed))
    assert column(encoded, "msg_value") == [record(), record()]
    assert column(stage.quarantine, "msg_value") == [b'{"log": "no line"}']


def test_latest_offsets_skip_backlog_only_on_first_start(
    spark, feed, encoded, work_dir
):
    stage = EncodeStage(spark, work_dir, encoded, {"user": "user_avro"})
    feed.send([make_message(5, line())])
    backlog_df = feed.read()
    run(*stage.jobs(feed, StartingOffsets.LATEST))
    feed.send(
        [
            make_message(6, line()),
            make_message(7, None),
            make_message(0, line(), partition=1),
        ]
    )
    run(*stage.jobs(feed, StartingOffsets.LATEST))

    report_df = build_encode_report(backlog_df, encoded.read(), stage.quarantine.read())
    assert sorted(tuples(report_df)) == [
        ("user", 0, 1, 1, 1, len(record()), 6, 7),
        ("user", 1, 0, 1, 0, len(record()), 0, 0),
    ]


def test_job_started_from_oldest_offsets_ignores_latest_on_restart(
    spark, feed, encoded, work_dir
):
    stage = EncodeStage(spark, work_dir, encoded, {"user": "user_avro"})
    for offset, starting_offsets in enumerate(
        [StartingOffsets.OLDEST, StartingOffsets.LATEST]
    ):
        feed.send([make_message(offset, line())])
        run(*stage.jobs(feed, starting_offsets))
    assert column(encoded, "msg_offset") == [0, 1]


def test_failure_in_one_topic_stops_all_queries(spark, feed, encoded, work_dir):
    def fail_write(batch_df, load):
        raise OSError("staged write failure")

    feed.send([make_message(0, line(), "mail")])
    *healthy_jobs, mail_job = EncodeStage(spark, work_dir, encoded).jobs(feed)
    with pytest.raises(StreamingQueryException, match="staged write failure"):
        run(
            *healthy_jobs,
            replace(mail_job, write_batch=fail_write),
            interval="1 second",
        )
    assert not spark.streams.active

    run(mail_job)
    assert column(encoded, "topic") == ["mail_avro"]


def test_store_uses_ingestion_time_and_keeps_redeliveries(spark, feed, work_dir):
    feed.send(
        [make_message(0, record(), "user_avro")] * 2
        + [make_message(1, record(), "other_avro")]
    )
    stage = StoreStage(spark, work_dir)
    started_at = datetime.now(timezone.utc)
    run(stage.job(feed))
    first_time, second_time = column(stage.points, "point_time")
    assert started_at <= first_time == second_time <= datetime.now(timezone.utc)
    assert stage.points.partitions() == [first_time.date().isoformat()]


def test_ingest_is_exactly_once_with_crash_after_every_commit(
    spark, feed, work_dir, monkeypatch
):
    values = [line(), line(), b"\xff", line("no time"), line(byte="9" * 20)]
    feed.send([make_message(offset, value) for offset, value in enumerate(values)])
    crash_after_every_commit(monkeypatch)
    assert restart_until_done(lambda: Deployment(spark, work_dir, feed).ingest()) > 3

    store = StoreStage(spark, work_dir)
    assert column(store.points, "topic", "msg_offset") == [
        ("user_avro", 0),
        ("user_avro", 1),
    ]
    assert column(store.quarantine, "msg_offset", "topic", "reason", "msg_value") == [
        (2, "user", "unparsed", b"\xff"),
        (3, "user_avro", "timestamp", record("no time")),
        (4, "user_avro", "byte", record(byte="9" * 20)),
    ]


def test_deployment_stops_on_request_and_stages_resume_independently(
    spark, feed, work_dir
):
    deployment = Deployment(spark, work_dir, feed)
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            deployment.ingest, interval="200 milliseconds", stop=stop_event
        )
        feed.send([make_message(0, line())])
        deadline = time.monotonic() + 120
        while deployment.store.points.is_empty() and time.monotonic() < deadline:
            assert not future.done()
            time.sleep(0.1)
        stop_event.set()
        future.result()
    assert not spark.streams.active

    feed.send([make_message(1, line())])
    deployment.ingest(["encode"])
    assert column(deployment.store.points, "msg_offset") == [0]
    deployment.ingest(["store"])
    assert column(deployment.store.points, "msg_offset") == [0, 1]


def test_graceful_shutdown_completes_in_flight_batch(spark, feed, work_dir):
    stage = StoreStage(spark, work_dir)
    stop_event = Event()
    job = stage.job(feed)

    def stop_then_write(batch_df, load):
        stop_event.set()
        job.write_batch(batch_df, load)

    feed.send([make_message(0, record(), "user_avro")])
    run(
        replace(job, write_batch=stop_then_write), interval="0 seconds", stop=stop_event
    )
    assert column(stage.points, "msg_offset") == [0]


def test_resumed_store_processes_new_messages_exactly_once(
    spark, feed, work_dir, monkeypatch
):
    def make_messages(*offsets: int) -> list[dict]:
        return [
            make_message(n, b"" if n == 64 else record(), "user_avro") for n in offsets
        ]

    stored_offsets_df = frame(spark, [("user_avro", 0, 61)], COORDINATE_COLUMNS)
    stage = ResumedStoreStage(spark, work_dir, stored_offsets_df)
    crash_after_every_commit(monkeypatch)
    for batch in (
        make_messages(60, 61, 63, 63, 64),
        make_messages(60, 62, 63, 64, 127),
    ):
        feed.send(batch)
        restart_until_done(lambda: run(stage.job(feed)))

    assert column(stage.points, "msg_offset") == [62, 63, 127]
    assert tuples(stage.report(feed.read())) == [("user_avro", 0, 61, 2, 3, 1, 128)]


def test_reads_restored_file_with_old_modification_time(spark, feed, work_dir):
    stage = StoreStage(spark, work_dir)
    feed.send([make_message(0, record(), "user_avro")])
    run(stage.job(feed))
    feed.send([make_message(1, record(), "user_avro")])
    os.utime(feed.folder / "1.parquet", (10**9, 10**9))
    run(stage.job(feed))
    assert column(stage.points, "msg_offset") == [0, 1]

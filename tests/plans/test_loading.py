"""Check the output of batch loads. Log lines are synthetic, and some are deliberately malformed."""

import json

import pytest

from logweir import jobs
from logweir.plans.ingest.backfill import QUARANTINED_LINE_SCHEMA, load_log_folder
from logweir.plans.ingest.publish import rejected_requests_table
from logweir.sources.datasets import read_dataset
from logweir.sources.store import quarantine_table
from logweir.sources.table import Table
from tests.compare import tuples
from tests.crashes import interrupt
from tests.rows import (
    NOON,
    epoch_ns,
    line,
    make_message,
    record,
    make_web_request,
    write_datasets,
    write_files,
)


def test_requests_round_trip_through_publish_and_load(spark, tmp_path, work_dir):
    requests = [
        make_web_request(1),
        make_web_request(2, url=None),
        make_web_request(3, service="User"),
    ]
    data_dir = write_datasets(tmp_path, request_records=requests)
    jobs.publish_plain_lines(spark, data_dir, work_dir)

    rejected_df = (
        rejected_requests_table(spark, work_dir).read().select("request_id", "reason")
    )
    assert sorted(tuples(rejected_df)) == [(2, "incomplete"), (3, "unknown_service")]
    assert tuples(read_dataset(spark, work_dir, "raw_messages").select("msg_key")) == [
        (None,)
    ]
    loaded_df = jobs.load_raw_lines_direct(spark, work_dir).select(
        "ip", "timestamp_ns", "url"
    )
    assert tuples(loaded_df) == [("10.0.0.1", epoch_ns(NOON), "https://site.example/")]


def test_envelope_timestamps_use_configured_time_zone(spark, tmp_path):
    data_dir = write_datasets(tmp_path, request_records=[make_web_request(1)])
    envelope = (
        jobs.publish_json_lines(spark, data_dir, zone="Asia/Seoul").first().envelope
    )
    assert json.loads(envelope) == {"log": line("2025-03-20T21:00:00.000000Z").decode()}


def test_strict_encoding_stops_at_first_malformed_line_per_partition(
    spark, tmp_path, work_dir
):
    values = [line(), None, line()]
    messages = [make_message(offset, value) for offset, value in enumerate(values)]
    data_dir = write_datasets(
        tmp_path, raw_messages=[*messages, make_message(9, line(), partition=1)]
    )
    jobs.encode_until_unparsed(spark, data_dir, work_dir)
    published_df = read_dataset(spark, work_dir, "encoded_messages")
    assert sorted(tuples(published_df.select("topic", "msg_offset", "msg_value"))) == [
        ("user_avro", 0, record()),
        ("user_avro", 9, record()),
    ]


def test_recovery_leaves_only_unrecoverable_lines_in_quarantine(
    spark, tmp_path, work_dir
):
    unrecoverable = [None, b"\xff", line("no time", url="/a")]
    values = [*unrecoverable, line(), line(url="/a"), line()[:-1] + b"\r\n"]
    data_dir = write_datasets(
        tmp_path, raw_messages=[make_message(*pair) for pair in enumerate(values)]
    )
    recovered_df = jobs.recover_unparsed_lines(spark, data_dir, work_dir)
    assert sorted(tuples(recovered_df.select("msg_offset"))) == [(4,), (5,)]
    quarantine_df = quarantine_table(spark, f"{work_dir}/quarantine").read()
    assert sorted(tuples(quarantine_df.select("msg_offset", "msg_value"))) == list(
        enumerate(unrecoverable)
    )


@pytest.mark.parametrize("after_commits", [0, 1])
def test_interrupted_backfill_loads_each_file_exactly_once(
    spark, tmp_path, work_dir, after_commits
):
    mixed_path = "a/user_access_log_20250320.log"
    malformed_path = "a/mail_access_log_20250320.log"
    ignored_paths = [
        "a/user_access_log_20250320.log.tmp",
        "user_access_log_2025032.log",
        "error.log",
    ]
    files = {
        mixed_path: line() + b"\xff\n" + line("no time"),
        malformed_path: line()[:-1] + b"\r\n",
    }
    log_dir = write_files(
        tmp_path / "logs", files | dict.fromkeys(ignored_paths, line())
    )
    interrupt(lambda: load_log_folder(spark, log_dir, work_dir), after_commits)
    load_log_folder(spark, log_dir, work_dir)

    restored_path = "restored/user_access_log_20250320.log"
    write_files(tmp_path / "logs", {restored_path: line()})
    outcomes_df = load_log_folder(spark, log_dir, work_dir)
    assert sorted(
        tuples(outcomes_df.select("file_path", "line_number", "service", "outcome"))
    ) == [
        (malformed_path, 1, "mail", "unparsed"),
        (mixed_path, 1, "user", "accepted"),
        (mixed_path, 2, "user", "unparsed"),
        (mixed_path, 3, "user", "timestamp"),
        (restored_path, 1, "user", "accepted"),
    ]
    quarantine_df = Table(
        spark, f"{work_dir}/file_quarantine", QUARANTINED_LINE_SCHEMA
    ).read()
    assert tuples(quarantine_df.where("line_number = 2").select("line_bytes")) == [
        (b"\xff",)
    ]

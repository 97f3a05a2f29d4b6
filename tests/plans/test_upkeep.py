"""Test how maintenance jobs affect a table's files, in addition to the rows they return."""

from datetime import timedelta
from pathlib import Path

import pytest

from logweir.operators.messages import with_point_date
from logweir.plans.upkeep import exports
from logweir.plans.upkeep.compaction import compact_points
from logweir.plans.upkeep.cycle import maintain_store_and_report
from logweir.plans.upkeep.exports import DailyLogs, write_line_protocol
from logweir.plans.upkeep.privacy import mask_addresses
from logweir.plans.upkeep.replays import merge_replay
from logweir.plans.upkeep.retention import remove_old_points, trim_topics
from logweir.plans.upkeep.rollup import HourlyRollup
from logweir.schemas import MESSAGE_SCHEMA, POINT_SCHEMA
from logweir.session import temporary_settings
from logweir.sources.store import point_table, quarantine_table
from logweir.sources.table import Table, list_obsolete_folders
from logweir.sources.text_tree import TextExport
from tests.compare import assert_same_rows, frame, tuples
from tests.crashes import interrupt, start_new_run
from tests.rows import (
    LONG_MAX,
    NOON,
    at,
    epoch_ns,
    line,
    make_message,
    make_point,
    record,
)

# Offsets 0 to 11, every six hours from 2025-03-18 00:00 to 2025-03-20 18:00.
POINTS = [
    make_point(offset, at(days=-2, hours=6 * offset - 12)) for offset in range(12)
]
DAYS = ["2025-03-18", "2025-03-19", "2025-03-20"]


@pytest.fixture
def store(spark, work_dir):
    table = point_table(spark, f"{work_dir}/points")
    table.append(
        with_point_date(
            frame(spark, POINTS, POINT_SCHEMA).repartitionByRange(12, "msg_offset")
        )
    )
    return table


def offsets(table: Table) -> list[int]:
    return sorted(offset for (offset,) in tuples(table.read().select("msg_offset")))


def read_exported_partition(export: TextExport, partition: str) -> bytes:
    part_files = sorted(Path(export.root.path).glob(f"*={partition}/part-*"))
    return b"".join(part_file.read_bytes() for part_file in part_files)


def test_retention_rewrites_only_cutoff_partition(store):
    def expire() -> None:
        remove_old_points(store, NOON, timedelta(days=1))

    latest_folders = store.folders(DAYS[2:])
    interrupt(expire, after_commits=0)
    assert offsets(store) == list(range(12))

    expire()
    assert offsets(store) == list(range(6, 12))
    assert store.folders(DAYS[2:]) == latest_folders
    assert list_obsolete_folders(store.root) == []

    folders = store.folders()
    expire()
    assert store.folders() == folders


def test_interrupted_maintenance_reclaims_disk_on_retry_and_is_idempotent(spark, store):
    def run_maintenance():
        reopened = point_table(spark, store.root.path)
        report_df = maintain_store_and_report(
            reopened, NOON, timedelta(days=1)
        ).orderBy("point_date")
        return tuples(report_df.select("stored", "data_files"))

    interrupt(run_maintenance, after_commits=1)
    assert run_maintenance() == [(2, 1), (4, 4)]
    files = sorted(Path(store.root.path).rglob("*.parquet"))
    assert run_maintenance() == [(2, 1), (4, 4)] and len(files) == 5
    assert sorted(Path(store.root.path).rglob("*.parquet")) == files


def test_topic_retention_removes_only_leading_offsets(spark, work_dir):
    times = [at(hours=-3), at(hours=-2), at(days=-400), NOON]
    messages_df = frame(
        spark,
        [make_message(n, line(), time=t) for n, t in enumerate(times)],
        MESSAGE_SCHEMA,
    )
    retained_table = Table(spark, work_dir, MESSAGE_SCHEMA)
    trim_topics(messages_df, retained_table, NOON, timedelta(hours=2))
    assert_same_rows(retained_table.read(), messages_df.where("msg_offset >= 1"))
    assert (
        trim_topics(retained_table.read(), retained_table, NOON, timedelta(hours=2))
        .first()
        .expired
        == 0
    )


def test_compaction_recovers_from_interruption_and_skips_open_partition(store):
    original_rows = store.read().toArrow()
    open_folders = store.folders(DAYS[2:])
    interrupt(lambda: compact_points(store), after_commits=1)
    assert_same_rows(store.read(), original_rows)

    report_df = compact_points(store).orderBy("point_date")
    assert tuples(report_df.select("is_closed", "points", "files_after")) == [
        (True, 4, 1),
        (True, 4, 1),
        (False, 4, 4),
    ]
    assert sorted(
        file_count for (file_count,) in tuples(report_df.select("files_before"))
    ) == [1, 4, 4]
    assert_same_rows(store.read(), original_rows)
    assert store.folders(DAYS[2:]) == open_folders
    assert list_obsolete_folders(store.root) == []


def test_compaction_uses_target_file_size(store):
    target_bytes = store.usage(store.folders(DAYS[:1])).bytes * 3 // 5
    report_df = compact_points(store, target_bytes).where("is_closed")
    assert tuples(report_df.select("files_before", "files_after")) == [(4, 2), (4, 2)]


def test_replay_upserts_points_idempotently(spark, store, work_dir):
    replayed = {
        0: record(POINTS[0]["point_time"]),
        1: b"made up to be unreadable",
        4: record(POINTS[4]["point_time"], status="500"),
        12: record(),
    }
    messages_df = frame(
        spark,
        [make_message(*pair, "user_avro") for pair in replayed.items()] * 2,
        MESSAGE_SCHEMA,
    )
    quarantine = quarantine_table(spark, f"{work_dir}/quarantine")
    unchanged_folders = store.folders([DAYS[0], DAYS[2]])
    interrupt(lambda: merge_replay(messages_df, store, quarantine), after_commits=1)

    changed_df = merge_replay(messages_df, store, quarantine).where(
        "merge_action <> 'unchanged'"
    )
    assert sorted(
        tuples(changed_df.select("msg_offset", "merge_action", "status", "point_time"))
    ) == [
        (4, "updated", "500", POINTS[4]["point_time"]),
        (12, "inserted", "200", NOON),
    ]
    assert set(unchanged_folders) < set(store.folders())

    folders = store.folders()
    merge_replay(messages_df, store, quarantine)
    assert store.folders() == folders
    assert (offsets(store), offsets(quarantine)) == (list(range(13)), [1])


def test_rollup_merges_late_points_and_skips_already_applied_load(spark, work_dir):
    initial_df = frame(spark, [make_point(0, byte_count=LONG_MAX)], POINT_SCHEMA)
    late_df = frame(
        spark,
        [make_point(1, at(days=40), timestamp_ns=epoch_ns(NOON), byte_count=5)],
        POINT_SCHEMA,
    )
    for points_df, load_name in [
        (initial_df, "march"),
        (late_df, "april"),
        (initial_df, "march"),
    ]:
        HourlyRollup(spark, work_dir).merge(points_df, load_name)
    assert tuples(HourlyRollup(spark, work_dir).read()) == [
        ("user_avro", NOON, "200", 2, LONG_MAX + 5, 5, LONG_MAX, at(days=40))
    ]


def test_masking_rewrites_each_old_partition_once(store):
    recent_folders = store.folders(DAYS[1:])
    mask_addresses(store, NOON, timedelta(days=1))
    assert sorted(tuples(store.read().groupBy("ip").count())) == [
        ("10.0.0.0", 4),
        ("10.0.0.1", 8),
    ]
    assert store.folders(DAYS[1:]) == recent_folders

    folders = store.folders()
    mask_addresses(store, NOON, timedelta(days=1))
    assert store.folders() == folders


def test_line_protocol_export_overwrites_previous_export(spark, work_dir):
    write_line_protocol(frame(spark, POINTS, POINT_SCHEMA), work_dir)
    edge_case_point = make_point(
        0, measurement="a b,c", url='/é"\\', byte_count=-1, timestamp_ns=7
    )
    export = write_line_protocol(
        frame(spark, [edge_case_point], POINT_SCHEMA), work_dir
    )
    assert export.root.subfolders() == ["point_date=2025-03-20"]
    assert read_exported_partition(export, "2025-03-20").decode() == (
        'a\\ b\\,c byte=-1i,http_version="1.1",ip="10.0.0.1",method="GET",status="200",'
        f'timestamp=7i,url="/é\\"\\\\" {epoch_ns(NOON)}\n'
    )


def test_export_from_previous_run_is_not_duplicated_or_deleted(
    spark, work_dir, monkeypatch
):
    write_line_protocol(frame(spark, POINTS, POINT_SCHEMA), work_dir)
    files = sorted(Path(work_dir).rglob("*"))
    start_new_run(monkeypatch)
    write_line_protocol(frame(spark, POINTS, POINT_SCHEMA).coalesce(1), work_dir)
    with pytest.raises(FileExistsError, match="earlier run"):
        write_line_protocol(frame(spark, POINTS[1:], POINT_SCHEMA), work_dir)
    assert sorted(Path(work_dir).rglob("*")) == files


def test_daily_log_part_files_concatenate_in_time_order(spark, work_dir, monkeypatch):
    monkeypatch.setattr(exports, "LINES_PER_PIECE", 2)
    points = [make_point(offset, at(seconds=-offset)) for offset in range(1, 60)]
    daily_logs = DailyLogs(spark, work_dir)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        daily_logs.write(
            frame(spark, [*points, make_point(60, url="/two\nlines")], POINT_SCHEMA)
        )

    lines = [line(f"2025-03-20T20:59:{second:02}+09:00") for second in range(1, 60)]
    assert daily_logs.logs.root.usage().files > 20
    assert read_exported_partition(
        daily_logs.logs, "user_access_log_20250320.log"
    ) == b"".join(lines)
    numbered_lines = [
        (number, text.decode()[:-1]) for number, text in enumerate(lines, start=1)
    ]
    assert sorted(tuples(daily_logs.read().drop("log_name"))) == numbered_lines
    assert offsets(daily_logs.set_aside) == [60]

"""Test shared-topic publishing, replay, import and erasure jobs against hand-computed results."""

from pathlib import Path

from logweir import jobs
from logweir.plans.ingest.store_dump import DumpImport
from logweir.sources.store import point_table, quarantine_table
from tests.compare import tuples
from tests.crashes import interrupt
from tests.rows import (
    NOON,
    epoch_ns,
    line,
    make_message,
    make_point,
    record,
    make_web_request,
    write_datasets,
    write_files,
)


def test_both_publishers_share_a_topic(spark, tmp_path, work_dir):
    data_dir = write_datasets(
        tmp_path, request_records=[make_web_request(1), make_web_request(2)]
    )
    for _ in range(2):
        plain_lines = tuples(jobs.publish_plain_lines(spark, data_dir, work_dir))
        json_lines = tuples(jobs.publish_json_lines(spark, data_dir, work_dir))
        assert sorted((row[0], row[2][:3]) for row in plain_lines) == [
            (1, "10."),
            (2, "10."),
        ]
        assert sorted((row[0], row[2][:3]) for row in json_lines) == [
            (1, '{"l'),
            (2, '{"l'),
        ]


def test_replay_with_lenient_timestamps_writes_exactly_once_across_crash_and_reruns(
    spark, tmp_path, work_dir
):
    noon_variants = [
        "2025-03-20 21:00:00",
        "20/mar/2025:13:00:00 +0100",
        "\t2025-03-20t12:00:00,0z\n",
    ]
    invalid_times = [
        "2025-03-20",
        "20/Mrz/2025:12:00:00",
        "2025-02-30 12:00:00",
        "2025-03-20  12:00:00",
    ]
    values = [
        record(time, url="http://site.example", http_version="HTTP/1.1")
        for time in noon_variants
    ]
    values += [
        *map(record, invalid_times),
        record(noon_variants[0], byte="-"),
        b"made up to be no record",
    ]
    messages = [
        make_message(offset, value, "user_avro") for offset, value in enumerate(values)
    ]
    data_dir = write_datasets(tmp_path, encoded_messages=messages * 2)

    def replay() -> list[tuple]:
        outcomes_df = jobs.replay_quarantine_after_fix(
            spark, data_dir, work_dir
        ).orderBy("msg_offset")
        return tuples(outcomes_df.select("old_reason", "outcome", "timestamp_ns"))

    interrupt(replay, after_commits=2)
    assert (
        replay()
        == replay()
        == [
            *[("timestamp", "accepted", epoch_ns(NOON))] * 3,
            *[("timestamp", "timestamp", None)] * 4,
            ("timestamp", "byte", None),
            ("avro", "avro", None),
        ]
    )
    assert point_table(spark, f"{work_dir}/replayed_points").read_disk().count() == 3
    quarantined_df = quarantine_table(
        spark, f"{work_dir}/encoded_quarantine"
    ).read_disk()
    assert (
        sorted(tuples(quarantined_df.select("msg_offset", "msg_value")))
        == list(enumerate(values))[3:]
    )


def test_dump_import_handles_embedded_newlines_and_malformed_entries(
    spark, tmp_path, work_dir
):
    def make_entries(timestamp_ns: int, **overrides: str) -> str:
        string_fields = dict.fromkeys(
            ["ip", "method", "url", "http_version", "status"], '""'
        )
        fields = (
            string_fields | {"timestamp": "-1i", "byte": f"{2**63 - 1}i"} | overrides
        )
        return "".join(
            f"m {key}={value} {timestamp_ns}\n"
            for key, value in fields.items()
            if value
        )

    # Synthetic multiline URLs whose lines resemble entries, plus deliberately malformed entries.
    urls = {1000: "a\nm byte=5i 1000\n\nm url=", 2000: "\n", 3000: 'é\\"\r\n" 3000'}
    escaped_urls = {
        ts: url.replace("\\", "\\\\").replace('"', '\\"') for ts, url in urls.items()
    }
    valid = "".join(
        make_entries(ts, url=f'"{url}"') for ts, url in escaped_urls.items()
    )
    malformed = (
        'm url="cut off\n'
        + make_entries(4000, ip="")
        + make_entries(5000)
        + make_entries(5000, ip='"x"')
    )
    malformed += "m colour=1i 1\nm byte=99999999999999999999i 1\n"
    dump_dir = write_files(
        tmp_path / "dump", {"a": valid.encode(), "b/c": (malformed + valid).encode()}
    )

    job = DumpImport(spark, work_dir)
    job.load(dump_dir)
    assert sorted(tuples(job.load(dump_dir).select("url", "byte_count"))) == sorted(
        (url, 2**63 - 1) for url in urls.values()
    )
    reasons_df = (
        job.bad_entries.read()
        .select("reason")
        .union(job.bad_points.read().select("reason"))
    )
    assert sorted(reason for (reason,) in tuples(reasons_df)) == [
        *("conflicting", "incomplete", "unknown_field", "unreadable", "wrong_type")
    ]


def test_erasure_removes_address_from_all_files_and_keeps_similar_addresses(
    spark, tmp_path, work_dir
):
    target_ip, similar_ip = "10.9.8.7", "10.9.8.77"
    lines = [
        line(ip=similar_ip),
        b"\xff from " + target_ip.encode() + b"\n",
        line(),
        line(ip=target_ip)[:-1],
    ]
    records = [
        record(ip=target_ip),
        record(ip=target_ip, padding=2),
        record(ip=similar_ip),
        None,
    ]
    files = {"a.log": b"".join(lines), "empty.log": b""}
    data_dir = write_datasets(
        tmp_path,
        raw_messages=[
            make_message(offset, value) for offset, value in enumerate(lines)
        ],
        encoded_messages=[
            make_message(n, value, "user_avro") for n, value in enumerate(records)
        ]
        * 2,
        access_points=[make_point(0, ip=target_ip), make_point(1, ip=similar_ip)],
        log_files=[
            {"file_path": path, "file_bytes": content}
            for path, content in files.items()
        ],
        address_labels=[
            {"ip": target_ip, "is_bot": False},
            {"ip": similar_ip, "is_bot": True},
        ],
    )

    def erase() -> list[tuple]:
        return sorted(tuples(jobs.erase_client_addresses(spark, data_dir, work_dir)))

    interrupt(erase, after_commits=1)
    first_report = erase()
    assert first_report == [
        ("access_points", "user_avro", 1, 1, 1),
        ("encoded_messages", "user_avro", 4, 4, 1),
        ("log_files", "a.log", 2, 2, 1),
        ("log_files", "empty.log", 0, 0, 0),
        ("raw_messages", "user", 2, 2, 1),
    ]
    assert erase() == [
        (*location, 0, retained, 0) for *location, _, retained, _ in first_report
    ]
    rows_by_table = {
        table_dir.name: spark.read.parquet(
            str(table_dir), recursiveFileLookup=True
        ).collect()
        for table_dir in Path(work_dir).iterdir()
    }
    assert target_ip not in repr(rows_by_table).replace(similar_ip, "")
    assert (
        max(row.file_bytes for row in rows_by_table["erased_log_files"])
        == lines[0] + lines[2]
    )

import os
import signal
from pathlib import Path

import pyarrow.parquet as pq

from logweir import cli, jobs
from logweir.cli import main
from logweir.sources.datasets import read_dataset
from logweir.streaming.status_counts import StatusCounts
from tests.compare import tuples
from tests.crashes import start_new_run
from tests.rows import line, make_message, make_web_request, write_datasets, write_files


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = [
        row.split(maxsplit=1) for row in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == sorted(jobs.__all__)


def test_end_to_end_from_publish_to_expiry_in_shared_work_dir(
    spark, tmp_path, work_dir, capsys, monkeypatch
):
    requests = [
        make_web_request(0),
        make_web_request(1, status=500),
        make_web_request(2, status=500),
    ]
    data_dir = write_datasets(tmp_path, request_records=requests)
    output_dir = str(tmp_path / "report")
    main(["publish", "--data-dir", data_dir, "--work-dir", work_dir, "--json"])
    main(["ingest", "--work-dir", work_dir, "--unwrap"])

    main(["watch", "status-counts", "--work-dir", work_dir])
    counts_df = StatusCounts(spark, work_dir).read().select("status", "requests")
    assert sorted(tuples(counts_df)) == [("200", 1), ("500", 2)]

    main(
        ["run", "latest_server_errors", "--data-dir", work_dir, "--output", output_dir]
    )
    assert len(pq.read_table(output_dir)) == 2

    main(["sql", "SELECT sum(byte_count) FROM access_points", "--data-dir", work_dir])
    assert "300|" in capsys.readouterr().out

    main(["upkeep", "--work-dir", work_dir, "--mask-after-days", "3"])
    assert read_dataset(spark, work_dir, "access_points").count() == 3
    assert not list(Path(work_dir).glob("*_messages/**/*.parquet"))

    start_new_run(monkeypatch)
    main(["upkeep", "--work-dir", work_dir, "--keep-days", "0"])
    assert read_dataset(spark, work_dir, "access_points").isEmpty()
    assert f"{work_dir}/access_points/version=1/point_date=" in capsys.readouterr().out


def test_ingest_with_upkeep_deletes_expired_files_from_same_run(
    spark, tmp_path, work_dir
):
    data_dir = write_datasets(tmp_path, raw_messages=[make_message(0, line())])
    upkeep_args = ["--upkeep-hours", "1", "--keep-days", "0"]
    main(["ingest", "--data-dir", data_dir, "--work-dir", work_dir, *upkeep_args])
    assert Path(work_dir, "access_points").exists()
    assert not list(Path(work_dir, "access_points").rglob("*.parquet"))


def test_backfill_reports_counts_by_outcome(spark, tmp_path, work_dir, capsys):
    log_dir = write_files(
        tmp_path / "logs", {"post_access_log_20250320.log": line() * 2}
    )
    main(["backfill", log_dir, "--work-dir", work_dir])
    assert "post|accepted|2|" in capsys.readouterr().out.replace(" ", "")


def test_import_dump_reports_rejected_record_counts(spark, tmp_path, work_dir, capsys):
    dump_dir = write_files(
        tmp_path / "dump", {"part": b"m byte=1i 1000\nmade up to be no entry\n"}
    )
    main(["import-dump", dump_dir, "--work-dir", work_dir])
    assert capsys.readouterr().out == "points: 0\nunreadable: 1\nincomplete: 1\n"


def test_sigterm_sets_stop_event():
    original_handler = signal.getsignal(signal.SIGTERM)
    with cli._stop_on_signal() as stop_event:
        os.kill(os.getpid(), signal.SIGTERM)
        assert stop_event.wait(10)
    assert signal.getsignal(signal.SIGTERM) == original_handler

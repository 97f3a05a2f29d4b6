"""Test that live view results are independent of arrival order, batching and crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logweir import jobs
from logweir.cli import VIEWS
from logweir.plain_sql import get_plain_sql
from logweir.streaming.runtime import run
from tests.compare import assert_same_rows, run_sql
from tests.crashes import crash_after_every_commit, restart_until_done
from tests.side_by_side import outcome, run_cases_concurrently
from tests.streaming.feed import MessageFileProducer

BATCHES = 3
JOB_BY_VIEW = {
    "client-state": jobs.client_state_stream,
    "error-alerts": jobs.error_alerts_stream,
    "failure-retries": jobs.failed_request_retries_stream,
    "live-sessions": jobs.client_sessions_stream,
    "status-counts": jobs.status_counts_stream,
    "topic-silences": jobs.topic_silences_stream,
    "unique-sends": jobs.drop_redeliveries_stream,
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, tmp_path_factory):
    def run_case(name: str):
        view_type, dataset = VIEWS[name]
        messages = pq.read_table(Path(awkward_dir) / f"{dataset}.parquet").to_pylist()
        work_dir = tmp_path_factory.mktemp(name)
        producer = MessageFileProducer(spark, work_dir / "topics")

        def restart_view() -> None:
            run(view_type(spark, str(work_dir)).job(producer))

        for batch_index in range(BATCHES):
            producer.send(messages[batch_index::BATCHES])
            assert restart_until_done(restart_view) > 0
        return view_type(spark, str(work_dir)).read().toArrow()

    with pytest.MonkeyPatch.context() as patch:
        crash_after_every_commit(patch)
        yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("name", JOB_BY_VIEW)
def test_view_matches_sql_after_out_of_order_batches_and_crashes(
    results, awkward_dir, name
):
    tables = outcome(results, name=name), run_sql(
        get_plain_sql(JOB_BY_VIEW[name]), awkward_dir
    )
    # Deduplication keeps the first copy to arrive, so the stored offset depends on arrival order.
    ignored_columns = ["msg_offset"] if name == "unique-sends" else []
    assert_same_rows(*(table.drop_columns(ignored_columns) for table in tables))

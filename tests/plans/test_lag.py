from random import Random

from logweir import jobs
from logweir.plain_sql import get_plain_sql
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, write_datasets


def test_lag_in_seconds_is_exact_with_non_monotonic_end_offsets(spark, tmp_path):
    rng = Random(1)
    scrapes = [
        {
            "scraped_at": at(seconds=7 * step),
            "metric": metric,
            "topic": "user",
            "msg_partition": 0,
            "consumer_group": group,
            "metric_value": rng.randrange(limit),
        }
        for step in range(1500)
        for metric, group, limit in [
            ("end_offset", "", 900),
            ("committed_offset", "store", 40),
        ]
        if rng.random() < 0.9
    ]
    data_dir = write_datasets(tmp_path, offset_scrapes=scrapes)
    expected = run_sql(get_plain_sql(jobs.consumer_lag_seconds), data_dir)
    assert_same_rows(jobs.consumer_lag_seconds(spark, data_dir), expected)

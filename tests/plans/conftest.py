import pytest

from tests.compare import tuples
from tests.rows import at, make_point, write_datasets


@pytest.fixture
def run_on(spark, tmp_path):
    """Run a job on the given datasets and return its sorted rows, optionally selecting columns."""

    def run(
        job, datasets: dict[str, list[dict]], *columns: str, **options
    ) -> list[tuple]:
        result_df = job(spark, write_datasets(tmp_path, **datasets), **options)
        rows = tuples(result_df.select(*columns or ["*"]))
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run


@pytest.fixture
def report(run_on):
    """Call ``run_on`` with ``access_points`` built from (seconds after noon, fields) pairs."""

    def run(
        job, requests: list[tuple[float, dict]], *columns: str, **options
    ) -> list[tuple]:
        points = [
            make_point(n, at(seconds=time), **fields)
            for n, (time, fields) in enumerate(requests)
        ]
        return run_on(job, {"access_points": points}, *columns, **options)

    return run

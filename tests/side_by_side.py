"""Run the cases of a parametrised test concurrently.

Jobs on small inputs mostly wait on Spark query planning, so several can run in the time of one.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 4


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` with the parameters of each selected test using the calling module fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(THREADS)
    cases = [
        item.callspec.params for item in test_items if item.module is request.module
    ]
    yield {
        tuple(sorted(params.items())): pool.submit(run_case, **params)
        for params in cases
    }
    pool.shutdown(cancel_futures=True)


def outcome(futures: dict[tuple, Future], **params):
    """Return the result of the case with these parameters, or re-raise its exception."""
    return futures[tuple(sorted(params.items()))].result()

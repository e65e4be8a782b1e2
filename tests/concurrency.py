"""Run parametrized test cases concurrently, since a single small Spark job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6


def submit_test_cases(
    request: pytest.FixtureRequest, test_func: Callable, run_case: Callable
) -> Iterator[dict[str, Future]]:
    """Fixture helper: submit ``run_case(**params)`` per selected case of ``test_func`` and yield futures by node ID."""
    cases = [
        item
        for item in request.session.items
        if getattr(item, "function", None) is test_func
    ]
    pool = ThreadPoolExecutor(MAX_WORKERS)
    yield {case.nodeid: pool.submit(run_case, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)

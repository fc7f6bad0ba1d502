"""Run parametrized test cases concurrently, since small Spark jobs leave most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_CASES = 6


def run_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run_case` with the `name` of each selected test that uses the requesting fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        return {name: pool.submit(run_case, name) for name in names}

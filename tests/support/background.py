"""Run many small jobs concurrently, which is several times faster than running them sequentially."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def in_background(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `work` for the `name` parameter of each selected test that uses the requesting fixture."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(work, name) for name in dict.fromkeys(names)}
    finally:
        pool.shutdown(cancel_futures=True)

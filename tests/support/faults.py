"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from postpulse.storage.location import Location


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_before_publishing(ending: str) -> Iterator[None]:
    """Simulate a crash after data is written but before its ledger entry commits it.

    Only entries whose path ends with `ending` trigger the crash.
    """
    original_publish = Location.publish_json

    def publish_or_fail(location: Location, name: str, value: object) -> None:
        if (location / name).path.endswith(ending):
            raise Stopped(ending)
        original_publish(location, name, value)

    with mock.patch.object(Location, "publish_json", publish_or_fail):
        yield

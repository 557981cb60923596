"""Event-time timers for streaming jobs that must not drop late data.

Spark's built-in event-time timers require a watermark, which drops late rows. Here the clock is the
maximum event time seen so far, and a timer that a late row sets in the past fires immediately.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.periods import timestamp_ntz_literal
from postpulse.operators.relational import union_all
from postpulse.storage.batches import BatchStore
from postpulse.storage.location import Location
from postpulse.storage.workspace import materialize


class TimerStore:
    """Stores one timer row of `schema` per `key`, firing once the clock is strictly past `due_at`.

    Each batch snapshots the clock and the pending timers, so fired timers add no further cost and
    a replayed batch reads the same state as its first attempt.
    """

    def __init__(self, folder: Location, schema: str, key: Sequence[str]):
        self._store = BatchStore(folder, {"pending": f"{schema}, due_at timestamp_ntz"})
        self._key = list(key)

    def clock(self, before: int | None = None) -> datetime:
        """Return the maximum event time of committed batches, optionally only those before `before`."""
        if batch_ids := self._store.ledger.numbers(before):
            return datetime.fromisoformat(
                self._store.ledger.note(batch_ids[-1])["clock"]
            )
        return datetime.min

    def advance(
        self, batch_id: int, max_event_time: datetime | None, updates: DataFrame
    ) -> DataFrame:
        """Advance the clock, apply `updates` and return the changed timers with a `fired` column.

        Each row of `updates` upserts the timer for its key, or cancels it if `due_at` is null. The
        result contains all of these rows, plus the previously pending timers that fire in this batch.
        """
        now = max(self.clock(before=batch_id), max_event_time or datetime.min)
        pending = self._store.read("pending", self._store.ledger.numbers(batch_id)[-1:])
        unchanged = pending.join(updates, self._key, "left_anti")
        fired = F.coalesce(F.col("due_at") < timestamp_ntz_literal(now), F.lit(False))
        timers = union_all([updates.withColumn("_is_set", F.lit(True)), unchanged])
        timers = materialize(timers.withColumn("fired", fired))
        still_pending = timers.filter("due_at IS NOT NULL AND NOT fired")
        self._store.append(
            batch_id, {"pending": still_pending}, {"clock": now.isoformat()}
        )
        return timers.filter("fired OR _is_set").drop("_is_set")

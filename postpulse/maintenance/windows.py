"""Time windows for splitting a table into consecutive batches."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.periods import timestamp_ntz_literal

DEFAULT_NUM_BATCHES = 3


@dataclass(frozen=True)
class TimeWindow:
    """The half-open time interval (`start`, `end`]. None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def after(cls, metadata: Mapping, end: datetime | None = None) -> "TimeWindow":
        """Return the window after the watermark in ledger `metadata`, with no lower bound if it has none."""
        watermark = metadata.get("through")
        return cls(datetime.fromisoformat(watermark) if watermark else None, end)

    def as_note(self) -> dict:
        """Return ledger metadata that marks this window as processed."""
        return {"through": self.end.isoformat() if self.end else None}

    def holds(self, column: str) -> Column:
        """Return a predicate for `column` being within the window. It supports predicate pushdown."""
        after_start = (
            F.col(column) > timestamp_ntz_literal(self.start)
            if self.start
            else F.lit(True)
        )
        return (
            after_start & (F.col(column) <= timestamp_ntz_literal(self.end))
            if self.end
            else after_start
        )


def split_into_time_windows(
    df: DataFrame,
    column: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    within: TimeWindow = TimeWindow(),
) -> list[TimeWindow]:
    """Return `num_batches` contiguous, equal-length windows over the rows in `within`; empty if no rows."""
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, not {num_batches}")
    min_ts, max_ts = (
        df.filter(within.holds(column)).agg(F.min(column), F.max(column)).collect()[0]
    )
    if min_ts is None:
        return []
    ends = [
        min_ts + (max_ts - min_ts) * i // num_batches for i in range(1, num_batches + 1)
    ]
    starts = [min_ts - datetime.resolution, *ends]
    return [TimeWindow(start, end) for start, end in zip(starts, ends)]

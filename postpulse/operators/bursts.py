"""Detect bursts of likes and comments on a post.

A reaction's *rate* is the number of reactions to its post in the trailing window
(ts - window, ts]. A reaction is *hot* if its rate is at least the minimum rate. A *burst* is a
sequence of hot reactions with no gap longer than one window.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.intervals import to_point_intervals, merge_intervals
from postpulse.operators.running import with_running_totals
from postpulse.storage.workspace import materialize

MIN_RATE = 4
WINDOW_MINUTES = 60


@dataclass(frozen=True)
class BurstRule:
    """Burst threshold: at least `min_rate` reactions within `window_minutes`."""

    min_rate: int = MIN_RATE
    window_minutes: int = WINDOW_MINUTES

    def __post_init__(self):
        if min(self.min_rate, self.window_minutes) < 1:
            raise ValueError("the rate and the window must both be at least 1")

    @property
    def window(self) -> timedelta:
        """The lookback window for rates, which is also the maximum gap within a burst."""
        return timedelta(minutes=self.window_minutes)

    def bursts(self, reactions: DataFrame) -> DataFrame:
        """Return burst intervals with `post_id`, `n_hot` and `peak_rate` for distinct reactions."""
        counts = materialize(
            reactions.selectExpr("post_id", "ts", "0 AS n_old", "1 AS n_new")
        )
        return self.merged(self.growth(counts))

    def growth(self, counts: DataFrame) -> DataFrame:
        """Return incremental intervals for new reactions, to pass to `merged` with existing bursts.

        `counts` holds the reaction counts `n_old` and `n_new` per `post_id` and `ts`. Only rows
        within one window of a new reaction are needed. Adding reactions never lowers a rate, so
        each interval's `n_hot` counts only newly hot reactions and `peak_rate` is the updated rate.

        `counts` should be materialised because it is read twice, first for a sample taken before
        any shuffle.
        """
        sign = F.col("sign")
        delta_ts = F.when(sign > 0, F.col("ts")).otherwise(
            F.col("ts") + F.lit(self.window)
        )
        deltas = (
            counts.withColumn("sign", F.explode(F.lit([1, -1])))
            .groupBy("post_id", delta_ts.alias("ts"))
            .agg(
                *[
                    F.sum(sign * F.col(c)).alias(f"{c}_step")
                    for c in ("n_old", "n_new")
                ],
                *[
                    F.sum(F.when(sign > 0, F.col(c))).alias(c)
                    for c in ("n_old", "n_new")
                ],
            )
        )
        rate_deltas = {
            "old_rate": F.col("n_old_step"),
            "peak_rate": F.expr("n_old_step + n_new_step"),
        }
        has_reactions = F.isnotnull("n_new")
        rates = with_running_totals(
            deltas, ["post_id"], ["ts"], rate_deltas, keep=has_reactions
        )
        hot_updates = rates.filter(
            f"peak_rate > old_rate AND peak_rate >= {self.min_rate:d}"
        )
        n_hot = f"n_new + if(old_rate < {self.min_rate:d}, n_old, 0) AS n_hot"
        return to_point_intervals(hot_updates).selectExpr(
            "post_id", "first_at", "last_at", n_hot, "peak_rate"
        )

    def merged(self, intervals: DataFrame) -> DataFrame:
        """Merge partial burst intervals into complete bursts."""
        aggregations = {"n_hot": F.sum, "peak_rate": F.max}
        return merge_intervals(intervals, ["post_id"], self.window, aggregations).drop(
            "number"
        )

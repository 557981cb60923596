"""Time interval operators: gap-based merging, range joins and overlap aggregation.

An *interval* runs from `first_at` to `last_at`, both inclusive. Spark would run a join on such a
range by comparing all pairs within each key, in a single task per key. These operators avoid that
by adding a time bin to the key, or by using a single sweep-line pass with running totals.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.periods import time_bin
from postpulse.operators.relational import union_all
from postpulse.operators.running import with_running_totals
from postpulse.operators.skew import join_skewed


def to_point_intervals(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Convert each row to a zero-length interval at `time_col`."""
    return df.withColumns({"first_at": F.col(time_col), "last_at": F.col(time_col)})


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    max_gap: timedelta,
    extra_aggregates: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Within each `by` group, merge intervals that overlap or are at most `max_gap` apart.

    Merged intervals get a 1-based `number` in time order. `extra_aggregates` maps other columns to
    aggregates that can be applied in stages, such as `sum` and `max`. Intervals that start in the
    same bin of width `max_gap` are merged before the shuffle, so the task that sorts a group
    receives at most one row per bin, regardless of the group's size.
    """
    aggregates = {"first_at": F.min, "last_at": F.max, **(extra_aggregates or {})}

    def merge_by_key(df: DataFrame, key: Column) -> DataFrame:
        return df.groupBy(*by, key).agg(
            *[f(name).alias(name) for name, f in aggregates.items()]
        )

    window = Window.partitionBy(*by).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = (
        merge_by_key(intervals, time_bin("first_at", max_gap))
        .withColumn("_after_gap", F.col("first_at") > max_previous_end + F.lit(max_gap))
        .withColumn("number", 1 + F.count_if("_after_gap").over(window))
    )
    return merge_by_key(numbered, F.col("number"))


def range_join(
    df: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    id_col: str,
    bin_width: timedelta,
    time_col: str = "ts",
) -> DataFrame:
    """Join each row to every interval in its `by` group that contains its `time_col`.

    Intervals are replicated to every bin they overlap and rows join only within their own bin, so
    set `bin_width` to about the typical interval length. Skewed bins are salted by `id_col`.
    """
    bins = F.sequence(time_bin("first_at", bin_width), time_bin("last_at", bin_width))
    binned_intervals = intervals.filter("first_at <= last_at").withColumn(
        "_bin", F.explode(bins)
    )
    binned_rows = df.withColumn("_bin", time_bin(time_col, bin_width))
    candidates = join_skewed(binned_rows, binned_intervals, [*by, "_bin"], id_col)
    return candidates.filter(
        F.col(time_col).between(F.col("first_at"), F.col("last_at"))
    ).drop("_bin")


def sum_overlapping_intervals(
    periods: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each period, sum `value_cols` over the intervals in its group that overlap it.

    A period runs from `start` (inclusive) to a later `end` (exclusive). Its other columns must
    uniquely identify it and are returned with the totals. Intervals need a near-unique `id`.

    This equals a range join followed by an aggregation, without generating the pairs: the intervals
    that overlap a period are those that start before its end, minus those that end before its start.
    """
    period_keys = [name for name in periods.columns if name not in ("start", "end")]
    period_bounds = periods.selectExpr(
        *by,
        "stack(2, start, false, end, true) AS (_at, _is_end)",
        "false AS _is_span",
        f"xxhash64({', '.join(period_keys)}) AS id",
        f"struct({', '.join(period_keys)}) AS _period",
    )
    endpoints = intervals.withColumn(
        "_at", F.explode(F.array_distinct(F.array("first_at", "last_at")))
    )
    endpoints = endpoints.selectExpr(
        *(*by, *value_cols, "_at", "id", "true AS _is_span"),
        *("_at = first_at AS _begun", "_at = last_at AS _over"),
    )
    # Period bounds sort before interval endpoints at the same time, so only earlier endpoints count.
    totals = with_running_totals(
        union_all([period_bounds, endpoints]),
        by,
        order=["_at", "_is_span", "id"],
        sums={
            f"{name}{flag}": F.when(F.col(flag), F.col(name))
            for name in value_cols
            for flag in ("_begun", "_over")
        },
        keep=~F.col("_is_span"),
    )
    overlap_sums = [
        F.expr(f"sum(if(_is_end, {n}_begun, -{n}_over)) AS {n}") for n in value_cols
    ]
    return totals.groupBy("_period").agg(*overlap_sums).select("_period.*", *value_cols)

"""Frequency tables, and the exact quantiles and ranks derived from them.

Order statistics avoid sorting the posts by first aggregating to one row per distinct value, which
Spark does map-side before the shuffle. That table is small for count columns: k distinct counts
sum to at least k * (k - 1) / 2, so even 10^13 likes give fewer than 4.5 million rows. The same
holds for text lengths. For any other column, pass `many_values=True`.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postpulse.operators.relational import join_null_safe
from postpulse.operators.running import with_running_totals
from postpulse.storage.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)


def unpivot_metrics(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, `metric` and `value`, dropping null values."""
    return df.unpivot(list(id_cols), list(columns), "metric", "value").filter(
        F.isnotnull("value")
    )


def frequency_table(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
    many_values: bool = False,
) -> DataFrame:
    """Return one row per group, `metric` and `value`, with `n_posts`, `n_at_most` and `n_total`.

    `weight` names a column holding the number of posts each row represents. Set `many_values` for
    high-cardinality columns, to distribute the cumulative count across tasks.
    """
    keys = [*by, "metric"]
    weighted = df.withColumn("_weight", F.col(weight) if weight else F.lit(1))
    counts = (
        unpivot_metrics(weighted, columns, [*by, "_weight"])
        .groupBy(*keys, "value")
        .agg(F.sum("_weight").alias("n_posts"))
    )
    if many_values:
        counts = materialize(counts)
        totals = counts.groupBy(*keys).agg(F.sum("n_posts").alias("n_total"))
        cumulative_counts = with_running_totals(
            counts, keys, ["value"], {"n_at_most": F.col("n_posts")}
        )
        return join_null_safe(cumulative_counts, totals, keys)
    value_window = Window.partitionBy(*keys).orderBy("value")
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "n_at_most": F.sum("n_posts").over(value_window),
            "n_total": F.sum("n_posts").over(full_window),
        }
    )


def quantile(p: float, over: WindowSpec | None = None) -> Column:
    """Return a frequency table's exact quantile `p`, as an aggregate or, with `over`, a window function.

    Interpolates linearly at zero-based position p * (n - 1). The position is a decimal, since
    a double could fall just short of an integer position and push a threshold below its true value.
    """
    if not 0 <= p <= 1:
        raise ValueError(f"a quantile must lie between 0 and 1, not {p}")
    position = f"(n_total - 1) * {Decimal(str(p)):f}BD"

    def min_expr(expression: str) -> Column:
        aggregate = F.min(F.expr(expression))
        return aggregate if over is None else aggregate.over(over)

    lower = min_expr(f"if(n_at_most > floor({position}), double(value), null)")
    upper = min_expr(f"if(n_at_most > ceil({position}), double(value), null)")
    return lower + (upper - lower) * min_expr(f"double({position} - floor({position}))")


def quantile_subquery(df: DataFrame, column: str, p: float) -> Column:
    """Return a scalar subquery for the exact quantile of a count column; null if `df` is empty."""
    return frequency_table(df, [column]).agg(quantile(p)).scalar()


def per_metric_subquery(
    summary: DataFrame, columns: Sequence[str], value: Column
) -> Column:
    """Return a scalar subquery that pivots `summary` (one row per metric) into a struct of `value`s."""
    fields = [
        F.max(F.when(F.col("metric") == name, value)).alias(name) for name in columns
    ]
    return summary.agg(F.struct(*fields)).scalar()


def compute_value_ranks(
    frequencies: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each value's `<column>_rank` and `<column>_below`, the count of posts with a lower value.

    Ties get their average rank, and ranks are centred so that they sum to 0 in each group.
    """
    return frequencies.filter(F.col("metric") == column).select(
        *by,
        F.col("value").alias(column),
        F.expr("n_at_most - (n_posts + n_total) / 2").alias(f"{column}_rank"),
        F.expr("n_at_most - n_posts").alias(f"{column}_below"),
    )

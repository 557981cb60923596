"""Cube and rollup aggregations with exact distinct counts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.periods import year_month
from postpulse.operators.bands import assign_length_bands
from postpulse.operators.engagement import join_posts, materialise_reactions
from postpulse.session import get_shuffle_partitions

SUBTOTAL_LABEL = "all"
NULL_LABEL = "none"

_ROWS_PER_TASK = 250_000


def cube_sets(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Return the grouping sets of a cube: every subset of the dimensions."""
    return [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]


def rollup_sets(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Return the grouping sets of a rollup: every prefix of the dimensions, from empty to full."""
    return [tuple(dimensions[:size]) for size in range(len(dimensions) + 1)]


def aggregate_grouping_sets(
    df: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    distinct: Mapping[str, str] | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Aggregate `df` over all `grouping_sets` in a single scan, with one row per non-empty group.

    Returns the `dimensions`, `grouping_id`, `n_rows`, and for each alias in `distinct` the distinct
    count of non-null values in its column. Dimensions outside a grouping set are null, and their
    bit in `grouping_id` distinguishes this from a null in the data. The first dimension is the most
    significant bit.

    Spark would expand every row once per grouping set and distinct column. Instead, rows are first
    pre-aggregated to one per finest-grain cell and value, then partitioned by value, sorted, and
    flagged for each grouping set in which they are the value's first occurrence in their group. The
    flags are additive, so only the cell totals are expanded and even the grand total is counted in
    parallel. Pass the row count of `df` as `n_rows` to let the sort use more than the session's
    shuffle partitions when those would be too large.
    """
    distinct = distinct or {}
    column_index = F.explode(F.sequence(F.lit(0), F.lit(max(len(distinct) - 1, 0))))
    value_columns = [
        F.when(F.col("_role") == index, F.col(column)).alias(name)
        for index, (name, column) in enumerate(distinct.items())
    ]
    partition_keys = ["_role", *distinct]
    value_counts = (
        df.withColumn("_role", column_index)
        .groupBy(*dimensions, "_role", *value_columns)
        .count()
    )
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), n_rows // _ROWS_PER_TASK
    )
    partitioned = (
        value_counts.repartition(num_partitions, *partition_keys)
        if distinct
        else value_counts
    )

    def is_first(grouping_set: Sequence[str], sort_order: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy("_role", *sort_order)
        matches_previous = [
            F.lag(name).over(window).eqNullSafe(F.col(name))
            for name in ("_role", *grouping_set)
        ]
        return ~reduce(and_, matches_previous)

    flags = {
        f"_first_{i}": is_first(*pair)
        for i, pair in enumerate(zip(grouping_sets, _plan_sort_orders(grouping_sets)))
    }
    cells = (
        partitioned.withColumns(flags)
        .groupBy(*dimensions, "_role")
        .agg(
            F.sum(F.when(F.col("_role") == 0, F.col("count"))).alias("n_rows"),
            *[
                F.count_if(F.col(flag) & F.isnotnull(name)).alias(f"{flag}_{name}")
                for flag in flags
                for name in distinct
            ],
        )
    )

    def build_partial(grouping_set: Sequence[str], flag: str) -> Column:
        grouping_id = sum(
            2**bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grouping_set
        )
        return F.struct(
            *[
                F.when(F.lit(name in grouping_set), F.col(name)).alias(name)
                for name in dimensions
            ],
            F.lit(grouping_id).cast("long").alias("grouping_id"),
            "n_rows",
            *[F.col(f"{flag}_{name}").alias(name) for name in distinct],
        )

    partials = cells.select(
        F.inline(F.array(*map(build_partial, grouping_sets, flags)))
    )
    totals = [F.sum(name).alias(name) for name in ("n_rows", *distinct)]
    return partials.groupBy(*dimensions, "grouping_id").agg(*totals)


def _plan_sort_orders(grouping_sets: Sequence[Sequence[str]]) -> list[list[str]]:
    """Return a sort order per grouping set, prefixed by its columns. Nested sets share one sort."""
    orders: dict[frozenset[str], list[str]] = {}
    for grouping_set in sorted(grouping_sets, key=len):
        order = next(
            (prefix for prefix in orders.values() if set(prefix) <= set(grouping_set)),
            [],
        )
        order += [name for name in grouping_set if name not in order]
        orders[frozenset(grouping_set)] = order
    return [orders[frozenset(grouping_set)] for grouping_set in grouping_sets]


def with_dimension_labels(totals: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Format `aggregate_grouping_sets` dimensions as strings: 'all' if subtotal, 'none' if null."""

    def format_label(name: str, bit: int) -> Column:
        value = F.coalesce(F.col(name).cast("string"), F.lit(NULL_LABEL))
        return F.when(
            F.bit_get("grouping_id", F.lit(bit)) == 1, SUBTOTAL_LABEL
        ).otherwise(value)

    labels = {
        name: format_label(name, bit) for bit, name in enumerate(reversed(dimensions))
    }
    return totals.withColumns(labels).drop("grouping_id")


def engagement_cube(
    posts: DataFrame, interactions: DataFrame, rollup: bool = False
) -> DataFrame:
    """Count reactions to known posts, and distinct posts and actors, by month, length and kind.

    `length_band` comes from `assign_length_bands` and is 'none' for null content. With `rollup`,
    subtotals follow that dimension order instead of covering the full cube.
    """
    reactions = materialise_reactions(interactions, "user_id", "kind")
    facts = join_posts(reactions, assign_length_bands(posts))

    dimensions = ("month", "length_band", "kind")
    totals = aggregate_grouping_sets(
        facts.withColumn("month", year_month("ts")),
        dimensions,
        (rollup_sets if rollup else cube_sets)(dimensions),
        distinct={"n_posts": "post_id", "n_actors": "user_id"},
        n_rows=reactions.count(),
    )
    return with_dimension_labels(totals, dimensions).withColumnRenamed(
        "n_rows", "n_interactions"
    )

"""Running totals that stay parallel under data skew.

A plain window sorts each group in a single task. Here, large groups are range-partitioned into
slices at boundaries sampled from the sort key. Each slice is windowed separately, then combined
with the totals of preceding slices. Sampling only affects the boundaries, so the totals are exact.
"""

from collections.abc import Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postpulse.functions.numeric import zero_if_null
from postpulse.operators.relational import join_null_safe
from postpulse.operators.skew import (
    MIN_HOT_KEY_SAMPLES,
    get_hot_key_threshold,
    sample_for_hot_keys,
)
from postpulse.session import get_shuffle_partitions
from postpulse.storage.workspace import materialize

# Caps the number of slice boundaries to bound both broadcasts. At the cap, slices grow instead.
MAX_CUTS = 65_536

# Use several slices per partition to smooth out uneven hash distribution.
_SLICES_PER_PARTITION = 4
_MIN_SLICE_ROWS = 64


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    keep: Column | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add running `sums` and `maxima` within each `by` group, including the current row.

    `order` is ascending, and its last column should be unique within a group. Nulls are ignored,
    and an empty sum is 0. `keep` filters the output, but all rows contribute to the totals. Only
    hot groups are sliced, unless the row count `n_rows` is given to spread the rows across all
    partitions. The input is scanned twice, and the first scan runs eagerly.
    """
    maxima = maxima or {}
    keep = F.lit(True) if keep is None else keep

    def build_totals(window: WindowSpec) -> list[Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return [
            *[
                zero_if_null(F.sum(value).over(running_window)).alias(name)
                for name, value in sums.items()
            ],
            *[
                F.max(value).over(running_window).alias(name)
                for name, value in maxima.items()
            ],
        ]

    rows_per_slice = get_hot_key_threshold(df)
    if n_rows is not None:
        balanced_size = n_rows // (
            _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        )
        rows_per_slice = min(rows_per_slice, max(balanced_size, _MIN_SLICE_ROWS))
    boundaries, max_boundaries = _compute_slice_boundaries(
        sample_for_hot_keys(df, order[-1], rows_per_slice), by, order
    )
    if not max_boundaries:
        return df.select(
            "*", *build_totals(Window.partitionBy(*by).orderBy(*order))
        ).filter(keep)

    slice_window = Window.partitionBy("_slice", *by).orderBy(*order)
    is_last_in_slice = F.col("_is_cut") & F.lead("_slice").over(slice_window).isNull()
    slice_totals = materialize(
        _assign_slices(df, by, order, boundaries, max_boundaries)
        .select("*", *build_totals(slice_window), is_last_in_slice.alias("_closes"))
        .filter(keep | F.col("_closes"))
    )
    # The offsets have at most two rows per boundary, so they are safe to broadcast.
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = slice_totals.filter("_closes").select(
        "_slice",
        *by,
        *[
            F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in sums
        ],
        *[
            F.max(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in maxima
        ],
    )
    return join_null_safe(
        slice_totals.filter(keep), F.broadcast(offsets), ["_slice", *by], "left"
    ).select(
        *df.columns,
        *[
            (F.col(name) + zero_if_null(f"_earlier_{name}")).alias(name)
            for name in sums
        ],
        *[F.greatest(name, f"_earlier_{name}").alias(name) for name in maxima],
    )


def _group_hash(by: Sequence[str]) -> Column:
    """Hash the grouping columns.

    Collisions are harmless: the groups just share boundaries. The literal allows an empty `by`.
    """
    return F.xxhash64(F.lit(0), *by)


def _compute_slice_boundaries(
    sample: DataFrame, by: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each large group's sorted slice boundaries and the maximum number in any group."""
    sample = sample.select(
        F.struct(
            _group_hash(by).alias("_group"), F.struct(*order).alias("point")
        ).alias("drawn")
    )
    # Keep one row per hash bucket; the fixed bucket count caps the sample without counting it.
    row_hash = F.xxhash64("drawn")
    bounded_sample = (
        sample.groupBy(F.pmod(row_hash, F.lit(MAX_CUTS * MIN_HOT_KEY_SAMPLES)))
        .agg(F.min_by("drawn", row_hash).alias("drawn"))
        .select("drawn.*")
    )
    sorted_keys = F.sort_array(F.collect_list("point"))
    boundary_keys = F.filter(
        sorted_keys, lambda _, index: (index + 1) % MIN_HOT_KEY_SAMPLES == 0
    )
    boundaries = (
        bounded_sample.groupBy("_group")
        .agg(boundary_keys.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )
    arrow_table = boundaries.toArrow()
    max_boundaries = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py() or 0
    return (
        sample.sparkSession.createDataFrame(arrow_table, boundaries.schema),
        max_boundaries,
    )


def _assign_slices(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add a `_slice` ID that increases with `order`, by binary search of the group's boundaries."""
    indexed = df.withColumns({"_group": _group_hash(by), "_passed": F.lit(0)})
    if by:
        indexed = indexed.join(F.broadcast(boundaries), "_group", "left")
    else:
        indexed = indexed.withColumn("_cuts", boundaries.select("_cuts").scalar())
    sort_key = F.struct(*order)
    slice_index = F.col("_passed")
    for power in reversed(range(max_boundaries.bit_length())):
        stride = 2**power
        reaches_boundary = F.get("_cuts", slice_index + (stride - 1)) <= sort_key
        indexed = indexed.withColumn(
            "_passed", slice_index + F.when(reaches_boundary, stride).otherwise(0)
        )
    # Offset slice IDs by the group hash so the window sort resolves most comparisons on this key.
    return indexed.select(
        *df.columns,
        (F.shiftright("_group", 1) + slice_index).alias("_slice"),
        F.isnotnull("_cuts").alias("_is_cut"),
    )

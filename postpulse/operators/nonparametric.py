"""Nonparametric comparisons of two count columns.

Each operator works on the distinct values in a group rather than on individual posts, and none
enumerates pairs of posts. Counts are non-negative integers; posts where either is null are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numeric import correlation_from_covariance, zero_if_negligible
from postpulse.functions.probability import normal_two_sided_p_value
from postpulse.operators.descriptive import joint_counts
from postpulse.operators.frequency import (
    frequency_table,
    unpivot_metrics,
    compute_value_ranks,
)
from postpulse.operators.relational import join_null_safe, union_all
from postpulse.storage.workspace import materialize

# Keeps the standard error of a permutation p-value at or below 0.005.
NUM_PERMUTATIONS = 10_000

# Binomial(n, 0.5) has less than 1e-21 of its mass beyond this many standard deviations.
_BINOMIAL_RANGE_STDDEVS = 10


def rank_correlation(
    df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_posts`, `spearman` and `kendall_tau_b` per group.

    Both correlations are null if either column is constant.
    """
    pairs = df.select(*by, F.col(x).alias("x"), F.col(y).alias("y"))
    joint_frequencies = materialize(joint_counts(pairs, "x", "y", by))
    frequencies = frequency_table(joint_frequencies, ["x", "y"], by, weight="n_posts")
    ranked = joint_frequencies
    for column in ("x", "y"):
        ranked = join_null_safe(
            ranked, compute_value_ranks(frequencies, column, by), [*by, column]
        )

    def weighted_sum(per_post_expr: str) -> Column:
        return F.sum(F.expr(f"double(n_posts) * {per_post_expr}"))

    spearman = correlation_from_covariance(
        weighted_sum("x_rank * y_rank"),
        weighted_sum("x_rank * x_rank"),
        weighted_sum("y_rank * y_rank"),
    )
    kendall = correlation_from_covariance(
        F.sum("concordance"), weighted_sum("x_below"), weighted_sum("y_below")
    )
    return (
        union_all([ranked, _compute_concordance(joint_frequencies, by)])
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("n_posts"), F.lit(0)).alias("n_posts"),
            spearman.alias("spearman"),
            kendall.alias("kendall_tau_b"),
        )
        .withColumns(
            {name: zero_if_negligible(name) for name in ("spearman", "kendall_tau_b")}
        )
    )


def _compute_concordance(joint_frequencies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return rows whose `concordance` sums to each group's concordant minus discordant pairs.

    Two distinct values of y share a binary prefix, followed by a bit that is 1 in the higher value
    and 0 in the lower. For each bit position and prefix, running sums ordered by x count the
    (high, low) pairs of posts, so every pair is counted exactly once.
    """
    n_bits = joint_frequencies.agg(F.length(F.bin(F.max("y")))).scalar()
    bit_counts = (
        joint_frequencies.withColumn("n_bits", n_bits)
        .withColumn("bit", F.expr("explode(sequence(0, n_bits - 1))"))
        .groupBy(*by, "bit", F.expr("shiftright(y, bit + 1) AS leading_bits"), "x")
        .agg(
            F.expr("double(sum(n_posts * getbit(y, bit))) AS high"),
            F.expr("double(sum(n_posts * (1 - getbit(y, bit)))) AS low"),
        )
    )
    x_window = Window.partitionBy(*by, "bit", "leading_bits").orderBy("x")
    # Pairs tied on x appear in both products and cancel out.
    concordant = F.col("high") * F.sum("low").over(x_window)
    discordant = F.col("low") * F.sum("high").over(x_window)
    return bit_counts.select(*by, (concordant - discordant).alias("concordance"))


def _count_absolute_differences(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    """Count `n_posts` and `n_positive` (x > y) per group and absolute difference `size`."""
    difference = F.col(x) - F.col(y)
    return (
        df.dropna(subset=[x, y])
        .groupBy(*by, F.abs(difference).alias("size"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(difference > 0).alias("n_positive"),
        )
    )


def signed_rank_test(
    df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()
) -> DataFrame:
    """Run the Wilcoxon signed-rank test per group.

    Returns `n`, `w_plus`, `z_stat` and a two-sided `p_value`. Posts with equal counts are dropped.
    The normal approximation is tie-corrected and has no continuity correction.
    """
    abs_diff_window = Window.partitionBy(*by).orderBy("size")
    ranked = (
        _count_absolute_differences(df, x, y, by)
        .withColumn("n_tied", F.expr("if(size = 0, 0, n_posts)"))
        .withColumn(
            "rank", F.sum("n_tied").over(abs_diff_window) - (F.col("n_tied") - 1) / 2
        )
    )
    # The signed-rank sum divided by its standard deviation. This is the standard tie-corrected
    # statistic, rearranged to avoid catastrophic cancellation.
    z_stat = "try_divide(sum(rank * (2 * n_positive - n_tied)), sqrt(sum(rank * rank * n_tied)))"
    return (
        ranked.groupBy(*by)
        .agg(
            F.expr("coalesce(sum(n_tied), 0) AS n"),
            F.expr("coalesce(sum(rank * n_positive), 0) AS w_plus"),
            F.expr(z_stat).alias("z_stat"),
        )
        .withColumn("p_value", normal_two_sided_p_value(F.col("z_stat")))
        .withColumn("p_value", zero_if_negligible("p_value"))
    )


def distribution_distance(
    df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the distance between the distributions of `x` and `y` per group.

    `max_gap` is the Kolmogorov-Smirnov distance and `at_value` is the smallest value where it
    occurs. `overlap` is the histogram intersection as a fraction of posts.
    """
    histograms = (
        unpivot_metrics(df.dropna(subset=[x, y]), [x, y], by)
        .groupBy(*by, "value")
        .agg(
            F.count_if(F.col("metric") == x).alias("n_x"),
            F.count_if(F.col("metric") == y).alias("n_y"),
        )
    )
    value_window = Window.partitionBy(*by).orderBy("value")
    return (
        histograms.withColumn(
            "gap", F.abs(F.sum(F.col("n_x") - F.col("n_y")).over(value_window))
        )
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(n_x), 0) AS n_posts"),
            F.expr("max(gap) / sum(n_x) AS max_gap"),
            F.expr("if(max(gap) = 0, 0, min(struct(-gap, value)).value) AS at_value"),
            F.expr("sum(least(n_x, n_y)) / sum(n_x) AS overlap"),
        )
    )


def paired_permutation_test(
    df: DataFrame,
    x: str = "likes",
    y: str = "comments",
    by: Sequence[str] = (),
    permutations: int = NUM_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Run a paired permutation test per group by randomly swapping `x` and `y`.

    Returns `n_posts`, `mean_diff` and `p_value`. Posts with the same absolute difference are
    exchangeable, so each permutation only samples how many of them are positive. Draws are hashed
    from the seed, group, difference and permutation number, so they are deterministic regardless
    of partitioning or task retries.
    """
    # An explicit partition count stops Spark from coalescing this small input before the explode.
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    quantile_index = F.pmod(
        F.xxhash64(F.lit(seed), *by, "size", "permutation"), F.lit(permutations)
    )
    diff_counts = _count_absolute_differences(df, x, y, by).repartition(
        n_partitions, *by, "size"
    )
    draws = (
        _with_binomial_quantiles(diff_counts, [*by, "size"], permutations, seed)
        .withColumn("permutation", F.explode(F.sequence(F.lit(1), F.lit(permutations))))
        .withColumn("n_drawn", F.get("quantiles", quantile_index.cast("int")))
    )
    permutation_sums = draws.groupBy(*by, "permutation").agg(
        F.expr("sum(n_posts) AS n_posts"),
        F.expr("sum(size * (2 * n_positive - n_posts)) AS observed"),
        F.expr("sum(size * (2 * n_drawn - n_posts)) AS permuted"),
    )
    return permutation_sums.groupBy(*by).agg(
        F.expr("coalesce(max(n_posts), 0) AS n_posts"),
        F.expr("max(observed) / max(n_posts) AS mean_diff"),
        F.expr("avg(int(abs(permuted) >= abs(observed))) AS p_value"),
    )


def _with_binomial_quantiles(
    df: DataFrame, keys: Sequence[str], n_quantiles: int, seed: int
) -> DataFrame:
    """Add a `quantiles` array of `n_quantiles` evenly spaced quantiles of Binomial(`n_posts`, 0.5).

    The grid starts at a random offset, so a randomly chosen element is exactly binomial.
    """
    n, successes = F.col("n_posts"), F.col("heads")
    min_successes = F.greatest(
        F.floor((n - _BINOMIAL_RANGE_STDDEVS * F.sqrt(n)) / 2), F.lit(0)
    )
    running_window = Window.partitionBy(*keys).orderBy("heads")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_pmf_ratio = F.when(
        successes > min_successes, F.log((n - successes + 1) / successes)
    ).otherwise(0.0)
    cdf = F.sum("mass").over(running_window) / F.sum("mass").over(full_window)
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 34) / 2.0**30
    n_copies = (F.col("passed") - F.lag("passed", default=0).over(running_window)).cast(
        "int"
    )
    return (
        df.withColumn("heads", F.explode(F.sequence(min_successes, n - min_successes)))
        .withColumn("mass", F.exp(F.sum(log_pmf_ratio).over(running_window)))
        .withColumn("passed", F.floor(cdf * n_quantiles + offset))
        .withColumn("copies", F.when(n_copies > 0, F.array_repeat(successes, n_copies)))
        .groupBy(*df.columns)
        .agg(F.flatten(F.sort_array(F.collect_list("copies"))).alias("quantiles"))
    )

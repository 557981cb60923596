"""Pearson correlation and t-tests between two per-post count columns.

All tests come from a single aggregation. Posts where either count is null are excluded from all.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numeric import pearson, sample_variance, zero_if_negligible
from postpulse.functions.probability import student_t_two_sided_p_value
from postpulse.operators.relational import inline_named_rows

SIGNIFICANCE_LEVEL = 0.05

# Treat a correlation this close to 1 or -1 as perfect, to allow for floating-point error.
_PERFECT_CORRELATION_EPSILON = 1e-13

# SQL for each test's estimate, t-statistic and degrees of freedom, over the `pair_moments` columns.
_INDEPENDENT_T_STAT_SQL = "try_divide(mean_diff, sqrt(try_divide(var_x + var_y, n)))"
_TESTS = {
    "correlation": ("r", "r * sqrt(try_divide(n - 2, (1 - r) * (1 + r)))", "n - 2"),
    "paired": (
        "mean_diff",
        "try_divide(mean_diff, sqrt(try_divide(var_diff, n)))",
        "n - 1",
    ),
    "student": ("mean_diff", _INDEPENDENT_T_STAT_SQL, "2 * n - 2"),
    "welch": (
        "mean_diff",
        _INDEPENDENT_T_STAT_SQL,
        "(n - 1) * try_divide(pow(var_x + var_y, 2), pow(var_x, 2) + pow(var_y, 2))",
    ),
}


def pair_moments(
    df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `n_dropped`, `mean_diff`, `var_x`, `var_y`, `var_diff` and Pearson's `r` per group."""
    both_not_null = F.isnotnull(x) & F.isnotnull(y)
    pairs = df.select(
        *by,
        F.when(both_not_null, F.col(x)).alias("_x"),
        F.when(both_not_null, F.col(y)).alias("_y"),
    )
    difference = F.col("_x") - F.col("_y")
    moments = pairs.groupBy(*by).agg(
        F.count("_x").alias("n"),
        F.count_if(F.isnull("_x")).alias("n_dropped"),
        F.avg(difference).alias("mean_diff"),
        sample_variance("_x").alias("var_x"),
        sample_variance("_y").alias("var_y"),
        sample_variance(difference).alias("var_diff"),
        pearson("_x", "_y").alias("r"),
    )
    is_perfect = 1 - F.abs("r") < _PERFECT_CORRELATION_EPSILON
    return moments.withColumn(
        "r", F.when(is_perfect, F.signum("r")).otherwise(F.col("r"))
    )


def relationship_tests(
    df: DataFrame,
    x: str = "likes",
    y: str = "comments",
    by: Sequence[str] = (),
    tests: Sequence[str] = tuple(_TESTS),
) -> DataFrame:
    """Return one row per group and `test`, with `estimate`, `t_stat`, `dof` and a two-sided `p_value`.

    'correlation' tests Pearson's r against 0. 'paired', 'student' and 'welch' test the mean of `x`
    minus that of `y`. Results that involve division by zero or less than one degree of freedom are
    null, except that a perfect correlation over more than two posts has a p-value of 0.
    """
    result_cols = ("estimate", "t_stat", "dof")
    rows = {
        test: {
            name: F.expr(f"double({formula})")
            for name, formula in zip(result_cols, _TESTS[test])
        }
        for test in tests
    }
    results = (
        pair_moments(df, x, y, by)
        .select(*by, "n", "n_dropped", inline_named_rows("test", rows))
        .withColumns(
            {name: F.expr(f"if(dof >= 1, {name}, null)") for name in ("t_stat", "dof")}
        )
    )
    is_perfect = F.expr("test = 'correlation' AND abs(estimate) = 1 AND n > 2")
    p_value = F.when(is_perfect, 0.0).otherwise(
        student_t_two_sided_p_value(F.col("t_stat"), F.col("dof"))
    )
    return results.withColumn("p_value", p_value).select(
        *by,
        "test",
        "n",
        "n_dropped",
        *[zero_if_negligible(name).alias(name) for name in (*result_cols, "p_value")],
        (F.col("p_value") < SIGNIFICANCE_LEVEL).alias("significant"),
    )


def _run_single_test(
    df: DataFrame, x: str, y: str, by: Sequence[str], test: str, estimate_col: str
) -> DataFrame:
    results = relationship_tests(df, x, y, by, [test])
    return results.select(
        *by, "n", F.col("estimate").alias(estimate_col), "t_stat", "dof", "p_value"
    )


def correlation_test(
    df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()
) -> DataFrame:
    """Test whether `x` and `y` are uncorrelated."""
    return _run_single_test(df, x, y, by, "correlation", "r")


def paired_difference_test(
    df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()
) -> DataFrame:
    """Run a paired t-test of whether the mean per-post difference `x - y` is 0."""
    return _run_single_test(df, x, y, by, "paired", "mean_diff")


def two_sample_test(
    df: DataFrame,
    x: str = "likes",
    y: str = "comments",
    by: Sequence[str] = (),
    equal_variance: bool = True,
) -> DataFrame:
    """Run Student's or Welch's t-test for equal means, treating the samples as independent."""
    return _run_single_test(
        df, x, y, by, "student" if equal_variance else "welch", "mean_diff"
    )


def with_bonferroni(results: DataFrame) -> DataFrame:
    """Apply the Bonferroni correction for repeating each test across multiple periods.

    Adds `adjusted_p_value` and recomputes `significant` from it. Each window partition holds one
    row per period.
    """
    scaled_p_value = F.col("p_value") * F.count("p_value").over(
        Window.partitionBy("test")
    )
    return (
        results.drop("significant")
        .withColumn(
            "adjusted_p_value",
            F.when(scaled_p_value > 1, 1.0).otherwise(scaled_p_value),
        )
        .withColumn("significant", F.col("adjusted_p_value") < SIGNIFICANCE_LEVEL)
    )

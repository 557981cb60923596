"""Panel regressions that separate within-group effects from between-group differences.

Long posts may get more engagement only because popular authors write them. Comparing posts by the
same author controls for everything that is constant about that author, observed or not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numeric import ZERO_TOLERANCE, zero_if_negligible
from postpulse.functions.posts import content_length
from postpulse.operators.engagement import post_engagement
from postpulse.operators.relational import inline_named_rows, fill_missing_keys
from postpulse.storage.workspace import materialize

COMPARISONS = ("pooled", "between", "within")


def grouped_slopes(df: DataFrame, group_column: str, x: str, y: str) -> DataFrame:
    """Compute the least-squares `slope` of `y` on `x` and its `std_error` for each `comparison`.

    'pooled' ignores the groups, 'between' replaces values with their group means, and 'within'
    subtracts the group means. `n_groups` and `n_rows` count the data used, which for 'within' is
    only the groups where `x` varies. Rows with nulls are excluded. The standard error is
    cluster-robust (Liang and Zeger, 1986) and is null for a single group. The slope is null if
    `x` is constant.

    Rows are partially aggregated to group moments before the shuffle, so groups can be any size.
    """
    n, x_varies = F.count("*"), F.min(x) < F.max(x)
    group_moments = materialize(
        df.dropna(subset=[group_column, x, y])
        .groupBy(group_column)
        .agg(
            *(n.alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y")),
            F.when(x_varies, n * F.var_pop(x)).otherwise(0).alias("xx"),
            F.when(x_varies, n * F.covar_pop(x, y)).otherwise(0).alias("xy"),
        )
    )
    group_sums = _sums_of_squares_by_comparison(group_moments)
    slope = F.when(
        F.sum("xx") > ZERO_TOLERANCE * F.sum("size"),
        F.try_divide(F.sum("xy"), F.sum("xx")),
    )
    slopes = group_sums.groupBy("comparison").agg(slope.alias("slope"))
    sum_squared_scores = F.sum((F.col("xy") - F.col("slope") * F.col("xx")) ** 2)
    std_error = F.try_divide(
        F.sqrt(F.try_divide(n, n - 1) * sum_squared_scores), F.sum("xx")
    )
    estimates = (
        group_sums.join(F.broadcast(slopes), "comparison")
        .groupBy("comparison")
        .agg(
            *(n.alias("n_groups"), F.sum("n").alias("n_rows")),
            zero_if_negligible(F.first("slope")).alias("_slope"),
            zero_if_negligible(std_error).alias("std_error"),
        )
        .withColumnRenamed("_slope", "slope")
    )
    return fill_missing_keys(
        estimates, {"comparison": COMPARISONS}, ["n_groups", "n_rows"]
    )


def _sums_of_squares_by_comparison(group_moments: DataFrame) -> DataFrame:
    """Return each group's contribution to the sums `xx` and `xy` for each comparison.

    `size` is the scale used to decide whether `xx` is only floating-point noise.
    """
    grand_means = group_moments.selectExpr(
        "struct(sum(n * x) / sum(n) AS x, sum(n * y) / sum(n) AS y)"
    )
    within = {"xx": F.col("xx"), "xy": F.col("xy")}
    between = {
        f"x{v}": F.expr(f"n * (x - centre.x) * ({v} - centre.{v})") for v in "xy"
    }
    pooled = {name: within[name] + between[name] for name in within}
    comparison_rows = inline_named_rows(
        "comparison", dict(zip(COMPARISONS, (pooled, between, within)))
    )
    return (
        group_moments.withColumn("centre", grand_means.scalar())
        .select("n", F.expr("n * x * x AS size"), comparison_rows)
        .filter("comparison != 'within' OR xx > 0")
    )


def length_effect(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Regress ln(1 + engagement) on ln(1 + content length) by author using `grouped_slopes`.

    `elasticity` approximates the percentage change in engagement for a 1% increase in length.
    """
    post_lengths = posts.select(
        "post_id", "user_id", F.log1p(content_length()).alias("length")
    )
    observations = post_engagement(post_lengths, interactions).withColumn(
        "draw", F.log1p("engagement")
    )
    column_renames = {
        "n_groups": "n_authors",
        "n_rows": "n_posts",
        "slope": "elasticity",
    }
    return grouped_slopes(observations, "user_id", "length", "draw").withColumnsRenamed(
        column_renames
    )

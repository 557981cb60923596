"""Exploratory analysis of how the features relate to popularity, without fitting a model.

These operators scan their input more than once, so pass in materialised examples.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numeric import (
    correlation_from_covariance,
    sample_variance,
    zero_if_negligible,
)
from postpulse.operators.examples import FEATURES
from postpulse.operators.frequency import (
    QUARTILES,
    frequency_table,
    per_metric_subquery,
    quantile,
    compute_value_ranks,
)
from postpulse.operators.relational import union_all, fill_missing_keys
from postpulse.operators.skew import join_skewed
from postpulse.storage.workspace import materialize

SENSITIVITY_PERCENTILES = (50, 75, 90, 95, 99)

_BANDS = range(1, len(QUARTILES) + 2)
_MAX_BROADCAST_RANKS = 1_000_000


def threshold_sensitivity(
    examples: DataFrame, percentiles: Sequence[int] = SENSITIVITY_PERCENTILES
) -> DataFrame:
    """Return the popular class's size, engagement share and feature means per percentile threshold."""
    totals_by_engagement = examples.groupBy("engagement").agg(
        F.count("*").alias("n"),
        F.sum("engagement").alias("held"),
        *[F.sum(F.col(f).cast("double")).alias(f) for f in FEATURES],
    )
    thresholds = frequency_table(examples, ["engagement"]).agg(
        F.array(
            *[
                F.struct(
                    F.lit(pct).alias("quantile_pct"),
                    quantile(pct / 100).alias("threshold"),
                )
                for pct in percentiles
            ]
        )
    )

    def sum_if_popular(column: str) -> Column:
        return F.expr(f"sum(if(engagement > threshold, {column}, 0))")

    summary = (
        totals_by_engagement.withColumn("thresholds", thresholds.scalar())
        .select(*totals_by_engagement.columns, F.inline("thresholds"))
        .groupBy("quantile_pct", "threshold")
        .agg(
            sum_if_popular("n").alias("n_popular"),
            (sum_if_popular("n") / F.sum("n")).alias("popular_share"),
            F.try_divide(sum_if_popular("held"), F.sum("held")).alias(
                "engagement_share"
            ),
            *[
                F.try_divide(sum_if_popular(f), sum_if_popular("n")).alias(f"mean_{f}")
                for f in FEATURES
            ],
        )
    )
    return fill_missing_keys(summary, {"quantile_pct": percentiles}, zero=["n_popular"])


def _bin_by_quartile(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Replace each feature with its band: 1 + the number of `baseline` quartiles strictly below it."""
    quartiles = (
        frequency_table(baseline, FEATURES, many_values=True)
        .groupBy("metric")
        .agg(F.array(*[quantile(p) for p in QUARTILES]).alias("quartiles"))
    )
    bin_edges = F.col("_edges")
    bands = {
        name: sum(
            (
                (bin_edges[name][i] < F.col(name)).cast("int")
                for i in range(len(QUARTILES))
            ),
            1,
        )
        for name in FEATURES
    }
    return (
        df.withColumn(
            "_edges", per_metric_subquery(quartiles, FEATURES, F.col("quartiles"))
        )
        .withColumns(bands)
        .fillna(1, list(FEATURES))
        .drop("_edges")
    )


def popularity_by_bands(examples: DataFrame) -> DataFrame:
    """Return the share of popular posts per quartile band of content length and author history."""
    keys = ["length_band", "history_band"]
    binned = _bin_by_quartile(examples, examples).withColumnsRenamed(
        dict(zip(FEATURES, keys))
    )
    return (
        frequency_table(binned, ["engagement"], [*keys, "threshold"])
        .groupBy(*keys, "threshold")
        .agg(
            F.expr("sum(n_posts) AS n_posts"),
            F.expr("sum(if(value > threshold, n_posts, 0)) AS n_popular"),
            F.expr(
                "sum(if(value > threshold, n_posts, 0)) / sum(n_posts) AS popular_share"
            ),
            quantile(0.5).alias("median_engagement"),
        )
        .drop("threshold")
    )


def feature_drift(train_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Measure feature drift between training and new posts over the training set's quartile bands.

    `stability_index` is a feature's population stability index (PSI). Band counts are smoothed by
    adding 0.5, so that the index stays finite when a band is empty.
    """
    combined = union_all(
        df.select(*FEATURES, F.lit(is_new).alias("is_new"))
        for df, is_new in ((train_df, False), (new_df, True))
    )
    counts = (
        _bin_by_quartile(combined, train_df)
        .unpivot("is_new", list(FEATURES), "feature", "band")
        .groupBy("feature", "band")
        .agg(
            F.expr("count_if(NOT is_new) AS n_train"),
            F.expr("count_if(is_new) AS n_new"),
        )
    )
    feature_window = Window.partitionBy("feature")
    smoothed_counts = {
        dataset: F.col(f"n_{dataset}") + 0.5 for dataset in ("train", "new")
    }
    psi_term = F.expr("(new_share - train_share) * ln(new_share / train_share)")
    return (
        fill_missing_keys(
            counts, {"feature": FEATURES, "band": _BANDS}, zero=["n_train", "n_new"]
        )
        .withColumns(
            {
                f"{dataset}_share": n / F.sum(n).over(feature_window)
                for dataset, n in smoothed_counts.items()
            }
        )
        .withColumn("stability_index", F.sum(psi_term).over(feature_window))
    )


def _with_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each column's ranks, using a broadcast join for low cardinality, else a shuffle join."""
    frequencies = materialize(frequency_table(df, columns, many_values=True))
    cardinalities = dict(frequencies.groupBy("metric").count().collect())
    for name in sorted(columns, key=lambda name: -cardinalities.get(name, 0)):
        ranks = compute_value_ranks(frequencies, name)
        if cardinalities.get(name, 0) <= _MAX_BROADCAST_RANKS:
            df = df.join(F.broadcast(ranks), name)
        else:
            df = join_skewed(df, ranks, [name], "post_id")
    return df


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `pearson` and `spearman` per column pair in one aggregation, dropping rows with nulls."""
    ranked = _with_ranks(df.select("post_id", *columns).dropna(), columns)
    pairs = list(combinations(sorted(columns), 2))
    suffixes = {"pearson": "", "spearman": "_rank"}
    moments = ranked.agg(
        F.count("*").alias("n_posts"),
        *[
            sample_variance(a + s).alias(a + s)
            for a in columns
            for s in suffixes.values()
        ],
        *[
            F.covar_samp(a + s, b + s).alias(f"{a}_with_{b}{s}")
            for a, b in pairs
            for s in suffixes.values()
        ],
    )
    rows = [
        F.struct(
            F.lit(a).alias("variable_a"),
            F.lit(b).alias("variable_b"),
            "n_posts",
            *[
                correlation_from_covariance(
                    F.col(f"{a}_with_{b}{s}"), F.col(a + s), F.col(b + s)
                ).alias(method)
                for method, s in suffixes.items()
            ],
        )
        for a, b in pairs
    ]
    return moments.select(F.inline(F.array(*rows))).withColumns(
        {method: zero_if_negligible(method) for method in suffixes}
    )

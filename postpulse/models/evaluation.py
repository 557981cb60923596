"""Evaluation metrics for scored posts. The positive class is popular (label 1)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.periods import year_month
from postpulse.functions.probability import log_loss, sigmoid
from postpulse.operators.frequency import frequency_table, quantile_subquery
from postpulse.operators.relational import inline_named_rows, fill_missing_keys
from postpulse.operators.running import with_running_totals
from postpulse.session import create_local_df

# (label, prediction) for each confusion matrix outcome.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

CUTOFF_PERCENTS = tuple(range(5, 100, 5))
RECALL_TARGET_PERCENTS = (70, 80, 90, 95)
BOOTSTRAP_RESAMPLES = 10_000

# (numerator, denominator) for each metric, as SQL expressions over the confusion counts.
METRIC_RATIOS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
}


def has_outcome(name: str) -> Column:
    """Return a predicate for rows whose `label` and `prediction` match the named outcome."""
    label, prediction = OUTCOMES[name]
    return (F.col("label") == label) & (F.col("prediction") == prediction)


def outcome_column() -> Column:
    """Return each post's outcome: 'tp', 'fp', 'fn' or 'tn'."""
    return F.coalesce(*[F.when(has_outcome(name), name) for name in OUTCOMES])


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for the `tp`, `fp`, `fn` and `tn` counts."""
    return [F.count_if(has_outcome(name)).alias(name) for name in OUTCOMES]


def confusion_matrix(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the posts with each outcome, per group."""
    return scored.groupBy(*group_cols).agg(*outcome_counts())


def with_metrics(confusion: DataFrame) -> DataFrame:
    """Add `accuracy`, `precision` and `recall` to confusion counts; null if the denominator is zero."""
    return confusion.withColumns(
        {
            name: F.try_divide(F.expr(numer), F.expr(denom))
            for name, (numer, denom) in METRIC_RATIOS.items()
        }
    )


def classification_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, precision and recall per group."""
    return with_metrics(confusion_matrix(scored, group_cols))


def get_false_negatives(scored: DataFrame) -> DataFrame:
    """Return the popular posts that were predicted to be unpopular."""
    return scored.filter(has_outcome("fn"))


def get_top_posts(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` highest-scoring posts, with their rank as `place`.

    Posts are ranked by `logit`, because high probabilities saturate at 1. Ties are broken by `post_id`.
    """
    keyed = scored.select(
        (-F.col("logit")).alias("_order"), "post_id", F.struct("*").alias("post")
    )
    top_k = keyed.orderBy("_order", "post_id").limit(k)
    return (
        top_k.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("best"))
        .select(F.posexplode("best").alias("index", "entry"))
        .select("entry.post.*", (F.col("index") + 1).alias("place"))
    )


def threshold_sweep(
    scored: DataFrame, percents: Sequence[int] = CUTOFF_PERCENTS
) -> DataFrame:
    """Compute confusion counts, metrics and `f1` per cutoff, predicting popular strictly above it."""
    predictions = scored.withColumn(
        "cutoff_pct", F.explode(F.lit(list(percents)))
    ).withColumn("prediction", F.expr("int(probability > cutoff_pct / 100)"))
    confusion = fill_missing_keys(
        confusion_matrix(predictions, ["cutoff_pct"]),
        {"cutoff_pct": percents},
        zero=list(OUTCOMES),
    )
    return with_metrics(confusion).withColumn(
        "f1", F.expr("try_divide(2 * tp, 2 * tp + fp + fn)")
    )


def cutoffs_for_recall(
    train: DataFrame, test: DataFrame, percents: Sequence[int] = RECALL_TARGET_PERCENTS
) -> DataFrame:
    """Find the `cutoff` that achieves each `target_recall_pct` on `train`, and evaluate it on `test`.

    The cutoff is the highest probability threshold (inclusive) that meets the target recall.
    """
    positive_scores = frequency_table(
        train.filter("label = 1"), ["logit"], many_values=True
    )
    n_recalled = F.expr("n_total - n_at_most + n_posts")
    targets = [
        F.struct(
            F.lit(percent).alias("target_recall_pct"),
            F.max(
                F.when(100 * n_recalled >= percent * F.col("n_total"), F.col("value"))
            ).alias("bar"),
        )
        for percent in percents
    ]
    predictions = (
        test.withColumn("targets", positive_scores.agg(F.array(*targets)).scalar())
        .select("label", "logit", F.inline("targets"))
        .withColumns(
            {"cutoff": sigmoid(F.col("bar")), "prediction": F.expr("int(logit >= bar)")}
        )
    )
    return classification_metrics(predictions, ["target_recall_pct", "cutoff"])


def calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per equal-width probability bin."""
    bin_index = F.least(F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1))
    return scored.groupBy(bin_index.cast("int").alias("band")).agg(
        F.count("*").alias("n_posts"),
        F.sum("label").alias("n_popular"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("popular_share"),
    )


def errors_by_segment(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Compute metrics by month, by length (above the training median or not) and by author history."""
    is_long = F.col("content_length") > quantile_subquery(train, "content_length", 0.5)
    segments = {
        "month": year_month("created_at"),
        "length": F.when(is_long, "long").otherwise("short"),
        "history": F.when(F.col("prior_engagement") == 0, "none").otherwise("some"),
    }
    segmented = scored.withColumns(segments).unpivot(
        ["label", "prediction"], list(segments), "dimension", "segment"
    )
    return classification_metrics(segmented, ["dimension", "segment"])


def ranking_quality(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `n_posts`, `majority_accuracy`, `roc_auc`, `average_precision` and `log_loss` per group.

    Both areas under the curve are exact over all distinct scores, and ties count as half in `roc_auc`.
    They use cumulative class counts in descending score order, which avoids pairwise comparisons.
    """
    per_score = scored.groupBy(*group_cols, (-F.col("logit")).alias("_order")).agg(
        F.count_if(F.col("label") == 1).cast("double").alias("popular"),
        F.count_if(F.col("label") == 0).cast("double").alias("unpopular"),
        F.sum(log_loss(F.col("logit"), F.col("label"))).alias("loss"),
    )
    running_totals = {
        f"{name}_so_far": F.col(name) for name in ("popular", "unpopular")
    }
    n_posts = "sum(popular + unpopular)"
    concordant_pairs = "sum(unpopular * (popular_so_far - popular / 2))"
    precision_sum = (
        "sum(popular * popular_so_far / (popular_so_far + unpopular_so_far))"
    )
    return (
        with_running_totals(per_score, group_cols, ["_order"], running_totals)
        .groupBy(*group_cols)
        .agg(
            F.expr(f"bigint({n_posts}) AS n_posts"),
            F.expr(
                f"greatest(sum(popular), sum(unpopular)) / {n_posts} AS majority_accuracy"
            ),
            F.expr(
                f"try_divide({concordant_pairs}, sum(popular) * sum(unpopular)) AS roc_auc"
            ),
            F.expr(f"try_divide({precision_sum}, sum(popular)) AS average_precision"),
            F.expr(f"sum(loss) / {n_posts} AS log_loss"),
        )
    )


def bootstrap_intervals(
    scored: DataFrame, resamples: int = BOOTSTRAP_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return each `metric` with its denominator `n_base`, `estimate` and 95% percentile interval.

    The metrics depend only on the four confusion counts, which are multinomial when posts are
    resampled with replacement. Aggregating once and sampling the counts directly is therefore an
    equivalent bootstrap that scans the posts once, regardless of the number of resamples.
    """
    counts = np.array(confusion_matrix(scored).collect()[0])
    n_posts = counts.sum()
    draws = np.random.default_rng(seed).multinomial(
        n_posts, counts / max(n_posts, 1), resamples
    )
    rows = [(*counts.tolist(), False), *[(*draw, True) for draw in draws.tolist()]]
    schema = ", ".join([*(f"{name} bigint" for name in OUTCOMES), "resampled boolean"])
    metrics = {
        name: {"value": F.col(name), "base": F.expr(denom)}
        for name, (_, denom) in METRIC_RATIOS.items()
    }
    return (
        with_metrics(create_local_df(scored.sparkSession, rows, schema))
        .select("resampled", inline_named_rows("metric", metrics))
        .groupBy("metric")
        .agg(
            F.expr("max(base) FILTER (WHERE NOT resampled) AS n_base"),
            F.expr("max(value) FILTER (WHERE NOT resampled) AS estimate"),
            F.expr("percentile(value, 0.025) FILTER (WHERE resampled) AS ci_low"),
            F.expr("percentile(value, 0.975) FILTER (WHERE resampled) AS ci_high"),
        )
    )

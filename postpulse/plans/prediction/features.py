"""Feature engineering, labelling and exploratory feature analysis jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.periods import explode_all_time_and_month
from postpulse.operators import examples, feature_analysis, history, panel, sketches
from postpulse.operators.engagement import METRICS, materialise_reactions
from postpulse.operators.examples import (
    FEATURES,
    POPULAR_QUANTILE,
    SPLIT_SALT,
    TRAIN_PERCENT,
)
from postpulse.operators.relational import union_all
from postpulse.plans.inputs import read_counts, read_examples
from postpulse.sources.tables import Dataset
from postpulse.storage.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)


def content_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each post in Unicode code points, or 0 if it has no text."""
    return examples.replace_content_with_length(Dataset(spark, data_dir).posts).select(
        "post_id", "content_length"
    )


def prior_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes and comments that the author had received before each post."""
    data = Dataset(spark, data_dir)
    return history.prior_engagement(data.posts, data.interactions).drop("user_id")


def prior_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes and comments that the author had made before each post."""
    data = Dataset(spark, data_dir)
    return history.prior_activity(data.posts, data.interactions).drop("user_id")


def recent_author_history(
    spark: SparkSession, data_dir: str, days: int = history.RECENT_DAYS
) -> DataFrame:
    """Count author activity in a lookback window before each post, to avoid account age bias."""
    data = Dataset(spark, data_dir)
    return history.recent_history(data.posts, data.interactions, days)


def popularity_label(
    spark: SparkSession,
    data_dir: str,
    quantile: float = POPULAR_QUANTILE,
    threshold: float | None = None,
) -> DataFrame:
    """Label each post popular if its engagement exceeds a threshold, by default the median."""
    labelled = examples.with_label(read_counts(spark, data_dir), quantile, threshold)
    return labelled.select("post_id", "engagement", "threshold", "label")


def first_day_popularity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label posts by engagement in their first 24 hours, so old and new posts are comparable."""
    data = Dataset(spark, data_dir)
    return examples.first_day_labels(data.posts, data.interactions)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_percent: int = TRAIN_PERCENT,
    salt: str = SPLIT_SALT,
) -> DataFrame:
    """Deterministically assign each post to the 'train' or 'test' split."""
    post_ids = Dataset(spark, data_dir).posts.select("post_id")
    return examples.with_split(post_ids, train_percent, salt)


@scratch_scope()
def training_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model's input: features, popularity label and split of every post.

    Writes the partitions `examples/split=train` and `examples/split=test`, each readable on its own.
    """
    data = Dataset(spark, data_dir)
    examples_df = examples.build_examples(data.posts, data.interactions).select(
        "post_id", *FEATURES, "label", "bucket", "split"
    )
    return (resolve_output_folder(spark, output_dir) / "examples").write_table(
        examples_df, ["split"]
    )


def label_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the positive class and its features change as the label threshold increases."""
    return feature_analysis.threshold_sensitivity(read_examples(spark, data_dir))


def popularity_by_length_and_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down popularity by bins of content length and the author's prior engagement."""
    return feature_analysis.popularity_by_bands(read_examples(spark, data_dir))


def within_author_length_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of content length on engagement, controlling for the author."""
    data = Dataset(spark, data_dir)
    return panel.length_effect(data.posts, data.interactions)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the candidate features, likes, comments and label."""
    examples_df = read_examples(spark, data_dir, include_activity=True)
    variables = ("label", *METRICS, *FEATURES, "prior_activity")
    return feature_analysis.correlation_matrix(examples_df, variables)


def new_post_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training set and the new posts being scored."""
    data = Dataset(spark, data_dir)
    train = (
        examples.with_split(data.posts)
        .filter(examples.is_train())
        .drop("bucket", "split")
    )
    combined_posts = union_all(
        [
            train.withColumn("is_new", F.lit(False)),
            data.new_posts.withColumn("is_new", F.lit(True)),
        ]
    )
    received_reactions = history.received_reaction_events(
        data.posts, materialise_reactions(data.interactions)
    )
    features = materialize(
        examples.with_features(combined_posts, received_reactions).select(
            "is_new", *FEATURES
        )
    )
    return feature_analysis.feature_drift(
        features.filter("NOT is_new"), features.filter("is_new")
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of counts and features, overall and per month."""
    data = Dataset(spark, data_dir)
    examples_df = examples.build_examples(data.posts, data.interactions)
    by_period = examples_df.withColumn(
        "period", explode_all_time_and_month("created_at")
    )
    return sketches.approximate_quantiles(by_period, (*METRICS, *FEATURES), ["period"])

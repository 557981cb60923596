"""Random forest challenger model, using the same labels and split as the logistic regression."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.errors import NothingToLearnError
from postpulse.models.logistic import DECISION_THRESHOLD
from postpulse.operators import history
from postpulse.session import cached
from postpulse.storage.location import Location

# All features are available at publication time. The last two are -1 for an author's first post.
FEATURES = {
    "content_length": "content_length",
    "prior_engagement": "prior_engagement",
    "prior_posts": "prior_posts",
    "hour_of_day": "hour(created_at)",
    "day_of_week": "weekday(date(created_at))",
    "engagement_per_post": "coalesce(try_divide(prior_engagement, prior_posts), -1)",
    "hours_since_last_post": "coalesce((created_at - previous_post_at) div INTERVAL 1 HOUR, -1)",
}

_ROWS_PER_TASK = 500_000
_MIN_TASKS = 8

# Keeps the log-odds finite when the predicted probability is exactly 0 or 1.
_PROBABILITY_EPSILON = 1e-15


def with_features(examples: DataFrame) -> DataFrame:
    """Add the forest's `FEATURES` to `examples`, which must include all posts."""
    events = {"prior_posts": history.published_post_events(examples)}
    enriched = history.with_prior_event_counts(
        examples, events, {"previous_post_at": "prior_posts"}
    )
    return enriched.withColumns(
        {name: F.expr(expression) for name, expression in FEATURES.items()}
    )


def fit(
    train: DataFrame, trees: int = 30, max_depth: int = 8, seed: int = 0
) -> PipelineModel:
    """Fit the forest on all rows. The pipeline's first stage records the feature names.

    MLlib draws random numbers per partition, so partitioning and sort order are derived only from
    `post_id` and the row count. This makes training reproducible on any cluster.
    """
    n_rows, n_popular = train.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).collect()[0]
    if not 0 < n_popular < n_rows:
        raise NothingToLearnError("the forest needs training rows of both classes")
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=20,
        featureSubsetStrategy="0.6",
        seed=seed,
        probabilityCol="votes",
        predictionCol="majority",
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    num_partitions = max(_MIN_TASKS, math.ceil(n_rows / _ROWS_PER_TASK))
    df = train.select("post_id", "label", *FEATURES)
    with cached(
        df.repartition(num_partitions, "post_id").sortWithinPartitions("post_id")
    ) as partitioned:
        return Pipeline(stages=[assembler, forest]).fit(partitioned)


def save(model: PipelineModel, folder: Location) -> PipelineModel:
    """Save the model, overwriting any existing one, and return the reloaded model."""
    model.write().overwrite().save(folder.path)
    return PipelineModel.load(folder.path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `logit`, `probability` and `prediction`, matching the logistic model's output columns."""
    probability = F.col("probability")
    odds = (probability + _PROBABILITY_EPSILON) / (
        1 - probability + _PROBABILITY_EPSILON
    )
    return (
        model.transform(df)
        .select(*df.columns, vector_to_array(F.col("votes"))[1].alias("probability"))
        .withColumn("logit", F.log(odds))
        .withColumn("prediction", (probability > DECISION_THRESHOLD).cast("int"))
    )

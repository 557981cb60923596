"""Model monitoring: performance on later posts, recalibration and false negative recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.numeric import sample_variance
from postpulse.functions.periods import hours_interval
from postpulse.maintenance.daily_store import decode_by_day, find_new_records
from postpulse.models import calibration, evaluation, logistic
from postpulse.models.logistic import PopularityModel
from postpulse.operators.engagement import (
    REACTION_COLUMNS,
    deduplicate_reactions,
    join_posts,
    like_and_comment_counts,
    materialise_reactions,
    with_counts,
)
from postpulse.operators.examples import (
    FEATURES,
    build_examples_from_reactions,
    is_test,
    is_train,
    build_new_post_features,
    with_label,
)
from postpulse.operators.relational import inline_named_rows, union_all
from postpulse.plans.prediction.training import MODEL_FILE, Trained
from postpulse.sources.tables import Dataset
from postpulse.storage.location import Location
from postpulse.storage.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

EARLY_COUNT_COLUMNS = ("early_likes", "early_comments")
SECOND_MODEL_FILE = "second_model.json"
CALIBRATION_FILE = "calibration.json"


@scratch_scope()
def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_file: str | None = None,
    examples_dir: str | None = None,
) -> DataFrame:
    """Report a saved model's metrics and feature effects on train, test and later feed posts.

    Without `examples_dir`, the three sets are labelled using the model's threshold and written to
    `examples`. Without `model_file`, a model is fitted on the train set and saved as `model.json`.
    If both are provided, training is skipped and `data_dir` is not read. Writes `overlooked` (the
    false negatives) and `report`, which it returns.
    """
    folder = resolve_output_folder(spark, output_dir)
    saved_model = _load_optional_model(spark, model_file)
    if examples_dir:
        examples = Location(spark, examples_dir).read_table()
    else:
        post_sets = _build_post_sets(
            Dataset(spark, data_dir), saved_model and saved_model.label_threshold
        )
        examples = (folder / "examples").write_table(post_sets, ["post_set"])
    model = saved_model or _fit_and_save_model(
        examples.filter("post_set = 'train'"), folder / MODEL_FILE
    )
    model.require_match(examples)

    scored = model.score(examples)
    (folder / "overlooked").write_table(evaluation.get_false_negatives(scored))
    effects = [
        (model.coefficients.get(feature, 0.0) * F.sqrt(sample_variance(feature))).alias(
            name
        )
        for feature, name in zip(FEATURES, ("length_effect", "history_effect"))
    ]
    counts = scored.groupBy("post_set").agg(*evaluation.outcome_counts(), *effects)
    ranking_metrics = evaluation.ranking_quality(scored, ["post_set"])
    report = ranking_metrics.join(evaluation.with_metrics(counts), "post_set").select(
        "post_set",
        "n_posts",
        *evaluation.OUTCOMES,
        *evaluation.METRIC_RATIOS,
        "roc_auc",
        "log_loss",
        "length_effect",
        "history_effect",
    )
    return (folder / "report").write_table(report)


@scratch_scope()
def recalibrate_popularity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Calibrate a saved model's probabilities to match observed popularity rates.

    The calibration is fitted on the train set and evaluated on the test set. Without `model_dir`, a
    model is first fitted and saved as `model.json`. Writes `calibration.json` (for use with
    `score_new_posts`), `curve`, `log_loss` and `predictions`, which it returns.
    """
    folder = resolve_output_folder(spark, output_dir)
    trained = Trained.on(spark, data_dir, model_dir)
    if not model_dir:
        trained.model.save(folder / MODEL_FILE)
    model = PopularityModel.load(Location(spark, model_dir or folder.path) / MODEL_FILE)
    calibration.fit(model, trained.train).save(folder / CALIBRATION_FILE)
    curve = calibration.Calibration.load(folder / CALIBRATION_FILE)

    columns = (
        "post_id",
        "label",
        "probability",
        "calibrated_probability",
        "prediction",
    )
    scored = materialize(
        curve.score(model, trained.examples.filter(is_test())).select(*columns)
    )
    losses = scored.agg(
        calibration.mean_log_loss("probability").alias("log_loss_before"),
        calibration.mean_log_loss("calibrated_probability").alias("log_loss_after"),
    )
    losses = folder.write_tables(
        {"log_loss": losses, "curve": curve.knot_table(spark)}
    )["log_loss"]
    loss_columns = {name: losses.select(name).scalar() for name in losses.columns}
    return (folder / "predictions").write_table(scored.withColumns(loss_columns))


@scratch_scope()
def rescue_overlooked_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Rescore predicted negatives with a second-stage model that uses first-hour engagement.

    The second stage is fitted on the train set's predicted negatives. Its additional features are
    the likes and comments that both occurred and were collected within a post's first hour. Without
    `model_file`, the first-stage model is also fitted and saved. Writes `second_model.json`,
    `second_look` (returned), `flagged`, and test set `metrics` before and after counting flagged
    posts as predicted positives.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    saved_model = _load_optional_model(spark, model_file)
    reactions = materialise_reactions(data.interactions, "collected_at")
    threshold = saved_model and saved_model.label_threshold
    examples = materialize(
        build_examples_from_reactions(data.posts, reactions, threshold=threshold)
    )
    model = saved_model or _fit_and_save_model(
        examples.filter(is_train()), folder / MODEL_FILE
    )
    model.require_match(examples)

    scored = model.score(examples).withColumnRenamed("probability", "first_probability")
    predicted_negatives = materialize(
        _with_early_counts(scored.filter("prediction = 0"), reactions)
    )
    second_model = _fit_and_save_model(
        predicted_negatives.filter(is_train()),
        folder / SECOND_MODEL_FILE,
        *EARLY_COUNT_COLUMNS,
    )
    rescored = (folder / "second_look").write_table(
        second_model.score(predicted_negatives.filter(is_test())).selectExpr(
            "post_id",
            *EARLY_COUNT_COLUMNS,
            "label",
            "first_probability",
            "probability AS second_probability",
            "prediction = 1 AS flagged",
        )
    )

    predicted_positives = (
        scored.filter(is_test()).filter("prediction = 1").select("label")
    )
    policies = {
        "first_look": {"prediction": F.expr("int(flagged IS NULL)")},
        "with_flagged": {"prediction": F.expr("int(flagged IS NOT false)")},
    }
    policy_predictions = union_all([predicted_positives, rescored]).select(
        "label", inline_named_rows("policy", policies)
    )
    metrics = evaluation.classification_metrics(policy_predictions, ["policy"])
    folder.write_tables({"flagged": rescored.filter("flagged"), "metrics": metrics})
    return rescored


def _load_optional_model(
    spark: SparkSession, model_file: str | None
) -> PopularityModel | None:
    return PopularityModel.load(Location(spark, model_file)) if model_file else None


def _fit_and_save_model(
    train: DataFrame, file: Location, *extra_features: str
) -> PopularityModel:
    logistic.fit(train, (*FEATURES, *extra_features)).save(file)
    return PopularityModel.load(file)


def _build_post_sets(data: Dataset, threshold: float | None) -> DataFrame:
    """Build labelled examples with a `post_set` of 'train', 'test', or 'feed' for later posts."""
    reactions = materialise_reactions(data.interactions)
    base_examples = materialize(
        build_examples_from_reactions(data.posts, reactions, threshold=threshold)
    )
    feed_records = materialize(decode_by_day(data.feed_lines).drop("payload"))
    posts, interactions = find_new_records(feed_records, data.posts, data.interactions)

    reactions = reactions.unionByName(
        deduplicate_reactions(interactions, *REACTION_COLUMNS)
    )
    features = build_new_post_features(posts, data.posts.unionByName(posts), reactions)
    label_threshold = base_examples.agg(F.max("threshold")).scalar()
    feed_examples = with_label(
        with_counts(features, reactions), threshold=label_threshold
    )
    post_sets = union_all([base_examples, feed_examples]).withColumn(
        "post_set", F.coalesce("split", F.lit("feed"))
    )
    return post_sets.select(
        "post_id", *FEATURES, "engagement", "threshold", "label", "post_set"
    )


def _with_early_counts(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    post_reactions = join_posts(reactions, posts.select("post_id", "created_at"))
    early_reactions = post_reactions.filter(
        F.greatest("ts", "collected_at") < F.col("created_at") + hours_interval(1)
    )
    counts = (
        early_reactions.groupBy("post_id")
        .agg(*like_and_comment_counts())
        .toDF("post_id", *EARLY_COUNT_COLUMNS)
    )
    return posts.join(counts, "post_id", "left").fillna(0, list(EARLY_COUNT_COLUMNS))

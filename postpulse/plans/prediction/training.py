"""Training and scoring jobs for the popularity model.

Jobs given a `model_dir` load the saved model instead of fitting one; see `Trained.on`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.models import evaluation, logistic
from postpulse.models.calibration import Calibration
from postpulse.models.logistic import PopularityModel
from postpulse.operators.engagement import materialise_reactions
from postpulse.operators.examples import (
    FEATURES,
    build_examples_from_reactions,
    is_test,
    is_train,
    build_new_post_features,
)
from postpulse.sources.tables import Dataset
from postpulse.storage.location import Location
from postpulse.storage.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Trained:
    """A fitted model and its materialised train and test examples."""

    model: PopularityModel
    examples: DataFrame

    @classmethod
    def on(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> "Trained":
        """Build examples from `data_dir` and fit the model, or load saved artifacts.

        `model_dir` contains `model.json` and optionally `examples`, as written by
        `popularity_prediction_run`. If both exist, training is skipped and `data_dir` is not read.
        """
        data = Dataset(spark, data_dir)
        model_folder = Location(spark, model_dir) if model_dir else None
        model = (
            PopularityModel.load(model_folder / MODEL_FILE) if model_folder else None
        )
        if model_folder and (model_folder / "examples").exists():
            examples = (model_folder / "examples").read_table()
        else:
            reactions = materialise_reactions(data.interactions)
            threshold = model.label_threshold if model else None
            examples = materialize(
                build_examples_from_reactions(
                    data.posts, reactions, threshold=threshold
                )
            )
        if model:
            model.require_match(examples)
        return cls(model or logistic.fit(examples.filter(is_train())), examples)

    @property
    def train(self) -> DataFrame:
        """The examples in the train split."""
        return self.examples.filter(is_train())

    @property
    def scored_test(self) -> DataFrame:
        """The held-out examples with the model's predictions."""
        return self.model.score(self.examples.filter(is_test()))


@scratch_scope()
def fit_and_save(posts: DataFrame, reactions: DataFrame, folder: Location) -> Location:
    """Fit the model on the train split, save it in `folder` and return the file's location."""
    model_file = folder / MODEL_FILE
    logistic.fit(
        build_examples_from_reactions(posts, reactions).filter(is_train())
    ).save(model_file)
    return model_file


def load_or_train_model(
    posts: DataFrame, reactions: DataFrame, folder: Location, model_file: str | None
) -> PopularityModel:
    """Load the model from `model_file` if provided; otherwise fit, save and reload a new one."""
    if model_file:
        return PopularityModel.load(Location(folder.spark, model_file))
    return PopularityModel.load(fit_and_save(posts, reactions, folder))


@scratch_scope()
def write_prediction_run(
    posts: DataFrame, reactions: DataFrame, folder: Location
) -> DataFrame:
    """Write the examples, fitted model, test predictions and metrics, and return the metrics."""
    examples = (folder / "examples").write_table(
        build_examples_from_reactions(posts, reactions), ["split"]
    )
    trained = Trained(logistic.fit(examples.filter(is_train())), examples)
    trained.model.save(folder / MODEL_FILE)
    scored = (folder / "test_predictions").write_table(trained.scored_test)
    counts = scored.agg(F.count("*").alias("n_test"), *evaluation.outcome_counts())
    n_train = trained.train.agg(F.count("*")).scalar().alias("n_train")
    return (folder / "metrics").write_table(
        evaluation.with_metrics(counts.select(n_train, "*"))
    )


@scratch_scope()
def fit_popularity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression of popularity on content length and prior engagement.

    Writes `model.json` and returns the coefficients of the reloaded model.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    model_file = fit_and_save(
        data.posts, materialise_reactions(data.interactions), folder
    )
    return PopularityModel.load(model_file).coefficient_table(spark)


@scratch_scope()
def popularity_prediction_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare examples, fit the model, score held-out posts and compute evaluation metrics.

    Writes `examples`, `model.json`, `test_predictions` and `metrics`. Returns `metrics`.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return write_prediction_run(
        data.posts, materialise_reactions(data.interactions), folder
    )


@scratch_scope()
def score_new_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_file: str | None = None,
    calibration_file: str | None = None,
) -> DataFrame:
    """Predict the popularity of new, unlabelled posts with a saved model.

    Author history comes only from `posts` and `interactions`, so a post's score does not depend
    on the other new posts. Without `model_file`, a model is fitted and saved first. If the model's
    `calibration_file` is provided, predictions are based on an added `calibrated_probability`
    column. Writes and returns `predictions`.
    """
    data = Dataset(spark, data_dir)
    new_posts = data.new_posts
    folder = resolve_output_folder(spark, output_dir)
    reactions = materialise_reactions(data.interactions)
    model = load_or_train_model(data.posts, reactions, folder, model_file)
    features = build_new_post_features(new_posts, data.posts, reactions).select(
        "post_id", *FEATURES
    )
    if calibration_file:
        scored = Calibration.load(Location(spark, calibration_file)).score(
            model, features
        )
    else:
        scored = model.score(features)
    return (folder / "predictions").write_table(scored.drop("logit"))


def explain_new_post_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the contributions of content length and author history to each new post's score."""
    data = Dataset(spark, data_dir)
    trained = Trained.on(spark, data_dir, model_dir)
    features = build_new_post_features(
        data.new_posts, data.posts, materialise_reactions(data.interactions)
    )
    return logistic.explain(
        trained.model, features.select("post_id", *FEATURES), trained.train
    )


def predict_popularity(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each held-out post and add its confusion matrix outcome."""
    trained = Trained.on(spark, data_dir, model_dir)
    scored = trained.scored_test.withColumn("outcome", evaluation.outcome_column())
    return scored.select(
        "post_id", *FEATURES, "label", "probability", "prediction", "outcome"
    )


def top_popular_posts(
    spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Return the top `k` held-out posts by predicted popularity."""
    top_posts = evaluation.get_top_posts(
        Trained.on(spark, data_dir, model_dir).scored_test, k
    )
    return top_posts.select("post_id", "place", *FEATURES, "logit", "probability")


def feature_effects(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each feature's effect on predicted popularity."""
    trained = Trained.on(spark, data_dir, model_dir)
    return logistic.feature_effects(trained.model, trained.train)


def coefficient_significance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Test the statistical significance of each feature's coefficient."""
    trained = Trained.on(spark, data_dir, model_dir)
    return logistic.coefficient_significance(trained.model, trained.train)

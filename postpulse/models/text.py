"""Predict popularity from post text.

Terms are hashed into a fixed number of buckets (feature hashing), so no vocabulary is built and
model size is independent of corpus size. For a post with k distinct buckets, each entry of its
sparse vector is the bucket's inverse document frequency (IDF) in the training set over sqrt(k).

Each bucket's weight is one ridge-penalised Newton step of a logistic regression on that bucket
alone. This needs a single aggregation, whereas a joint fit would need hundreds of passes over the
text. The weighted sum, `term_score`, is then a feature in two small logistic regressions that
calibrate it. They are trained on out-of-fold scores, because label leakage would otherwise make
rare terms look highly predictive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.errors import NothingToLearnError
from postpulse.models import logistic
from postpulse.models.logistic import PopularityModel
from postpulse.operators.examples import FEATURES
from postpulse.session import map_concurrently
from postpulse.storage.location import Location
from postpulse.storage.workspace import materialize

NUM_BUCKETS = 1 << 18
PENALTY = 30.0
NUM_FOLDS = 5

# Limits the size of the broadcast weights table.
MAX_BUCKETS = 1 << 22

# Count features that each classifier uses, log-transformed, in addition to `term_score`.
CLASSIFIER_FEATURES = {"text": ("n_terms",), "combined": ("n_terms", *FEATURES)}

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def with_terms(posts: DataFrame) -> DataFrame:
    """Add `terms`, the distinct unigrams then bigrams of `content`, and their count `n_terms`.

    Tokens are lowercased runs of letters, marks and numbers. Null content yields no terms.
    """
    content = F.lower(F.coalesce("content", F.lit("")))
    words = F.col("terms")
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.transform(
        next_words, lambda word, index: F.concat_ws(" ", words[index], word)
    )
    return (
        posts.withColumn(
            "terms", F.regexp_extract_all(content, F.lit(_WORD_PATTERN), 0)
        )
        .withColumn("terms", F.array_union(words, bigrams))
        .withColumn("n_terms", F.size("terms").cast("bigint"))
    )


def fold_column() -> Column:
    """Assign each training post to a fold by hashing its `post_id`."""
    return F.pmod(F.xxhash64("post_id"), F.lit(NUM_FOLDS)).cast("int")


@dataclass(frozen=True)
class TermWeights:
    """IDF (`rarity`), `weight` and out-of-fold weights (`weights_without`) per non-empty bucket."""

    table: DataFrame
    buckets: int

    @classmethod
    def fit(
        cls, train: DataFrame, base_rate: float, buckets: int, penalty: float
    ) -> "TermWeights":
        """Fit term weights on rows of `post_id`, `content` and `label`.

        `base_rate` is the fraction of posts that are popular. The larger the `penalty`, the more
        posts a term must appear in before it gets its full weight.
        """
        if not 0 < buckets <= MAX_BUCKETS or penalty <= 0:
            raise ValueError(
                f"there must be 1 to {MAX_BUCKETS} buckets, and a positive penalty"
            )
        entries = _explode_term_buckets(
            train.select("content", "label", fold_column().alias("fold")), buckets
        ).dropna()
        scale = F.col("scale")
        gradient = scale * (F.col("label") - base_rate)
        hessian = scale * scale * base_rate * (1 - base_rate)
        # The last mask excludes no fold, so it covers the full training set.
        fold_masks = [F.col("fold") != held_out for held_out in range(NUM_FOLDS + 1)]
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("holders"),
            F.array(*[F.sum(F.when(mask, gradient)) for mask in fold_masks]).alias(
                "slopes"
            ),
            F.array(*[F.sum(F.when(mask, hessian)) for mask in fold_masks]).alias(
                "curvatures"
            ),
        )
        idf = F.col("rarity")
        n_posts = train.agg(F.count("*")).scalar()

        def newton_step(gradient: Column, hessian: Column) -> Column:
            return idf * gradient / (idf**2 * hessian + penalty)

        weight_exprs = (
            f"steps[{NUM_FOLDS}] AS weight",
            f"slice(steps, 1, {NUM_FOLDS}) AS weights_without",
        )
        table = (
            bucket_stats.withColumn(
                "rarity", F.log((n_posts + 1) / (F.col("holders") + 1))
            )
            .withColumn("steps", F.zip_with("slopes", "curvatures", newton_step))
            .selectExpr("bucket", "rarity", *weight_exprs)
        )
        return cls(materialize(table), buckets)

    def describe(self, posts: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Replace `content` with the features `n_terms` and `term_score`. Posts must be distinct.

        Term scores are aggregated map-side, so only one narrow row per post is shuffled.
        """
        weight = (
            F.col("weights_without")[F.col("fold")] if out_of_fold else F.col("weight")
        )
        post_struct = F.struct(*posts.drop("content").columns).alias("post")
        entries = _explode_term_buckets(
            posts.select(post_struct, "content", fold_column().alias("fold")),
            self.buckets,
        )
        score = F.coalesce(F.sum(F.col("scale") * F.col("rarity") * weight), F.lit(0.0))
        return (
            entries.join(F.broadcast(self.table), "bucket", "left")
            .groupBy("post", "n_terms")
            .agg(score.alias("term_score"))
            .select("post.*", "n_terms", "term_score")
        )


@dataclass(frozen=True)
class TextModels:
    """Term weights and the classifiers stacked on them, one per `CLASSIFIER_FEATURES` entry."""

    weights: TermWeights
    classifiers: dict[str, PopularityModel]

    def score(self, posts: DataFrame) -> DataFrame:
        """Featurise the text and add `text_logit` and `combined_logit`. Requires `FEATURES`."""
        features = self.weights.describe(posts)
        logits = [
            model.logit().alias(f"{name}_logit")
            for name, model in self.classifiers.items()
        ]
        return _with_log_features(features).select(*features.columns, *logits)

    def save(self, folder: Location) -> None:
        """Write the `term_weights` table and the JSON model files, overwriting existing models."""
        (folder / "term_weights").write_table(self.weights.table)
        (folder / "hashing.json").write_json({"buckets": self.weights.buckets})
        for name, model in self.classifiers.items():
            model.save(folder / f"{name}.json")

    @classmethod
    def load(cls, folder: Location) -> "TextModels":
        """Load saved models from `folder`."""
        hashing = (folder / "hashing.json").read_json()
        classifiers = {
            name: PopularityModel.load(folder / f"{name}.json")
            for name in CLASSIFIER_FEATURES
        }
        return cls(
            TermWeights((folder / "term_weights").read_table(), **hashing), classifiers
        )


def fit(
    train: DataFrame, buckets: int = NUM_BUCKETS, penalty: float = PENALTY
) -> TextModels:
    """Fit in two passes over materialised rows of `post_id`, `content`, `FEATURES` and `label`.

    Raises `NothingToLearnError` unless both classes are present.
    """
    n_posts, n_popular = train.selectExpr("count(*)", "count_if(label = 1)").first()
    if n_popular in (0, n_posts):
        raise NothingToLearnError(
            f"the {n_posts} training rows do not hold both classes"
        )
    weights = TermWeights.fit(train, n_popular / n_posts, buckets, penalty)
    features = _with_log_features(
        materialize(weights.describe(train, out_of_fold=True))
    )

    def fit_classifier(count_columns: tuple[str, ...]) -> PopularityModel:
        # A small penalty keeps the coefficients finite even if the classes are perfectly separable.
        return logistic.fit(
            features, ["term_score", *(f"log_{c}" for c in count_columns)], 1 / n_posts
        )

    classifiers = map_concurrently(
        train.sparkSession, fit_classifier, CLASSIFIER_FEATURES.values()
    )
    return TextModels(weights, dict(zip(CLASSIFIER_FEATURES, classifiers)))


def _explode_term_buckets(posts: DataFrame, buckets: int) -> DataFrame:
    """Return one row per post and `bucket`, with the post's normalisation factor `scale`.

    A post without terms yields a single row with a null bucket.
    """
    hashed = F.transform("terms", lambda term: F.pmod(F.xxhash64(term), F.lit(buckets)))
    return (
        with_terms(posts)
        .withColumn("terms", F.array_distinct(hashed))
        .withColumn("scale", F.size("terms") ** -0.5)
        .withColumn("bucket", F.explode_outer("terms"))
        .drop("content", "terms")
    )


def _with_log_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"log_{name}": F.log1p(name) for name in CLASSIFIER_FEATURES["combined"]}
    )

"""Isotonic calibration of predicted probabilities to match observed popularity rates."""

from dataclasses import asdict, dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.errors import ModelMismatchError, NothingToLearnError
from postpulse.models.logistic import DECISION_THRESHOLD, PopularityModel
from postpulse.session import create_local_df
from postpulse.storage.location import Location
from postpulse.storage.workspace import materialize, scratch_scope

# Calibration can yield a probability of exactly 0, where a single error would make log loss infinite.
MIN_PROBABILITY = 1e-6

# Round so that floating-point error cannot push a probability of exactly 0.5 over the threshold.
_DECISION_DIGITS = 9


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from logits to calibrated probabilities for the model with these `terms`.

    It interpolates linearly between the knots in `logits` and is constant outside their range.
    """

    terms: dict[str, float]
    logits: list[float]
    chances: list[float]

    def score(
        self,
        model: PopularityModel,
        df: DataFrame,
        threshold: float = DECISION_THRESHOLD,
    ) -> DataFrame:
        """Score a batch or streaming DataFrame, deriving `prediction` from `calibrated_probability`.

        Raises `ModelMismatchError` if the calibration was fitted for a different model.
        """
        if model.terms != self.terms:
            raise ModelMismatchError(
                "the calibration belongs to a model with other coefficients"
            )
        logits = _double_array_literal(self.logits)
        probs = _double_array_literal(self.chances)
        logit, left = F.col("logit"), F.col("_knot")

        def binary_search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(logits, index + stride) <= logit, index + stride
            ).otherwise(index)

        strides = [2**power for power in reversed(range(len(self.logits).bit_length()))]
        segment_width = F.get(logits, left + 1) - logits[left]
        fraction = F.greatest(logit - logits[left], F.lit(0)) / segment_width
        offset = F.coalesce(fraction * (F.get(probs, left + 1) - probs[left]), F.lit(0))
        is_positive = F.round("calibrated_probability", _DECISION_DIGITS) > threshold
        return (
            model.score(df)
            .withColumn(
                "_knot", F.aggregate(F.lit(strides), F.lit(0), binary_search_step)
            )
            .withColumn(
                "calibrated_probability",
                F.when(logit.isNotNull(), probs[left] + offset),
            )
            .withColumn("prediction", is_positive.cast("int"))
            .drop("_knot")
        )

    def knot_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per knot, with its `logit` and `calibrated_probability`."""
        knots = zip(self.logits, self.chances)
        return create_local_df(
            spark, knots, "logit double, calibrated_probability double"
        )

    def save(self, file: Location) -> None:
        """Save the calibration as JSON, which preserves full precision."""
        file.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> "Calibration":
        """Load a saved calibration."""
        return cls(**file.read_json())


@scratch_scope()
def fit(model: PopularityModel, labelled: DataFrame) -> Calibration:
    """Fit an isotonic regression of `label` on the model's logit, weighting all rows equally.

    Rows are pre-aggregated by logit. MLlib then pools adjacent violators within each range partition
    in parallel, and only the pools reach the final pass. Their positive rates are distinct fractions,
    so a partition of m posts has at most about m^(2/3) pools, and usually closer to m^(1/3).

    Raises `NothingToLearnError` if there are no labelled rows.
    """
    scored = model.score(labelled).dropna(subset=["logit", "label"])
    aggregated = materialize(
        scored.groupBy("logit").agg(F.avg("label").alias("label"), F.count("*"))
    )
    if aggregated.isEmpty():
        raise NothingToLearnError("there are no labelled rows to calibrate on")
    isotonic_model = IsotonicRegression(featuresCol="logit", weightCol="count(1)").fit(
        aggregated
    )
    return Calibration(
        model.terms,
        isotonic_model.boundaries.tolist(),
        isotonic_model.predictions.tolist(),
    )


def mean_log_loss(probability_col: str) -> Column:
    """Return an aggregate for mean log loss, flooring the true label's probability at `MIN_PROBABILITY`."""
    label_prob = F.when(F.col("label") == 1, F.col(probability_col)).otherwise(
        1 - F.col(probability_col)
    )
    return F.avg(-F.log(F.greatest(label_prob, F.lit(MIN_PROBABILITY))))


def _double_array_literal(values: list[float]) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")

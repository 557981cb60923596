"""Score new posts as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.periods import month_start
from postpulse.models.logistic import PopularityModel
from postpulse.operators import history
from postpulse.operators.examples import with_features
from postpulse.operators.skew import join_skewed
from postpulse.storage.batches import BatchStore
from postpulse.storage.location import Location
from postpulse.storage.workspace import materialize
from postpulse.streaming.job import StreamJob

_PREDICTION_SCHEMA = (
    "post_id bigint, created_at timestamp_ntz, content_length bigint, prior_engagement bigint, "
    "probability double, prediction int"
)


class PostScorer(StreamJob):
    """Score a stream of posts using a fixed `model` and a static engagement history.

    The history is joined to authors once and pre-aggregated by month. Each batch then needs
    individual reactions only for its own authors, from the month of its oldest post onward.
    """

    def __init__(
        self,
        folder: Location,
        model: PopularityModel,
        posts: DataFrame,
        reactions: DataFrame,
    ):
        super().__init__(folder)
        self._model = model
        self._store = BatchStore(
            folder / "scores",
            {"predictions": _PREDICTION_SCHEMA},
            bundled=["predictions"],
        )
        reaction_events = history.received_reaction_events(posts, reactions)
        self._single = materialize(
            reaction_events.withColumn("month", month_start("at")), ["month"]
        )
        self._monthly = materialize(history.aggregate_events(self._single, "month"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        (earliest_month,) = batch.agg(F.min(month_start("created_at"))).collect()[0]
        is_prior_month = F.col("month") < F.lit(earliest_month)
        events = self._monthly.filter(is_prior_month).unionByName(
            self._single.filter(~is_prior_month)
        )
        authors = batch.select("user_id").distinct()
        author_events = join_skewed(events.drop("month"), authors, ["user_id"], "id")
        predictions = self._model.score(with_features(batch, author_events))
        self._store.append(batch_id, {"predictions": predictions})

    def result(self) -> DataFrame:
        return self._store.read("predictions")

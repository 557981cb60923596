"""Online retraining of the popularity model from streamed posts and engagement."""

from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.errors import NothingToLearnError
from postpulse.functions.numeric import zero_if_null
from postpulse.functions.periods import timestamp_ntz_literal, epoch_microseconds
from postpulse.functions.posts import (
    FIRST_DAY_HOURS,
    first_day_end,
    in_first_day,
    is_reaction,
)
from postpulse.models import logistic
from postpulse.models.evaluation import OUTCOMES, outcome_counts, with_metrics
from postpulse.models.logistic import PopularityModel
from postpulse.operators.examples import (
    POPULAR_QUANTILE,
    with_history,
    with_label,
    replace_content_with_length,
)
from postpulse.operators.frequency import frequency_table, quantile
from postpulse.operators.history import to_events
from postpulse.operators.relational import union_all
from postpulse.storage.batches import BatchStore, MergeTable
from postpulse.storage.location import Location
from postpulse.storage.workspace import materialize
from postpulse.streaming.job import StreamJob
from postpulse.streaming.matching import ReactionMatcher

TRAINING_DAYS = 90

_LABEL_METRIC = "first_day_engagement"
_LABEL_WINDOW = timedelta(hours=FIRST_DAY_HOURS)

_POST_SCHEMA = "post_id bigint, user_id bigint, created_at timestamp_ntz"
_REACTION_SCHEMA = (
    "post_id bigint, interaction_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz"
)
_TRACKED_POST_SCHEMA = (
    "matures bigint, post_id bigint, content_length bigint, prior_engagement bigint, "
    "prediction int, threshold double, scored_in bigint, engagement bigint"
)
_MODEL_UPDATE_SCHEMA = (
    "as_of timestamp_ntz, n_matured bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "n_train bigint, threshold double, intercept double, length_coefficient double, "
    "history_coefficient double"
)


@dataclass(frozen=True)
class _Learnt:
    """A fitted model, its engagement threshold for the popular label, and its training set size."""

    model: PopularityModel | None = None
    threshold: float | None = None
    n_train: int = 0

    @classmethod
    def from_note(cls, metadata: dict) -> "_Learnt":
        if not metadata.get("model"):
            return cls()
        return cls(
            PopularityModel(**metadata["model"]),
            metadata["threshold"],
            metadata["n_train"],
        )


def build_arrival_events(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Build `ModelUpdater` input from tables or streams. Post rows have a null `interaction_id`."""
    reactions = interactions.filter(is_reaction()).select(
        "interaction_id",
        "post_id",
        "ts",
        F.greatest("ts", "collected_at").alias("arrived_at"),
    )
    return union_all(
        [
            replace_content_with_length(posts).withColumn(
                "arrived_at", F.col("created_at")
            ),
            reactions,
        ]
    )


def _aggregate_by_post(increments: DataFrame) -> DataFrame:
    static_columns = (
        "content_length",
        "prior_engagement",
        "prediction",
        "threshold",
        "scored_in",
    )
    return increments.groupBy("matures", "post_id").agg(
        *[F.max(name).alias(name) for name in static_columns],
        zero_if_null(F.sum("engagement")).alias("engagement"),
    )


def _aggregate_by_author(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(F.sum("weight").alias("weight"))


class ModelUpdater(StreamJob):
    """Retrain a model on `build_arrival_events` rows with prequential (test-then-train) evaluation.

    In each batch:

    1. Score new posts with the current model, using point-in-time author history.
    2. Add reactions from a post's first day to its engagement, however late they arrive.
       Reactions that arrive before their post are buffered.
    3. Evaluate predictions for posts that have matured (completed their first day). A post is
       popular if its engagement so far exceeds the threshold of the model that scored it.
    4. Relabel the mature posts from the last `training_days` and refit the model, warm-starting
       from its current coefficients.

    A model is therefore never evaluated on its own training data. The result has one row per batch,
    with the metrics of the predictions evaluated in that batch and the resulting model.
    """

    def __init__(self, folder: Location, training_days: int = TRAINING_DAYS):
        super().__init__(folder)
        self._training_span = timedelta(days=training_days)
        self._matcher = ReactionMatcher(folder / "seen", _POST_SCHEMA, _REACTION_SCHEMA)
        self._tracked = MergeTable(
            folder / "tracked", _TRACKED_POST_SCHEMA, _aggregate_by_post
        )
        self._received = MergeTable(
            folder / "received", "user_id bigint, weight bigint", _aggregate_by_author
        )
        self._store = BatchStore(
            folder / "learning", {"updates": _MODEL_UPDATE_SCHEMA}, bundled=["updates"]
        )

    @property
    def model(self) -> PopularityModel | None:
        """The current model; None until posts of both classes have matured."""
        return _Learnt.from_note(self._store.ledger.last_note()).model

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["post_id", "interaction_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        metadata = self._store.ledger.last_note()
        min_arrival, max_arrival = batch.agg(
            F.min("arrived_at"), F.max("arrived_at")
        ).first()
        if max_arrival is None or batch_id <= metadata.get("batch_id", -1):
            return
        previous_as_of = (
            datetime.fromisoformat(metadata["now"]) if metadata else min_arrival
        )
        as_of = max(max_arrival, previous_as_of)
        commit_id = self._store.ledger.next_number()
        model_state = _Learnt.from_note(metadata)
        self._track(batch, model_state, commit_id)

        def read_matured_since(start_time: datetime) -> DataFrame:
            return self._tracked.read().filter(
                F.col("matures").between(
                    _to_micros_literal(start_time), _to_micros_literal(as_of)
                )
            )

        is_newly_matured = (F.col("matures") > _to_micros_literal(previous_as_of)) | (
            F.col("scored_in") == commit_id
        )
        matured_posts = read_matured_since(min(previous_as_of, min_arrival)).filter(
            is_newly_matured
        )
        training_posts = read_matured_since(as_of - self._training_span + _LABEL_WINDOW)
        updated_state = (
            _refit(materialize(training_posts), model_state.model) or model_state
        )
        self._store.append(
            commit_id,
            {"updates": _build_update_report(matured_posts, as_of, updated_state)},
            note={
                "batch_id": batch_id,
                "now": as_of.isoformat(),
                **asdict(updated_state),
            },
        )

    def result(self) -> DataFrame:
        updates = self._store.read("updates")
        return with_metrics(
            updates.withColumn("n_judged", F.expr(" + ".join(OUTCOMES)))
        )

    def _track(self, batch: DataFrame, model_state: _Learnt, commit_id: int) -> None:
        """Score the batch's posts and update the engagement totals per post and per author."""
        is_post = F.isnull("interaction_id")
        posts = batch.filter(is_post).select(
            "post_id", "user_id", "created_at", "content_length"
        )
        new_reactions = batch.filter(~is_post).select(
            "post_id", "interaction_id", "ts", "arrived_at"
        )
        matched_reactions = self._matcher.match(
            posts.drop("content_length"), new_reactions, commit_id
        )

        # A reaction is attributed to an author once both it and its post have arrived. Totals from
        # earlier batches have a null timestamp, so they sort before every post in this batch.
        new_events = to_events(
            matched_reactions, F.greatest("arrived_at", "created_at"), "interaction_id"
        )
        previous_totals = self._received.read(before=commit_id, keys=posts)
        events = union_all(
            [new_events, previous_totals.withColumn("id", F.col("user_id"))]
        )
        scored_posts = with_history(posts, events)
        if model_state.model:
            scored_posts = model_state.model.score(scored_posts).withColumn(
                "threshold", F.lit(model_state.threshold)
            )

        first_day_by_post = matched_reactions.filter(in_first_day()).groupBy(
            "created_at", "post_id"
        )
        increments = first_day_by_post.agg(F.count("*").alias("engagement"))
        changes = union_all(
            [scored_posts.withColumn("scored_in", F.lit(commit_id)), increments]
        )
        self._tracked.merge(
            commit_id,
            changes.withColumn("matures", epoch_microseconds(first_day_end())),
        )
        self._received.merge(commit_id, _aggregate_by_author(new_events))


def _to_micros_literal(timestamp: datetime) -> Column:
    return epoch_microseconds(timestamp_ntz_literal(timestamp))


def _refit(
    training_posts: DataFrame, previous_model: PopularityModel | None
) -> _Learnt | None:
    """Refit the model, or return None if `training_posts` does not contain both classes."""
    frequencies = frequency_table(training_posts, ["engagement"])
    n_train, threshold = frequencies.agg(
        F.sum("n_posts"), quantile(POPULAR_QUANTILE)
    ).first()
    if not n_train:
        return None
    try:
        model = logistic.fit(
            with_label(training_posts, threshold=threshold), start=previous_model
        )
    except NothingToLearnError:
        return None
    return _Learnt(replace(model, label_metric=_LABEL_METRIC), threshold, n_train)


def _build_update_report(
    matured_posts: DataFrame, as_of: datetime, model_state: _Learnt
) -> DataFrame:
    terms = model_state.model.terms if model_state.model else {}
    return with_label(matured_posts, threshold=F.col("threshold")).agg(
        timestamp_ntz_literal(as_of).alias("as_of"),
        F.count("*").alias("n_matured"),
        *outcome_counts(),
        F.lit(model_state.n_train).alias("n_train"),
        F.lit(model_state.threshold).alias("threshold"),
        *[
            F.lit(terms.get(term)).alias(name)
            for term, name in logistic.TERM_COLUMNS.items()
        ],
    )

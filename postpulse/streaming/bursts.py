"""Alerts that open when a post receives a burst of reactions and close when the burst ends."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from postpulse.errors import ConfigurationError
from postpulse.functions.periods import time_bin
from postpulse.operators.bursts import BurstRule
from postpulse.operators.engagement import deduplicate_reactions, join_posts
from postpulse.operators.relational import union_all
from postpulse.storage.batches import BATCH_ID, MergeTable
from postpulse.storage.clustering import build_lookup_table, build_key_range_filter
from postpulse.storage.location import Location
from postpulse.storage.workspace import materialize
from postpulse.streaming.job import StreamJob
from postpulse.streaming.timers import TimerStore

_BURST_KEY_COLUMNS = ["post_id", "started_at"]
_BURST_SCHEMA = (
    "post_id bigint, started_at timestamp_ntz, last_at timestamp_ntz, n_hot bigint, "
    "peak_rate bigint"
)
_ALERT_SCHEMA = f"{_BURST_SCHEMA}, ended boolean"
_EVENT_COUNT_SCHEMA = "slot bigint, post_id bigint, ts timestamp_ntz, n bigint"

_RULE_FILE = "rule.json"
_SLOTS_PER_WINDOW = 1 << 28


class BurstAlerts(StreamJob):
    """Consume interactions and emit one alert per burst on any of the static `posts`.

    State is keyed by both post and time window, so a batch reads only the windows around its own
    rows, even for a viral post. A row that arrives a month late is handled like any other: it may
    open, extend or merge bursts. An event-time timer closes each alert once any post has a
    reaction more than one window after the end of the burst.
    """

    def __init__(
        self, folder: Location, posts: DataFrame, rule: BurstRule = BurstRule()
    ):
        super().__init__(folder)
        if not (folder / _RULE_FILE).exists():
            folder.publish_json(_RULE_FILE, asdict(rule))
        self._rule = BurstRule(**(folder / _RULE_FILE).read_json())
        if self._rule != rule:
            raise ConfigurationError(
                f"{folder.path} follows {self._rule}; use a new output folder"
            )
        self._posts = build_lookup_table(posts.select("post_id"))
        self._moments = MergeTable(folder / "moments", _EVENT_COUNT_SCHEMA)
        self._timers = TimerStore(folder / "timers", _BURST_SCHEMA, _BURST_KEY_COLUMNS)
        companion_schemas = {
            "notices": f"{BATCH_ID} bigint, change string, {_ALERT_SCHEMA}"
        }
        self._alerts = MergeTable(
            folder / "alerts", _ALERT_SCHEMA, _get_current_alerts, companion_schemas
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_reactions(stream, "post_id", "ts")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        matched_reactions = join_posts(
            batch, self._posts.filter(build_key_range_filter(batch, "post_id"))
        )
        event_counts = matched_reactions.groupBy(self._slot(), "post_id", "ts").agg(
            F.count("*").alias("n")
        )
        observation = Observation()
        new_counts = materialize(
            event_counts.observe(observation, F.max("ts").alias("latest"))
        )
        burst_changes = self._revisions(self._growth(new_counts, batch_id), batch_id)
        timer_updates = burst_changes.withColumn(
            "due_at", F.col("last_at") + F.lit(self._rule.window)
        )
        alert_updates = self._timers.advance(
            batch_id, observation.get["latest"], timer_updates
        )
        alert_updates = alert_updates.withColumnRenamed("fired", "ended").fillna(
            {"change": "ended"}
        )
        self._moments.merge(batch_id, new_counts)
        self._alerts.merge(
            batch_id,
            alert_updates,
            {"notices": alert_updates.withColumn(BATCH_ID, F.lit(batch_id))},
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def notices(self) -> DataFrame:
        """Return the change feed for subscribers: each alert after every batch that changed it.

        `change` is 'opened', 'grown', 'ended' (only its timer fired), or 'withdrawn' (merged into
        an alert that starts earlier).
        """
        return self._alerts.read_companion("notices")

    def _slot(self) -> Column:
        """Build a key that sorts by window to cluster a batch's keys. Posts may share a key."""
        post_bucket = F.pmod(F.xxhash64("post_id"), F.lit(_SLOTS_PER_WINDOW))
        return (
            time_bin("ts", self._rule.window) * _SLOTS_PER_WINDOW + post_bucket
        ).alias("slot")

    def _growth(self, new_counts: DataFrame, batch_id: int) -> DataFrame:
        lookup_slots = F.array(
            *[F.col("slot") + offset * _SLOTS_PER_WINDOW for offset in (-1, 0, 1)]
        )
        existing_counts = self._moments.read(
            batch_id, keys=new_counts.select(F.explode(lookup_slots).alias("slot"))
        )
        if batch_id:
            existing_counts = materialize(existing_counts)
        counts = existing_counts.withColumnRenamed(
            "n", "n_old"
        ), new_counts.withColumnRenamed("n", "n_new")
        return materialize(
            self._rule.merged(self._rule.growth(union_all(counts).fillna(0)))
        )

    def _revisions(self, burst_increments: DataFrame, batch_id: int) -> DataFrame:
        """Return new and updated bursts, plus key-only tombstones for bursts merged into others."""
        existing_alerts = materialize(
            self._alerts.read(batch_id, keys=burst_increments)
        )
        intervals = union_all(
            [
                existing_alerts.withColumnRenamed("started_at", "first_at"),
                burst_increments,
            ]
        )
        current_bursts = self._rule.merged(intervals).withColumnRenamed(
            "first_at", "started_at"
        )
        previous_bursts = existing_alerts.select(
            *_BURST_KEY_COLUMNS, F.struct("n_hot", "peak_rate").alias("before")
        )
        change_type = (
            F.when(F.isnull("n_hot"), "withdrawn")
            .when(F.isnull("before"), "opened")
            .when(F.col("before") != F.struct("n_hot", "peak_rate"), "grown")
        )
        return (
            current_bursts.join(previous_bursts, _BURST_KEY_COLUMNS, "full")
            .withColumn("change", change_type)
            .dropna(subset="change")
        )


def _get_current_alerts(changes: DataFrame) -> DataFrame:
    """Return the latest version of each alert, excluding withdrawn alerts."""
    latest = F.max_by(
        F.struct("last_at", "n_hot", "peak_rate", "ended"), BATCH_ID
    ).alias("latest")
    return (
        changes.groupBy(*_BURST_KEY_COLUMNS)
        .agg(latest)
        .select(*_BURST_KEY_COLUMNS, "latest.*")
        .dropna(subset="n_hot")
    )

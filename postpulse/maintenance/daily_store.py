"""Post and interaction tables, loaded incrementally from one day of collector files at a time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numeric import zero_if_null
from postpulse.functions.periods import (
    hours_interval,
    timestamp_ntz_literal,
    epoch_microseconds,
)
from postpulse.functions.posts import is_reaction
from postpulse.models.logistic import PopularityModel
from postpulse.operators import history, moments
from postpulse.operators.engagement import (
    METRICS,
    join_posts,
    like_and_comment_counts,
    materialise_reactions,
)
from postpulse.operators.examples import with_features
from postpulse.operators.relational import union_all
from postpulse.session import map_concurrently
from postpulse.sources.feed import STATUS_OK, decode_lines
from postpulse.sources.schemas import (
    FEED_LINES_SCHEMA,
    INTERACTIONS_SCHEMA,
    POSTS_SCHEMA,
)
from postpulse.storage.batches import BatchStore
from postpulse.storage.clustering import (
    SMALL_PAGE_OPTIONS,
    cluster_by_key,
    build_key_range_filter,
    lookup_by_keys,
)
from postpulse.storage.location import Location
from postpulse.storage.steps import IncrementalTables
from postpulse.storage.workspace import materialize, scratch_scope

# Number of steps between full snapshots of the post and author totals. Other steps store deltas.
SNAPSHOT_EVERY = 16

_START = "start"
_INCREMENT_COUNT_COLUMNS = (
    "n_lines",
    "n_rejected",
    "n_new_posts",
    "n_new_interactions",
)

_LINE_TABLE_SCHEMAS = {
    "line_ids": "line_id bigint",
    "decoded_lines": (
        f"feed_day string, {FEED_LINES_SCHEMA}, status string, record_type string, interaction_id bigint, "
        "post_id bigint, user_id bigint, ts timestamp_ntz, content string"
    ),
}

# Tables used for lookups during a daily load, each sorted by its first column.
_SORTED_TABLE_SCHEMAS = {
    "posts.parquet": POSTS_SCHEMA,
    "interactions.parquet": INTERACTIONS_SCHEMA,
    "post_totals": "post_id bigint, user_id bigint, n_posts bigint, likes bigint, comments bigint",
    "author_totals": "user_id bigint, weight bigint",
    "received": "microsecond bigint, user_id bigint, at timestamp_ntz, id bigint, weight int",
    "waiting": "post_id bigint, interaction_id bigint, ts timestamp_ntz",
}
_TABLE_SCHEMAS = {
    **_SORTED_TABLE_SCHEMAS,
    "quarantine": f"{FEED_LINES_SCHEMA}, status string",
    "predictions": (
        "post_id bigint, content_length bigint, prior_engagement bigint, probability double, "
        "prediction int"
    ),
    "reports": (
        f"feed_day string, {', '.join(f'{name} bigint' for name in _INCREMENT_COUNT_COLUMNS)}, n_waiting bigint, "
        f"{moments.STATISTICS_SCHEMA}, n_predicted_popular bigint"
    ),
}


def decode_by_day(lines: DataFrame) -> DataFrame:
    """Decode lines and add `feed_day`: the first date in the file name, or 'undated'."""
    day = F.regexp_substr("file_name", F.lit(r"\d{4}-\d\d-\d\d"))
    return decode_lines(lines).withColumn("feed_day", F.coalesce(day, F.lit("undated")))


def find_new_records(
    lines: DataFrame, posts: DataFrame, interactions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the posts and interactions in `decode_by_day` output whose ids are not yet stored.

    Records are deduplicated by id, keeping the earliest day and then the earliest line. An
    interaction's `collected_at` is its event time clamped to its feed day.
    """

    def select_new(records: DataFrame, key: str, table: DataFrame) -> DataFrame:
        first_record = F.min_by(
            F.struct(*table.columns), F.struct("feed_day", "line_id")
        ).alias("first")
        existing = table.filter(build_key_range_filter(records, key))
        new_records = (
            records.groupBy(key).agg(first_record).join(existing, key, "left_anti")
        )
        return materialize(new_records.select("first.*").sortWithinPartitions(key))

    day_start = F.col("feed_day").try_cast("timestamp_ntz")
    day_end = day_start + F.expr("INTERVAL 1 DAY - INTERVAL 1 MICROSECOND")
    records = lines.withColumns(
        {
            "created_at": F.col("ts"),
            "kind": F.col("record_type"),
            "collected_at": F.least(F.greatest("ts", day_start), day_end),
        }
    )
    table_args = (
        (records.filter("kind = 'post'"), "post_id", posts),
        (records.filter("kind != 'post'"), "interaction_id", interactions),
    )
    return tuple(
        map_concurrently(lines.sparkSession, lambda args: select_new(*args), table_args)
    )


@dataclass(frozen=True)
class _StoreIncrement:
    """New rows for the `_SORTED_TABLE_SCHEMAS` tables, and the updated store-wide statistics."""

    rows: dict[str, DataFrame]
    standing: DataFrame


class DailyStore:
    """A folder that the analysis jobs can read, with incrementally updated counts and predictions.

    Each day is committed as one step across all tables, in `feed_day` order. When late lines arrive
    for an earlier day, that day and all later days are reprocessed, so the tables never depend on
    arrival order. Run other jobs on the folder only between feed runs: they read the files
    directly, so they would also see an uncommitted step.

    A daily load looks up only the posts, authors and ids that it references, and the reactions
    received since its oldest post. Statistics are derived from running sums.
    """

    def __init__(self, folder: Location):
        self._lines = BatchStore(
            folder, _LINE_TABLE_SCHEMAS, ledger="_received", bundled=["line_ids"]
        )
        self._days = IncrementalTables(folder, _TABLE_SCHEMAS)

    def read(self, table: str) -> DataFrame:
        """One of 'posts.parquet', 'interactions.parquet', 'quarantine' and 'predictions'."""
        return self._days.read(table)

    def counts(self) -> DataFrame:
        """Return the `post_id`, `user_id`, `likes` and `comments` of every stored post."""
        return (
            _aggregate_by_post(self._totals("post_totals"))
            .filter("n_posts > 0")
            .drop("n_posts")
        )

    def report(self) -> DataFrame:
        """Return the load counts and cumulative store statistics for each `feed_day`."""
        return self.read("reports").dropna(subset="feed_day").drop(*moments.MOMENT_SUMS)

    @scratch_scope()
    def start_from(
        self,
        posts: DataFrame,
        interactions: DataFrame,
        reactions: DataFrame | None = None,
    ) -> None:
        """Initialize the store with posts and deduplicated interactions, unless already initialized.

        Pass `reactions` to reuse the output of `materialise_reactions` for these interactions.
        """
        if not self._days.labels():
            reactions = (
                materialise_reactions(interactions) if reactions is None else reactions
            )
            increment = self._growth(posts, interactions, reactions)
            # Duplicates share an id, so one shuffle serves both clustering and deduplication.
            deduplicated = interactions.repartitionByRange("interaction_id").distinct()
            outputs = {
                "interactions.parquet": deduplicated.sortWithinPartitions(
                    "interaction_id"
                )
            }
            self._append(_START, increment, outputs | {"reports": increment.standing})

    @scratch_scope()
    def receive(self, lines: DataFrame) -> None:
        """Decode and stage lines with new ids, to be processed by `apply_days`."""
        existing_ids = self._lines.read("line_ids").filter(
            build_key_range_filter(lines, "line_id")
        )
        decoded = decode_by_day(lines.join(existing_ids, "line_id", "left_anti"))
        payload = F.when(F.col("status") != STATUS_OK, F.col("payload"))
        decoded = materialize(decoded.withColumn("payload", payload))
        batch_id, batch_ids_by_day = (
            self._lines.ledger.next_number(),
            self._lines.ledger.last_note(),
        )
        if days := decoded.select("feed_day").distinct().collect():
            batch_ids_by_day |= {
                day: [*batch_ids_by_day.get(day, []), batch_id] for (day,) in days
            }
            tables = {
                "line_ids": cluster_by_key(decoded.select("line_id")),
                "decoded_lines": decoded.sortWithinPartitions("feed_day"),
            }
            self._lines.append(batch_id, tables, batch_ids_by_day, SMALL_PAGE_OPTIONS)

    def apply_days(self, model: PopularityModel) -> None:
        """Process every day, starting from the earliest one with unprocessed lines."""
        days = sorted(self._lines.ledger.last_note().items())
        labels = [f"{day} as of delivery {batch_ids[-1]}" for day, batch_ids in days]
        n_up_to_date = self._days.rewind_to([_START, *labels]) - 1
        for label, (day, batch_ids) in zip(labels[n_up_to_date:], days[n_up_to_date:]):
            lines = self._lines.read("decoded_lines", batch_ids)
            self._add_day(label, day, lines.filter(F.col("feed_day") == day), model)

    @scratch_scope()
    def _add_day(
        self, label: str, day: str, lines: DataFrame, model: PopularityModel
    ) -> None:
        existing_tables = self.read("posts.parquet"), self.read("interactions.parquet")
        posts, interactions = find_new_records(lines, *existing_tables)
        # New records already have one row per id, so no deduplication is needed.
        reactions = interactions.filter(is_reaction()).selectExpr(
            "interaction_id", "post_id", "ts", "kind = 'like' AS is_like"
        )
        increment = self._growth(posts, interactions, reactions)
        predictions = materialize(
            model.score(with_features(posts, self._history(posts, increment)))
        )

        rejected = lines.filter(F.col("status") != STATUS_OK)
        dfs_to_count = dict(
            zip(_INCREMENT_COUNT_COLUMNS, (lines, rejected, posts, interactions))
        )
        dfs_to_count["n_predicted_popular"] = predictions.filter("prediction = 1")
        row_counts = {
            name: df.agg(F.count("*")).scalar() for name, df in dfs_to_count.items()
        }
        report = increment.standing.withColumns({"feed_day": F.lit(day), **row_counts})
        outputs = {
            "quarantine": rejected,
            "predictions": predictions,
            "reports": report,
        }
        self._append(label, increment, outputs)

    def _growth(
        self, posts: DataFrame, interactions: DataFrame, reactions: DataFrame
    ) -> _StoreIncrement:
        counts = reactions.groupBy("post_id").agg(*like_and_comment_counts())
        new_posts = posts.selectExpr("post_id", "user_id", "1 AS n_posts")
        affected_ids = reactions.select("post_id").union(posts.select("post_id"))
        existing_totals = self._totals("post_totals")
        pending_reactions = self.read("waiting")
        if self._days.labels():
            lookups = [
                (existing_totals, affected_ids, "post_id"),
                (pending_reactions, posts, "post_id"),
            ]
            existing_totals, pending_reactions = map_concurrently(
                posts.sparkSession, lambda lookup: lookup_by_keys(*lookup), lookups
            )
        # Reactions to unknown posts are counted, but excluded from the running sums until the post arrives.
        rows = union_all(
            [counts, new_posts, existing_totals.withColumn("is_old", F.lit(True))]
        )
        count_columns = ("n_posts", *METRICS)
        old_sums = [
            F.expr(f"sum(if(is_old, {name}, 0)) AS old_{name}")
            for name in count_columns
        ]
        updated_totals = materialize(_aggregate_by_post(rows, *old_sums))

        all_reactions = union_all([reactions, pending_reactions])
        joined_reactions = materialize(
            join_posts(
                all_reactions, updated_totals.select("post_id", "user_id", "n_posts")
            )
        )
        received = history.to_events(joined_reactions, F.col("ts"), "interaction_id")
        deltas = {name: F.expr(f"{name} - old_{name}") for name in count_columns}
        additions = {
            "posts.parquet": posts,
            "interactions.parquet": interactions,
            "post_totals": updated_totals.withColumns(deltas),
            "author_totals": _aggregate_by_author(received),
            "received": received.select(
                epoch_microseconds("at").alias("microsecond"), "*"
            ),
            "waiting": joined_reactions.filter("n_posts = 0"),
        }
        moment_terms = union_all(
            [self._days.read("reports", first=-1), _shifts(updated_totals)]
        )
        return _StoreIncrement(
            additions, moments.aggregate_moments(moment_terms, tallies=["n_waiting"])
        )

    def _history(self, posts: DataFrame, increment: _StoreIncrement) -> DataFrame:
        """Return the reaction events received by the authors of `posts`.

        Reactions before the oldest of `posts` are rolled up into a single event per author.
        """
        min_created_at, cutoff_micros = posts.agg(
            F.min("created_at"), F.min(epoch_microseconds("created_at"))
        ).first()
        if min_created_at is None:
            return increment.rows["received"].limit(0)
        received = self.read("received").unionByName(increment.rows["received"])
        recent_events = received.filter(F.col("microsecond") >= cutoff_micros).join(
            posts, "user_id", "left_semi"
        )
        totals = self._totals("author_totals").unionByName(
            increment.rows["author_totals"]
        )
        totals = lookup_by_keys(totals, posts, "user_id")
        prior_totals = _aggregate_by_author(
            totals.union(recent_events.select("user_id", -F.col("weight")))
        )
        rollup_events = prior_totals.withColumns(
            {
                "at": timestamp_ntz_literal(min_created_at) - hours_interval(1),
                "id": F.col("user_id"),
            }
        )
        return materialize(rollup_events.unionByName(recent_events.drop("microsecond")))

    def _totals(self, table: str) -> DataFrame:
        """Read the latest snapshot of a totals table and all subsequent deltas."""
        last_step = max(len(self._days.labels()) - 1, 0)
        return self._days.read(table, first=last_step - last_step % SNAPSHOT_EVERY)

    def _append(
        self, label: str, increment: _StoreIncrement, outputs: dict[str, DataFrame]
    ) -> None:
        rows = dict(increment.rows)
        step = len(self._days.labels())
        if step and step % SNAPSHOT_EVERY == 0:
            for name, aggregate in (
                ("post_totals", _aggregate_by_post),
                ("author_totals", _aggregate_by_author),
            ):
                rows[name] = aggregate(union_all([rows[name], self._totals(name)]))
        self._days.append(
            label,
            {name: cluster_by_key(rows[name]) for name in _SORTED_TABLE_SCHEMAS}
            | outputs,
        )


def _aggregate_by_post(rows: DataFrame, *more: Column) -> DataFrame:
    """Sum the counts per `post_id`. `n_posts` is 1 once the post itself has arrived."""
    sums = [zero_if_null(F.sum(name)).alias(name) for name in ("n_posts", *METRICS)]
    return rows.groupBy("post_id").agg(F.max("user_id").alias("user_id"), *sums, *more)


def _aggregate_by_author(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(F.sum("weight").alias("weight"))


def _shifts(updated_totals: DataFrame) -> DataFrame:
    """Compute each updated post's deltas to the running sums, `n_posts` and `n_waiting`."""
    contributions = updated_totals.selectExpr(
        *[
            f"{prefix}{name} * {prefix}n_posts AS {prefix}{name}"
            for prefix in ("", "old_")
            for name in METRICS
        ],
        "n_posts - old_n_posts AS n_posts",
        "(1 - n_posts) * (likes + comments) - (1 - old_n_posts) * (old_likes + old_comments) "
        "AS n_waiting",
    )
    return contributions.select("n_posts", "n_waiting", *moments.moment_deltas())

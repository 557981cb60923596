"""The author-history feature table, with backfills for late-arriving interactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators import history
from postpulse.operators.skew import join_skewed
from postpulse.storage.batches import MergeTable, last_write_wins
from postpulse.storage.location import Location
from postpulse.storage.workspace import materialize

_SCHEMA = (
    "post_id bigint, user_id bigint, known_at_creation bigint, prior_engagement bigint"
)


def get_posts_by_same_authors(selected_posts: DataFrame, posts: DataFrame) -> DataFrame:
    """Return all `posts` by the authors of `selected_posts`, without `content`. The join is null-safe."""
    authors = selected_posts.select("user_id").distinct()
    author_posts = join_skewed(
        posts.drop("content"), authors, ["user_id"], "post_id", match_nulls=True
    )
    return materialize(author_posts)


def get_posts_to_recompute(
    posts: DataFrame, new_posts: DataFrame, new_interactions: DataFrame
) -> DataFrame:
    """Return all posts by authors who published `new_posts` or received `new_interactions`."""
    affected_ids = (
        new_posts.select("post_id").union(new_interactions.select("post_id")).distinct()
    )
    return get_posts_by_same_authors(posts.join(affected_ids, "post_id"), posts)


class HistoryTable:
    """Stores each post's current `prior_engagement` and its value at publication, `known_at_creation`."""

    def __init__(self, folder: Location):
        self._table = MergeTable(folder, _SCHEMA, last_write_wins("post_id"))
        self.ledger = self._table.ledger

    def update(self, posts: DataFrame, interactions: DataFrame) -> None:
        """Insert new posts with their values at publication, then upsert only the changed rows.

        `posts` must contain every post by each of its authors.
        """
        current = materialize(history.point_in_time_engagement(posts, interactions))
        new_rows = current.join(self.read(), "post_id", "left_anti")
        self._merge(new_rows.withColumn("prior_engagement", F.col("known_at_creation")))
        compare_columns = ["post_id", "known_at_creation", "prior_engagement"]
        self._merge(current.join(self.read(), compare_columns, "left_anti"))

    def read(self) -> DataFrame:
        """Return one row per stored post."""
        return self._table.read()

    def corrections(self) -> DataFrame:
        """Return posts whose feature was undercounted at publication, with the difference as `correction`."""
        correction = F.col("prior_engagement") - F.col("known_at_creation")
        return (
            self.read()
            .withColumn("correction", correction)
            .filter(F.col("correction") != 0)
        )

    def _merge(self, df: DataFrame) -> None:
        self._table.merge(self.ledger.next_number(), df)

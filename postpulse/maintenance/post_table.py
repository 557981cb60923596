"""The posts table, kept up to date by merging edits, deletions and late-arriving posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.posts import content_length
from postpulse.operators.relational import latest_per_key, union_all
from postpulse.sources.schemas import POSTS_SCHEMA
from postpulse.storage.batches import BatchStore, MergeTable
from postpulse.storage.location import Location

_REVISED_POST_SCHEMA = (
    "post_id bigint, revision_id bigint, user_id bigint, content string, content_length bigint, "
    "created_at timestamp_ntz, deleted boolean, revised_at timestamp_ntz"
)
_COLUMNS = (
    "post_id",
    "user_id",
    "content",
    "created_at",
    "revised_at",
    "content_length",
)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, "post_id", ["revised_at", "revision_id"])


class PostTable:
    """Stores the latest version of each post.

    Revisions are deduplicated by highest `revised_at`, then `revision_id`, and any revision overrides
    the base snapshot. Deletions are kept as tombstones so that a late-arriving older edit cannot
    restore a post. Merges are therefore idempotent and independent of ordering and batching.
    The snapshot is stored separately from the revisions, so merges never sort or rewrite it.
    """

    def __init__(self, folder: Location):
        self._collected = BatchStore(
            folder, {"collected": f"{POSTS_SCHEMA}, content_length bigint"}
        )
        self._revised = MergeTable(
            folder / "revised", _REVISED_POST_SCHEMA, _get_latest_versions
        )

    def start_from(self, posts: DataFrame) -> None:
        """Replace the base snapshot with `posts`. Previously merged revisions still apply."""
        snapshot = posts.withColumn("content_length", content_length())
        self._collected.append(
            self._collected.ledger.next_number(), {"collected": snapshot}
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert one batch of revisions."""
        latest = _get_latest_versions(revisions).withColumn(
            "content_length", content_length()
        )
        self._revised.merge(self._revised.ledger.next_number(), latest)

    def read(self) -> DataFrame:
        """Return non-deleted posts, with `revised_at` (null if never revised) and `content_length`."""
        snapshot = self._collected.read(
            "collected", self._collected.ledger.numbers()[-1:]
        )
        revised = self._revised.read()
        unrevised = snapshot.join(revised, "post_id", "left_anti")
        return union_all([unrevised, revised.filter(~F.col("deleted"))]).select(
            *_COLUMNS
        )

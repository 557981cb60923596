"""Destination tables for the collector's feed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.periods import epoch_microseconds
from postpulse.operators.relational import union_all
from postpulse.session import cached, create_local_df
from postpulse.sources.feed import STATUS_OK, RECORD_COLUMNS
from postpulse.sources.schemas import FEED_LINES_SCHEMA, POSTS_SCHEMA
from postpulse.storage.batches import MergeTable
from postpulse.storage.clustering import build_key_range_filter
from postpulse.storage.location import Location

_LINE_COLUMNS = ("line_id", "file_name", "payload")

_TABLE_SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "interactions": (
        "interaction_id bigint, post_id bigint, user_id bigint, kind string, ts timestamp_ntz, "
        "content string"
    ),
    "quarantine": f"{FEED_LINES_SCHEMA}, status string",
    "lines_read": "outcome string, n_lines bigint, first_ts timestamp_ntz, last_ts timestamp_ntz",
}


def _deduplicate_by_digest(lines: DataFrame) -> DataFrame:
    """Deduplicate by `digest`, a hash of a record's values or of an entire rejected line."""
    is_rejected = F.col("status") != STATUS_OK
    entries = lines.select(
        "outcome",
        "place",
        *RECORD_COLUMNS,
        *[F.when(is_rejected, F.col(name)).alias(name) for name in _LINE_COLUMNS],
    )
    row_json = F.to_json(
        F.array(*[F.col(name).cast("string") for name in entries.columns])
    )
    return entries.withColumn("digest", F.unhex(F.sha2(row_json, 256))).dropDuplicates(
        ["digest"]
    )


class FeedStore:
    """Stores accepted `posts` and `interactions`, with rejected lines in `quarantine`.

    Identical records are deduplicated however far apart they arrive, as are rejected lines that
    are loaded twice. Each batch is anti-joined against the digests of the stored rows. Digests are
    sorted by record timestamp or rejected line id, so only the batch's key range has to be read.
    """

    def __init__(self, folder: Location):
        self._digests = MergeTable(
            folder, "place bigint, digest binary", companions=_TABLE_SCHEMAS
        )

    def add(self, decoded: DataFrame, batch_id: int | None = None) -> None:
        """Write the decoded lines that are not yet stored, as `batch_id` or else the next batch."""
        lines = decoded.select(
            "*",
            F.coalesce("record_type", "status").alias("outcome"),
            F.coalesce(epoch_microseconds("ts"), "line_id").alias("place"),
        )
        outcome_stats = (
            lines.groupBy("outcome")
            .agg(F.count("*"), F.min("ts"), F.max("ts"))
            .collect()
        )
        accepted = lines.filter("ts IS NOT NULL")
        rejected = lines.filter("ts IS NULL")
        range_filter = build_key_range_filter(
            accepted, "place"
        ) | build_key_range_filter(rejected, "place")
        existing_digests = self._digests.read().filter(range_filter)
        new_lines = _deduplicate_by_digest(lines).join(
            existing_digests, "digest", "left_anti"
        )

        with cached(new_lines):
            records = new_lines.withColumns(
                {"created_at": F.col("ts"), "kind": F.col("record_type")}
            )
            tables = {
                "posts": records.filter("kind = 'post'"),
                "interactions": records.filter("kind != 'post'"),
                "quarantine": records.filter("kind IS NULL").withColumnRenamed(
                    "outcome", "status"
                ),
                "lines_read": create_local_df(
                    decoded.sparkSession, outcome_stats, _TABLE_SCHEMAS["lines_read"]
                ),
            }
            batch_number = (
                self._digests.ledger.next_number() if batch_id is None else batch_id
            )
            self._digests.merge(batch_number, new_lines, tables)

    def read(self, table: str) -> DataFrame:
        """Read the 'posts', 'interactions' or 'quarantine' table."""
        return self._digests.read_companion(table)

    def summary(self) -> DataFrame:
        """Count the lines read and rows stored per `outcome` (record type or rejection reason)."""
        stored_outcomes = union_all(
            [
                self.read("posts").selectExpr("'post' AS outcome"),
                self.read("interactions").selectExpr("kind AS outcome"),
                self.read("quarantine").selectExpr("status AS outcome"),
            ]
        )
        return (
            union_all([stored_outcomes, self.read("lines_read")])
            .groupBy("outcome")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.count_if(F.isnull("n_lines")).alias("n_stored"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )

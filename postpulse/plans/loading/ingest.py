"""Jobs that ingest raw data into cleaned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.periods import in_months, year_month
from postpulse.functions.posts import content_length
from postpulse.maintenance.feed_store import FeedStore
from postpulse.operators import quality
from postpulse.operators.engagement import deduplicate_reactions
from postpulse.sources.feed import RECORD_COLUMNS, decode_lines
from postpulse.sources.tables import Dataset
from postpulse.storage.workspace import materialize, resolve_output_folder


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source posts with schema validation."""
    return Dataset(spark, data_dir).posts


def scan_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source likes and comments with schema validation, and deduplicate them."""
    interactions = Dataset(spark, data_dir).interactions
    return deduplicate_reactions(interactions, "post_id", "user_id", "kind", "ts")


def load_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Write posts with their content length, partitioned by month.

    Overwrites only the partitions being loaded: those in the input, optionally limited to `months`
    ('YYYY-MM'). Nothing is written unless `post_id` is non-null and unique across the incoming
    posts and the retained partitions. Writes `posts` and returns the full table.
    """
    posts = Dataset(spark, data_dir).posts
    if months is not None:
        posts = posts.filter(in_months("created_at", months))
    incoming = posts.withColumns(
        {"created_month": year_month("created_at"), "content_length": content_length()}
    )
    table = resolve_output_folder(spark, output_dir) / "posts"
    ids = incoming.select("post_id")
    if table.exists():
        incoming_months = [
            month for (month,) in incoming.select("created_month").distinct().collect()
        ]
        existing = spark.read.schema(incoming.schema).parquet(table.path)
        ids = ids.union(
            existing.filter(~F.col("created_month").isin(incoming_months)).select(
                "post_id"
            )
        )
    quality.validate_primary_key(ids, "post_id")
    return table.replace_partitions(
        incoming.hint("rebalance", "created_month"), ["created_month"]
    )


def load_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated likes and comments, quarantining other kinds and those on unknown posts.

    Writes `interactions/area=accepted` and `interactions/area=quarantine` in one pass; each can be
    read as a separate table. Returns both, with each interaction's `status` and its number of
    occurrences in the input, `n_copies`.
    """
    dataset = Dataset(spark, data_dir)
    classified = quality.classify_interactions(
        dataset.posts, dataset.interactions
    ).withColumn("area", F.expr("if(status = 'accepted', 'accepted', 'quarantine')"))
    stored = (resolve_output_folder(spark, output_dir) / "interactions").write_table(
        classified, ["area"]
    )
    return stored.drop("collected_at", "area")


def ingest_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the collector's JSON lines into typed posts and interactions, and quarantine the rest.

    Appends only new records to `posts`, `interactions` and `quarantine`. Returns each line's
    status and decoded values.
    """
    decoded = materialize(decode_lines(Dataset(spark, data_dir).feed_lines))
    FeedStore(resolve_output_folder(spark, output_dir) / "feed").add(decoded)
    return decoded.select("line_id", "status", *RECORD_COLUMNS)


def input_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count data quality issues in posts and interactions that could bias statistics or the model.

    Writes `audit`, one row per check.
    """
    dataset = Dataset(spark, data_dir)
    check_results = quality.run_quality_checks(dataset.posts, dataset.interactions)
    return (resolve_output_folder(spark, output_dir) / "audit").write_table(
        check_results
    )

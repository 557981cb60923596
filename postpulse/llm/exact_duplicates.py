"""Exact deduplication using only Spark SQL expressions.

Rows are grouped by a 128-bit content hash and by the content itself, so hash collisions never merge
different texts. Partial aggregation collapses duplicates within each task before the only shuffle
that carries text. Group results are then joined back to the rows by hash, salted with the `lot`
column so that a heavily duplicated text does not skew a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import get_shuffle_partitions
from postpulse.storage.workspace import materialize

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as binary."""
    return F.unhex(F.md5(content))


@dataclass(frozen=True)
class DeduplicationRule:
    """Defines which texts are duplicates and which row to keep.

    Texts are duplicates if they are byte-identical after removing the `ignored` characters; null is
    treated as empty. The row with the smallest id is kept. With `keep_longest`, the row with the
    most code points in its original text is kept, with ties broken by smallest id. Null ids sort last.
    """

    ignored: str = ""
    keep_longest: bool = False
    digest: Callable[[Column], Column] = md5_bytes

    def keyed(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Select `content`, its `digest`, `precedence` (lowest for the row to keep) and `extra_cols`."""
        content = text = F.coalesce("text", F.lit(""))
        for character in self.ignored:
            content = F.replace(content, F.lit(character))
        precedence = F.struct(
            (-F.length(text) if self.keep_longest else F.lit(0)).alias("brevity"),
            F.isnull("doc_id").alias("is_anonymous"),
            "doc_id",
        )
        rows = docs.select(
            content.alias("content"), precedence.alias("precedence"), *extra_cols
        )
        return rows.withColumn("digest", self.digest(F.col("content")))


def exact_duplicate_groups(
    docs: DataFrame, rule: DeduplicationRule = DeduplicationRule()
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the content's `text_sha256` for each row.

    Texts are compared in full, regardless of length. Rows with null or duplicate ids are included,
    and all rows that tie with the kept row on both id and length are marked `kept`. Other columns
    are ignored, and empty input gives empty output. The input is scanned twice.
    """
    salt = F.pmod(
        F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(docs.sparkSession))
    )
    rows = rule.keyed(docs, salt.alias("lot"))
    groups = materialize(_group_by_content(rows).drop("content"))
    collisions = materialize(
        groups.groupBy("digest").count().filter("count > 1").select("digest")
    )
    if collisions.isEmpty():
        return _join_group_results(rows, groups, ["digest"])

    # A colliding digest does not identify a single group, so add the content to the join key.
    colliding_rows = rows.join(collisions, "digest", "left_semi")
    resolved = _join_group_results(
        colliding_rows, _group_by_content(colliding_rows), ["digest", "content"]
    )
    return resolved.union(
        _join_group_results(rows, groups.join(collisions, "digest", "anti"), ["digest"])
    )


def drop_exact_duplicates(
    docs: DataFrame, rule: DeduplicationRule = DeduplicationRule()
) -> DataFrame:
    """Keep exactly one row per group of `exact_duplicate_groups`, with all columns unchanged."""
    rows = rule.keyed(docs, F.struct("*").alias("row"))
    deduplicated = rows.groupBy("digest", "content").agg(
        F.min_by("row", "precedence").alias("row")
    )
    return deduplicated.select("row.*")


def _group_by_content(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct content, collecting its rows' salt values in `lots`."""
    grouped = rows.groupBy("digest", "content").agg(
        F.min("precedence").alias("first"),
        F.count("*").alias("group_size"),
        F.collect_set("lot").alias("lots"),
    )
    return grouped.withColumn("text_sha256", F.sha2("content", 256))


def _join_group_results(
    rows: DataFrame, groups: DataFrame, join_keys: list[str]
) -> DataFrame:
    salted_groups = groups.withColumn("lot", F.explode("lots"))
    # Force a sort-merge join: both sides grow with the corpus, so neither is safe to broadcast.
    return rows.join(salted_groups.hint("merge"), [*join_keys, "lot"]).select(
        "precedence.doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("precedence") == F.col("first")).alias("kept"),
        "text_sha256",
    )

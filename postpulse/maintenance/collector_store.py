"""Incremental ingestion of the collector's CSV and JSON files into tables."""

import logging
import re
from collections import defaultdict
from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.errors import SchemaError
from postpulse.operators.engagement import post_engagement
from postpulse.operators.relational import union_all
from postpulse.session import map_concurrently, overridden, create_local_df
from postpulse.sources import files
from postpulse.sources.feed import STATUS_OK
from postpulse.sources.schemas import INTERACTIONS_SCHEMA, POSTS_SCHEMA
from postpulse.storage.batches import BatchStore
from postpulse.storage.clustering import SMALL_PAGE_OPTIONS, build_key_range_filter
from postpulse.storage.location import FILE_LISTING_SCHEMA, Location
from postpulse.storage.workspace import (
    CONCURRENT_WRITER_CONF,
    materialize,
    scratch_scope,
)

FORMATS = ("csv", "jsonl")

_RECORD_SCHEMAS = {
    "posts": f"{POSTS_SCHEMA}, file_format string",
    "interactions": INTERACTIONS_SCHEMA,
}
_QUARANTINE_SCHEMA = (
    "file_format string, file_name string, status string, raw_text string"
)
_TABLE_SCHEMAS = {
    **{f"{table}.parquet": schema for table, schema in _RECORD_SCHEMAS.items()},
    **{f"rival_{table}": schema for table, schema in _RECORD_SCHEMAS.items()},
    "quarantine": _QUARANTINE_SCHEMA,
    "input_files": FILE_LISTING_SCHEMA,
}
_PARSED_SCHEMA = f"{_QUARANTINE_SCHEMA}, table string, {INTERACTIONS_SCHEMA}, content string, created_at timestamp_ntz"

_COMPRESSION_OPTIONS = {"compression": "zstd"}

_COMPRESSION_SUFFIX = r"(?:\.(?:gz|bz2|deflate|zst))?$"
_CSV_FILE = re.compile(
    rf".*/(posts|interactions)[^/]*(?:/[^/]*)?\.csv{_COMPRESSION_SUFFIX}"
)
_JSON_FILE = re.compile(rf".*\.(?:jsonl|json|txt){_COMPRESSION_SUFFIX}")

_log = logging.getLogger(__name__)


class CollectorStore:
    """A store that ingests each file exactly once, into a folder the analysis jobs can read.

    `posts.parquet` and `interactions.parquet` hold one record per id: the first one loaded, with
    ties within a load broken by sort order. Conflicting records, including posts that differ only
    in file format, are deduplicated and kept in `rival_posts` and `rival_interactions`. Invalid
    records go to `quarantine`.

    Each load commits one batch across all tables, including the list of input files. Run other jobs
    on the folder only between loads, since they would also see an uncommitted batch.
    """

    def __init__(self, folder: Location):
        self._store = BatchStore(
            folder, _TABLE_SCHEMAS, bundled=["input_files", "quarantine"]
        )

    def read(self, table: str) -> DataFrame:
        """Read one of the tables listed in the class docstring."""
        return self._store.read(table)

    def records(self, table: str) -> DataFrame:
        """Return all distinct valid records of 'posts' or 'interactions', including conflicts."""
        return self.read(f"{table}.parquet").unionByName(self.read(f"rival_{table}"))

    @scratch_scope()
    def load(self, inbox: Location) -> int:
        """Ingest the new or modified files under `inbox` and return how many were loaded.

        JSON Lines files must end in .jsonl, .json or .txt. The name of a .csv file, or of its
        folder, must start with the table name. Other files are skipped with a warning and are not
        marked as ingested.
        """
        if not inbox.exists():
            raise SchemaError(
                f"there are no files to load: {inbox.path} does not exist"
            )
        ingested_files = self.read("input_files")
        files_by_kind = defaultdict(list)
        for file in (
            inbox.files()
            .join(ingested_files, ingested_files.columns, "left_anti")
            .collect()
        ):
            files_by_kind[_classify_file(file.path)].append(file)
        if unknown_files := files_by_kind.pop(None, None):
            _log.warning(
                "skipped %d unknown files, such as %s",
                len(unknown_files),
                unknown_files[0].path,
            )
        new_files = [file for group in files_by_kind.values() for file in group]
        if not new_files:
            return 0

        spark = inbox.spark
        paths = {
            kind: [file.path for file in group] for kind, group in files_by_kind.items()
        }
        with overridden(spark, CONCURRENT_WRITER_CONF):
            parsed_dfs = map_concurrently(
                spark, lambda kind: self._parse(kind, paths[kind]), paths
            )
            parsed = union_all(
                [create_local_df(spark, [], _PARSED_SCHEMA), *parsed_dfs]
            )
            table_additions = map_concurrently(
                spark,
                lambda table: self._additions(table, parsed, paths),
                _RECORD_SCHEMAS,
            )
        tables = {
            "quarantine": parsed.filter(F.col("table") == "quarantine"),
            "input_files": create_local_df(spark, new_files, FILE_LISTING_SCHEMA),
        }
        for additions in table_additions:
            tables |= additions
        self._store.append(
            self._store.ledger.next_number(),
            tables,
            options=SMALL_PAGE_OPTIONS | _COMPRESSION_OPTIONS,
        )
        return len(new_files)

    def summary(self) -> DataFrame:
        """Return each post record with its `file_format`, counts and the format's `n_rejected`.

        Likes and comments are counted per post id.
        """
        posts = self.records("posts")
        engagement = post_engagement(posts, self.records("interactions"))
        format_counts = F.array(
            *[F.count_if(F.col("file_format") == name) for name in FORMATS]
        )
        rejected_by_format = self.read("quarantine").agg(
            F.map_from_arrays(F.lit(list(FORMATS)), format_counts)
        )
        n_rejected = rejected_by_format.scalar()[F.col("file_format")].alias(
            "n_rejected"
        )
        return engagement.select(
            "file_format", *posts.columns[:-1], "likes", "comments", n_rejected
        )

    def _parse(self, kind: str, paths: list[str]) -> DataFrame:
        """Parse files of one kind into the applicable columns of `_PARSED_SCHEMA`.

        Records are partitioned by destination, so a filter on `table` prunes the other partitions.
        """
        spark = self._store.folder.spark
        if kind == "jsonl":
            table = _destination_table(
                F.expr("if(record_type = 'post', 'posts', 'interactions')")
            )
            lines = files.read_json_lines(spark, paths).withColumn("table", table)
            # JSON lines have no collection time, so use the event time as `collected_at`.
            return materialize(lines, ["table"], _COMPRESSION_OPTIONS).selectExpr(
                *("*", "'jsonl' AS file_format", "record_type AS kind"),
                *("ts AS created_at", "ts AS collected_at"),
            )
        records = materialize(
            files.read_csv(spark, paths, kind), ["status"], _COMPRESSION_OPTIONS
        )
        data_rows = files.validate_and_drop_headers(records, len(paths))
        return data_rows.withColumns(
            {"file_format": F.lit("csv"), "table": _destination_table(F.lit(kind))}
        )

    def _additions(
        self, table: str, parsed: DataFrame, kinds: Collection[str]
    ) -> dict[str, DataFrame]:
        """Return the records not yet stored, split into new ids and conflicting records.

        A single shuffle by id finds both: after sorting, a duplicate directly follows its original.
        """
        columns = StructType.fromDDL(_RECORD_SCHEMAS[table]).names
        key = columns[0]
        incoming = parsed.filter(F.col("table") == table).select(*columns)
        existing = self.records(table)
        if self._store.ledger.numbers():
            existing = existing.filter(build_key_range_filter(incoming, key))
        if table == "posts":
            # Posts in a format absent from this load cannot be duplicated, so don't shuffle their text.
            formats = [
                name for name, kind in zip(FORMATS, (table, "jsonl")) if kind in kinds
            ]
            is_comparable = F.col("file_format").isin(formats)
            existing = existing.withColumn(
                "content", F.when(is_comparable, F.col("content"))
            )

        combined = union_all([existing.withColumn("is_held", F.lit(True)), incoming])
        key_window = Window.partitionBy(key).orderBy(*columns[1:], F.desc("is_held"))
        unbounded_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        matches_previous = [
            F.lag(name).over(key_window).eqNullSafe(F.col(name)) for name in columns
        ]
        is_first_row = F.row_number().over(key_window) == 1
        flagged = combined.withColumns(
            {
                "is_copy": reduce(and_, matches_previous, ~is_first_row),
                "is_first": is_first_row
                & (F.count("is_held").over(unbounded_window) == 0),
            }
        )
        new_records = flagged.filter("is_held IS NULL AND NOT is_copy").select(
            *columns, "is_first"
        )
        new_records = materialize(new_records, ["is_first"], _COMPRESSION_OPTIONS)
        additions = {
            f"{table}.parquet": new_records.filter("is_first"),
            f"rival_{table}": new_records.filter("NOT is_first"),
        }
        return {name: df.sortWithinPartitions(key) for name, df in additions.items()}


def _destination_table(table: Column) -> Column:
    """Route valid records to `table` and all others to 'quarantine'."""
    return F.when(F.col("status") == STATUS_OK, table).otherwise("quarantine")


def _classify_file(path: str) -> str | None:
    """Return the table name for a CSV file, 'jsonl' for a JSON Lines file, or None if unknown."""
    if csv_match := _CSV_FILE.match(path):
        return csv_match[1]
    return "jsonl" if _JSON_FILE.match(path) else None

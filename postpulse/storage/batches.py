"""Parquet tables written in numbered batches, each committed exactly once.

Each batch is written to its own folders and becomes visible only once it is in the commit log. An
interrupted job therefore leaves the previous state readable, and a replayed batch is skipped.
Each table supports one writer at a time.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.operators.relational import latest_per_key
from postpulse.session import input_bytes, map_concurrently, create_local_df
from postpulse.storage.clustering import (
    SMALL_PAGE_OPTIONS,
    cluster_by_key,
    lookup_by_keys,
)
from postpulse.storage.location import Location

BATCH_ID = "batch_id"
COMPACT_AFTER_BATCHES = 16

_COMPACTED_FILE_BYTES = 128 << 20


class CommitLog:
    """An append-only log of commits, numbered from 0, each with a small metadata record."""

    def __init__(self, folder: Location):
        self._folder = folder

    def next_number(self) -> int:
        """Return the next commit number."""
        return self._folder.count_entries("[0-9]*")

    def numbers(self, before: int | None = None) -> range:
        """Return the commit numbers, optionally only those below `before`."""
        return range(self.next_number())[:before]

    def note(self, number: int) -> dict:
        """Return a commit's metadata."""
        return (self._folder / str(number)).read_json()

    def last_note(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        numbers = self.numbers()
        return self.note(numbers[-1]) if numbers else {}

    def record(self, note: Mapping | None = None) -> None:
        """Append a commit with `note` as its metadata."""
        self._folder.publish_json(str(self.next_number()), note or {})


class BatchStore:
    """Append-only tables with atomic commits: a batch is visible in all of them or in none.

    List fully scanned tables in `bundled` to enable tiered compaction. Every `bundle_size` batches
    are copied into a bundle (one folder of large files), and so are every `bundle_size` bundles.
    Folders opened per read and copies per row both grow logarithmically with the batch count.
    """

    def __init__(
        self,
        folder: Location,
        schemas: Mapping[str, str],
        ledger: str = "_applied",
        bundled: Collection[str] = (),
        bundle_size: int = COMPACT_AFTER_BATCHES,
    ):
        if bundle_size < 2:
            raise ValueError("a bundle must hold at least two batches")
        self.folder = folder
        self.ledger = CommitLog(folder / ledger)
        self._schemas = schemas
        self._bundled = bundled
        self._bundle_size = bundle_size

    def append(
        self,
        batch_id: int,
        tables: Mapping[str, DataFrame],
        note: Mapping | None = None,
        options: Mapping | None = None,
    ) -> None:
        """Append one batch to every table, unless that batch is already committed.

        Columns are matched by name; extra columns are dropped and missing ones are set to null.
        `options` are passed to the Parquet writer.
        """
        next_id = self.ledger.next_number()
        if batch_id < next_id:
            return
        if batch_id > next_id:
            raise ValueError(
                f"{self.folder.path} lacks batch {next_id}, so {batch_id} cannot follow"
            )

        def write(name: str) -> None:
            writer = tables[name].to(StructType.fromDDL(self._schemas[name])).write
            writer.mode("overwrite").options(**options or {}).parquet(
                self._path(name, batch_id)
            )

        map_concurrently(self.folder.spark, write, self._schemas)
        self.ledger.record(note)
        if (batch_id + 1) % self._bundle_size == 0:
            for name in self._bundled:
                self._bundle(name, batch_id + 1, options or {})

    def read(self, name: str, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches of a table, defaulting to all committed batches."""
        if batch_ids is None:
            return self._load(
                name, list(self._fewest_paths(name, self.ledger.numbers()))
            )
        return self._load(name, [self._path(name, batch_id) for batch_id in batch_ids])

    def _bundle(self, name: str, stop: int, options: Mapping) -> None:
        """Compact the longest batch range ending at `stop`. Reads ignore it until marked done."""
        batch_range = self._spans_ending_at(stop)[0]
        df = self._load(name, list(self._fewest_paths(name, batch_range)))
        # Avoiding a shuffle keeps each batch's rows together, so filters can still skip pages.
        compacted_df = df.coalesce(input_bytes(df) // _COMPACTED_FILE_BYTES + 1)
        target = self._bundle_folder(name, batch_range)
        target.write_table(compacted_df, options=options)
        target.publish_json("_done", {})

    def _spans_ending_at(self, stop: int) -> list[range]:
        """Return the candidate bundle ranges ending at `stop` (exclusive), longest first."""
        sizes = (self._bundle_size**level for level in range(stop.bit_length(), 0, -1))
        return [range(stop - size, stop) for size in sizes if stop % size == 0]

    def _fewest_paths(self, name: str, batch_ids: range) -> Iterator[str]:
        """Yield paths that cover each batch exactly once, newest first."""
        while batch_ids:
            batch_ranges = (
                self._spans_ending_at(batch_ids.stop) if name in self._bundled else []
            )
            for batch_range in batch_ranges:
                bundle = self._bundle_folder(name, batch_range)
                if batch_range.start in batch_ids and (bundle / "_done").exists():
                    yield bundle.path
                    batch_ids = batch_ids[: -len(batch_range)]
                    break
            else:
                yield self._path(name, batch_ids[-1])
                batch_ids = batch_ids[:-1]

    def _bundle_folder(self, name: str, batch_range: range) -> Location:
        return (
            self.folder
            / f"{name}_bundles"
            / f"batches={batch_range[0]:06d}-{batch_range[-1]:06d}"
        )

    def _path(self, name: str, batch_id: int) -> str:
        return (self.folder / name / f"batch={batch_id:06d}").path

    def _load(self, name: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.folder.spark, [], self._schemas[name])
        return self.folder.spark.read.schema(self._schemas[name]).parquet(*paths)


class MergeTable:
    """A keyed merge-on-read table whose merge and lookup costs scale roughly with batch size.

    The first column of `schema` is the key, and every file is sorted by it. A merge stores only
    changed rows; `resolve` combines each key's rows at read time. It receives them with their
    `batch_id`, and must return the same result if some were already combined. Periodically, all
    batches except the latest are compacted into a snapshot to keep reads fast. The folders that
    the snapshot covers are then no longer read, even by a replay, and can be expired.

    `companions` are append-only tables whose batches are committed atomically with the merges.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
        companions: Mapping[str, str] | None = None,
        compact_after: int | None = None,
    ):
        stored_schema = f"{schema}, {BATCH_ID} bigint"
        schemas = {"changes": stored_schema, **(companions or {})}
        self._batches = BatchStore(folder, schemas, bundled=companions or ())
        self._snapshots = BatchStore(
            folder, {"snapshots": stored_schema}, ledger="_compacted"
        )
        self._key = schema.split()[0]
        self._resolve = resolve
        self._compact_after = compact_after or COMPACT_AFTER_BATCHES
        self.ledger = self._batches.ledger

    def merge(
        self,
        batch_id: int,
        df: DataFrame,
        companions: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Merge a batch of rows, unless that batch is already committed."""
        changes_df = df.withColumn(BATCH_ID, F.lit(batch_id)).sortWithinPartitions(
            self._key
        )
        tables = {"changes": changes_df, **(companions or {})}
        self._batches.append(batch_id, tables, options=SMALL_PAGE_OPTIONS)
        if (
            batch_id - self._newest_snapshot(self.ledger.next_number())[1]
            >= self._compact_after
        ):
            snapshot_df = self.read(before=batch_id).withColumn(
                BATCH_ID, F.lit(batch_id - 1)
            )
            self._snapshots.append(
                self._snapshots.ledger.next_number(),
                {"snapshots": cluster_by_key(snapshot_df)},
                {"batches_covered": batch_id},
                SMALL_PAGE_OPTIONS,
            )

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state before a given batch.

        If `keys` (a DataFrame with the table's integer key) is given, only matching rows are read.
        """
        batch_ids = self.ledger.numbers(before)
        snapshot_ids, n_covered = self._newest_snapshot(len(batch_ids))
        df = self._batches.read("changes", batch_ids[n_covered:])
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read("snapshots", snapshot_ids))
        if keys is not None and batch_ids:
            df = lookup_by_keys(df, keys, self._key)
        return self._resolve(df).drop(BATCH_ID)

    def read_companion(self, name: str) -> DataFrame:
        """Read all rows of an append-only companion table."""
        return self._batches.read(name)

    def _newest_snapshot(self, n_batches: int) -> tuple[list[int], int]:
        """Return the latest snapshot ID, if any, within the first `n_batches`, and its batch count."""
        commit_log = self._snapshots.ledger
        for snapshot_id in reversed(commit_log.numbers()):
            if (
                n_covered := commit_log.note(snapshot_id)["batches_covered"]
            ) <= n_batches:
                return [snapshot_id], n_covered
        return [], 0


def last_write_wins(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `resolve` function for upserts that keeps each key's row from its latest batch."""
    return lambda df: latest_per_key(df, key, [BATCH_ID])

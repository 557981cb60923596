"""Incremental file ingestion for input tables."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from postpulse.session import create_local_df
from postpulse.sources import schemas
from postpulse.sources.tables import Dataset, enforce_schema
from postpulse.storage.batches import BatchStore
from postpulse.storage.location import FILE_LISTING_SCHEMA, Location


@dataclass(frozen=True)
class FileBatch:
    """A batch of `files` from an input table and the `rows` they contain."""

    files: DataFrame
    rows: DataFrame


def discover_new_files(
    dataset: Dataset, table: str, processed_files: DataFrame
) -> FileBatch | None:
    """Return the files that are new or modified relative to `processed_files`, if any."""
    dataset.read(table)
    location = dataset.location(table)
    new_files = (
        location.files()
        .join(processed_files, processed_files.columns, "left_anti")
        .collect()
    )
    if not new_files:
        return None
    # Partition column discovery requires the table root as the base path.
    options = {"basePath": location.path} if location.is_folder() else {}
    raw_df = dataset.spark.read.options(**options).parquet(
        *sorted(file.path for file in new_files)
    )
    validated_df = enforce_schema(
        raw_df, schemas.SCHEMAS_BY_TABLE[table], location.path
    )
    return FileBatch(
        create_local_df(dataset.spark, new_files, FILE_LISTING_SCHEMA), validated_df
    )


class ProcessedFileLog:
    """Tracks the input files already ingested into an incrementally maintained table."""

    def __init__(self, folder: Location):
        self._store = BatchStore(
            folder,
            {"input_files": FILE_LISTING_SCHEMA},
            ledger="_taken_in",
            bundled=["input_files"],
        )

    def is_empty(self) -> bool:
        """Return True if no files have been processed yet."""
        return not self._store.ledger.numbers()

    def new_rows(self, dataset: Dataset, *tables: str) -> Iterator[list[DataFrame]]:
        """If any table has new files, yield a single list with each table's new rows.

        Files are marked as processed only after the caller's loop body completes, so an
        interrupted job receives them again on its next run.
        """
        processed_files = self._store.read("input_files")
        batches = {
            table: discover_new_files(dataset, table, processed_files)
            for table in tables
        }
        if any(batches.values()):
            yield [
                batch.rows if batch else dataset.read(table).limit(0)
                for table, batch in batches.items()
            ]
            for file_batch in filter(None, batches.values()):
                batch_id = self._store.ledger.next_number()
                self._store.append(batch_id, {"input_files": file_batch.files})

"""Jobs that import and export posts and interactions as CSV and JSON Lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postpulse.errors import ConfigurationError
from postpulse.maintenance.collector_store import FORMATS, CollectorStore
from postpulse.sources import files
from postpulse.sources.tables import Dataset
from postpulse.storage.location import Location
from postpulse.storage.workspace import resolve_output_folder


def export_collector_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Sequence[str] = FORMATS,
    compression: str = "none",
) -> DataFrame:
    """Export posts as CSV and JSON Lines and interactions as CSV, and list the output files.

    Writes `posts_csv` and `interactions_csv` for the 'csv' format, and `posts_jsonl` for 'jsonl'.
    """
    if unknown_formats := set(formats) - set(FORMATS):
        raise ConfigurationError(
            f"unknown formats: {', '.join(sorted(unknown_formats))}"
        )
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    if "csv" in formats:
        for table in ("posts", "interactions"):
            files.write_csv(dataset.read(table), folder / f"{table}_csv", compression)
    if "jsonl" in formats:
        records = files.to_collector_records(dataset.posts)
        files.write_json_lines(records, folder / "posts_jsonl", compression)
    return folder.files()


def load_collector_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new CSV and JSON files from the input directory, and quarantine invalid records.

    Any other job can use the output directory as its input. Returns the distinct post records per
    format, with their likes and comments and the number of records rejected in that format.
    """
    store = CollectorStore(resolve_output_folder(spark, output_dir))
    store.load(Location(spark, data_dir))
    return store.summary()

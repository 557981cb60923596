"""Streaming sources that read Parquet directories or replay stored tables for backfills."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from postpulse.errors import ConfigurationError
from postpulse.maintenance.windows import (
    DEFAULT_NUM_BATCHES,
    TimeWindow,
    split_into_time_windows,
)
from postpulse.session import input_bytes, get_shuffle_partitions
from postpulse.sources import schemas
from postpulse.sources.deliveries import discover_new_files
from postpulse.sources.tables import Dataset
from postpulse.storage.batches import BatchStore
from postpulse.storage.location import FILE_LISTING_SCHEMA, Location

_MAX_ROWS_PER_FILE = 250_000
_MIN_BYTES_PER_PARTITION = 1024**2
_MAX_BATCH_BYTES_PER_PARTITION = 32 * 1024**2


def read_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: float = math.inf
) -> DataFrame:
    """Read the Parquet files under `path` as a stream with a fixed schema.

    Each micro-batch reads whole files up to `batch_bytes`, capped in proportion to the session's
    shuffle partition count. A backlog is processed in as many micro-batches as needed.
    """
    max_bytes = min(
        batch_bytes, _MAX_BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def estimate_replay_partitions(table: DataFrame) -> int:
    """Estimate the partition count for replaying `table`. Spark does not coalesce streaming shuffles."""
    num_partitions = input_bytes(table) // _MIN_BYTES_PER_PARTITION + 1
    return min(num_partitions, get_shuffle_partitions(table.sparkSession))


def estimate_replay_state_partitions(table: DataFrame) -> int:
    """Estimate the number of state store partitions for replaying `table`.

    Every task of a stateful operator reports a metric per partition, so the metrics per batch grow
    quadratically with the partition count. The count therefore scales with the square root of the
    table size, rounded down to full task waves to avoid idle cores.
    """
    max_partitions = 2 * math.isqrt(input_bytes(table) // _MIN_BYTES_PER_PARTITION + 1)
    wave_size = min(max_partitions, table.sparkSession.sparkContext.defaultParallelism)
    return min(
        max_partitions - max_partitions % wave_size, estimate_replay_partitions(table)
    )


def replay(
    dataset: Dataset,
    table: str,
    job_folder: Location,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream. Later calls with the same folder add only new files.

    A file cannot be split across micro-batches, so new files are first staged in `job_folder` as
    files of bounded size. They are read in `batches` micro-batches, or more if the size cap is hit.
    """
    schema = schemas.SCHEMAS_BY_TABLE[table]
    staging = BatchStore(
        job_folder / "replay" / table,
        {"pieces": schema, "origins": FILE_LISTING_SCHEMA},
        bundled=["origins"],
    )
    replayed_files = staging.read("origins")
    if new_data := discover_new_files(dataset, table, replayed_files):
        source = dataset.location(table)
        if (
            staging.ledger.numbers()
            and not replayed_files.subtract(source.files()).isEmpty()
        ):
            raise ConfigurationError(
                f"{source.path} lacks files that were replayed before; use a new output folder"
            )
        rows_per_file = min(
            _MAX_ROWS_PER_FILE, math.ceil(new_data.rows.count() / batches)
        )
        tables = {"pieces": new_data.rows, "origins": new_data.files}
        staging.append(
            staging.ledger.next_number(),
            tables,
            options={"maxRecordsPerFile": rows_per_file},
        )
    latest_df = staging.read("pieces", staging.ledger.numbers()[-1:])
    staged_glob = (staging.folder / "pieces" / "*").path
    return read_stream(
        dataset.spark, staged_glob, schema, input_bytes(latest_df) // batches + 1
    )


def replay_in_order(
    df: DataFrame,
    identity: str,
    arrival_col: str,
    job_folder: Location,
    batches: int = DEFAULT_NUM_BATCHES,
) -> Iterator[DataFrame]:
    """Stage rows in consecutive time windows of `arrival_col`, yielding the stream after each window.

    A later call with the same `identity` resumes after the last staged window. With a different
    `identity`, all rows are replayed regardless of arrival time, so the job must deduplicate them.
    """
    schema = df.schema.toNullable().toDDL()
    staging = BatchStore(job_folder / "replay", {"arrivals": schema})
    staged_glob = (staging.folder / "arrivals" / "*").path
    progress = staging.ledger.last_note()
    if progress.get("identity") == identity:
        yield read_stream(df.sparkSession, staged_glob, schema)
    else:
        progress = {"identity": identity, "spans": 0}
    remaining = max(1, batches - progress["spans"])
    for window in split_into_time_windows(
        df, arrival_col, remaining, TimeWindow.after(progress)
    ):
        progress |= {**window.as_note(), "spans": progress["spans"] + 1}
        window_df = df.filter(window.holds(arrival_col))
        staging.append(staging.ledger.next_number(), {"arrivals": window_df}, progress)
        yield read_stream(df.sparkSession, staged_glob, schema)

"""Scratch storage in the cluster's shared checkpoint folder."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from postpulse.errors import ConfigurationError
from postpulse.storage.location import Location, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# For low-cardinality partitioned writes: each task keeps one file open per value to avoid a sort.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="postpulse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty temporary folder under the shared folder."""
    return TemporaryFolder(
        spark, (get_shared_folder(spark) / f"postpulse-{uuid.uuid4().hex}").path
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return `output_dir` if given, otherwise a temporary folder deleted on application exit."""
    return (
        create_temporary_folder(spark)
        if output_dir is None
        else Location(spark, output_dir)
    )


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), options: Mapping | None = None
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage so downstream steps can reuse it.

    A table in the shared folder survives executor loss and uses no memory. Unlike an RDD
    checkpoint, it also supports column pruning and gives the planner accurate size statistics.
    """
    folder = create_temporary_folder(df.sparkSession)
    if cleanup_stack := _cleanups.get():
        cleanup_stack.callback(folder.discard)
    return (folder / "rows").write_table(df, partition_by, options)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in a `with` block or decorated function when it exits.

    Use this for work that persists its results elsewhere before the scope exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanups.reset, _cleanups.set(cleanup_stack))
        yield

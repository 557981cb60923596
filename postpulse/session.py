"""Spark session creation and utilities."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, a shuffle of over 2,000 partitions reports average block sizes, hiding skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting when runtime statistics show partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Iterative jobs run the same few plans many times, so keep them in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Limit Python worker memory usage when processing long strings.
    ARROW_BATCH_SETTING: "8m",
}

# Guards brief session changes against concurrent modification by other threads.
SESSION_LOCK = threading.Lock()

_caches_in_use: list[int] = []

# Without this, a cached DataFrame keeps every shuffle partition regardless of its row count.
_CACHE_REPARTITIONING_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("postpulse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's largest source. Spark reports a huge value if unknown."""
    sources = df._jdf.queryExecution().withCachedData().collectLeaves()
    return max(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame inside a `with` block. Lineage is preserved, so lost blocks are recomputed.

    Spark shares one cache between equivalent plans, so it is released when the last context exits.
    """
    plan_hash = df.semanticHash()
    with SESSION_LOCK, overridden(df.sparkSession, _CACHE_REPARTITIONING_SETTINGS):
        df.persist()
        _caches_in_use.append(plan_hash)
    try:
        yield df
    finally:
        with SESSION_LOCK:
            _caches_in_use.remove(plan_hash)
            if plan_hash not in _caches_in_use:
                df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that short stages share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action), item) for item in items
        ]
        return [future.result() for future in futures]

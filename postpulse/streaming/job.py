"""Base class for streaming jobs: checkpointing, exactly-once batches, and running to completion."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postpulse.session import SESSION_LOCK, overridden, get_shuffle_partitions
from postpulse.storage.location import Location
from postpulse.storage.workspace import materialize, scratch_scope

# Late data is never dropped, so there is no watermark and state must be able to spill to disk.
# Values set explicitly on the session take precedence.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables AQE for stateful streams, but the queries inside `foreachBatch` benefit from it.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}

# Keep broadcasts small: they go through the driver and are rebuilt for every join in every batch.
_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "256k"}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that writes its output tables and checkpoint under one `folder`.

    On restart, Spark replays the unfinished batch with the same ID, and the tables skip batch IDs
    they have already applied. Restarting a job on the same folder therefore neither loses nor
    duplicates rows.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful Spark operators."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one prepared batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last applied batch."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a batch every `interval`, such as '1 minute'; if omitted, stop when caught up.

        `partitions` overrides the session's shuffle partition count. `state_partitions` defaults
        to the same count and is fixed when the job first starts.
        """
        spark = stream.sparkSession
        conf = {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_CONF.items()
        }
        partitions = partitions or get_shuffle_partitions(spark)
        conf[_SHUFFLE_PARTITIONS_KEY] = str(state_partitions or partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(partial(self._on_batch, partitions=partitions))
        )
        with SESSION_LOCK, overridden(spark, conf):
            return writer.start()

    def catch_up(
        self,
        stream: DataFrame,
        partitions: int | None = None,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Process all available data and return the result."""
        query = self.start(
            stream, partitions=partitions, state_partitions=state_partitions
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int, partitions: int) -> None:
        with overridden(batch.sparkSession, _BROADCAST_THRESHOLD_CONF), scratch_scope():
            # Materializing commits state once, whether `store` reads the batch many times or never.
            # Caching would retain the streaming plan, so every task reading the cache would report
            # the metrics of all state partitions to the driver.
            materialized_batch = materialize(batch)
            with overridden(
                batch.sparkSession,
                _AQE_CONF | {_SHUFFLE_PARTITIONS_KEY: str(partitions)},
            ):
                self.store(materialized_batch, batch_id)

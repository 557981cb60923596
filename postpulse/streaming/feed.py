"""Streaming ingestion of the collector's raw feed."""

from pyspark.sql import DataFrame

from postpulse.maintenance.feed_store import FeedStore
from postpulse.sources.feed import decode_lines
from postpulse.storage.location import Location
from postpulse.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Ingest a stream of raw lines into the feed store `tables`. `result` returns their summary."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.tables = FeedStore(folder / "feed")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_lines(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self.tables.summary()

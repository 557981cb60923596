"""Incrementally built Parquet tables whose latest steps can be rolled back and recomputed."""

from collections.abc import Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postpulse.errors import ConfigurationError
from postpulse.session import map_concurrently, create_local_df
from postpulse.storage.batches import CommitLog
from postpulse.storage.clustering import SMALL_PAGE_OPTIONS
from postpulse.storage.location import Location


class IncrementalTables:
    """Tables with one folder per step, where each step depends on all previous steps.

    A step's label changes whenever its input does. The latest commit log entry lists the committed
    steps, so readers never see a step that is being written or recomputed.
    """

    def __init__(self, folder: Location, schemas: Mapping[str, str]):
        self._folder, self._schemas = folder, schemas
        self._ledger = CommitLog(folder / "_applied")
        if self._ledger.numbers() and "steps" not in self._ledger.last_note():
            raise ConfigurationError(
                f"{folder.path} has another layout; use a new output folder"
            )

    def labels(self) -> list[str]:
        """Return the labels of the committed steps, in order."""
        return self._ledger.last_note().get("steps", [])

    def rewind_to(self, target_labels: Sequence[str]) -> int:
        """Roll back to the longest prefix shared with `target_labels` and return its length."""
        labels = self.labels()
        common_prefix = [
            label
            for label, _ in takewhile(
                lambda pair: pair[0] == pair[1], zip(labels, target_labels)
            )
        ]
        if common_prefix != labels:
            self._ledger.record({"steps": common_prefix})
        return len(common_prefix)

    def append(self, label: str, tables: Mapping[str, DataFrame]) -> None:
        """Append a step, overwriting any rolled-back one. Omitted tables get no new rows."""
        labels = self.labels()

        def write_step(name: str) -> None:
            df = tables[name] if name in tables else self._load(name, [])
            conformed_df = df.to(StructType.fromDDL(self._schemas[name]))
            self._step(name, len(labels)).write_table(
                conformed_df, options=SMALL_PAGE_OPTIONS
            )

        map_concurrently(self._folder.spark, write_step, self._schemas)
        self._ledger.record({"steps": [*labels, label]})

    def read(self, name: str, first: int = 0) -> DataFrame:
        """Read the rows added to a table from step `first` onward; -1 selects the last step."""
        return self._load(name, range(len(self.labels()))[first:])

    def _load(self, name: str, steps: Sequence[int]) -> DataFrame:
        spark = self._folder.spark
        schema = self._schemas[name]
        if not steps:
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *[self._step(name, step).path for step in steps]
        )

    def _step(self, name: str, step: int) -> Location:
        return self._folder / name / f"step={step:06d}"

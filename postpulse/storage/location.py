"""File system access for the cluster. This is the only module that calls Hadoop APIs directly."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import map_concurrently

FILE_LISTING_SCHEMA = "path string, size bigint, modified bigint"


class Location:
    """A file or folder on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        if not self.path:
            raise ValueError("a path must not be empty")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _hadoop_path(self) -> Any:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        return self._file_system.isDirectory(self._hadoop_path)

    def count_entries(self, pattern: str) -> int:
        """How many entries of this folder match a glob pattern; none if it does not exist."""
        return len(self._file_system.globStatus((self / pattern)._hadoop_path) or ())

    def files(self) -> DataFrame:
        """List the current data files as `FILE_LISTING_SCHEMA` rows, without reading them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return reader.load(self.path).selectExpr(
            "path", "length AS size", "unix_micros(modificationTime) AS modified"
        )

    def fingerprint(self) -> str:
        """Return a digest of the path, size and modification time of every data file."""
        checksum_expr = "sum(cast(xxhash64(path, size, modified) AS decimal(28)))"
        return hashlib.sha256(
            str(self.files().selectExpr(checksum_expr).first()[0]).encode()
        ).hexdigest()

    def write_table(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the Parquet table at this path with `df` and return the written table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.options(**options or {}).partitionBy(*partition_by).parquet(self.path)
        return self._read_like(df)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables to this folder concurrently and return the written tables."""
        written_dfs = map_concurrently(
            self.spark, lambda name: (self / name).write_table(tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def replace_partitions(
        self, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` and return the full table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path)
        return self._read_like(df)

    def read_table(self) -> DataFrame:
        """Read the Parquet table at this path."""
        return self.spark.read.parquet(self.path)

    def _read_like(self, df: DataFrame) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(self.path).select(*df.columns)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write a small JSON document to this path."""
        self.write_bytes(json.dumps(value, indent=2).encode())

    def read_json(self) -> Any:
        """Read the JSON document at this path."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Atomically write a new JSON document to this folder."""
        temp_file = self / f".{name}.draft"
        target_file = self / name
        temp_file.write_json(value)
        if not self._file_system.rename(
            temp_file._hadoop_path, target_file._hadoop_path
        ):
            raise OSError(f"could not publish {target_file.path}")


class TemporaryFolder(Location):
    """A folder that is created on construction and deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def discard(self) -> None:
        """Delete the folder immediately. Call this only once it has no remaining readers."""
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)

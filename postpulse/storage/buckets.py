"""Tables hash-bucketed by one key, so that joins and aggregations on it avoid a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postpulse.errors import ConfigurationError, SchemaError
from postpulse.storage.location import Location

_LAYOUT_FILE = "_buckets.json"


class BucketedTables:
    """Parquet tables in one folder that share the same bucket `key` and number of `buckets`.

    Spark gets bucketing metadata only from a catalog. The layout is therefore stored alongside
    the tables and registered in the session catalog for the duration of each read or write, so no
    metastore is required. Every table is also an ordinary Parquet folder.
    """

    def __init__(self, folder: Location):
        """Open a folder initialized by `create`."""
        if not (folder / _LAYOUT_FILE).exists():
            raise SchemaError(f"{folder.path} holds no bucketed tables")
        layout = (folder / _LAYOUT_FILE).read_json()
        self.folder = folder
        self.key = layout["key"]
        self.buckets = layout["buckets"]

    @classmethod
    def create(cls, folder: Location, key: str, n_buckets: int) -> "BucketedTables":
        """Initialize a folder. If it is already bucketed by `key`, its bucket count is unchanged."""
        if n_buckets < 1:
            raise ValueError("there must be at least one bucket")
        if not (folder / _LAYOUT_FILE).exists():
            folder.publish_json(_LAYOUT_FILE, {"key": key, "buckets": n_buckets})
        tables = cls(folder)
        if tables.key != key:
            raise ConfigurationError(
                f"{folder.path} is bucketed by {tables.key}, not by {key}"
            )
        return tables

    def write(self, name: str, df: DataFrame) -> None:
        """Create or overwrite a table, writing one sorted file per bucket."""
        self._insert(name, df, df.schema, overwrite=True)
        # An empty table has no data files to infer the schema from.
        self._schema_file(name).write_json(df.schema.jsonValue())

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, adding one file per bucket. Only the new rows are shuffled."""
        self._insert(name, df, self._schema(name), overwrite=False)

    def read(self, name: str) -> DataFrame:
        """Read a table with one partition per bucket. Filters on the key use bucket pruning."""
        with self._declared(name, self._schema(name)) as table:
            return self.folder.spark.table(table)

    def _schema_file(self, name: str) -> Location:
        return self.folder / f"_{name}.schema.json"

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._schema_file(name).read_json())

    def _insert(
        self, name: str, df: DataFrame, schema: StructType, overwrite: bool
    ) -> None:
        # Repartitioning uses the same hash as bucketing, so each task writes exactly one bucket.
        partitioned_df = df.select(*schema.names).repartition(self.buckets, self.key)
        with self._declared(name, schema) as table:
            partitioned_df.write.insertInto(table, overwrite)

    @contextmanager
    def _declared(self, name: str, schema: StructType) -> Iterator[str]:
        """Temporarily register an external table and yield its name. Dropping it keeps the files."""
        spark = self.folder.spark
        table = f"postpulse_{uuid.uuid4().hex}"
        path = (
            (self.folder / name)
            .qualified_path.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS "
            f"LOCATION '{path}'"
        )
        try:
            yield table
        finally:
            spark.sql(f"DROP TABLE {table}")

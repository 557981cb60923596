"""Read input tables with schema enforcement."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StructType,
)

from postpulse.errors import SchemaError
from postpulse.sources import schemas
from postpulse.storage.location import Location


def enforce_schema(df: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Conform `df` to `schema`, or raise a `SchemaError` that lists every mismatch.

    Extra columns are dropped and narrower numeric types are widened. Nothing else is converted,
    since a cast would hide a broken export behind nulls or shifted timestamps.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_schema = StructType.fromDDL(schema)
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    return df.to(expected_schema)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    narrower_types = {LongType(): IntegralType, DoubleType(): FloatType}
    return actual == expected or isinstance(actual, narrower_types.get(expected, ()))


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder and validate it against `schema`."""
    return enforce_schema(spark.read.parquet(path), schema, path)


class Dataset:
    """The input tables in one folder, each a Parquet file or folder named `<table>.parquet`.

    Tables are loaded and validated lazily, so the folder needs only those that a job reads.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Location(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def location(self, table: str) -> Location:
        """Return a table's storage location."""
        return self._folder / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table by name and validate its schema."""
        if table not in self._opened:
            location = self.location(table)
            if not location.exists():
                raise SchemaError(
                    f"table {table} is missing: {location.path} does not exist"
                )
            self._opened[table] = read_table(
                self.spark, location.path, schemas.SCHEMAS_BY_TABLE[table]
            )
        return self._opened[table]

    def fingerprint(self, *tables: str) -> str:
        """Validate the tables and return a short digest of their current files."""
        for table in tables:
            self.read(table)
        fingerprints = " ".join(self.location(table).fingerprint() for table in tables)
        return hashlib.sha256(fingerprints.encode()).hexdigest()[:16]

    @property
    def posts(self) -> DataFrame:
        """One row per collected post."""
        return self.read("posts")

    @property
    def new_posts(self) -> DataFrame:
        """Posts whose popularity is not known yet."""
        return self.read("new_posts")

    @property
    def interactions(self) -> DataFrame:
        """One row per delivery of an interaction; rows with the same ID are duplicates."""
        return self.read("interactions")

    @property
    def counter_readings(self) -> DataFrame:
        """Polled like and comment totals; rows with the same ID are duplicates."""
        return self.read("counter_readings")

    @property
    def post_revisions(self) -> DataFrame:
        """Post edits, deletions and late-arriving inserts; rows with the same ID are duplicates."""
        return self.read("post_revisions")

    @property
    def feed_lines(self) -> DataFrame:
        """Unparsed lines from the collector's files."""
        return self.read("feed_lines")

"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.training import is_held_out
from postpulse.sources.tables import read_table
from postpulse.storage.location import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in the input directory."""
    return (Location(spark, data_dir) / f"{table}.parquet").path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, *extra_columns: str
) -> DataFrame:
    """Read and type-check the required columns and any `extra_columns`, such as 'lang string'."""
    return read_table(
        spark,
        table_path(spark, data_dir, table),
        ", ".join([SCHEMAS[table], *extra_columns]),
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read `doc_id` and `label_column` (aliased to `label`), excluding held-out rows."""
    path = table_path(spark, data_dir, "labels")
    labels = read_table(spark, path, f"doc_id bigint, {label_column} bigint")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the input columns, regardless of their names or null values. Texts are
never truncated. Rows with a null or duplicate id are evaluated on their text, and the second stage
deduplicates identical rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import jobs, near_duplicates, pii, repeats, toxicity
from postpulse.llm.pii_patterns import possible_items
from postpulse.llm.tables import table_path, read_training_labels
from postpulse.llm.tasks import low_footprint_execution
from postpulse.storage.workspace import resolve_output_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is treated as containing no toxic words."""
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, sf_dir, "toxic")
    )
    return (
        model.score(_wrap_rows(docs))
        .filter(F.col("score") < jobs.TOXICITY_THRESHOLD)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Null and empty texts form one cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents emptied as a result.

    Removed spans are extended to cover any number or address they overlap, because the next stage
    could not detect the remaining fragment as PII.
    """
    trimmed = repeats.remove_repeats(
        _wrap_rows(docs, with_text=False), indivisible=possible_items
    )
    return _unwrap_with_updated_text(trimmed.filter("text != '' OR n_removed = 0"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped, and null text stays null."""
    return _unwrap_with_updated_text(
        pii.redact(_wrap_rows(docs, with_text=False), pii.fit_tagger(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text counts as empty."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written to `output_dir` under the stage name and read back by the next
    stage. An empty input table runs through every stage and produces an empty result.
    """
    output = resolve_output_folder(spark, output_dir)
    docs = spark.read.parquet(table_path(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        with scratch_scope(), low_footprint_execution(spark):
            docs = (output / name).write_table(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct, avoiding name collisions with operator columns."""
    row = F.struct("*") if with_text else F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", row.alias("row"))


def _unwrap_with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    """Restore the original rows with the updated text, recomputing `n_chars` if present."""
    row = F.col("row").withField("text", F.col("text"))
    row_schema = wrapped_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return wrapped_df.select(row.alias("row")).select("row.*")

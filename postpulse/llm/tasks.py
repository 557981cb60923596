"""Helpers for running NumPy code over DataFrame text columns in size-bounded chunks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import postpulse
from postpulse.llm.arrays import Ragged, run_offsets
from postpulse.session import (
    ARROW_BATCH_SETTING,
    SESSION_LOCK,
    RECOMMENDED_SETTINGS,
    overridden,
    get_shuffle_partitions,
)
from postpulse.storage.workspace import create_temporary_folder

Columns = Sequence[np.ndarray | pa.Array | list]

# Working memory is a small multiple of this size, or of the longest text if that is larger.
CHUNK_BYTES = 2 << 20

_TEXT_BYTES_PER_TASK = 64 << 20

_prepared_contexts: weakref.WeakSet = weakref.WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors, once per SparkContext, so that they can import it."""
    context = spark.sparkContext
    package_dir = Path(postpulse.__file__).parent
    with SESSION_LOCK:
        # A package running from an archive was already distributed with --py-files.
        if context in _prepared_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_location = (
            create_temporary_folder(spark) / f"postpulse-{uuid.uuid4().hex}.zip"
        )
        zip_location.write_bytes(zip_buffer.getvalue())
        context.addPyFile(zip_location.path)
        _prepared_contexts.add(context)


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Ragged]]:
    """Yield the row slice and bytes of each chunk of about `chunk_bytes`, never splitting a row."""
    texts, start_row = Ragged.of_bytes(column), 0
    while start_row < len(texts):
        start_byte = texts.offsets[start_row]
        end_row = max(
            np.searchsorted(texts.offsets, start_byte + chunk_bytes, "right") - 1,
            start_row + 1,
        )
        offsets = texts.offsets[start_row : end_row + 1]
        yield slice(start_row, end_row), Ragged(
            texts.values[start_byte : offsets[-1]], offsets - start_byte
        )
        start_row = end_row


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from NumPy arrays, Arrow arrays or lists, cast to `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_arrow_batch_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, producing any number of `schema` batches."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_batch_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = CHUNK_BYTES,
    whole: bool = True,
    numbered: bool = False,
    costly: bool = False,
) -> DataFrame:
    """Run `map_batches` on rows partitioned and sorted by an integer `key`, batching small groups.

    The last column must be string or binary, and each batch holds about `batch_bytes` of it. With
    `whole`, groups are never split across batches, so the caller must bound their size. Set
    `numbered` for keys numbered from 0 to partition them round-robin, since hashing so few keys
    would cause skew. Set `costly` for groups that are compute-heavy for their size, to stop Spark
    from coalescing the partitions.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = (F.col(key) % n_partitions).cast("int")
    hash_partitioned = (
        df.repartition(n_partitions, key) if costly else df.repartition(key)
    )
    partitioned = (
        df.repartitionById(n_partitions, partition_id) if numbered else hash_partitioned
    )
    grouped = partitioned.sortWithinPartitions(key)

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            for row_slice, _ in iter_text_chunks(batch.columns[-1], batch_bytes):
                chunk = batch[row_slice]
                split_index = (
                    run_offsets(np.asarray(chunk[key]))[-2] if whole else len(chunk)
                )
                if split_index or buffered and buffered[-1][key][0] != chunk[key][0]:
                    yield pa.concat_batches([*buffered, chunk[:split_index]])
                    buffered = []
                if split_index < len(chunk):
                    buffered.append(chunk[split_index:])
        if buffered:
            yield pa.concat_batches(buffered)

    return map_batches(grouped, lambda batches: func(rebatch(batches)), schema)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes. Triggers a Spark job."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def estimate_partitions(spark: SparkSession, text_bytes: int) -> int:
    """Return the session's shuffle partition count, raised if needed to limit the text per task."""
    return max(get_shuffle_partitions(spark), text_bytes // _TEXT_BYTES_PER_TASK)


def low_footprint_execution(
    spark: SparkSession, partitions: int | None = None
) -> AbstractContextManager:
    """Return a context manager that cleans up shuffle files eagerly and keeps Arrow batches small.

    A batch size limit already set on the session is preserved. `partitions` sets the initial number
    of shuffle partitions.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.shuffle.partitions": str(
            partitions or get_shuffle_partitions(spark)
        ),
        ARROW_BATCH_SETTING: spark.conf.get(
            ARROW_BATCH_SETTING, RECOMMENDED_SETTINGS[ARROW_BATCH_SETTING]
        ),
    }
    return overridden(spark, settings)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns of the same name."""
    temp_column = f"_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_column, struct)
    field_names = with_struct.schema[temp_column].dataType.names
    return (
        with_struct.drop(*field_names).select("*", f"{temp_column}.*").drop(temp_column)
    )


def with_text_columns(
    df: DataFrame,
    func: Callable[[Ragged], Columns],
    schema: str,
    source: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes from the bytes of `source`, without a shuffle.

    Only `source` is serialized to the Python workers, and nulls are passed to `func` as empty rows.
    """
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_batch_schema(schema)

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, chunk_bytes):
                yield to_record_batch(func(texts), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    return with_fields(df, compute_columns.asNondeterministic()(source))

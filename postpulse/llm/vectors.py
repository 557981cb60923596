"""Integer vector utilities: embedding quantization, exact inner products and block cross joins."""

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.errors import PostpulseError
from postpulse.llm.tasks import (
    Columns,
    to_arrow_batch_schema,
    prepare_executors,
    to_record_batch,
)
from postpulse.session import get_shuffle_partitions

# A score of this magnitude, with either sign, indicates 64-bit overflow.
SATURATED_SCORE = np.iinfo(np.int64).max

# Sentinel that sorts below every score.
NO_SCORE = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: int, keep: Sequence[str] = ()) -> DataFrame:
    """Quantize `embedding` into an integer `vector`, mapping each component x to floor(scale * x).

    Returns `vec_id`, the `keep` columns and `vector`. Rows whose embedding is null, or has a null
    or non-finite component, are dropped.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", *keep, vector.alias("vector"))


def drop_incomplete_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null `vec_id`, a null `vector` or a null vector component."""
    return vectors.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of the rows, clipped to +/- `SATURATED_SCORE`.

    Float64 multiplication is much faster than integer multiplication and is exact up to 2**53.
    Only pairs whose norms could exceed that limit are recomputed with integers, using arbitrary
    precision where needed.
    """
    float_matrices = left.astype(np.float64), right.astype(np.float64)
    norms = [
        np.sqrt(np.einsum("ij,ij->i", matrix, matrix)) for matrix in float_matrices
    ]
    products = float_matrices[0] @ float_matrices[1].T
    if norms[0].max(initial=0) * norms[1].max(initial=0) < 2**52:
        return products.astype(np.int64)
    needs_recompute = np.outer(*norms) >= 2**52
    scores = np.where(needs_recompute, 0, products).astype(np.int64)
    for row in np.flatnonzero(needs_recompute.any(axis=1)):
        fits_int64 = norms[0][row] * norms[1].max() < 2**62
        exact_scores = right[needs_recompute[row]] @ left[row].astype(
            np.int64 if fits_int64 else object
        )
        scores[row, needs_recompute[row]] = exact_scores.clip(
            -SATURATED_SCORE, SATURATED_SCORE
        )
    return scores


def require_unsaturated_scores(scored: DataFrame) -> DataFrame:
    """Return the materialized rows unchanged, or raise if any `score` was clipped."""
    if not scored.filter(
        F.col("score").isin(-SATURATED_SCORE, SATURATED_SCORE)
    ).isEmpty():
        raise PostpulseError(
            "a chosen score would overflow 64 bits; quantize more coarsely"
        )
    return scored


def map_block_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    block_counts: tuple[int, int],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Hash both sides into blocks by `vec_id` and apply `func` to each query/candidate pair of blocks."""
    spark = queries.sparkSession
    arrow_schema = to_arrow_batch_schema(schema)
    prepare_executors(spark)
    block_columns = ["query_block", "candidate_block"]
    num_partitions = min(math.prod(block_counts), get_shuffle_partitions(spark))

    def group_by_block_pair(df: DataFrame, side: int):
        other_side = 1 - side
        return (
            df.withColumn(
                block_columns[side],
                F.pmod(F.xxhash64("vec_id"), F.lit(block_counts[side])).cast("int"),
            )
            .withColumn(
                block_columns[other_side],
                F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_side] - 1))),
            )
            .repartition(num_partitions, *block_columns)
            .groupBy(*block_columns)
        )

    def process_block_pair(
        query_block: pa.Table, candidate_block: pa.Table
    ) -> pa.Table:
        results = (
            func(query_block, candidate_block)
            if query_block.num_rows and candidate_block.num_rows
            else ()
        )
        return pa.Table.from_batches(
            [to_record_batch(columns, arrow_schema) for columns in results],
            arrow_schema,
        )

    return (
        group_by_block_pair(queries, 0)
        .cogroup(group_by_block_pair(candidates, 1))
        .applyInArrow(process_block_pair, schema)
    )

"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each task scores one pair of blocks. The
score matrices are never shuffled. Each pass merges the per-task histograms into a global one per
query and narrows the search to the bin containing the k-th highest score, until that bin is a
single value. A final pass selects the scores at or above that threshold.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.tasks import Columns
from postpulse.llm.vectors import (
    NO_SCORE,
    SATURATED_SCORE,
    as_matrix,
    drop_incomplete_vectors,
    inner_products,
    map_block_pairs,
    require_unsaturated_scores,
)
from postpulse.storage.workspace import materialize

_BIN_BITS = 9
_QUERY_BATCH_SIZE = 128

# Query blocks are larger: each one replicates all candidates, and is scored in small batches anyway.
_QUERY_BLOCK_FACTOR = 8

# Takes query ids, per-query score lower bounds, ascending candidate ids, and the score matrix.
_ScoreSummarizer = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Columns]


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's `k` candidates with the highest inner product, excluding its own id.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. The result has
    `query_id`, `rank` (1-based), `vec_id` and `score`. Ties are broken by the smaller id, and a
    query with fewer than `k` candidates returns them all. Rows with a null id, vector or component
    are dropped. Rows are deduplicated by id, keeping the lexicographically smallest vector. Short
    vectors are zero-padded.

    Components may have any magnitude. `PostpulseError` is raised only if a score in the result
    overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_queries, query_norm = _prepare_vectors(queries)
    candidates, n_candidates, candidate_norm = _prepare_vectors(candidates)
    score_bound = min(
        math.ceil(query_norm * candidate_norm * (1 + 1e-9)) + 1, SATURATED_SCORE
    )
    block_counts = (
        n_queries // (_QUERY_BLOCK_FACTOR * block_rows) + 1,
        n_candidates // block_rows + 1,
    )

    def score_blocks(
        query_df: DataFrame, summarize: _ScoreSummarizer, schema: str
    ) -> DataFrame:
        return map_block_pairs(
            query_df,
            candidates,
            block_counts,
            partial(_summarize_block_scores, summarize),
            schema,
        )

    queries = queries.withColumn("floor", F.lit(-score_bound).cast("bigint"))
    descending_window = Window.partitionBy("vec_id").orderBy(F.desc("floor"))
    for shift in reversed(range(0, (2 * score_bound).bit_length(), _BIN_BITS)):
        bins = score_blocks(
            queries,
            partial(_top_score_histogram, k, shift),
            "vec_id bigint, floor bigint, n bigint",
        )
        histogram = bins.groupBy("vec_id", "floor").agg(F.sum("n").alias("n"))
        floors = (
            histogram.withColumn(
                "higher", F.sum("n").over(descending_window) - F.col("n")
            )
            .filter(F.col("higher") < k)
            .groupBy("vec_id")
            .agg(F.min("floor").alias("floor"))
        )
        queries = materialize(queries.drop("floor").join(floors, "vec_id"))

    top_scores = score_blocks(
        queries,
        partial(_select_top_scores, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    result = top_scores.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
    return (
        result
        if score_bound < SATURATED_SCORE
        else require_unsaturated_scores(materialize(result))
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Materialize one valid vector per id, and return them with their count and maximum L2 norm."""
    deduplicated = materialize(
        drop_incomplete_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, max_norm = deduplicated.agg(
        F.count("*"), F.sqrt(F.max(squared_norm))
    ).first()
    return deduplicated, count, max_norm or 0.0


def _summarize_block_scores(
    summarize: _ScoreSummarizer, queries: pa.Table, candidates: pa.Table
) -> Iterator[Columns]:
    """Score a query block against a candidate block, yielding one summary per batch of queries."""
    candidates = candidates.sort_by("vec_id")
    dimension = max(
        pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, candidates)
    )
    ids = candidates["vec_id"].to_numpy()
    candidate_matrix = as_matrix(candidates["vector"], dimension)
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        scores = inner_products(as_matrix(batch["vector"], dimension), candidate_matrix)
        scores[query_ids[:, None] == ids] = NO_SCORE
        yield summarize(query_ids, batch["floor"].to_numpy(), ids, scores)


def _top_score_histogram(k: int, shift: int, query_ids, floors, _, scores) -> Columns:
    """Build a histogram of each query's scores at or above its floor, with bin width 2**shift.

    The last bin is open-ended. A bin with at least k higher scores in this task alone cannot
    contain the k-th highest score, so it is omitted.
    """
    last_bin = 2**_BIN_BITS
    query_idx, candidate_idx = np.nonzero(scores >= floors[:, None])
    # The difference between two scores may need all 64 bits.
    deltas = (scores[query_idx, candidate_idx] - floors[query_idx]).view(np.uint64)
    bins = np.minimum(deltas >> shift, last_bin).view(np.int64)
    counts = np.bincount(
        query_idx * (last_bin + 1) + bins, minlength=len(floors) * (last_bin + 1)
    )
    counts = counts.reshape(-1, last_bin + 1)
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bins = np.nonzero((counts > 0) & (counts_above < k))
    return (
        query_ids[query_idx],
        floors[query_idx] + (bins << shift),
        counts[query_idx, bins],
    )


def _select_top_scores(k: int, query_ids, floors, ids, scores) -> Columns:
    """Select the scores above each query's k-th highest, plus up to k ties with the smallest ids."""
    is_tied = scores == floors[:, None]
    query_idx, candidate_idx = np.nonzero(
        (scores > floors[:, None]) | is_tied & (is_tied.cumsum(axis=1) <= k)
    )
    return query_ids[query_idx], ids[candidate_idx], scores[query_idx, candidate_idx]

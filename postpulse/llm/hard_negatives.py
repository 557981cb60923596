"""Mine (anchor, positive, hard negative) triplets for training embedding models.

Rows are partitioned by id into shards of bounded size, so neither a frequent label nor a dense index
cell can skew a task. Each shard is an inverted multi-index over the same two codebooks (see
`multi_index`) and returns its local top-k rows, which Spark merges into the global top-k. A first
search finds the positives, whose scores define the score ranges of a second search for negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.multi_index import MultiIndex, TopKAccumulator, fit_codebooks
from postpulse.llm.tasks import Columns, low_footprint_execution
from postpulse.llm.vectors import (
    NO_SCORE,
    SATURATED_SCORE,
    as_matrix,
    drop_incomplete_vectors,
    map_block_pairs,
    require_unsaturated_scores,
)
from postpulse.storage.workspace import materialize

_ANCHOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class IndexOptions:
    """Index tuning options. They affect how many rows are scored, but never the result.

    Each codebook has `words` codewords, fitted on a deterministic sample of at most `sample_rows`
    rows. A task holds about `block_values` vector components each for indexed rows and for anchors.
    """

    words: int = 16
    sample_rows: int = 4096
    block_values: int = 1 << 21


@dataclass(frozen=True)
class LabelledIndex:
    """Materialized rows of `vec_id`, `label` and `vector`, with the codebooks that index them."""

    rows: DataFrame
    n_rows: int
    block_rows: int
    codebooks: list[np.ndarray]

    @classmethod
    def of(
        cls, vectors: DataFrame, options: IndexOptions = IndexOptions()
    ) -> "LabelledIndex":
        """Index all rows that have an id, a label and an integer vector without nulls.

        Rows are deduplicated by id, keeping the smallest vector and then the smallest label. Short
        vectors are zero-padded, and other columns are ignored.
        """
        valid_rows = drop_incomplete_vectors(vectors).filter(F.isnotnull("label"))
        deduplicated = valid_rows.groupBy("vec_id").agg(
            F.min(F.struct("vector", "label")).alias("least")
        )
        rows = materialize(deduplicated.select("vec_id", "least.*"))
        n_rows, dim = rows.selectExpr(
            "count(*)", "greatest(max(size(vector)), 2)"
        ).first()
        block_rows = max(options.block_values // dim, 1)
        sample = rows.orderBy(F.xxhash64("vec_id")).limit(
            min(options.sample_rows, block_rows)
        )
        codebooks = fit_codebooks(
            as_matrix(sample.toArrow()["vector"], dim), options.words
        )
        return cls(rows, n_rows, block_rows, codebooks)

    def search(self, score_ranges: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top `k` rows per anchor and score range, excluding the anchor itself.

        `same_label` selects rows with the anchor's label if true, or with any other label if false.
        `score_ranges` has the anchor's `vec_id` and its range bounds in the arrays `lows` and `highs`.
        The result has `anchor_id`, `window` (the range index), `rank`, `vec_id` and `score`.
        """
        anchors = materialize(self.rows.join(score_ranges, "vec_id"))
        codebooks = self.codebooks
        candidates = map_block_pairs(
            anchors,
            self.rows,
            (
                anchors.count() // self.block_rows + 1,
                self.n_rows // self.block_rows + 1,
            ),
            lambda block, shard: _search_shard(block, shard, codebooks, k, same_label),
            "anchor_id bigint, window int, vec_id bigint, score bigint",
        )
        rank_window = Window.partitionBy("anchor_id", "window").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return require_unsaturated_scores(
            materialize(ranked.filter(F.col("rank") <= k))
        )


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Find positives and hard negatives for the rows of `vectors` whose `vec_id` is in `anchors`.

    Rows are ranked by descending inner product with the anchor, with ties broken by smaller id. An
    anchor's positives are the top other rows with the same label. A positive's negatives are the top
    rows with a different label that score within `percent_range` of its score, inclusive.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`, identical to a brute-force search. If fewer rows qualify than requested, all
    are returned, and empty input gives empty output. See `LabelledIndex.of` for which rows are used.
    Raises `PostpulseError` if the score of a selected row overflows 64 bits.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("ask for at least one positive and one negative")
    with low_footprint_execution(vectors.sparkSession):
        index = LabelledIndex.of(vectors, options)
        unbounded_ranges = anchors.selectExpr(
            "vec_id",
            f"array({-SATURATED_SCORE}) AS lows",
            f"array({SATURATED_SCORE}) AS highs",
        )
        positives = index.search(
            unbounded_ranges.distinct(), n_positives, same_label=True
        )
        negatives = index.search(
            _negative_score_ranges(positives, percent_range),
            n_negatives,
            same_label=False,
        )

    keyed_positives = positives.selectExpr(
        "anchor_id",
        "rank - 1 AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return negatives.join(keyed_positives, ["anchor_id", "window"]).selectExpr(
        *("anchor_id", "positive_id", "rank", "vec_id AS negative_id"),
        *("positive_score", "score AS negative_score"),
    )


def _negative_score_ranges(
    positives: DataFrame, percent_range: tuple[int, int]
) -> DataFrame:
    """Compute each anchor's integer score ranges for negatives, one per positive in rank order."""

    def build_bound_sql(rounding: str, percent: int) -> str:
        bound = f"{rounding}(cast(score AS decimal(20)) * {percent:d} * 0.01BD)"
        return (
            f"bigint(least(greatest({bound}, {-SATURATED_SCORE}), {SATURATED_SCORE}))"
        )

    low = build_bound_sql("ceil", percent_range[0])
    high = build_bound_sql("floor", percent_range[1])
    ranges = F.sort_array(
        F.collect_list(F.expr(f"struct(rank, {low} AS low, {high} AS high)"))
    )
    return positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        ranges["low"].alias("lows"), ranges["high"].alias("highs")
    )


def _search_shard(
    anchors: pa.Table,
    shard: pa.Table,
    codebooks: list[np.ndarray],
    k: int,
    same_label: bool,
) -> Iterator[Columns]:
    shard = shard.sort_by("vec_id")
    dim = sum(codebook.shape[1] for codebook in codebooks)
    index = MultiIndex.of(as_matrix(shard["vector"], dim), codebooks)
    ids = shard["vec_id"].to_numpy()
    unique_labels = shard["label"].unique()
    labels = pc.index_in(shard["label"], unique_labels).to_numpy()

    def search_batch(batch: pa.RecordBatch) -> Columns:
        anchor_ids = batch["vec_id"].to_numpy()
        anchor_labels = (
            pc.index_in(batch["label"], unique_labels).fill_null(-1).to_numpy()
        )

        def is_eligible(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
            labels_match = anchor_labels[queries, None] == labels[rows]
            return (
                labels_match & (anchor_ids[queries, None] != ids[rows])
                if same_label
                else ~labels_match
            )

        n_ranges = pc.list_value_length(batch["lows"]).to_numpy()
        lows, highs = (
            as_matrix(batch[name], n_ranges.max()) for name in ("lows", "highs")
        )
        highs[np.arange(n_ranges.max()) >= n_ranges[:, None]] = NO_SCORE
        top_k = TopKAccumulator(lows, highs, k)
        index.search(as_matrix(batch["vector"], dim), top_k, is_eligible)
        hits = anchor_idx, range_idx, _ = np.nonzero(top_k.scores != NO_SCORE)
        return (
            anchor_ids[anchor_idx],
            range_idx,
            ids[top_k.rows[hits]],
            top_k.scores[hits],
        )

    return map(search_batch, anchors.to_batches(_ANCHOR_BATCH_SIZE))

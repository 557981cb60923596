"""An inverted multi-index (Babenko and Lempitsky, 2012) with exact search.

Each vector is split into two subvectors, and each is assigned to the nearest centroid in its own
codebook. The pair of centroids identifies the vector's cell. A centroid's radius is the distance to
its farthest assigned subvector, so a query's score on a subvector is at most its score on the
centroid plus the query subvector's norm times the radius. A cell's upper bound is the sum of these
two bounds. Cells are probed in descending order of bound until none can change the result.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np

from postpulse.llm.arrays import lengths_to_offsets, run_offsets
from postpulse.llm.vectors import NO_SCORE, SATURATED_SCORE, inner_products

_FIT_STEPS = 12
_INITIAL_PROBES = 4
_ROW_BATCH_SIZE = 512

# Pads each radius so that floating-point error cannot invalidate a bound.
_ROUNDING_TOLERANCE = 1e-9

# Takes query indices and row indices, and returns a mask of the pairs that may be returned.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def fit_codebooks(sample: np.ndarray, max_centroids: int) -> list[np.ndarray]:
    """Fit between 1 and `max_centroids` k-means centroids for each half of the sampled vectors."""
    codebooks = []
    for subvectors in _split_subvectors(sample):
        _, unique_indices = np.unique(subvectors, axis=0, return_index=True)
        centroids = (
            subvectors[np.sort(unique_indices)[:max_centroids]]
            if len(subvectors)
            else np.zeros((1, subvectors.shape[1]))
        )
        for _ in range(_FIT_STEPS):
            members = (
                _nearest_centroids(subvectors, centroids)
                == np.arange(len(centroids))[:, None]
            )
            nonempty = members.any(axis=1)
            centroids[nonempty] = (
                members[nonempty]
                @ subvectors
                / members[nonempty].sum(axis=1, keepdims=True)
            )
        codebooks.append(centroids)
    return codebooks


def multi_sequence(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield all (i, j) by descending `first[i] + second[j]`. The heap holds only the frontier."""
    rows = np.argsort(-first).tolist()
    columns = np.argsort(-second).tolist()
    row_costs = (-first[rows]).tolist()
    column_costs = (-second[columns]).tolist()
    frontier = [(row_costs[0] + column_costs[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i], columns[j]
        if j + 1 < len(column_costs):
            heapq.heappush(frontier, (row_costs[i] + column_costs[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(row_costs):
            heapq.heappush(frontier, (row_costs[i + 1] + column_costs[0], i + 1, 0))


class TopKAccumulator:
    """Tracks the top `k` rows per query and score range. Ties go to the lower row index.

    `lows` and `highs` are inclusive bounds, with one row per query and one column per range.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self.scores = np.full((*lows.shape, k), NO_SCORE)
        self.rows = np.zeros_like(self.scores)
        self.highs = np.where(lows <= highs, highs, NO_SCORE)
        self.bars = np.where(lows <= highs, lows, SATURATED_SCORE)

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge a score matrix into the top k, and raise the admission thresholds in `bars`."""
        meets_threshold = scores.max(axis=1)[:, None] >= self.bars[queries]
        query_idx, range_idx = np.nonzero(meets_threshold)
        idx = (queries[query_idx], range_idx)
        scores = scores[query_idx]
        in_range = (scores >= self.bars[idx][:, None]) & (
            scores <= self.highs[idx][:, None]
        )
        scores = np.hstack([self.scores[idx], np.where(in_range, scores, NO_SCORE)])
        rows = np.hstack([self.rows[idx], np.broadcast_to(rows, in_range.shape)])
        top_idx = np.lexsort([rows, ~scores])[:, : self.scores.shape[-1]]
        self.scores[idx] = np.take_along_axis(scores, top_idx, axis=1)
        self.rows[idx] = np.take_along_axis(rows, top_idx, axis=1)
        self.bars[idx] = np.maximum(self.bars[idx], self.scores[idx][:, -1])


@dataclass(frozen=True)
class MultiIndex:
    """Inverted lists by cell: the row indices of cell c are `listed[offsets[c]:offsets[c + 1]]`."""

    vectors: np.ndarray
    codebooks: list[np.ndarray]
    radii: list[np.ndarray]
    listed: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, codebooks: list[np.ndarray]) -> "MultiIndex":
        """Build the index. Radii are computed from `vectors`, so search is exact for any codebooks."""
        codes, radii = [], []
        for subvectors, centroids in zip(_split_subvectors(vectors), codebooks):
            codes.append(code := _nearest_centroids(subvectors, centroids))
            radius = np.zeros(len(centroids))
            np.maximum.at(
                radius, code, np.linalg.norm(subvectors - centroids[code], axis=1)
            )
            radii.append(
                radius
                + _ROUNDING_TOLERANCE * (radius + np.linalg.norm(centroids, axis=1))
            )
        shape = tuple(map(len, codebooks))
        cells = np.ravel_multi_index(codes, shape)
        offsets = lengths_to_offsets(np.bincount(cells, minlength=np.prod(shape)))
        return cls(vectors, codebooks, radii, np.argsort(cells, kind="stable"), offsets)

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKAccumulator,
        candidate_filter: CandidateFilter,
    ) -> None:
        """Populate `top_k`. A query stops once its upper bound is below every range's threshold.

        Each query has its own heap, but queries advance in rounds so that a single matrix product
        scores a cell for all the queries that probe it.
        """
        (first_low, first_high), (second_low, second_high) = self._bounds(queries)
        probe_orders = list(map(multi_sequence, first_high, second_high))
        active, n_probes, n_remaining = (
            np.arange(len(queries)),
            _INITIAL_PROBES,
            len(self.offsets) - 1,
        )
        while len(active) and n_remaining > 0:
            probes = np.array(
                [list(islice(probe_orders[query], n_probes)) for query in active]
            )
            query, first, second = active[:, None], probes[..., 0], probes[..., 1]
            upper = np.maximum(
                first_high[query, first] + second_high[query, second], -SATURATED_SCORE
            )
            lower = np.minimum(
                first_low[query, first] + second_low[query, second], SATURATED_SCORE
            )
            meets_threshold = upper[..., None] >= top_k.bars[query]
            should_scan = (
                meets_threshold & (lower[..., None] <= top_k.highs[query])
            ).any(axis=-1)
            cells = first * len(self.codebooks[1]) + second
            self._visit(
                active[np.nonzero(should_scan)[0]],
                cells[should_scan],
                queries,
                top_k,
                candidate_filter,
            )

            finished = upper[:, -1] < top_k.bars[active].min(axis=1)
            active, n_probes, n_remaining = (
                active[~finished],
                2 * n_probes,
                n_remaining - n_probes,
            )

    def _bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each subspace, yield the lower and upper score bounds per query and centroid."""
        for subvectors, centroids, radius in zip(
            _split_subvectors(queries), self.codebooks, self.radii
        ):
            centroid_scores = subvectors @ centroids.T
            margin = np.outer(np.linalg.norm(subvectors, axis=1), radius)
            yield centroid_scores - margin, centroid_scores + margin

    def _visit(
        self,
        query_indices: np.ndarray,
        cells: np.ndarray,
        queries: np.ndarray,
        top_k: TopKAccumulator,
        candidate_filter: CandidateFilter,
    ) -> None:
        by_cell = np.argsort(cells, kind="stable")
        for start, stop in pairwise(run_offsets(cells[by_cell])):
            cell = cells[by_cell[start]]
            cell_queries = query_indices[by_cell[start:stop]]
            members = self.listed[self.offsets[cell] : self.offsets[cell + 1]]
            for batch_start in range(0, len(members), _ROW_BATCH_SIZE):
                rows = members[batch_start : batch_start + _ROW_BATCH_SIZE]
                scores = inner_products(queries[cell_queries], self.vectors[rows])
                top_k.offer(
                    cell_queries,
                    rows,
                    np.where(candidate_filter(cell_queries, rows), scores, NO_SCORE),
                )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(np.float64), 2, axis=1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        points @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
    )

"""K-squared trees (Brisaboa, Ladra and Navarro, 2009) with k = 2, for comparing sparse rows.

A wide matrix is split into square tiles, each recursively divided into quadrants down to small
leaves. Each level stores four bits per node, marking the non-empty quadrants. Only those have
nodes on the next level, where a node's index is the number of set bits before its own (its rank).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

LEAF_SIDE = 4

_EMPTY = -1
_LEAF_PAIR_BATCH_SIZE = 1 << 13

Distance = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Quadtree:
    """A sparse matrix of positive integers. Missing cells take their row's value in `defaults`."""

    squares: int
    levels: list[np.ndarray]
    leaves: np.ndarray
    defaults: np.ndarray

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        defaults: np.ndarray,
        shape: tuple[int, int],
    ) -> "Quadtree":
        """Build a tree from cells in COO format. Trees with the same `shape` can be compared."""
        side = max(1 << (shape[0] - 1).bit_length(), LEAF_SIDE)
        n_nodes = n_tiles = -(-shape[1] // side)
        nodes = columns.astype(np.int64) // side
        levels = []
        while side > LEAF_SIDE:
            side //= 2
            quadrants = 4 * nodes + 2 * (rows // side % 2) + columns // side % 2
            levels.append(bits := np.bincount(quadrants, minlength=4 * n_nodes) > 0)
            nodes = bits.cumsum()[quadrants] - 1
            n_nodes = bits.sum()
        # An extra all-zero sentinel leaf represents every empty quadrant.
        leaves = np.zeros((n_nodes + 1, LEAF_SIDE, LEAF_SIDE), np.int64)
        leaves[nodes, rows % LEAF_SIDE, columns % LEAF_SIDE] = values
        return cls(n_tiles, levels, leaves, defaults)

    @property
    def side(self) -> int:
        """The side length of one square tile."""
        return LEAF_SIDE << len(self.levels)

    @property
    def width(self) -> int:
        """The number of columns, including padding in the last tile."""
        return self.squares * self.side

    @cached_property
    def children(self) -> list[np.ndarray]:
        """Child nodes per level, indexed by [node, row half, column half]; `_EMPTY` maps to itself."""
        level_ranks = (
            np.where(bits, bits.cumsum() - 1, _EMPTY) for bits in self.levels
        )
        return [
            np.append(ranks, [_EMPTY] * 4).reshape(-1, 2, 2) for ranks in level_ranks
        ]

    def filled(self, leaf_ids: np.ndarray, row_blocks: np.ndarray) -> np.ndarray:
        """Return the given leaves, filling missing cells with the defaults of each row block."""
        defaults = np.resize(self.defaults, self.side).reshape(-1, LEAF_SIDE, 1)
        cells = self.leaves[leaf_ids]
        return np.where(cells > 0, cells, defaults[row_blocks])


def row_distances(left: Quadtree, right: Quadtree, distance: Distance) -> np.ndarray:
    """Compute pairwise distances between rows of `left` and `right`, summed over all columns.

    The trees are traversed together, pairing nodes that cover the same columns. If both nodes are
    empty, the pair contributes its width times the `distance` between the row defaults.
    """
    side, n_blocks = left.side, left.side // LEAF_SIDE
    totals = np.zeros((n_blocks, n_blocks, LEAF_SIDE, LEAF_SIDE), np.int64)
    empty_column_counts = np.zeros((side, side), np.int64)
    batch_size = max(_LEAF_PAIR_BATCH_SIZE // n_blocks**3, 1)
    for batch_start in range(0, left.squares, batch_size):
        tiles = np.arange(batch_start, min(batch_start + batch_size, left.squares))
        left_leaves, right_leaves, left_block, right_block = _find_leaf_pairs(
            left, right, tiles, empty_column_counts
        )
        cells = (
            left.filled(left_leaves, left_block)[:, :, None],
            right.filled(right_leaves, right_block)[:, None],
        )
        np.add.at(totals, (left_block, right_block), distance(*cells).sum(axis=-1))
    unpadded = np.s_[: len(left.defaults), : len(right.defaults)]
    default_distances = distance(left.defaults[:, None], right.defaults)
    return (
        totals.swapaxes(1, 2).reshape(side, side)[unpadded]
        + empty_column_counts[unpadded] * default_distances
    )


def _find_leaf_pairs(
    left: Quadtree, right: Quadtree, tiles: np.ndarray, empty_column_counts: np.ndarray
) -> np.ndarray:
    """Return the leaf pairs with at least one non-empty leaf, along with their row blocks.

    The widths of pairs where both nodes are empty are added to `empty_column_counts` in place.
    """
    left_half, right_half, column_half = np.indices((2, 2, 2)).reshape(3, -1, 1)
    pairs = np.stack([tiles, tiles, 0 * tiles, 0 * tiles])
    size = left.side
    for left_children, right_children in zip(
        left.children, right.children, strict=True
    ):
        size //= 2
        left_nodes = left_children[pairs[0], left_half, column_half]
        right_nodes = right_children[pairs[1], right_half, column_half]
        left_block = 2 * pairs[2] + left_half
        right_block = 2 * pairs[3] + right_half
        in_bounds = (left_block * size < len(left.defaults)) & (
            right_block * size < len(right.defaults)
        )
        both_empty = (left_nodes == _EMPTY) & (right_nodes == _EMPTY)

        n_blocks = left.side // size
        n_skipped = np.bincount(
            (left_block * n_blocks + right_block)[both_empty], minlength=n_blocks**2
        )
        counts_by_block = empty_column_counts.reshape(n_blocks, size, n_blocks, size)
        counts_by_block += size * n_skipped.reshape(n_blocks, 1, n_blocks, 1)
        pairs = np.stack([left_nodes, right_nodes, left_block, right_block])[
            :, in_bounds & ~both_empty
        ]
    return pairs

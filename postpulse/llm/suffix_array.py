"""Find maximal repeats in byte strings using an enhanced suffix array.

Suffixes with a common prefix form a longest common prefix (LCP) interval of the suffix array. These
intervals nest into a tree that can be built in one stack-based scan (Abouelhoda, Kurtz and
Ohlebusch, 2004). Every interval's prefix is right-maximal. It is a maximal repeat if it is also
left-maximal, meaning that its occurrences are not all preceded by the same byte.
"""

from dataclasses import dataclass

import numpy as np

from postpulse.llm.arrays import Ragged, lengths_to_offsets


class SuffixArray:
    """Suffix array for a sequence of small integers that ends with a unique sentinel.

    Built by generalized prefix doubling: each round ranks the suffixes by a prefix several times
    longer than before. The ranks of every round are retained to answer LCP queries in a few lookups.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        ranks = symbols.astype(np.uint32)
        depth = 1
        positions = np.arange(size, dtype=np.uint64)
        position_bits = size.bit_length()
        self._levels = [(depth, ranks)]
        max_rank = int(ranks.max())
        while depth == 1 or max_rank < size - 1:
            rank_bits = max(max_rank.bit_length(), 1)
            ranks_per_key = (64 - position_bits) // rank_bits
            keys = ranks.astype(np.uint64)
            next_depth = depth * max(ranks_per_key, 2)
            for offset in range(depth, next_depth, depth):
                keys <<= np.uint64(rank_bits)
                keys[:-offset] |= ranks[offset:]
            if ranks_per_key >= 2:
                # Packing the position into the key and sorting is several times faster than argsort.
                keys <<= np.uint64(position_bits)
                keys |= positions
                keys.sort()
                self.order = keys.view(np.int64) & (2**position_bits - 1)
                keys >>= np.uint64(position_bits)
            else:
                self.order = np.argsort(keys)
                keys = keys[self.order]
            sorted_ranks = np.zeros(size, np.uint32)
            np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32, out=sorted_ranks[1:])
            ranks = np.empty_like(sorted_ranks)
            depth = next_depth
            max_rank = int(sorted_ranks[-1])
            ranks[self.order] = sorted_ranks
            self._levels.append((depth, ranks))

    def share_with_next(self, length: int) -> np.ndarray:
        """Return whether each pair of adjacent sorted suffixes shares its first `length` symbols."""
        depth, ranks = next(
            level for level in reversed(self._levels) if level[0] <= length
        )
        shares_prefix = np.ones(len(self.order) - 1, bool)
        for offset in [*range(0, length - depth, depth), length - depth]:
            offset_ranks = ranks.take(self.order + offset, mode="clip")
            shares_prefix &= offset_ranks[1:] == offset_ranks[:-1]
        return shares_prefix

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of distinct suffixes."""
        lengths = np.zeros(len(left), np.int64)
        for depth, ranks in reversed(self._levels[:-1]):
            pairs = np.arange(len(left))
            while len(pairs):
                matched_lengths = lengths[pairs]
                pairs = pairs[
                    ranks[left[pairs] + matched_lengths]
                    == ranks[right[pairs] + matched_lengths]
                ]
                lengths[pairs] += depth
        return lengths


@dataclass(frozen=True)
class RepeatTree:
    """Tree of maximal repeats, where a repeat's parent is the longest repeat that is its prefix.

    `segment` and `offset` locate the occurrences in suffix order, and `innermost` is the index of
    the longest repeat at each. Repeat r has the occurrences `first[r]:last[r]`. Repeat 0 is the
    empty root.
    """

    segment: np.ndarray
    offset: np.ndarray
    innermost: np.ndarray
    length: np.ndarray
    first: np.ndarray
    last: np.ndarray
    parent: np.ndarray

    def longest_seen_earlier(self, owners: np.ndarray) -> np.ndarray:
        """Return, per occurrence, the length of the longest repeat shared with a lower owner id."""
        owner = owners[self.segment]
        min_owner = np.full(len(self.length), np.iinfo(np.int64).max)
        np.minimum.at(min_owner, self.innermost, owner)
        ancestor = self.parent
        while ancestor.any():
            np.minimum.at(min_owner, ancestor, min_owner.copy())
            ancestor = ancestor[ancestor]
        lower_owner_ancestor = self.parent[
            _find_stop_ancestors(self.parent, min_owner[self.parent] == min_owner)
        ]
        node = self.innermost
        return self.length[
            np.where(min_owner[node] < owner, node, lower_owner_ancestor[node])
        ]


def maximal_repeats(segments: Ragged, min_length: int) -> RepeatTree:
    """Find the maximal repeats of at least `min_length` bytes. None crosses a segment boundary."""
    # Terminate each segment with a unique sentinel.
    sentinels = 256 + np.arange(len(segments))
    symbols = np.insert(
        segments.values.astype(np.int32), segments.offsets[1:], sentinels
    )
    suffixes = SuffixArray(symbols)
    matches_next = suffixes.share_with_next(min_length)
    preceding = symbols[suffixes.order - 1]

    # Prune intervals whose suffixes all follow the same byte, as they contain no maximal repeat.
    outermost = lengths_to_offsets(~matches_next)
    is_left_diverse = np.zeros(len(symbols), bool)
    is_left_diverse[outermost[1:][matches_next & (preceding[1:] != preceding[:-1])]] = (
        True
    )
    candidates = np.flatnonzero(is_left_diverse[outermost])
    starts = suffixes.order[candidates]
    preceding = preceding[candidates]
    match_indices = np.flatnonzero(np.append(matches_next, False)[candidates])
    lcp = np.zeros(len(candidates), np.int64)
    lcp[match_indices] = suffixes.common_prefix(
        starts[match_indices], starts[match_indices + 1]
    )

    innermost, (length, first, last, parent) = scan_intervals(lcp.tolist())
    change_counts = lengths_to_offsets(preceding[1:] != preceding[:-1])
    is_maximal = np.append(True, change_counts[last[1:] - 1] > change_counts[first[1:]])
    repeat_ids = (np.cumsum(is_maximal) - 1)[_find_stop_ancestors(parent, ~is_maximal)]
    segment_starts = segments.starts + np.arange(len(segments))
    segment = np.searchsorted(segment_starts, starts, "right") - 1
    return RepeatTree(
        segment,
        starts - segment_starts[segment],
        repeat_ids[innermost],
        *(column[is_maximal] for column in (length, first, last, repeat_ids[parent])),
    )


def scan_intervals(lcp_with_next: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's innermost LCP interval, and the intervals' lengths, bounds and parents."""
    root = [0, 0, len(lcp_with_next), 0]
    intervals, stack, innermost = [root], [(0, 0)], []

    def push(length: int, first: int) -> None:
        stack.append((length, len(intervals)))
        intervals.append([length, first, 0, 0])

    for suffix, lcp in enumerate(lcp_with_next):
        if lcp > stack[-1][0]:
            push(lcp, suffix)
        innermost.append(stack[-1][1])
        while lcp < stack[-1][0]:
            closed_interval = intervals[stack.pop()[1]]
            if lcp > stack[-1][0]:
                push(lcp, closed_interval[1])
            closed_interval[2:] = suffix + 1, stack[-1][1]
    return np.array(innermost, np.int64), np.array(intervals).T


def _find_stop_ancestors(parent: np.ndarray, skip_mask: np.ndarray) -> np.ndarray:
    """Return each node's nearest ancestor, including itself, for which `skip_mask` is false."""
    target = np.where(skip_mask, parent, np.arange(len(parent)))
    while ((next_target := target[target]) != target).any():
        target = next_target
    return target

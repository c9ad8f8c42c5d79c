"""An enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004) as plain NumPy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from labelgraph.llm import arrays


class ChildIntervals(NamedTuple):
    """Child intervals `[start, end)` and their parent LCP intervals `[left, right)`.

    The suffixes in an LCP interval share a prefix of `depth` symbols. Those in a child interval
    also share the next symbol.
    """

    depth: np.ndarray
    left: np.ndarray
    right: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _find_last_below(
    values: np.ndarray, positions: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Find the last index at or before each position whose value is below the matching limit.

    Such an index must exist. Positions that do not match directly are resolved by recursing on
    pairwise minima.
    """
    result = positions.copy()
    unresolved = np.flatnonzero(values[positions] >= limits)
    if len(unresolved):
        minima = np.minimum(values[:-1:2], values[1::2])
        right = (
            2
            * _find_last_below(
                minima, (positions[unresolved] - 1) >> 1, limits[unresolved]
            )
            + 1
        )
        result[unresolved] = right - (values[right] >= limits[unresolved])
    return result


def _find_first_below(
    values: np.ndarray, positions: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    last = len(values) - 1
    return last - _find_last_below(values[::-1], last - positions, limits)


class SuffixArray:
    """Suffix array of an integer sequence, which must end with a unique sentinel.

    `order` lists the sorted suffixes and `rank` is its inverse. Construction uses prefix doubling
    and re-sorts only the suffixes that are still tied. `names[k]` is equal at positions whose next
    2 ** k symbols are equal.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.order = np.arange(size)
        self.rank = np.zeros(size, np.int32)
        self.names = []
        tied, keys = np.arange(size), symbols
        while len(tied):
            key_order = np.argsort(keys)
            self.order[tied] = suffixes = self.order[tied[key_order]]
            run_starts = arrays.run_starts(keys[key_order])
            run_lengths = np.diff(run_starts, append=len(tied))
            self.rank = self.rank.copy()
            self.rank[suffixes] = np.repeat(tied[run_starts], run_lengths)
            still_tied = np.repeat(run_lengths > 1, run_lengths)
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            rank_pairs = self.rank[suffixes], self.rank[suffixes + 2 ** len(self.names)]
            keys = rank_pairs[0].astype(np.int64) * size + rank_pairs[1]
            self.names.append(self.rank)

    def agreement(
        self, a: np.ndarray, b: np.ndarray, backwards: bool = False, level: int = 0
    ) -> np.ndarray:
        """Return the longest common extension (LCE) length for each pair of distinct positions.

        With `backwards`, compare the symbols before the positions instead. Lengths are rounded
        down to a multiple of 2 ** level.
        """

        def blocks_match(
            pairs: np.ndarray | slice, matched_len: np.ndarray | int
        ) -> np.ndarray:
            # A block that wraps around contains the sentinel, so it cannot match another block.
            offset = -matched_len - 2**level if backwards else matched_len
            a_ranks, b_ranks = (
                self.names[level].take(x[pairs] + offset, mode="wrap") for x in (a, b)
            )
            return a_ranks == b_ranks

        lengths = np.zeros(len(a), np.int64)
        matches = np.flatnonzero(blocks_match(slice(None), 0))
        if len(matches):
            matched_len = self.agreement(a[matches], b[matches], backwards, level + 1)
            lengths[matches] = (
                matched_len + blocks_match(matches, matched_len) * 2**level
            )
        return lengths

    def lcp(self) -> np.ndarray:
        """Return the longest common prefix (LCP) array for `order`, with a zero at each end."""
        return np.concatenate(
            [[0], self.agreement(self.order[:-1], self.order[1:]), [0]]
        )

    def smaller_children(self) -> ChildIntervals:
        """Return the children of each LCP interval, excluding its largest child.

        Each is at most half the size of its parent, so a suffix appears in O(log n) of them.
        """
        lcp = self.lcp()
        splits = np.flatnonzero(lcp)
        depth = lcp[splits]
        left = _find_last_below(lcp, splits - 1, depth)
        right = _find_first_below(lcp, splits + 1, depth)
        first_split = _find_first_below(lcp, left + 1, depth + 1)
        # Every split point starts a child, and an interval's first split point also ends one.
        first_indices = np.flatnonzero(first_split == splits)
        split_idx = np.concatenate([np.arange(len(splits)), first_indices])
        start = np.concatenate([splits, left[first_indices]])
        end = np.concatenate(
            [_find_first_below(lcp, splits + 1, depth + 1), splits[first_indices]]
        )
        weight = (end - start) * len(lcp) + start
        max_weight = np.zeros_like(lcp)
        np.maximum.at(max_weight, first_split[split_idx], weight)
        smaller = weight < max_weight[first_split[split_idx]]
        split_idx = split_idx[smaller]
        return ChildIntervals(
            depth[split_idx],
            left[split_idx],
            right[split_idx],
            start[smaller],
            end[smaller],
        )

"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantized to a level on a logarithmic scale, and its key is inserted once for every
level up to that one. A lookup probes successive levels until the first miss. Levels are therefore
never underestimated, and the probability of an overestimate decays geometrically with its size.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np

from labelgraph.llm import arrays

# All bits of an entry share one 64-bit word, so each probe needs a single memory read.
BITS_PER_PROBE = 5
# A key's upper 32 bits select its filter shard, and only the lower 32 bits are hashed within it.
# At roughly a million keys per shard, this adds about one false positive per 2,000 probes.
LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# The minimum count for each level, starting at level 1: 1, 2, 3, 5, 8, 12, 18 and so on.
LEVEL_LOWER_BOUNDS = np.array(
    list(accumulate(range(90), lambda c, _: c + (c + 1) // 2, initial=1))
)
# The estimated count for each level, starting at level 0: the midpoint of its range.
LEVEL_MIDPOINTS = np.concatenate(
    [[0], (LEVEL_LOWER_BOUNDS[:-1] + LEVEL_LOWER_BOUNDS[1:] - 1) / 2]
)


def quantize(counts: np.ndarray) -> np.ndarray:
    """Return the quantization level of each count."""
    return LEVEL_LOWER_BOUNDS.searchsorted(counts, side="right")


def _entries(
    keys: np.ndarray, level: int, n_words: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word index and bitmask for each key at the given level."""
    hashes = arrays.draw(keys & LOW_32_BITS_MASK, level)
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * BITS_PER_PROBE, 6):
        masks |= np.uint64(1) << ((hashes >> shift) & np.uint64(63))
    return arrays.below(hashes, n_words), masks


def build(keys: np.ndarray, counts: np.ndarray, bits_per_entry: int) -> np.ndarray:
    """Build a filter for distinct keys, sized by entry count for a constant false positive rate."""
    levels = quantize(counts)
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_entries(keys, level, len(words)))
    return words


def read_levels(
    words: np.ndarray, shard_offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in concatenated filter shards delimited by `shard_offsets`.

    The key space is range-partitioned evenly across the shards.
    """
    shards = arrays.below(keys, len(shard_offsets) - 1)
    starts = shard_offsets[shards]
    sizes = np.diff(shard_offsets).astype(np.uint64)[shards]
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for level in range(len(LEVEL_MIDPOINTS) - 1):
        word_indices, masks = _entries(keys[active], level, sizes[active])
        active = active[words[starts[active] + word_indices] & masks == masks]
        if len(active) == 0:
            break
        levels[active] = level + 1
    return levels

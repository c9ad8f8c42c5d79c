"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelgraph.llm import arrays

EMPTY_SLOT = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    is a single shingle, and a text without words has none.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    # Pad each text with empty words so that shingles never cross text boundaries.
    starts = arrays.offsets(words.per_text + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[np.arange(len(words.index)) + width * words.owners()] = words.hashes()
    shingles = padded
    for shift in range(1, width):
        shingles = arrays.mix(shingles[:-1]) + padded[shift:]
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    ordered = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [hashes[arrays.run_starts(hashes)] for hashes in ordered]


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a signature matrix with one row of `size` slots per set.

    Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element generates its own permutation of the slots and gives the `rank`-th slot the
    candidate value `rank + fraction`; each slot keeps its minimum. An element's candidates have
    distinct ranks, so minima are spread across elements more evenly than in plain MinHash, which
    lowers the variance. Ranks are processed in ascending order, so a set is finished as soon as
    all its slots are filled.
    """
    signature_matrix = np.full((len(sets), size), EMPTY_SLOT)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    swaps = np.zeros((0, len(elements)), np.int16)
    for rank in range(size):
        random_bits = arrays.draw(elements, rank)
        swap_targets = (rank + arrays.below(random_bits, size - rank)).astype(np.int16)
        # Undo the earlier Fisher-Yates swaps to find which slot is now at the swap target.
        slots = swap_targets.copy()
        for prev_rank in reversed(range(rank)):
            slots[slots == swaps[prev_rank]] = prev_rank
        candidates = np.uint64(rank << 32) | (random_bits & np.uint64(0xFFFFFFFF))
        np.minimum.at(
            signature_matrix.reshape(-1), set_indices * size + slots, candidates
        )
        unfinished = (signature_matrix == EMPTY_SLOT).any(axis=1)[set_indices]
        if not unfinished.any():
            break
        elements = elements[unfinished]
        set_indices = set_indices[unfinished]
        swaps = np.vstack([swaps, swap_targets]).compress(unfinished, axis=1)
    return signature_matrix


def band_keys(signature_matrix: np.ndarray, bands: int) -> np.ndarray:
    """Hash each signature into one LSH key per band of consecutive values."""
    keys = arrays.draw(np.arange(bands, dtype=np.uint64), 0)
    for values in np.moveaxis(
        signature_matrix.reshape(len(signature_matrix), bands, -1), 2, 0
    ):
        keys = arrays.mix(keys + values)
    return keys

"""Weighted MinHash signatures for a batch of packed bag-of-words vectors."""

import sys

import numpy as np
from pyspark import cloudpickle

from refrain.functions.arrays import Lists, reduce_rows

# Hash up to this many occurrences of a word individually; use geometric skipping for the rest.
MAX_ENUMERATED_OCCURRENCES = 64


def weighted_minhash(words: Lists, counts: np.ndarray, n_hashes: int) -> np.ndarray:
    """Return the minimum hash over all word occurrences, for each bag of words and hash function.

    The probability that two bags match on a signature value equals their weighted Jaccard similarity. Bags must
    not be empty.
    """
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=n_hashes, dtype=np.uint64) | 1
    )
    word_hashes = _mix64(words.values.view(np.uint64))
    capped_counts = np.minimum(counts, MAX_ENUMERATED_OCCURRENCES)
    word_offsets = np.cumsum(capped_counts) - capped_counts
    ordinals = np.arange(1, capped_counts.sum() + 1) - np.repeat(
        word_offsets, capped_counts
    )
    occurrence_hashes = _mix64(
        np.repeat(word_hashes, capped_counts) + ordinals.view(np.uint64)
    )
    bag_offsets = word_offsets[np.searchsorted(words.rows, np.arange(words.n_rows))]
    signatures = _uniform(
        np.stack(
            [
                np.minimum.reduceat(occurrence_hashes * m, bag_offsets)
                for m in multipliers
            ],
            axis=1,
        )
    )

    exceeds_cap = counts > capped_counts
    frequent_words = Lists(
        word_hashes[exceeds_cap], words.rows[exceeds_cap], words.n_rows
    )
    excess_counts = (counts - capped_counts)[exceeds_cap]

    def hash_excess_occurrences(chunk: slice) -> np.ndarray:
        return _min_hash_by_skipping(
            _mix64(frequent_words.values[chunk, None] ^ multipliers),
            excess_counts[chunk],
        )

    reduce_rows(frequent_words, hash_excess_occurrences, np.minimum, signatures)
    return signatures


def _min_hash_by_skipping(states: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the minimum hash over each word's first ``count`` occurrences, in O(log count) steps.

    Skips from one running minimum to the next, as in Gollapudi and Panigrahy, "Exploiting Asymmetry in
    Hierarchical Topic Extraction" (2006): the skip length is geometric, and each new minimum is uniform below the last.
    """
    min_hashes = _uniform(states).ravel()
    active_indices = np.arange(min_hashes.size)
    state = states.ravel()
    remaining = np.repeat(counts - 1.0, states.shape[1])
    while active_indices.size:
        state = _mix64(state)
        remaining = remaining - np.ceil(
            np.log(_uniform(state)) / np.log1p(-min_hashes[active_indices])
        )
        in_range = remaining >= 0
        active_indices = active_indices[in_range]
        state = _mix64(state[in_range])
        remaining = remaining[in_range]
        min_hashes[active_indices] *= _uniform(state)
    return min_hashes.reshape(states.shape)


def _mix64(state: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 multipliers."""
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    return (state ^ (state >> 27)) * 0x94D049BB133111EB


def _uniform(state: np.ndarray) -> np.ndarray:
    """Map 64-bit values to floats in the open interval (0, 1)."""
    return ((state >> 12).view(np.int64) + 0.5) * 2.0**-52


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

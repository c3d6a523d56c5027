"""Vectorized 64-bit hashing of words and sliding word windows over batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from refrain.llm.ragged import Ragged, ranges

# Lookup tables marking which byte values are part of a word.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MULTIPLIERS[0]
    values ^= values >> 27
    values *= MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_words(texts: pa.StringArray, word_bytes: bytes = NOT_WHITE_SPACE) -> Ragged:
    """Lowercase each text and hash its words, where a word is a contiguous run of ``word_bytes``."""
    # Pad with eight spaces to terminate each text's last word and keep 8-byte reads in bounds.
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), " " * 8, "")
    )
    data = padded.values.tobytes()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_blocks)
    offsets = 8 * ranges(1, n_tail_blocks)
    blocks = (
        uint64_view[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    hashes[long_words] += Ragged.of_lengths(
        mix64(blocks + offsets.astype(np.uint64) * GOLDEN_GAMMA), n_tail_blocks
    ).sums(np.uint64)
    return Ragged(
        mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA),
        np.searchsorted(starts, padded.offsets),
    )


def hash_windows(words: Ragged, mask: str) -> Ragged:
    """Hash each sliding window of ``len(mask)`` words, using only the positions where ``mask`` is 1.

    A text shorter than the mask produces a single zero-padded window.
    """
    width, n_texts = len(mask), len(words.offsets) - 1
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position, bit in enumerate(mask):
        if bit == "1":
            hashes += padded[position : position + len(hashes)]
            hashes *= GOLDEN_GAMMA
    counts = np.maximum(words.lengths - width + 1, 1)
    return Ragged.of_lengths(
        hashes[ranges(words.offsets[:-1] + width * np.arange(n_texts), counts)], counts
    )

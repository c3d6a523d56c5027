"""Document-level features that distinguish prose from all-caps, symbol-heavy, navigation and repetitive text."""

import numpy as np
import pyarrow as pa

from refrain.llm.hashing import hash_windows, hash_words
from refrain.llm.ragged import Ragged

BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}

FEATURES = (
    *BYTE_CLASSES,
    "repeated_words",
    "repeated_triples",
    "stuttered_words",
    "word_length",
    "n_words",
)


def extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Return one row of ``FEATURES`` per text: byte-class ratios, repetition ratios and two log-scaled lengths."""
    text_bytes = Ragged.of_bytes(texts)
    words = hash_words(texts)
    n_bytes = np.maximum(text_bytes.lengths, 1)
    n_words = np.maximum(words.lengths, 1)
    histograms = np.array(
        [np.bincount(text_bytes.row(row), minlength=256) for row in range(len(texts))]
    )
    columns = [
        histograms[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in BYTE_CLASSES.values()
    ]
    columns += [
        _count_repeats(words) / n_words,
        _count_repeats(hash_windows(words, "111")) / n_words,
    ]
    columns += [
        _count_repeats(words, adjacent=True) / n_words,
        np.log(n_bytes / n_words),
        np.log1p(words.lengths),
    ]
    return np.column_stack(columns).astype(np.float32)


def _count_repeats(hashes: Ragged, adjacent: bool = False) -> np.ndarray:
    """Count the values in each row that duplicate an earlier one, or only the previous one if ``adjacent``."""
    n_rows = len(hashes.lengths)
    row_bits = n_rows.bit_length()
    packed_keys = (
        hashes.row_numbers.astype(np.uint64) << 64 - row_bits
        | hashes.values >> row_bits
    )
    if not adjacent:
        packed_keys.sort()
    duplicates = packed_keys[1:][packed_keys[1:] == packed_keys[:-1]]
    return np.bincount((duplicates >> 64 - row_bits).view(np.int64), minlength=n_rows)

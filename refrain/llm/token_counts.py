"""Count tokens for a BPE tokenizer with an end-of-word suffix, without materializing the tokens."""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refrain.llm.documents import select_texts
from refrain.llm.ragged import MIB, Ragged, distinct, slice_batches_by_bytes

SLICE_BYTES = 8 * MIB

# Limits for the per-task token count cache: maximum number of words and maximum word length in bytes.
REMEMBERED_WORDS = 500_000
MAX_CACHED_LENGTH = 64

# NFC normalization, whitespace collapsing and lowercasing. None of them operates across whitespace boundaries.
SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Matches contractions, runs of letters, single digits and runs of other non-whitespace characters.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer files encode printable Latin-1 bytes as themselves and all other bytes as characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


class TokenCounter:
    """Token counter built from the merge rules in a ``tokenizer.json`` file. Executors don't need the file."""

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _check_supported(config)
        model = config["model"]
        tokenizer = Tokenizer.from_str(config_json)
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        characters = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )

        self._inner_symbols = [vocab[character] for character in characters]
        self._last_symbols = [vocab[character + suffix] for character in characters]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._products = [vocab[left + right] for left, right in merges]
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._words = regex.compile(WORD_PATTERN)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._remembered: dict[bytes, int] = {}

    def count_texts(self, texts: pa.StringArray) -> np.ndarray:
        """Return the token count of each text, processing each distinct whitespace-delimited chunk only once."""
        chunk_lists = pc.ascii_split_whitespace(texts)
        chunks, chunk_indices = distinct(chunk_lists.flatten())
        counts = np.fromiter(
            map(self._count_chunk, chunks.to_numpy(False)), np.int64, len(chunks)
        )
        return Ragged.of_lengths(
            counts[chunk_indices], chunk_lists.value_lengths()
        ).sums()

    def count_word(self, word: bytes) -> int:
        """Return a word's token count (bytes minus merges), using a heap of pairs and a linked list of symbols."""
        get_rank, n_bytes = self._ranks.get, len(word)
        # The trailing None is a sentinel that never merges. At index -1, it also precedes the first symbol.
        symbols = [
            *map(self._inner_symbols.__getitem__, word[:-1]),
            self._last_symbols[word[-1]],
            None,
        ]
        next_pos = list(range(1, n_bytes + 2))
        prev_pos = list(range(-1, n_bytes))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[right_pos])) != rank:
                continue
            n_merges += 1
            before, after = prev_pos[pos], next_pos[right_pos]
            symbols[pos], symbols[right_pos] = self._products[rank], None
            next_pos[pos], prev_pos[after] = after, pos
            if (rank := get_rank((symbols[before], symbols[pos]))) is not None:
                heappush(heap, (rank, before))
            if (rank := get_rank((symbols[pos], symbols[after]))) is not None:
                heappush(heap, (rank, pos))
        return n_bytes - n_merges

    def _count_chunk(self, chunk: str) -> int:
        parts = self._specials.split(chunk)
        total = len(parts) - 1
        for part in parts:
            for word in self._words_of(part):
                total += self._remembered.get(word) or self._count_new_word(word)
        return total

    def _count_new_word(self, word: bytes) -> int:
        count = self.count_word(word)
        if len(self._remembered) >= REMEMBERED_WORDS:
            self._remembered.clear()
        if len(word) <= MAX_CACHED_LENGTH:
            self._remembered[word] = count
        return count

    def _words_of(self, text: str) -> Iterator[bytes]:
        """Pre-tokenize with a regex for Latin-1, which is stable across Unicode versions, else with the tokenizer."""
        if text.isascii() or max(text) <= "\xff":
            return map(str.encode, self._words.findall(text.lower()))
        words = self._splitter.pre_tokenize_str(self._normalizer.normalize_str(text))
        return (bytes(map(_CHAR_TO_BYTE.get, word)) for word, _ in words)


def count_tokens(
    docs: DataFrame, counter: TokenCounter, limit: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag (``n_tokens > limit``) for each row.

    No special tokens are added, and one that appears in the text counts as a single token. Pairs of equal rank
    merge left to right. Null, empty and blank texts have zero tokens, and long texts are never truncated.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
            n_bytes = Ragged.of_bytes(batch["text"]).lengths
            n_tokens = counter.count_texts(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    counts = select_texts(docs).mapInArrow(
        count_batches, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _check_supported(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    is_supported = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == SUPPORTED_NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": WORD_PATTERN}
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only lower-casing byte-level BPE tokenizers that drop white space are supported"
        )

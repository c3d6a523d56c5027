"""Byte-level BPE encoding and decoding. Neither operation requires a shuffle."""

import base64
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from refrain.llm.documents import select_texts
from refrain.llm.pair_merging import PairTable, merge_pieces
from refrain.llm.ragged import (
    MIB,
    Ragged,
    distinct,
    lengths_to_offsets,
    slice_batches_by_bytes,
)

# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per batch slice. Duplicate words within a slice are encoded only once.
SLICE_BYTES = 4 * MIB

_WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _WHITE_SPACE]
)
_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Vocabulary(NamedTuple):
    """A BPE vocabulary: tokens indexed by rank, ids of the 256 single-byte tokens, and the merge table."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: PairTable

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        return cls(
            pa.array(
                [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
                pa.binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            PairTable.of(*np.array(merges, np.int32).reshape(-1, 3).T),
        )

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one Base64 token and rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document without truncation, returning ``doc_id``, ``n_tokens`` and the token ``ids``.

    ``ids`` is an array, or little-endian int32 bytes if ``packed`` is set. ``round_trip`` adds the same column
    as ``decode`` without starting a second Python worker per task. No special tokens are used.

    Among pairs of equal rank, the leftmost merges first. Null and empty texts produce no tokens, duplicate rows
    and null document ids are preserved, other columns are ignored, and empty input produces no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
            ids = encode_texts(batch["text"], vocabulary)
            ids_column = ids.to_binary() if packed else ids.to_lists()
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": ids.lengths, "ids": ids_column}
            )
            yield from (
                _decode_batches(vocabulary.tokens, [encoded])
                if round_trip
                else [encoded]
            )

    schema = (
        f"doc_id bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    return select_texts(docs).mapInArrow(
        encode_batches, f"{schema}, decoded binary" if round_trip else schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column, in array or packed format, into a binary ``decoded`` column.

    Null is treated as an empty sequence, and an out-of-vocabulary id raises an error. All rows and columns
    are preserved, except that an existing ``decoded`` column is replaced.
    """
    df = encoded.drop("decoded")
    decoded_field = StructField("decoded", BinaryType())
    return df.mapInArrow(
        partial(_decode_batches, vocabulary.tokens),
        StructType([*df.schema, decoded_field]),
    )


def encode_texts(texts: pa.StringArray, vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each text. Each distinct chunk is encoded once, and most are a single piece."""
    all_chunks, chunk_offsets = _split_into_chunks(Ragged.of_bytes(texts))
    chunks, inverse_indices = distinct(all_chunks)
    is_word = pc.match_substring_regex(chunks, r"^ ?\pL+$").to_numpy(False)
    words = chunks.filter(is_word)
    pieces = _pretokenize(chunks.filter(~is_word))
    piece_ids = _encode_pieces(pa.concat_arrays([words, pieces.flatten()]), vocabulary)
    chunk_ids = piece_ids.joined(
        np.concatenate([np.arange(len(words)), len(words) + pieces.offsets.to_numpy()])
    )
    positions = (
        np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
    )
    return chunk_ids.take(positions[inverse_indices]).joined(chunk_offsets)


def _split_into_chunks(texts: Ragged) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at boundaries that are detectable from raw bytes and that no ``SPLIT_PATTERN`` match crosses.

    A chunk starts at a space that follows non-whitespace, or at a byte below ``A`` that follows an ASCII letter.
    """
    candidates = np.flatnonzero(texts.values < ord("A"))
    prev = texts.values[candidates - 1]
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[candidates] = (
        _ASCII_LETTER[prev]
        | (texts.values[candidates] == ord(" ")) & ~_MAY_END_WHITE_SPACE[prev]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(texts.values, boundaries).to_binary().view(
        pa.string()
    ), np.searchsorted(boundaries, texts.offsets)


def _pretokenize(chunks: pa.StringArray) -> pa.ListArray:
    """Return the ``SPLIT_PATTERN`` matches in each chunk.

    The ``regex`` module recognizes letters that are newer than tiktoken's Unicode tables. Chunks with recently
    added characters therefore fall back to the slower ``tokenizers`` engine, which matches tiktoken.
    """
    pattern = regex.compile(SPLIT_PATTERN)
    fallback = Split(Regex(SPLIT_PATTERN), "isolated")
    has_new_unicode = pc.match_substring_regex(
        chunks, r"[^\pL\pM\pN\pP\pS\pZ\pC]"
    ).to_numpy(False)
    pieces = (
        (
            [piece for piece, _ in fallback.pre_tokenize_str(chunk)]
            if use_fallback
            else pattern.findall(chunk)
        )
        for chunk, use_fallback in zip(chunks.to_numpy(False), has_new_unicode)
    )
    return pa.array(pieces, pa.list_(pa.string()))


def _encode_pieces(pieces: pa.StringArray, vocabulary: Vocabulary) -> Ragged:
    """Map in-vocabulary pieces directly to their token id, and apply BPE merges to the bytes of the rest."""
    data = Ragged.of_bytes(pieces)
    token_ids = (
        pc.index_in(pieces.view(pa.binary()), vocabulary.tokens)
        .fill_null(-1)
        .to_numpy()
    )
    is_token = token_ids >= 0
    symbols = vocabulary.byte_ids[data.values]
    keep_mask = np.repeat(~is_token, data.lengths)
    token_starts = data.offsets[:-1][is_token]
    symbols[token_starts], keep_mask[token_starts] = token_ids[is_token], True
    return merge_pieces(
        Ragged(symbols, data.offsets).where(keep_mask), vocabulary.pairs
    )


def _decode_batches(
    tokens: pa.BinaryArray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "ids", MIB):
        if pa.types.is_list(batch["ids"].type):
            ids = batch["ids"].flatten()
            offsets = lengths_to_offsets(batch["ids"].value_lengths().fill_null(0))
        else:
            ids, offsets = Ragged.of_bytes(batch["ids"], "<u4")
        yield batch.append_column(
            "decoded", Ragged.of_bytes(tokens.take(ids)).joined(offsets).to_binary()
        )

"""Vectorized byte-pair encoding (BPE) merges over batches of pieces stored as padded matrices."""

from typing import NamedTuple

import numpy as np

from refrain.llm.hashing import GOLDEN_GAMMA
from refrain.llm.ragged import Ragged

# Sentinel used for row padding and as the rank of any pair that is not in the vocabulary.
NO_TOKEN = np.iinfo(np.int32).max

# Pieces are bucketed by the smallest width that fits them. Longer pieces are merged individually.
MATRIX_WIDTHS = np.array([4, 8, 12, 16, 24, 32, 48, 64, 128, 256, 512, 1024])

_EMPTY_SLOT = -1


class PairTable(NamedTuple):
    """An open-addressing hash table that maps a pair of adjacent tokens to the rank of the merged token."""

    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> "PairTable":
        capacity = 4 << len(ranks).bit_length()
        table = cls(
            np.full(capacity, _EMPTY_SLOT, np.int64),
            np.full(capacity, NO_TOKEN, np.int32),
        )
        keys, slots = table._locate(left, right)
        while len(keys):
            is_empty = table.keys[slots] == _EMPTY_SLOT
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = table.keys[slots] == keys
            table.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return table

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left, right)
        slot_keys = self.keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self.keys)
            slot_keys = self.keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _EMPTY_SLOT)]
        return self.ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (
            keys.view(np.uint64) * GOLDEN_GAMMA >> 65 - len(self.keys).bit_length()
        ).view(np.int64)


def merge_pieces(pieces: Ragged, pair_table: PairTable) -> Ragged:
    """In each row of tokens, merge the leftmost lowest-rank pair until no mergeable pair remains."""
    buckets = np.searchsorted(MATRIX_WIDTHS, pieces.lengths)
    merged = [Ragged.of_lengths(pieces.values[:0], [])]
    for bucket in np.unique(buckets):
        rows = np.flatnonzero(buckets == bucket)
        if bucket < len(MATRIX_WIDTHS):
            merged.append(_merge_matrix(pieces.take(rows), pair_table))
        else:
            merged.extend(
                _merge_long_piece(pieces.row(row), pair_table) for row in rows
            )
    by_bucket = Ragged.of_lengths(
        *map(np.concatenate, zip(*[(part.values, part.lengths) for part in merged]))
    )
    return by_bucket.take(np.argsort(np.argsort(buckets, kind="stable")))


def _merge_matrix(pieces: Ragged, pair_table: PairTable) -> Ragged:
    """Apply one merge per row per iteration, compacting the tokens and removing finished rows from the matrix."""
    lengths = pieces.lengths
    # A column of padding on either side gives every pair two neighbours.
    tokens = np.full((len(lengths), lengths.max() + 2), NO_TOKEN, np.int32)
    result = tokens.copy()
    tokens[:, 1:-1][np.arange(lengths.max()) < lengths[:, None]] = pieces.values
    ranks = pair_table.rank(tokens[:, :-1], tokens[:, 1:])
    row_ids = np.arange(len(tokens))
    while len(row_ids):
        pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(pos)), pos]
        if (done := min_rank == NO_TOKEN).any():
            result[row_ids[done], : tokens.shape[1]] = tokens[done]
            row_ids, tokens, ranks, pos, min_rank = (
                array[~done] for array in (row_ids, tokens, ranks, pos, min_rank)
            )
        unshifted = np.arange(ranks.shape[1]) <= pos[:, None]
        tokens = np.where(unshifted, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(unshifted[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(pos))
        tokens[rows, pos] = min_rank
        ranks[rows, pos - 1] = pair_table.rank(tokens[rows, pos - 1], min_rank)
        ranks[rows, pos] = pair_table.rank(min_rank, tokens[rows, pos + 1])
    is_token = result != NO_TOKEN
    return Ragged.of_lengths(result[is_token], is_token.sum(axis=1))


def _merge_long_piece(piece: np.ndarray, pair_table: PairTable) -> Ragged:
    """Apply BPE merges to one long piece in batches, since one merge per iteration would take quadratic time.

    Each iteration merges the lowest-rank pairs left to right, stopping after one that creates a lower-rank pair.
    """
    tokens = np.pad(piece, 1, constant_values=NO_TOKEN)
    ranks = pair_table.rank(tokens[:-1], tokens[1:])
    while (min_rank := ranks.min()) != NO_TOKEN:
        pos = np.flatnonzero(ranks == min_rank)
        run_starts = np.maximum.accumulate(
            np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
        )
        pos = pos[(pos - run_starts) % 2 == 0]
        merged = np.full(len(pos), min_rank)
        left = np.where(np.diff(pos, prepend=-2) == 2, merged, tokens[pos - 1])
        has_lower_rank = (
            np.minimum(
                pair_table.rank(left, merged), pair_table.rank(merged, tokens[pos + 2])
            )
            < min_rank
        )
        if has_lower_rank.any():
            pos = pos[: has_lower_rank.argmax() + 1]
        tokens[pos] = min_rank
        tokens = np.delete(tokens, pos + 1)
        ranks = np.delete(ranks, pos + 1)
        pos -= np.arange(len(pos))
        changed = np.concatenate([pos - 1, pos])
        ranks[changed] = pair_table.rank(tokens[changed], tokens[changed + 1])
    return Ragged.of_lengths(tokens[1:-1], [len(tokens) - 2])

"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Texts are shingled in blocks. Each block deduplicates its shingles before shuffling them to the shards that count
them, so a shingle found in every text is not a hot key. Shingles are packed into about eight bytes each. Only those
shared by multiple texts are sent back, since a text needs only the count of its unshared shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.hashing import GOLDEN_GAMMA, hash_windows, hash_words
from refrain.llm.ragged import MIB, Ragged, run_offsets, slice_batches_by_bytes

# Bytes of input text per block, and per shard of shingles. Row indices within a block fit in 16 bits.
BLOCK_BYTES = 8 * MIB

# A count message holds shingles, each with the block's first row that contains it and its document frequency.
# In requests, that row index is packed in at the cost of the hash's leading bits, which the shard id substitutes for.
# Each block also has one manifest message, with its text digests, shingle counts and all non-first occurrences.
_MESSAGE_SCHEMA = "block bigint, shard bigint, shingles binary, rows binary, counts binary, digests binary, lengths binary"
_ARRAY_DTYPES = {"shingles": np.uint64, "rows": np.uint16, "counts": np.uint32}


def inverse_document_frequency(doc_freqs: np.ndarray | int, n_texts: int) -> np.ndarray:
    """Compute the damped IDF, ``1 + ln(1 + ln(N / df))``.

    A text's shingles can be frequent simply because it has many near duplicates. The second logarithm prevents
    members of a large duplicate cluster from scoring as much less similar than those of a small one.
    """
    return 1 + np.log1p(np.log(n_texts / doc_freqs))


def build_shingle_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, shingle_words: int, min_shared: float
) -> DataFrame:
    """Build sparse vectors of ``shingles`` and ``weights`` from distinct ``text`` values and their 16-byte ``digest``.

    Shingles unique to a text are collapsed into one entry, which does not affect similarity. ``shared`` is the
    fraction of the weight on the remaining entries. It is an upper bound on the text's weighted Jaccard
    similarity to any other text, so texts below ``min_shared`` are filtered out.
    """
    n_shards = n_bytes // BLOCK_BYTES + 1

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", BLOCK_BYTES):
            yield from _build_messages(batch, shingle_words, n_shards)

    def assemble_block(messages: pa.Table) -> pa.Table:
        return _assemble_vectors(messages, n_texts, min_shared)

    # Sort so that blocks are deterministic across task retries.
    indexed = texts.sortWithinPartitions("digest").withColumn(
        "number", F.monotonically_increasing_id()
    )
    responses = (
        indexed.mapInArrow(emit_messages, _MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_count_shared_shingles, _MESSAGE_SCHEMA)
    )
    schema = "digest binary, shingles binary, weights binary, shared double"
    return responses.groupBy("block").applyInArrow(assemble_block, schema)


def _build_messages(
    batch: pa.RecordBatch, shingle_words: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    chunks = [
        hash_windows(hash_words(chunk["text"]), "1" * shingle_words)
        for chunk in slice_batches_by_bytes([batch], "text", MIB // 2)
    ]
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    shingles = np.concatenate([chunk.values for chunk in chunks])
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = np.repeat(np.arange(len(batch), dtype=np.uint16), lengths)[order]

    runs = Ragged(rows, run_offsets(shingles))
    shingles = shingles[runs.offsets[:-1]]
    rows = rows[runs.offsets[:-1]]
    repeated_indices = np.flatnonzero(runs.lengths > 1)
    repeated_runs = runs.take(repeated_indices)
    occurrences = np.sort(
        repeated_indices[repeated_runs.row_numbers] << 16 | repeated_runs.values
    )
    rows[repeated_indices] = occurrences[repeated_runs.offsets[:-1]].astype(np.uint16)
    extra_occurrences, counts = np.unique(
        np.delete(occurrences, repeated_runs.offsets[:-1]), return_counts=True
    )
    extra_indices = extra_occurrences >> 16
    extra_rows = extra_occurrences.astype(np.uint16)
    doc_freqs = 1 + np.bincount(
        extra_indices[extra_rows != rows[extra_indices]], minlength=len(shingles)
    )

    block_id = batch["number"][0].as_py()
    shards = ((shingles >> 32) * n_shards >> 32).view(np.int64)
    offsets = run_offsets(shards)
    entries = shingles << 16 | rows
    yield _pack_messages(
        np.full(len(offsets) - 1, block_id),
        shards[offsets[:-1]],
        offsets,
        entries,
        None,
        doc_freqs,
    )
    manifest = [Ragged.of_bytes(batch["digest"]).values.tobytes(), lengths.tobytes()]
    extra_ids = _global_shingle_ids(entries[extra_indices], shards[extra_indices])
    yield _pack_messages(
        [block_id],
        [-1 - block_id],
        np.array([0, len(extra_indices)]),
        extra_ids,
        extra_rows,
        counts,
        manifest,
    )


def _global_shingle_ids(entries: np.ndarray, shards: np.ndarray) -> np.ndarray:
    """Combine each entry's hash bits with its shard id to identify the shingle across shards."""
    return (entries >> 16) + shards.view(np.uint64) * GOLDEN_GAMMA


def _pack_messages(
    blocks, shards, offsets, shingles, rows, counts, manifest=(None, None)
) -> pa.RecordBatch:
    columns = {
        "block": pa.array(blocks, pa.int64()),
        "shard": pa.array(shards, pa.int64()),
    }
    for (name, dtype), values in zip(_ARRAY_DTYPES.items(), (shingles, rows, counts)):
        nulls = pa.nulls(len(blocks), pa.binary())
        columns[name] = (
            nulls
            if values is None
            else Ragged(values.astype(dtype, copy=False), offsets).to_binary()
        )
    for name, value in zip(("digests", "lengths"), manifest):
        columns[name] = pa.repeat(pa.scalar(value, pa.binary()), len(blocks))
    return pa.record_batch(columns)


def _unpack_messages(messages: pa.Table) -> list[Ragged]:
    return [
        Ragged.of_bytes(messages[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
    ]


def _count_shared_shingles(messages: pa.Table) -> pa.Table:
    """Return each block's shared shingles with their global document frequencies. Manifests pass through."""
    if messages["shard"][0].as_py() < 0:
        return messages
    (entries, offsets), _, (counts, _) = _unpack_messages(messages)
    shingles = _global_shingle_ids(entries, messages["shard"].to_numpy()[:1])
    rows = entries.astype(np.uint16)
    order = np.argsort(shingles)
    runs = Ragged(counts[order], run_offsets(shingles[order]))
    doc_freqs = np.empty_like(counts)
    doc_freqs[order] = np.repeat(
        np.minimum(runs.sums(), np.iinfo(counts.dtype).max), runs.lengths
    )
    shared = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared, offsets)
    routing_keys = (messages[name].to_numpy() for name in ("block", "shard"))
    responses = _pack_messages(
        *routing_keys, offsets, shingles[shared], rows[shared], doc_freqs[shared]
    )
    return pa.table(responses.filter(np.diff(offsets) > 0))


def _assemble_vectors(messages: pa.Table, n_texts: int, min_shared: float) -> pa.Table:
    is_manifest = messages["shard"].to_numpy() < 0
    manifest = messages.filter(is_manifest)
    digests = Ragged.of_bytes(manifest["digests"], np.uint64).values.reshape(-1, 2)
    lengths = Ragged.of_bytes(manifest["lengths"], np.int64).values
    extra_ids, extra_rows, extra_counts = (
        array.values for array in _unpack_messages(manifest)
    )
    response_arrays = [
        array.values for array in _unpack_messages(messages.filter(~is_manifest))
    ]
    order = np.argsort(response_arrays[0])
    shared_ids, first_rows, doc_freqs = (array[order] for array in response_arrays)

    is_shared = np.isin(extra_ids, shared_ids)
    rows = np.concatenate([first_rows, extra_rows[is_shared]]).astype(np.int64)
    indices = np.concatenate(
        [np.arange(len(shared_ids)), np.searchsorted(shared_ids, extra_ids[is_shared])]
    )
    packed_keys, inverse = np.unique(rows << 32 | indices, return_inverse=True)
    term_freqs = np.bincount(
        inverse, np.concatenate([np.ones(len(shared_ids)), extra_counts[is_shared]])
    )
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(lengths) + 1))
    indices = packed_keys & 0xFFFFFFFF

    weights = Ragged(
        term_freqs * inverse_document_frequency(doc_freqs[indices], n_texts), offsets
    )
    unshared_weights = (
        lengths - Ragged(term_freqs, offsets).sums(np.float64)
    ) * inverse_document_frequency(1, n_texts)
    shared_fractions = 1 - unshared_weights / (
        unshared_weights + weights.sums(np.float64)
    )
    candidate_rows = np.flatnonzero(shared_fractions >= min_shared)
    has_unshared = unshared_weights > 0

    def pack_with_unshared(
        entries: np.ndarray, unshared_entries: np.ndarray
    ) -> pa.BinaryArray:
        values = np.insert(
            entries, offsets[1:][has_unshared], unshared_entries[has_unshared]
        )
        return (
            Ragged.of_lengths(values, weights.lengths + has_unshared)
            .take(candidate_rows)
            .to_binary()
        )

    return pa.table(
        {
            "digest": Ragged(
                digests[candidate_rows].ravel(), 2 * np.arange(len(candidate_rows) + 1)
            ).to_binary(),
            "shingles": pack_with_unshared(shared_ids[indices], digests[:, 0]),
            "weights": pack_with_unshared(
                weights.values.astype(np.float32), unshared_weights
            ),
            "shared": shared_fractions[candidate_rows],
        }
    )

"""Detect benchmark contamination in training documents, tolerating word substitutions.

Texts are compared as sequences of lowercase alphanumeric words. An *overlap* is a window of 16 aligned words
with at most 3 mismatches. For shorter benchmark items the window is the entire item, allowing 2 mismatches for
13-15 words, 1 for 10-12 words, and none below that. An item under 7 words must match the entire document.

Overlaps are found with spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002): hashes of the words selected by a
mask, which are unaffected by substitutions in the mask's gaps. At least one mask avoids any allowed combination
of mismatches, so there are no false negatives. Benchmark and training seeds are joined, and each hit is verified
against the surrounding words. A Bloom filter of the benchmark seeds prunes training seeds before the shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm.documents import sanitize_text, anti_join_by_key
from refrain.llm.hashing import LETTERS_AND_DIGITS, hash_windows, hash_words, mix64
from refrain.llm.ragged import MIB, Ragged, ranges, run_offsets, slice_batches_by_bytes
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import measure, save_with_totals, stage

# Each mask selects 7 words, marked by its 1s. This set of masks was found by exhaustive search.
SEED_MASKS = ("1111111", "111010111", "11100100111", "110010100111")
SEED_WORDS = 7
WINDOW = 16

# Texts are split into tiles of this many words, each with WINDOW words of context on either side.
TILE_WORDS = 64
SLICE_BYTES = MIB // 2

# The Bloom filter is capped at 32 MiB. Larger benchmarks send more false positives to the join but miss no matches.
FILTER_BITS_PER_SEED = 64
MAX_FILTER_BITS = 2**28
FILTER_PROBES = 4

_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"


class _BloomFilter(NamedTuple):
    bits: np.ndarray

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        indices = np.arange(len(seeds))
        for _ in range(FILTER_PROBES):
            bit_positions = _bit_positions(seeds, 8 * len(self.bits))
            hits = np.flatnonzero(
                self.bits[bit_positions >> 3] >> (bit_positions.astype(np.uint8) & 7)
                & 1
            )
            indices, seeds = indices[hits], mix64(seeds[hits])
        return indices


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find overlaps between documents and the items (``item_id``, ``text``) of ``benchmark``.

    Returns one row per document, item and alignment, with ``doc_id``, ``item_id``, the half-open word range
    ``start`` to ``end`` covering the overlaps in the document, and ``item_start``, the matching offset in the item.
    """
    return _compute_overlaps(docs, benchmark).select(
        F.col("key.id").alias("doc_id"), "item_id", "start", "end", "item_start"
    )


def detect_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the number of matching items (``n_items``) for each row.

    ``item_id`` and ``overlap_words`` describe the longest overlap, with ties broken by the smallest item id. Null
    and empty texts in either input never match, and long texts are searched in full. Each row is evaluated on its
    own text regardless of its id, and duplicate items count once. Other columns are ignored. An empty benchmark
    marks all documents as clean, and empty ``docs`` produces no rows.
    """
    length = F.col("end") - F.col("start")
    overlap_stats = (
        _compute_overlaps(docs, benchmark)
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min(F.struct(-length, "item_id"))["item_id"].alias("item_id"),
            F.max(length).alias("overlap_words"),
        )
    )
    return join_balanced(
        docs.select(_row_key("doc_id")), overlap_stats, "key", "left", costly_left=True
    ).select(
        F.col("key.id").alias("doc_id"),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("overlap_words", F.lit(0)).alias("overlap_words"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, preserving all columns."""
    return anti_join_by_key(
        docs,
        _row_key("doc_id"),
        _compute_overlaps(docs, benchmark).select("key").distinct(),
    )


def _row_key(id_column: str) -> Column:
    """Build a composite key of id and text hash, which distinguishes texts with null or duplicate ids."""
    return (
        F.struct(F.col(id_column), F.xxhash64(sanitize_text()))
        .cast(_KEY_TYPE)
        .alias("key")
    )


def _compute_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    item_tiles, totals = save_with_totals(
        _build_tiles(benchmark, "item_id"), n_seeds=F.sum(F.size("seeds"))
    )
    doc_tiles = stage(
        _build_tiles(docs, "doc_id", _build_bloom_filter(item_tiles, totals["n_seeds"]))
    )

    def explode_seeds(tiles: DataFrame) -> DataFrame:
        return tiles.select(
            "tile",
            F.inline(F.arrays_zip("seeds", "positions")).alias("seed", "position"),
        )

    hits = join_balanced(
        explode_seeds(doc_tiles),
        explode_seeds(item_tiles).toDF("item_tile", "seed", "item_position"),
        "seed",
    )
    alignments = hits.select(
        "tile", "item_tile", (F.col("position") - F.col("item_position")).alias("shift")
    )
    tile_cols = ("tile", "first", "length", "words")
    items = measure(
        item_tiles.select(
            F.col("key.id").alias("item_id"),
            *[F.col(c).alias(f"item_{c}") for c in tile_cols],
        )
    )
    candidates = alignments.distinct().join(
        doc_tiles.select("key", *tile_cols).hint("merge"), "tile"
    )
    verified = join_balanced(
        candidates, items, "item_tile", costly_left=True
    ).mapInArrow(
        _verify,
        f"key {_KEY_TYPE}, item_id bigint, shift bigint, start bigint, end bigint",
    )
    merged = verified.groupBy("key", "item_id", "shift").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.withColumn("item_start", F.col("start") - F.col("shift"))


def _build_tiles(
    rows: DataFrame, id_column: str, bloom: _BloomFilter | None = None
) -> DataFrame:
    """Split texts into tiles and return those with seeds. Each tile's ``words`` start at word offset ``first``.

    The ``tile`` id is nondeterministic, so materialize the result before using it.
    """

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
            words = _words(batch["text"])
            text_indices, positions, seeds = _extract_seeds(words, bloom)
            if not len(seeds):
                continue
            tile_starts = positions - positions % TILE_WORDS
            offsets = run_offsets(words.offsets[text_indices] + tile_starts)
            row_indices = text_indices[offsets[:-1]]
            starts = tile_starts[offsets[:-1]]
            context_starts = np.maximum(starts - WINDOW, 0)
            text_lengths = words.lengths[row_indices]
            sizes = (
                np.minimum(starts + TILE_WORDS + WINDOW, text_lengths) - context_starts
            )
            context = words.values[
                ranges(words.offsets[row_indices] + context_starts, sizes)
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "first": context_starts,
                    "length": text_lengths,
                    "words": Ragged.of_lengths(context, sizes).to_binary(),
                    "seeds": Ragged(seeds.view(np.int64), offsets).to_lists(),
                    "positions": Ragged(positions, offsets).to_lists(),
                }
            )

    schema = f"key {_KEY_TYPE}, first bigint, length bigint, words binary, seeds array<bigint>, positions array<bigint>"
    tiles = rows.select(_row_key(id_column), sanitize_text().alias("text")).mapInArrow(
        split_into_tiles, schema
    )
    return tiles.withColumn("tile", F.monotonically_increasing_id())


def _words(texts: pa.StringArray) -> Ragged:
    return hash_words(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " "),
        LETTERS_AND_DIGITS,
    )


def _extract_seeds(
    words: Ragged, bloom: _BloomFilter | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, positions and hashes of all seeds that pass the filter, sorted by text and position."""
    seeds_per_mask = []
    for mask in SEED_MASKS:
        windows = hash_windows(words, mask)
        hits = (
            bloom.passing(windows.values) if bloom else np.arange(len(windows.values))
        )
        text_indices = np.searchsorted(windows.offsets, hits, "right") - 1
        # A text shorter than every mask gets a single seed covering all its words.
        fits = words.lengths[text_indices] >= (len(mask) if "0" in mask else 1)
        seeds_per_mask.append(
            (
                text_indices[fits],
                (hits - windows.offsets[text_indices])[fits],
                windows.values[hits[fits]],
            )
        )
    text_indices, positions, seeds = map(np.concatenate, zip(*seeds_per_mask))
    order = np.lexsort((positions, text_indices))
    return text_indices[order], positions[order], seeds[order]


def _bit_positions(seeds: np.ndarray, n_bits: int) -> np.ndarray:
    return (seeds >> 65 - n_bits.bit_length()).view(np.int64)


def _build_bloom_filter(tiles: DataFrame, n_seeds: int) -> _BloomFilter:
    n_bits = min(FILTER_BITS_PER_SEED << n_seeds.bit_length(), MAX_FILTER_BITS)

    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seeds"].flatten().to_numpy().view(np.uint64)
            for _ in range(FILTER_PROBES):
                yield pa.record_batch({"slot": _bit_positions(seeds, n_bits)})
                seeds = mix64(seeds)

    grouped = (
        tiles.select("seeds")
        .mapInArrow(compute_bit_positions, "slot bigint")
        .groupBy(F.shiftright("slot", 6))
    )
    indices, bitmasks = (
        grouped.agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))")).toArrow().columns
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[indices.to_numpy()] = bitmasks.to_numpy()
    return _BloomFilter(bitset.view(np.uint8))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (
            "words",
            "first",
            "length",
            "item_words",
            "item_first",
            "item_length",
            "shift",
        )
        spans = [
            _find_overlap_span(*row)
            for row in zip(*[batch[column].to_pylist() for column in columns])
        ]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        overlaps = batch.select(["key", "item_id", "shift"]).append_column(
            "start", pa.array(starts)
        )
        yield overlaps.append_column("end", pa.array(ends)).filter(starts < ends)


def _find_overlap_span(
    words: bytes,
    first: int,
    length: int,
    item_words: bytes,
    item_first: int,
    item_length: int,
    shift: int,
) -> tuple[int, int]:
    """Return the document span from the first to the last matching word of any overlap, or ``(0, 0)`` if none."""
    if item_length < SEED_WORDS and length != item_length:
        return 0, 0
    start = max(first, item_first + shift)
    doc_hashes = np.frombuffer(words, np.uint64)[start - first :]
    item_hashes = np.frombuffer(item_words, np.uint64)[start - shift - item_first :]
    matches = np.flatnonzero(
        doc_hashes[: len(item_hashes)] == item_hashes[: len(doc_hashes)]
    )
    window = min(item_length, WINDOW)
    min_matches = window - max(window - SEED_WORDS, 0) // 3
    window_ends = matches[min_matches - 1 :]
    overlaps = np.flatnonzero(window_ends - matches[: len(window_ends)] < window)
    return (
        (start + matches[overlaps[0]], start + window_ends[overlaps[-1]] + 1)
        if len(overlaps)
        else (0, 0)
    )

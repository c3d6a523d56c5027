"""Dictionary-encode a corpus in blocks, so token joins shuffle one row per (block, token), not per occurrence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm.documents import document_id, sanitize_text
from refrain.llm.ragged import MIB, Ragged, slice_batches_by_bytes
from refrain.plans.materialize import stage

BLOCK_BYTES = 32 * MIB

# End-of-text token. It cannot collide with a word, since words are never empty.
END_TOKEN = ""

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, codes binary, "
    "tokens array<string>, counts array<bigint>"
)


def encode_blocks(docs: DataFrame, trains: Column) -> DataFrame:
    """Materialize one row per ``block`` with its documents, distinct ``tokens`` and their training-set ``counts``."""
    rows = docs.select(
        document_id(),
        F.coalesce(trains, F.lit(False)).alias("trains"),
        sanitize_text().alias("text"),
    )
    return stage(
        rows.mapInArrow(_encode_batches, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def dictionary_entries(blocks: DataFrame) -> DataFrame:
    """Explode each block's dictionary into rows of ``block``, ``code`` and ``token``."""
    return blocks.select("block", F.posexplode("tokens").alias("code", "token"))


def count_training_tokens(blocks: DataFrame) -> DataFrame:
    """Return each ``token`` in the training documents with its total ``count``."""
    block_counts = blocks.select(
        F.inline(F.arrays_zip("tokens", "counts")).alias("token", "count")
    )
    return (
        block_counts.where(F.col("count") > 0)
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def unpack_codes(block: pa.Table) -> Ragged:
    """Decompress a block into one sequence of dictionary codes per document."""
    codes = np.frombuffer(zstandard.decompress(block["codes"][0].as_buffer()), np.int32)
    return Ragged.of_lengths(codes, block["lengths"][0].values.to_numpy())


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "text", BLOCK_BYTES):
        tokenized = pa.chunked_array(
            [
                _tokenize(part["text"])
                for part in slice_batches_by_bytes([batch], "text", MIB)
            ]
        )
        encoded = pc.list_flatten(tokenized).dictionary_encode()
        tokens = encoded.chunk(0).dictionary
        codes = np.concatenate([chunk.indices for chunk in encoded.chunks])
        lengths = pc.list_value_length(tokenized).to_numpy().astype(np.int64)
        counts = np.zeros(len(tokens), np.int64)
        np.add.at(counts, codes[np.repeat(batch["trains"].to_numpy(False), lengths)], 1)
        doc_columns = {
            "doc_ids": batch["doc_id"],
            "trains": batch["trains"],
            "lengths": lengths,
        }
        columns = {
            name: _to_single_row_list(values) for name, values in doc_columns.items()
        }
        columns["codes"] = pa.array([zstandard.compress(codes, 1)])
        yield pa.record_batch(
            columns
            | {
                "tokens": _to_single_row_list(tokens),
                "counts": _to_single_row_list(counts),
            }
        )


def _tokenize(texts: pa.StringArray) -> pa.ListArray:
    """Lowercase texts and split on whitespace, leaving a trailing empty string that serves as ``END_TOKEN``."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    suffix = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(trimmed, suffix, ""))


def _to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)

r"""Apply a chat template to conversations and compute the spans used for loss masking.

Each turn is rendered as ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. In roles and texts, backslashes
are doubled and markers are escaped with a backslash after the ``<``, as in ``<\/turn>``. This prevents text from
injecting a turn and lets ``parse_turns`` recover every conversation exactly.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.arrays import slice_batches_by_rows
from refrain.llm.documents import sanitize_text
from refrain.llm.ragged import Ragged, lengths_to_offsets, ranges
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import Measured, measure
from refrain.plans.ranking import number_rows_per_group

OPEN, SAY, CLOSE = "<turn>", "<text>", "</turn>"

# Maximum parts of a conversation sorted by one task. A turn bucket (the "stretch" column) can only
# exceed this if it contains duplicate turn numbers.
PARTS_PER_SORT = 16

FORMATTED_SCHEMA = (
    "conv_id bigint, part struct<stretch: bigint, piece: bigint>, whole boolean, n_turns bigint, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build one ``formatted`` text per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss_spans`` holds the half-open code point ranges that cover the texts of ``trained_roles``.

    Turn numbers are bucketed into ranges of ``turns_per_part``. A conversation that spans several buckets or has
    more than ``turns_per_part`` turns is split into multiple rows, so no task has to hold all of it in memory.
    Concatenate their texts in ``part`` order to reassemble it. All other rows are flagged ``whole`` and can be
    used without regrouping.

    Null roles and texts are treated as empty strings. Rows with the same ``turn`` are all kept, ordered by role
    and text, and null turns sort last. Rows with a null ``conv_id`` form one conversation. Text is never
    truncated, other columns are ignored, and empty input produces no rows.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.floor(turn / turns_per_part).alias("stretch"),
        turn.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    turn_struct = F.struct(
        "place",
        F.col("role").isin(*trained_roles).alias("trained"),
        escape(F.col("role")).alias("role"),
        escape(F.col("text")).alias("text"),
    )

    def group_into_parts(numbered: DataFrame) -> DataFrame:
        grouped = numbered.groupBy(
            "conv_id",
            "stretch",
            F.floor((F.col("place") - 1) / turns_per_part).alias("piece"),
        )
        return grouped.agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))

    multipart = measure(_find_multipart_conversations(df, turns_per_part))
    parts = reduce(
        DataFrame.union,
        map(
            group_into_parts,
            _add_row_numbers(df, multipart, PARTS_PER_SORT * turns_per_part),
        ),
    )
    joined = join_balanced(
        parts.withColumn("key", F.struct("conv_id")),
        multipart,
        "key",
        "left",
        costly_left=True,
    )
    part = F.struct("stretch", "piece").alias("part")
    is_whole = F.col("n_rows").isNull().alias("whole")
    return joined.select("conv_id", part, is_whole, "turns").mapInArrow(
        _format_batches, FORMATTED_SCHEMA
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, SAY, 1), OPEN, -1)
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, SAY, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, f"{CLOSE}\n"), ""), parse_turn)


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for marker in (OPEN, SAY, CLOSE):
        text = F.replace(text, F.lit(marker), F.lit(f"<\\{marker[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def _find_multipart_conversations(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Find multipart conversations without reading the text column. ``key`` is a struct for null-safe joins."""
    is_multipart = (F.count("*") > turns_per_part) | (
        F.min("stretch") < F.max("stretch")
    )
    conversations = df.groupBy("conv_id").agg(
        is_multipart.alias("divided"), F.count("*").alias("n_rows")
    )
    return conversations.where("divided").select(
        F.struct("conv_id").alias("key"), "n_rows"
    )


def _add_row_numbers(
    df: DataFrame, multipart: Measured, rows_per_sort: int
) -> Iterator[DataFrame]:
    """Add ``place``, the row number within each turn bucket.

    Skewed buckets are range-partitioned, sorted across multiple tasks and yielded separately.
    """
    sort_keys = ["turn", "role", "text"]
    is_skewed = F.col("n_rows") > rows_per_sort
    if not multipart.rows.where(is_skewed).isEmpty():
        keyed = df.withColumn("key", F.struct("conv_id", "stretch"))
        hot_keys = measure(
            keyed.groupBy("key").agg(F.count("*").alias("n_rows")).where(is_skewed)
        )
        if hot_keys.n_rows:
            # Salt the sort with the partition id so identical rows can span range partitions.
            salted = join_balanced(keyed, hot_keys, "key", "left_semi").withColumn(
                "origin", F.spark_partition_id()
            )
            yield number_rows_per_group(salted, "key", [*sort_keys, "origin"])
            df = join_balanced(keyed, hot_keys, "key", "left_anti")
    yield df.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy("conv_id", "stretch").orderBy(*sort_keys)
        ),
    )


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_rows(batches):
        turns, turn_offsets = batch["turns"].flatten(), lengths_to_offsets(
            batch["turns"].value_lengths()
        )
        open_tags, text_tags, close_tags = (
            pa.repeat(marker, len(turns)) for marker in (OPEN, SAY, f"{CLOSE}\n")
        )
        segments = [
            open_tags,
            turns.field("role"),
            text_tags,
            turns.field("text"),
            close_tags,
        ]
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "whole": batch["whole"],
                "n_turns": np.diff(turn_offsets),
                "formatted": _concat_segments(segments, turn_offsets),
                "loss_spans": _loss_spans(
                    segments, turns.field("trained").to_numpy(False), turn_offsets
                ),
            }
        )


def _concat_segments(
    segments: list[pa.StringArray], turn_offsets: np.ndarray
) -> pa.StringArray:
    """Concatenate segments by scattering their bytes into one buffer, and return a zero-copy view of it."""
    sources = [Ragged.of_bytes(segment) for segment in segments]
    byte_offsets = lengths_to_offsets(
        np.column_stack([source.lengths for source in sources]).ravel()
    )
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for i, source in enumerate(sources):
        output[ranges(byte_offsets[i : -1 : len(sources)], source.lengths)] = (
            source.values
        )
    return (
        Ragged(output, byte_offsets[turn_offsets * len(sources)])
        .to_binary()
        .view(pa.string())
    )


def _loss_spans(
    segments: list[pa.StringArray], loss_mask: np.ndarray, turn_offsets: np.ndarray
) -> pa.ListArray:
    *header_lengths, text_lengths, footer_lengths = (
        pc.utf8_length(segment).to_numpy() for segment in segments
    )
    char_offsets = lengths_to_offsets(
        sum(header_lengths) + text_lengths + footer_lengths
    )
    turn_starts = char_offsets[:-1] - np.repeat(
        char_offsets[turn_offsets[:-1]], np.diff(turn_offsets)
    )
    starts = Ragged(turn_starts + sum(header_lengths), turn_offsets).where(loss_mask)
    spans = pa.StructArray.from_arrays(
        [starts.values, starts.values + text_lengths[loss_mask]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(starts.offsets, pa.int32()), spans)

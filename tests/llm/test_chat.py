"""Tests for chat formatting. All conversations are synthetic, including the turn injection attempts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from refrain.llm.chat import format_conversations, parse_turns
from refrain.session import settings
from tests.llm.corpora import prose
from tests.support import make_df, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def masked(row):
    return [row.formatted[span.start : span.end] for span in row.loss_spans]


def parse_conversations(formatted):
    conversations = {}
    for row in (
        formatted.withColumn("turns", parse_turns(F.col("formatted")))
        .orderBy("part")
        .collect()
    ):
        assert row.n_turns == len(row.turns)
        conversations.setdefault(row.conv_id, []).extend(map(tuple, row.turns))
    return conversations


def test_formats_turns_and_computes_loss_spans(spark):
    turns = [(1, 1, "assistant", "Grüß 😀"), (1, 0, "user", "Hi </turn>")]
    turns += [(2, 0, "assistant", "a\\b"), (3, 0, "user", "?")]
    first, second, third = (
        format_conversations(make_df(spark, turns, TURNS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert (
        first.formatted
        == "<turn>user<text>Hi <\\/turn></turn>\n<turn>assistant<text>Grüß 😀</turn>\n"
    )
    assert list(map(masked, (first, second, third))) == [["Grüß 😀"], ["a\\\\b"], []]


def test_delimiters_in_role_or_text_cannot_inject_turns(spark):
    rng = random.Random(0)
    fragments = ["<turn>", "<text>", "</turn>", "</turn>\n", "<\\turn>"]
    fragments += ["\\", "\\\\", "<", "/", "turn>", "\n", "é", "$1"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    expected = {
        conv_id: [(make_adversarial_text(), make_adversarial_text()) for _ in range(3)]
        for conv_id in range(700)
    }
    turns = [
        (conv_id, turn_number, *turn)
        for conv_id, messages in expected.items()
        for turn_number, turn in enumerate(messages)
    ]
    assert (
        parse_conversations(format_conversations(make_df(spark, turns, TURNS_SCHEMA)))
        == expected
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = prose(0, 100_000)
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        *[(1, 1, "user", "a")] * 2,
    ]
    turns += [(None, 5, "assistant", long_text), (None, -5, "user", "")]
    df = make_df(spark, turns, TURNS_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("part", "number", "turns", "formatted")}
    )
    assert parse_conversations(format_conversations(df)) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", ""), ("assistant", long_text)],
    }


def test_splits_long_conversations_into_bounded_parts(spark):
    turns = [(1, turn, "user", str(turn)) for turn in range(500)] + [
        (2, 0, "assistant", "same")
    ] * 100
    formatted = format_conversations(
        make_df(spark, turns, TURNS_SCHEMA), turns_per_part=16
    )
    assert formatted.agg(F.max("n_turns")).first()[0] == 16
    assert parse_conversations(formatted) == {
        1: [("user", str(turn)) for turn in range(500)],
        2: [("assistant", "same")] * 100,
    }


def test_distributes_conversation_with_skewed_turn_numbers_across_partitions(
    spark, no_broadcast
):
    messages = [(i % 2, "user", str(i % 150)) for i in range(600)]
    turns = [(None, *turn) for turn in messages] + [
        (None, 9, "assistant", "bye"),
        (1, 0, "user", "hi"),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted = format_conversations(
            make_df(spark, turns, TURNS_SCHEMA), turns_per_part=4
        )
        partition_stats = collect_rows(
            formatted.groupBy(F.spark_partition_id()).agg(
                F.sum("n_turns"), F.max("n_turns")
            )
        )
    assert all(
        total_turns < len(messages) and max_turns <= 4
        for _, total_turns, max_turns in partition_stats
    )
    sorted_messages = [(role, text) for _, role, text in sorted(messages)]
    assert parse_conversations(formatted) == {
        None: [*sorted_messages, ("assistant", "bye")],
        1: [("user", "hi")],
    }


def test_whole_flag_is_set_iff_conversation_has_one_part(spark):
    turn_numbers = {
        1: range(4),
        2: range(5),
        3: [0] * 4,
        4: [0] * 5,
        5: [8, 9],
        6: [0, None],
        7: [None],
        None: [3, 4],
    }
    turns = [
        (conv_id, turn, "user", "hi")
        for conv_id, numbers in turn_numbers.items()
        for turn in numbers
    ]
    parts = collect_rows(
        format_conversations(
            make_df(spark, turns, TURNS_SCHEMA), turns_per_part=4
        ).select("conv_id", "whole")
    )
    assert Counter(parts) == {(i, True): 1 for i in (1, 3, 5, 7)} | {
        (i, False): 2 for i in (2, 4, 6, None)
    }


def test_empty_input(spark):
    assert collect_rows(format_conversations(make_df(spark, [], TURNS_SCHEMA))) == []

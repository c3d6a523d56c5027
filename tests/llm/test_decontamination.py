import random
import re
from itertools import combinations

import pytest

from refrain.llm import decontamination
from refrain.llm.decontamination import (
    SEED_MASKS,
    detect_contamination,
    decontaminate,
    find_overlaps,
)
from refrain.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    prose,
    replace_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, read_stored_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
MAX_EDITS_BY_LENGTH = {
    7: 0,
    8: 0,
    9: 0,
    10: 1,
    11: 1,
    12: 1,
    13: 2,
    14: 2,
    15: 2,
    16: 3,
}


def overlaps_by_brute_force(docs, items):
    for doc_id, text in docs:
        doc_words = re.findall(r"\w+", text.lower())
        for item_id, passage in items:
            item_words = re.findall(r"\w+", passage.lower())
            width = min(len(item_words), 16)
            for offset in range(-len(item_words), len(doc_words)):
                aligned = range(
                    max(offset, 0), min(len(doc_words), offset + len(item_words))
                )
                matches = [i for i in aligned if doc_words[i] == item_words[i - offset]]
                windows = [
                    [i for i in matches if start <= i < start + width]
                    for start in matches
                ]
                if covered := [
                    i
                    for window in windows
                    if len(window) >= width - MAX_EDITS_BY_LENGTH[width]
                    for i in window
                ]:
                    yield doc_id, item_id, min(covered), max(covered) + 1, min(
                        covered
                    ) - offset


@pytest.mark.parametrize("width, n_replaced", MAX_EDITS_BY_LENGTH.items())
def test_seed_masks_tolerate_substitutions_at_any_position(width, n_replaced):
    placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(width - len(mask) + 1)
    ]
    for replaced_positions in combinations(range(width), n_replaced):
        assert any(
            seed_positions.isdisjoint(replaced_positions)
            for seed_positions in placements
        )


@pytest.mark.parametrize("huge", [False, True])
def test_overlaps_match_brute_force(spark, request, monkeypatch, huge):
    if huge:
        request.getfixturevalue("no_broadcast")
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(0)
    items = [
        (n_words, prose(f"item {n_words}", n_words))
        for n_words in (7, 9, 10, 13, 15, 16, 30, 200)
    ]
    docs = []
    for doc_id in range(120):
        n_words, passage = rng.choice(items)
        edited_passage = replace_words(
            passage,
            [-1, *rng.sample(range(n_words), round(n_words * rng.random() * 0.4))],
        )
        docs.append(
            (
                doc_id,
                f"{prose(doc_id, rng.randrange(90))} “{edited_passage.title().replace(' ', ', ', 3)}”!",
            )
        )
    expected = list(overlaps_by_brute_force(docs, items))
    assert 30 < len(expected) < 100
    assert_same_rows(
        collect_rows(
            find_overlaps(
                make_documents(spark, docs), make_df(spark, items, BENCHMARK_SCHEMA)
            )
        ),
        expected,
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    leaked_text = prose("leak", 20)
    items = [
        (2, leaked_text),
        (1, leaked_text),
        (1, leaked_text),
        (None, prose("one version")),
        (3, None),
        (4, ""),
        (5, "Word."),
    ]
    benchmark = with_conflicting_columns(make_df(spark, items, BENCHMARK_SCHEMA))
    rows = [
        *edge_case_rows(),
        (10, f"{prose(0, 60_000)} {leaked_text}"),
        (None, leaked_text),
        (None, leaked_text),
        (11, "a word"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    contamination_by_row = {
        7: (1, None, 80),
        12: (1, 5, 1),
        13: (2, 1, 20),
        14: (2, 1, 20),
        15: (2, 1, 20),
    }
    expected = [
        (doc_id, i in contamination_by_row, *contamination_by_row.get(i, (0, None, 0)))
        for i, (doc_id, _) in enumerate(rows)
    ]
    assert_same_rows(collect_rows(detect_contamination(docs, benchmark)), expected)
    clean_rows = [
        row for i, row in enumerate(collect_rows(docs)) if i not in contamination_by_row
    ]
    assert_same_rows(collect_rows(decontaminate(docs, benchmark)), clean_rows)


def test_empty_inputs(spark):
    rows = [(1, prose(1))]
    assert (
        collect_rows(
            detect_contamination(
                make_documents(spark, []), make_df(spark, rows, BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    assert collect_rows(
        detect_contamination(
            make_documents(spark, rows), make_df(spark, [], BENCHMARK_SCHEMA)
        )
    ) == [(1, False, 0, None, 0)]


def test_contamination_query_flags_all_verbatim_matches(spark, larger_dir):
    items = read_stored_rows(larger_dir, "benchmark")
    docs = read_stored_rows(larger_dir, "documents")
    verbatim_ids = {
        doc_id
        for doc_id, text, *_ in docs
        if any(passage in text for _, passage in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, larger_dir)
        .where("contaminated")
        .collect()
    }
    fuzzy_matches = [row[:2] for row in docs if row[0] in flagged_ids - verbatim_ids]
    assert verbatim_ids and flagged_ids == verbatim_ids | {
        row[0] for row in overlaps_by_brute_force(fuzzy_matches, items)
    }

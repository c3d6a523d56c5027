import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from refrain.llm import near_duplicates, shingles
from refrain.llm.near_duplicates import (
    SimilarityConfig,
    drop_duplicates,
    find_duplicates,
)
from refrain.llm.queries import duplicate_classes
from refrain.llm.ragged import Ragged
from refrain.llm.weighted_minhash import sample
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    prose,
    replace_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, read_stored_rows


def duplicate_groups_by_brute_force(rows):
    counts = {}
    for _, text, *_ in rows:
        words = text.lower().split()
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_frequencies = Counter(shingle for bag in counts.values() for shingle in bag)
    idf = {
        shingle: 1 + math.log(1 + math.log(len(counts) / n))
        for shingle, n in doc_frequencies.items()
    }
    total_weights = {
        text: sum(n * idf[shingle] for shingle, n in bag.items())
        for text, bag in counts.items()
    }
    groups = {text: {row[0] for row in rows if row[1] == text} for text in counts}
    for a, b in combinations(counts, 2):
        intersection = sum(
            min(counts[a][s], counts[b][s]) * idf[s]
            for s in counts[a].keys() & counts[b].keys()
        )
        if intersection >= 0.8 * (total_weights[a] + total_weights[b] - intersection):
            merged = groups[a] | groups[b]
            groups = {
                text: merged if group & merged else group
                for text, group in groups.items()
            }
    return [
        (doc_id, min(groups[text]), doc_id == min(groups[text]))
        for doc_id, text, *_ in rows
    ]


def families():
    """Generate clusters of successively edited copies, with many pairs close to the similarity threshold."""
    rng, texts = random.Random(0), []
    for cluster_id in range(12):
        members = [
            f"{prose(cluster_id, 150)} {'la di da ' * cluster_id}{prose('footer', 30)}"
        ]
        for _ in range(14):
            positions = rng.sample(range(150), rng.choice([0, 1, 2, 3, 3, 4, 6]))
            parent = rng.choice(members)
            members.append(replace_words(parent, positions) if positions else parent)
        texts += [*members, members[0].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def probing(monkeypatch):
    """Record the number of probes (members compared against all others) in each verified group."""
    probe_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(members_df, *args):
        probe_counts.extend(
            row["count"]
            for row in members_df.where("probes").groupBy("group").count().collect()
        )
        return original_verify(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    return probe_counts


@pytest.mark.parametrize(
    "weights", [[1, 2, 3, 4], [2, 4, 6, 8], [1, 2, 3, 90], [0.01, 2, 3.5, 4]]
)
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(weights):
    vectors = np.array([[1, 2, 3, 4], weights], np.float32)
    signature_a, signature_b = sample(
        Ragged.of_lengths(np.tile(np.arange(4, dtype=np.uint64), 2), [4, 4]),
        vectors.ravel(),
        3000,
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        vectors.min(axis=0).sum() / vectors.max(axis=0).sum(), abs=0.03
    )


def test_classes_match_brute_force(spark):
    expected = duplicate_groups_by_brute_force(families())
    assert 25 < sum(keep for *_, keep in expected) < 120
    assert_same_rows(
        collect_rows(find_duplicates(make_documents(spark, families()))), expected
    )


def test_classes_match_brute_force_with_large_buckets_and_many_blocks(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(near_duplicates, "TILE_ENTRIES", 1500)
    result_df = find_duplicates(
        make_documents(spark, families()), SimilarityConfig(bands=6, samples_per_band=1)
    )
    assert_same_rows(
        collect_rows(result_df), duplicate_groups_by_brute_force(families())
    )


def test_classes_match_brute_force_when_large_buckets_are_pruned(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW_PROBES", 2)
    result_df = find_duplicates(
        make_documents(spark, families()), SimilarityConfig(bands=6, samples_per_band=1)
    )
    assert_same_rows(
        collect_rows(result_df), duplicate_groups_by_brute_force(families())
    )


def test_large_cluster_is_verified_once_per_member(spark, monkeypatch):
    verified_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(members_df, *args):
        verified_counts.append(members_df.count())
        return original_verify(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    base_text = prose("story")
    rows = [(i, base_text if i % 2 else f"{base_text} own{i}") for i in range(4000)]
    assert collect_rows(
        find_duplicates(make_documents(spark, rows)).groupBy("class_id").count()
    ) == [(0, 4000)]
    assert sum(verified_counts) <= 2001


def test_avoids_all_pairs_comparison_for_templated_pages(spark, probing):
    pages = [
        " ".join([prose("template", 200), *(f"own{page}x{i}" for i in range(11))])
        for page in range(200)
    ]
    rows = list(enumerate([*pages, f"{pages[5]} more", f"{pages[9]} more"]))
    expected = duplicate_groups_by_brute_force(rows)
    assert [row for row in expected if not row[-1]] == [
        (200, 5, False),
        (201, 9, False),
    ]
    assert_same_rows(
        collect_rows(find_duplicates(make_documents(spark, rows))), expected
    )
    assert max(probing) <= 4


def test_avoids_all_pairs_comparison_between_large_clusters_just_below_threshold(
    spark, probing
):
    versions = [f"{prose(version, 28)} {prose('common', 200)}" for version in range(2)]
    excerpts = [" ".join(version.split()[:170]) for version in versions]
    copies = [
        f"{version} own{version_id}x{copy_id}"
        for version_id, version in enumerate(versions)
        for copy_id in range(150)
    ]
    rows = list(enumerate(copies + excerpts))
    expected = duplicate_groups_by_brute_force(rows)
    assert Counter(class_id for _, class_id, _ in expected) == {
        0: 150,
        150: 150,
        300: 1,
        301: 1,
    }
    assert_same_rows(
        collect_rows(find_duplicates(make_documents(spark, rows))), expected
    )
    assert max(probing) <= len(excerpts)


def test_verifies_group_when_all_members_are_probes(spark):
    vector = np.arange(4, dtype=np.uint64).tobytes(), np.ones(4, np.float32).tobytes()
    nodes_df = make_df(
        spark,
        [(1, *vector), (2, *vector)],
        "node bigint, shingles binary, weights binary",
    )
    members_df = nodes_df.selectExpr(
        "0 AS group", "node", "node AS root", "4 AS size", "true AS probes"
    )
    assert collect_rows(
        near_duplicates._verify(members_df, nodes_df, SimilarityConfig())
    ) == [(1, 2)]


def test_deduplicates_edge_case_rows_to_one_full_row_per_class(spark):
    long_text = edge_case_rows()[3][1]
    rows = [
        *edge_case_rows(),
        (8, replace_words(long_text, [59_990])),
        (9, long_text[:100_000]),
        (10, prose("nameless").upper()),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_duplicates(docs_df)
    input_rows = collect_rows(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df),
        [input_rows[i] for i in (0, 3, 4, 5, 7, 8, 11, 12, 14, 15)],
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a " * 12), (2, "a " * 14), (3, "b " * 11), (4, "b " * 14)]
    assert sorted(collect_rows(find_duplicates(make_documents(spark, rows)))) == [
        (1, 1, 1),
        (2, 1, 0),
        (3, 3, 1),
        (4, 4, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_duplicates(make_documents(spark, []))) == []


def test_duplicate_classes_query_matches_brute_force(spark, sample_dir):
    expected = duplicate_groups_by_brute_force(
        read_stored_rows(sample_dir, "documents")
    )
    assert_same_rows(collect_rows(duplicate_classes(spark, sample_dir)), expected)

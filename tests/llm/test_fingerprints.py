from statistics import mean

import pytest
from pyspark.sql import functions as F

from refrain.llm import fingerprints
from refrain.llm.fingerprints import (
    delete,
    fingerprint,
    fingerprint_documents,
    from_hex,
    add_to_fingerprint,
    tanimoto_similarity,
    to_hex,
)
from tests.llm.corpora import (
    assert_no_python_or_cartesian_nodes,
    make_documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def make_lines(seeds):
    return "\n".join(prose(seed, 8) for seed in seeds)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    long_text = make_lines(range(2000))
    texts = [
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "a\na\nb",
        "a b",
        "ab",
        "A\nb",
        "",
        None,
        "\n",
        long_text,
        long_text + "!",
    ]
    actual = sorted(
        collect_rows(
            fingerprint_documents(make_documents(spark, list(enumerate(texts))))
        )
    )
    multisets = [
        tuple(sorted(filter(None, (text or "").split("\n")))) for text in texts
    ]
    hex_digests = [row[-1] for row in actual]
    assert (
        len(set(multisets))
        == len(set(hex_digests))
        == len(set(zip(multisets, hex_digests)))
    )
    assert [row[1] for row in actual] == list(map(len, multisets))


def test_serialized_fingerprint_supports_incremental_inserts_and_deletes(spark):
    edits = [
        (
            make_lines([1, 2, 3, 3]),
            make_lines([3, 1]),
            make_lines([7]),
            make_lines([2, 7, 3]),
        )
    ]
    edits += [(None, None, "a", "a"), ("a", "a", "", "")]
    df = make_df(
        spark, edits, "before string, removed string, added string, after string"
    )
    stored = from_hex(to_hex(fingerprint(F.col("before"))))
    updated = add_to_fingerprint(delete(stored, F.col("removed")), F.col("added"))
    assert (
        collect_rows(df.select(updated == fingerprint(F.col("after")))) == [(True,)] * 3
    )


def test_lanes_wrap_on_overflow(spark):
    boundary_lanes = from_hex(F.lit("7fffffff80000000" * 32))
    text = F.lit("a paragraph")
    assert (
        spark.range(1)
        .select(
            delete(add_to_fingerprint(boundary_lanes, text), text) == boundary_lanes
        )
        .first()[0]
    )


def test_aggregated_fingerprint_matches_fingerprint_of_all_paragraphs(spark):
    doc_fingerprints = make_documents(
        spark, [(1, make_lines([1, 2])), (2, None), (3, make_lines([2, 3]))]
    ).select(fingerprint(F.col("text")))
    expected = spark.range(1).select(fingerprint(F.lit(make_lines([3, 2, 2, 1]))))
    assert collect_rows(
        doc_fingerprints.agg(fingerprints.total(doc_fingerprints[0]))
    ) == collect_rows(expected)


@pytest.mark.parametrize("n_shared", [0, 10, 18, 20])
def test_tanimoto_similarity_estimates_paragraph_jaccard_index(spark, n_shared):
    pairs = [
        (
            make_lines(range(s, s + 20)),
            make_lines(range(s + 20 - n_shared, s + 40 - n_shared)),
        )
        for s in range(0, 2000, 50)
    ]
    df = make_df(spark, pairs, "a string, b string").select(
        [fingerprint(F.col(name)).alias(name) for name in "ab"]
    )
    estimates = [
        row[0]
        for row in df.select(tanimoto_similarity(F.col("a"), F.col("b"))).collect()
    ]
    assert mean(estimates) == pytest.approx(n_shared / (40 - n_shared), abs=0.05)
    assert all(
        0 <= estimate <= 1 and (estimate == 1) == (n_shared == 20)
        for estimate in estimates
    )


def test_handles_edge_cases_without_python_udfs_or_shuffles(spark):
    result = fingerprint_documents(
        with_conflicting_columns(make_documents(spark, edge_case_rows()))
    )
    actual = collect_rows(result)
    assert [row[0] for row in actual] == [row[0] for row in edge_case_rows()]
    assert (
        actual[0][1:] == actual[1][1:] == (0, "0" * 512)
        and actual[5] == actual[6]
        and actual[7] != actual[8]
    )
    assert_no_python_or_cartesian_nodes(result)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark):
    assert collect_rows(fingerprint_documents(make_documents(spark, []))) == []

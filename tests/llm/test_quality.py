"""Quality classifier tests. The low-quality texts are deliberately corrupted and the URLs are synthetic."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from refrain.llm import quality
from refrain.llm.queries import read
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, read_stored_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def classify(docs_df, labels_df, **options):
    return quality.classify(
        docs_df, labels_df, F.col("source"), F.col("lang"), **options
    )


def junk(seed):
    return prose(seed).upper().replace(" ", "!! ")


def test_held_out_accuracy(spark, larger_dir):
    labels_df = read(spark, larger_dir, "labels").where(F.col("doc_id") % 3 > 0)
    keep_by_id = dict(
        collect_rows(
            classify(read(spark, larger_dir), labels_df, max_examples=250).select(
                "doc_id", "keep"
            )
        )
    )
    held_out = [
        (is_good, keep_by_id[doc_id])
        for doc_id, is_good, _ in read_stored_rows(larger_dir, "labels")
        if doc_id % 3 == 0
    ]
    assert len(keep_by_id) == 1000
    assert mean(keep for is_good, keep in held_out if is_good) > 0.98
    assert mean(keep for is_good, keep in held_out if not is_good) < 0.1


def test_site_rates_decide_borderline_texts_and_are_smoothed_for_sparse_sites(
    spark, no_broadcast
):
    sites = {
        ("news", "a"): (40, 0),
        ("spam", "a"): (0, 40),
        ("mixed", "blog"): (20, 0),
        ("mixed", "ads"): (0, 20),
    }
    sites |= {
        ("tiny spam", "a"): (0, 1),
        ("spam", "new"): (0, 0),
        ("news", "b"): (20, 0),
        ("spam", "b"): (0, 20),
    }
    doc_specs = [
        (make_text, *site)
        for site, (n_good, n_bad) in sites.items()
        for make_text in [prose] * n_good + [junk] * n_bad
    ]
    rows = [
        (i, make_text(i), path, host)
        for i, (make_text, host, path) in enumerate(doc_specs)
    ]
    labels = [
        (i, int(make_text is prose)) for i, (make_text, *_) in enumerate(doc_specs)
    ]
    borderline_text = f"{prose(0)[:250]} {junk(0)[:330]}"
    rows += [
        (1000 + i, borderline_text, path, host) for i, (host, path) in enumerate(sites)
    ] + [(2000, prose(1), "a", "spam")]
    labels += [(1000 + i, label) for i in range(len(sites)) for label in (0, 1)]

    results_by_id = {
        row.doc_id: row
        for row in classify(
            make_documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
        ).collect()
    }
    news, spam, blog, ads, sparse_host, new_path, *_ = (
        results_by_id[1000 + i] for i in range(len(sites))
    )
    assert news.text_quality == spam.text_quality == pytest.approx(0.5, abs=0.2)
    assert (news.keep, spam.keep, blog.keep, ads.keep, results_by_id[2000].keep) == (
        True,
        False,
        True,
        False,
        True,
    )
    assert spam.host_rate < sparse_host.host_rate < 0.5
    assert spam.path_rate < new_path.path_rate == pytest.approx(new_path.host_rate)


def test_homogeneous_sites_get_global_rate(spark):
    rows = [
        (i, (prose if i % 5 else junk)(i % 5), str(i % 2), str(i % 3))
        for i in range(120)
    ]
    labels_df = make_df(spark, [(i, int(i % 5 > 0)) for i in range(120)], LABELS_SCHEMA)
    for row in classify(make_documents(spark, rows), labels_df).collect():
        assert row.quality == pytest.approx(row.text_quality, abs=1e-4)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [*edge_case_rows(), (7, junk(7)), (None, junk(0))] + [
        (i, (prose, junk)[i % 2](i)) for i in range(10, 70)
    ]
    labels_df = make_df(
        spark,
        [(i, 1 - i % 2) for i in range(10, 70)]
        + [(10, 1), (None, 0), (6, None), (999, 0)],
        LABELS_SCHEMA,
    )
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    results = classify(docs_df, with_conflicting_columns(labels_df)).collect()
    assert len(results) == len(rows) and all(0 <= row.quality <= 1 for row in results)
    assert [row.quality for row in results if row.doc_id in (1, 2, 3)] == [0, 0, 0]

    filtered_df = quality.filter_high_quality(
        docs_df, labels_df, F.col("source"), F.col("lang")
    )
    has_ambiguous_id = F.col("doc_id").isNull() | F.col("doc_id").isin(6, 7)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.keep for row in results
    )
    assert_same_rows(
        collect_rows(filtered_df.where(has_ambiguous_id)),
        collect_rows(docs_df.where(has_ambiguous_id & ~F.col("text").contains("!!"))),
    )


def test_keeps_all_texts_with_equal_scores_when_labels_are_empty(spark):
    result_df = classify(
        make_documents(spark, [(1, prose(1)), (2, junk(2))]),
        make_df(spark, [], LABELS_SCHEMA),
    )
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "keep", "quality")),
        [(1, True, 0.5), (2, True, 0.5)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            classify(make_documents(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA))
        )
        == []
    )


def test_extracts_host_and_path_from_urls(spark):
    urls = [
        "https://WWW.Example.org/en/12.html?a=/b/",
        "http://blog.example.com/12",
        "no url",
        None,
    ]
    sites_df = make_df(spark, [(url,) for url in urls], "url string").select(
        *quality.extract_host_and_path(F.col("url"))
    )
    assert collect_rows(sites_df) == [
        ("example.org", "en"),
        ("blog.example.com", ""),
        (None, None),
        (None, None),
    ]

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from refrain.llm.byte_pairs import Vocabulary, decode
from refrain.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path
from refrain.plans.materialize import stage
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    prose,
    replace_words,
    with_conflicting_columns,
)
from tests.support import make_df

LEAKED_PASSAGE = prose("leak", 25)
CLEAN_DOCS = [(i, prose(i, 100 + i)) for i in range(100, 160)]
# Synthetic texts, deliberately corrupted for the tests.
LOW_QUALITY_DOCS = [(i, prose(i, i - 50).replace(" ", "### ")) for i in range(200, 230)]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, replace_words(CLEAN_DOCS[1][1], [50])),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [
    (400, f"{prose(400, 200)} {LEAKED_PASSAGE}"),
    (401, f"{replace_words(LEAKED_PASSAGE, [5, 12, 19])} {prose(401, 200)}"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in (CLEAN_DOCS + LOW_QUALITY_DOCS)[::2]
    ]
    make_documents(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + [(1, None)],
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, [(1, LEAKED_PASSAGE)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_tokenizes_exactly_the_clean_documents(spark, tables):
    vocabulary = Vocabulary.read(resolve_tokenizer_path(BYTE_TOKENIZER))
    rows = (
        decode(corpus_pipeline.run(spark, tables), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.decoded.decode()) for row in rows] == CLEAN_DOCS
    assert all(
        row.decoded_sha256 == hashlib.sha256(row.decoded).hexdigest() for row in rows
    )


@pytest.mark.parametrize(
    "number, kept",
    list(enumerate([[6, 6, 7, 7], [1, 6, 7, 7], *[[1, 2, 3, 6, 6, 7, 7]] * 2])),
)
def test_each_stage_handles_edge_case_rows(spark, tables, number, kept):
    docs_df = with_conflicting_columns(make_documents(spark, edge_case_rows()))
    result_df = stage(corpus_pipeline.STAGES[number][1](spark, docs_df, tables))
    assert result_df.columns == (
        docs_df.columns
        if number < 3
        else ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    )
    assert (
        sorted(
            row.doc_id
            for row in result_df.where(F.col("doc_id").isin(1, 2, 3, 6, 7)).collect()
        )
        == kept
    )
    assert not result_df.where(F.col("doc_id").isNull()).isEmpty()


def test_each_stage_returns_no_rows_for_empty_input(spark, tables):
    docs_df = make_documents(spark, [])
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, tables))
        assert docs_df.isEmpty()

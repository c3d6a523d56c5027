import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from refrain.llm import language_model, markov, token_blocks
from refrain.llm.language_model import score, train_and_score
from refrain.llm.queries import language_model_scores
from refrain.llm.ragged import Ragged
from tests.llm.corpora import make_documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, read_stored_rows


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def base_rows(rows, is_held_out):
    counts = Counter(
        token
        for doc_id, text, *_ in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    n_train_tokens = counts.total()

    def build_row(doc_id, tokens):
        base_score = math.fsum(
            math.log10((counts[t] + 0.1) / (n_train_tokens + 0.1 * (len(counts) + 1)))
            for t in tokens
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(t in counts for t in tokens),
            n_train_tokens,
            base_score,
        )

    return [build_row(doc_id, tokenize(text)) for doc_id, text, *_ in rows]


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    chain = markov.Chain(
        rng.random(3), rng.random((3, 3)), rng.random((3, 4))
    ).normalized()
    sequences = [[1, 0], [3, 3, 2, 0, 1], [2], [0, 1, 1]]
    likelihoods = []
    expected = markov.Chain(*map(np.zeros_like, chain))
    for symbols in sequences:
        path_probabilities = {
            path: chain.start[path[0]]
            * math.prod(chain.transition[state_pair] for state_pair in pairwise(path))
            * chain.emission[path, symbols].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            for counts, indices in zip(
                expected, [path[:1], pairwise(path), zip(path, symbols)]
            ):
                for index in indices:
                    counts[index] += probability / likelihoods[-1]

    packed = Ragged.of_lengths(np.concatenate(sequences), list(map(len, sequences)))
    counts, total_log_likelihood = markov.expected_counts(chain, packed)
    assert markov.log_likelihoods(chain, packed) == pytest.approx(
        np.log(likelihoods), rel=1e-12
    )
    assert counts.to_vector() == pytest.approx(expected.to_vector(), rel=1e-5)
    assert total_log_likelihood == pytest.approx(np.log(likelihoods).sum(), rel=1e-5)


@pytest.fixture(scope="module")
def two_languages(spark):
    rng = random.Random(0)
    rows = [
        (i, " ".join(f"{'xy'[i % 2]}{rng.randrange(30)}" for _ in range(300)))
        for i in range(60)
    ]
    return train_and_score(
        make_documents(spark, rows), F.col("doc_id") >= 10, n_states=4
    )


def test_training_increases_likelihood_and_beats_unigram_baseline_on_held_out_texts(
    two_languages,
):
    model, scores_df = two_languages
    assert len(model.history) > 2 and model.history == sorted(model.history)
    assert all(
        row.score > row.base_score + 0.25 * row.n_tokens
        for row in scores_df.where("held_out").collect()
    )


def test_scores_new_texts_of_any_length_with_exact_likelihood(spark, two_languages):
    model, _ = two_languages
    lexicon, chain, _ = model
    symbol_by_token = {
        row.token.encode(): row.symbol for row in lexicon.entries.collect()
    }

    def compute_log10_likelihood(text):
        log_prior = np.log(chain.start)
        for token in tokenize(text):
            log_alpha = log_prior + np.log(chain.emission[:, symbol_by_token[token]])
            log_prior = np.logaddexp.reduce(
                log_alpha[:, None] + np.log(chain.transition)
            )
        return np.logaddexp.reduce(log_alpha) / math.log(10)

    texts = ["x1 x2 " * 2000 + "y1 y2 " * 2000, "x1 y1 x2 y2 " * 2000, "", "X1 unseen"]
    grouped, interleaved, empty, oov = (
        score(make_documents(spark, list(enumerate(texts))), model)
        .sort("doc_id")
        .collect()
    )
    assert [grouped.score, interleaved.score, empty.score] == pytest.approx(
        list(map(compute_log10_likelihood, texts[:3]))
    )
    assert (
        grouped.base_score == pytest.approx(interleaved.base_score)
        and grouped.score > interleaved.score
    )
    assert (oov.n_tokens, oov.n_known) == (3, 2) and math.isfinite(oov.score)


def test_scores_edge_case_rows_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    _, scores_df = train_and_score(
        with_conflicting_columns(make_documents(spark, edge_case_rows())),
        F.col("doc_id") != 7,
        tolerance=1,
    )
    assert_same_rows(
        collect_rows(scores_df.drop("score")),
        base_rows(edge_case_rows(), lambda doc_id: doc_id in (None, 7)),
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


@pytest.mark.parametrize("rows", [[], [(1, "never trained on"), (2, None)]])
def test_handles_empty_training_set(spark, rows):
    _, scores_df = train_and_score(make_documents(spark, rows), F.lit(False))
    assert_same_rows(
        collect_rows(scores_df.drop("score")), base_rows(rows, lambda _: True)
    )


def test_language_model_scores_query_on_sample_data(spark, sample_dir):
    scores_df = language_model_scores(spark, sample_dir)
    expected = base_rows(
        read_stored_rows(sample_dir, "documents"),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0,
    )
    assert_same_rows(collect_rows(scores_df.drop("score")), expected)
    assert (
        scores_df.where("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )

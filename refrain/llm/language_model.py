"""Score texts with a hidden Markov language model trained on the corpus itself.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per text. Each state emits a
*symbol* (a token class), which in turn emits a token. Frequent tokens get their own symbols. Rare tokens are hashed
into shared symbols by suffix, and split the symbol's probability by their exact counts, with some mass reserved for
unseen tokens. The full vocabulary can therefore stay in a DataFrame, while the matrices sent to tasks have a fixed size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm.markov import Chain, chunk_sequences, expected_counts, log_likelihoods
from refrain.llm.ragged import MIB, Ragged, slice_batches_by_bytes
from refrain.llm.token_blocks import (
    END_TOKEN,
    unpack_codes,
    dictionary_entries,
    encode_blocks,
    count_training_tokens,
)
from refrain.plans.materialize import save_with_totals, stage

# A token is frequent if it makes up at least 1 / FREQUENT of the training tokens, so at most this many qualify.
FREQUENT = 20_000
SUFFIX_BUCKETS = 2048
SUFFIX_LENGTH = 3

# Additive smoothing: added to each token's count, and used as the count for unseen tokens.
SMOOTHING = 0.1

# Training holds a sequence's states in memory, so it splits long texts into chunks of this length. Scoring doesn't.
TRAINING_LENGTH = 256

_SEQUENCE_SCHEMA = (
    "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double, within_symbols double, "
    "symbols binary"
)


class Lexicon(NamedTuple):
    """Training vocabulary. ``entries`` maps ``token`` to ``count`` and ``symbol``; the arrays are indexed by symbol."""

    entries: DataFrame
    n_uses: np.ndarray
    n_tokens: np.ndarray


class LanguageModel(NamedTuple):
    """A trained model. ``history`` is the log-likelihood per training symbol, in nats, before each Baum-Welch pass."""

    lexicon: Lexicon
    chain: Chain
    history: list[float]


def train_and_score(
    docs: DataFrame, trains: Column, n_states: int = 8, tolerance: float = 0.02
) -> tuple[LanguageModel, DataFrame]:
    """Train on the documents where ``trains`` is true, then ``score`` all documents.

    Training stops when a pass improves by less than ``tolerance`` nats per token and by less than the previous pass.
    With no training documents, the model is uniform over its symbols and every ``base_score`` is 0.
    """
    blocks = encode_blocks(docs, trains)
    lexicon = _build_lexicon(blocks)
    sequences = stage(_encode_sequences(blocks, lexicon))
    train_sequences = sequences.where("trains").select("symbols")
    n_train_tokens = lexicon.n_uses.sum()
    chain = Chain.initial(lexicon.n_uses, n_states)
    history = []
    while n_train_tokens and not _has_converged(history, tolerance):
        chain, log_likelihood = _baum_welch_pass(train_sequences, chain)
        history.append(float(log_likelihood / n_train_tokens))
    model = LanguageModel(lexicon, chain, history)
    return model, _score_sequences(sequences, model)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the exact log10 probability of its full text under the model.

    ``base_score`` is the log10 probability under a smoothed unigram model. The other columns are ``held_out`` (not
    trained on in this call), ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``.
    Null, empty and blank texts contain only the end token. Duplicate rows are counted and scored separately, null
    ids are preserved, and extra columns are ignored. Empty input returns no rows.
    """
    return _score_sequences(
        _encode_sequences(encode_blocks(docs, F.lit(False)), model.lexicon), model
    )


def _suffix_symbol() -> Column:
    return F.pmod(F.hash(F.right("token", F.lit(SUFFIX_LENGTH))), F.lit(SUFFIX_BUCKETS))


def _build_lexicon(blocks: DataFrame) -> Lexicon:
    counts, totals = save_with_totals(
        count_training_tokens(blocks), n_uses=F.sum("count")
    )
    frequent = counts.where(
        (F.col("count") >= math.ceil(totals["n_uses"] / FREQUENT))
        | (F.col("token") == END_TOKEN)
    )
    sorted_tokens = frequent.agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    ranks = sorted_tokens.select(F.posexplode("tokens").alias("rank", "token"))
    symbol = F.coalesce(SUFFIX_BUCKETS + F.col("rank"), _suffix_symbol()).alias(
        "symbol"
    )
    entries = stage(
        counts.join(F.broadcast(ranks), "token", "left").select(
            "token", "count", symbol
        )
    )

    symbol_stats = entries.groupBy("symbol").agg(F.sum("count"), F.count("*")).toArrow()
    symbols, *columns = (column.to_numpy() for column in symbol_stats.columns)
    return Lexicon(
        entries,
        *(
            np.bincount(symbols, column, SUFFIX_BUCKETS).astype(np.int64)
            for column in columns
        ),
    )


def _encode_sequences(blocks: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each document as ``symbols`` and compute the score terms that depend on token counts."""
    base_total = lexicon.n_uses.sum() + SMOOTHING * (lexicon.n_tokens.sum() + 1)
    is_suffix_bucket = np.arange(len(lexicon.n_uses)) < SUFFIX_BUCKETS
    symbol_totals = lexicon.n_uses + SMOOTHING * (lexicon.n_tokens + is_suffix_bucket)

    def map_codes_to_symbols(block: pa.Table, dictionary: pa.Table) -> pa.Table:
        code_order = np.argsort(dictionary["code"].to_numpy())
        counts, symbols = (
            dictionary[name].to_numpy()[code_order] for name in ("count", "symbol")
        )
        codes = unpack_codes(block)

        def gather_per_doc(values_by_code: np.ndarray) -> Ragged:
            return Ragged(values_by_code.take(codes.values), codes.offsets)

        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "trains": block["trains"][0].values,
                "n_tokens": codes.lengths,
                "n_known": gather_per_doc(counts > 0).sums(),
                "base_score": gather_per_doc(
                    np.log10((counts + SMOOTHING) / base_total)
                ).sums(np.float64),
                "within_symbols": gather_per_doc(
                    np.log10((counts + SMOOTHING) / symbol_totals[symbols])
                ).sums(np.float64),
                "symbols": gather_per_doc(symbols.astype(np.uint16)).to_binary(),
            }
        )

    joined_entries = dictionary_entries(blocks).join(
        lexicon.entries.hint("shuffle_hash"), "token", "left"
    )
    symbol = F.coalesce("symbol", _suffix_symbol()).alias("symbol")
    dictionaries = joined_entries.select("block", "code", "count", symbol).fillna(
        {"count": 0}
    )
    texts = blocks.select(
        F.col("block").alias("owner"), "doc_ids", "trains", "lengths", "codes"
    )
    return (
        texts.groupBy("owner")
        .cogroup(dictionaries.groupBy("block"))
        .applyInArrow(map_codes_to_symbols, _SEQUENCE_SCHEMA)
    )


def _baum_welch_pass(train_sequences: DataFrame, chain: Chain) -> tuple[Chain, float]:
    """Run one EM pass, summing expected counts per partition and then globally. The last cell is the log-likelihood."""
    n_cells = len(chain.to_vector()) + 1

    def sum_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_cells)
        for batch in slice_batches_by_bytes(batches, "symbols", MIB):
            counts, log_likelihood = expected_counts(
                chain, chunk_sequences(_unpack_symbols(batch), TRAINING_LENGTH)
            )
            sums += np.append(counts.to_vector(), log_likelihood)
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums[cells]})

    totals = (
        train_sequences.mapInArrow(sum_expected_counts, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    sums = np.bincount(*(column.to_numpy() for column in totals.columns), n_cells)
    return chain.with_vector(sums[:-1]).normalized(), sums[-1]


def _has_converged(history: list[float], tolerance: float) -> bool:
    """Check for convergence. Small but increasing gains mean the states are only starting to differentiate."""
    gains = np.diff(history)
    return len(gains) > 1 and gains[-1] < min(
        tolerance, max(gains[-2], tolerance / 100)
    )


def _score_sequences(sequences: DataFrame, model: LanguageModel) -> DataFrame:
    chain = model.chain

    def add_log_likelihoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "symbols", 8 * MIB):
            nats = log_likelihoods(chain, _unpack_symbols(batch))
            yield batch.drop_columns("symbols").append_column("nats", pa.array(nats))

    return sequences.mapInArrow(
        add_log_likelihoods, _SEQUENCE_SCHEMA.replace("symbols binary", "nats double")
    ).select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(model.lexicon.n_uses.sum())).cast("bigint").alias("train_tokens"),
        "base_score",
        (F.col("nats") / math.log(10) + F.col("within_symbols")).alias("score"),
    )


def _unpack_symbols(batch: pa.RecordBatch) -> Ragged:
    return Ragged.of_bytes(batch["symbols"], np.uint16)

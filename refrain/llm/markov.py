"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized across sequences."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from refrain.llm.ragged import Ragged, lengths_to_offsets, ranges

# Added to every expected count to avoid zero probabilities.
PSEUDOCOUNT = 0.01


class Chain(NamedTuple):
    """HMM start, transition and emission parameters, as either probabilities or expected counts."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, symbol_counts: np.ndarray, n_states: int, seed: int = 0
    ) -> "Chain":
        """Initialize a chain that favors self-transitions, with randomly perturbed symbol frequencies as emissions."""
        noise = np.random.default_rng(seed).gamma(
            0.3, size=(n_states, len(symbol_counts))
        )
        return cls(
            np.ones(n_states),
            1 + 2 * n_states * np.eye(n_states),
            symbol_counts * noise,
        ).normalized()

    def normalized(self) -> "Chain":
        smoothed = (counts + PSEUDOCOUNT for counts in self)
        return Chain(
            *(counts / counts.sum(axis=-1, keepdims=True) for counts in smoothed)
        )

    def to_vector(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self], dtype=np.float64)

    def with_vector(self, vector: np.ndarray) -> "Chain":
        segments = np.split(vector, np.cumsum([param.size for param in self]))
        return Chain(
            *(segment.reshape(param.shape) for segment, param in zip(segments, self))
        )


def log_likelihoods(chain: Chain, sequences: Ragged) -> np.ndarray:
    """Return each sequence's log-likelihood in nats, marginalized over all state paths."""
    order, steps = _pack_by_time_step(sequences)
    totals = np.zeros(len(order))
    for _, _, scale in _forward(chain, steps):
        totals[: len(scale)] += np.log(scale)
    return totals[np.argsort(order)]


def expected_counts(chain: Chain, sequences: Ragged) -> tuple[Chain, float]:
    """Run the Baum-Welch E-step in single precision and return the expected counts and total log-likelihood."""
    chain = Chain(*(param.astype(np.float32) for param in chain))
    _, steps = _pack_by_time_step(sequences)
    forward = list(_forward(chain, steps))
    posteriors = np.empty((len(chain.start), len(steps.values)), np.float32)
    transition_sums = np.zeros(chain.transition.shape)
    next_weighted_beta = posteriors[:, :0]
    for (alpha, emission_probs, scale), (start, end) in zip(
        reversed(forward), reversed(list(pairwise(steps.offsets)))
    ):
        n_continuing = next_weighted_beta.shape[1]
        beta = np.ones_like(alpha)
        beta[:, :n_continuing] = chain.transition @ next_weighted_beta
        transition_sums += alpha[:, :n_continuing] @ next_weighted_beta.T
        np.multiply(alpha, beta, out=posteriors[:, start:end])
        next_weighted_beta = emission_probs * beta / scale
    emission_counts = np.array(
        [
            np.bincount(steps.values, posterior, chain.emission.shape[1])
            for posterior in posteriors
        ]
    )
    counts = Chain(
        posteriors[:, : steps.offsets[1]].sum(axis=1),
        transition_sums * chain.transition,
        emission_counts,
    )
    return counts, np.log(np.concatenate([scale for _, _, scale in forward])).sum(
        dtype=np.float64
    )


def chunk_sequences(sequences: Ragged, max_length: int) -> Ragged:
    """Split each sequence into consecutive chunks of at most ``max_length`` symbols."""
    n_chunks = -(-sequences.lengths // max_length)
    starts = np.repeat(sequences.offsets[:-1], n_chunks) + max_length * ranges(
        0, n_chunks
    )
    return Ragged(sequences.values, np.append(starts, len(sequences.values)))


def _pack_by_time_step(sequences: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return the sequence indices by descending length, and the symbols of the active sequences at each time step."""
    order = np.argsort(-sequences.lengths, kind="stable")
    n_active = len(order) - np.cumsum(np.bincount(sequences.lengths))[:-1]
    positions = sequences.offsets[order][ranges(0, n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    return order, Ragged(
        sequences.values[positions].astype(np.intp), lengths_to_offsets(n_active)
    )


def _forward(
    chain: Chain, steps: Ragged
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each time step's filtered state probabilities, emission probabilities and scaling factor, per sequence."""
    predicted = chain.start[:, None]
    transposed_transition = np.ascontiguousarray(chain.transition.T)
    for start, end in pairwise(steps.offsets.tolist()):
        emission_probs = chain.emission.take(steps.values[start:end], axis=1)
        alpha = predicted[:, : end - start] * emission_probs
        scale = np.add.reduce(alpha)
        alpha /= scale
        yield alpha, emission_probs, scale
        predicted = transposed_transition.dot(alpha)

"""Improved consistent weighted sampling (Ioffe, 2010), and the weighted Jaccard similarity that it estimates."""

from collections.abc import Iterator

import numpy as np

from refrain.llm.hashing import GOLDEN_GAMMA, mix64
from refrain.llm.ragged import Ragged

UNIFORM_BITS = 21


def sample(elements: Ragged, weights: np.ndarray, n_samples: int) -> np.ndarray:
    """Compute ``n_samples`` weighted MinHash values per row. Rows must be non-empty and have positive weights.

    Two rows match on a given sample with probability equal to their weighted Jaccard similarity.
    """
    log_weights = np.log(weights)
    starts = elements.offsets[:-1]
    lengths = elements.lengths
    samples = np.empty((len(starts), n_samples), np.uint64)
    for i, seed in enumerate(mix64(np.arange(1, n_samples + 1, dtype=np.uint64))):
        u1, u2, u3, u4, beta = _five_uniforms(elements.values ^ seed)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(log_weights / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = np.flatnonzero(
            log_a == np.repeat(np.minimum.reduceat(log_a, starts), lengths)
        )
        argmin = min_indices[np.searchsorted(min_indices, starts)]
        samples[:, i] = (
            elements.values[argmin]
            + t[argmin].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )
    return samples


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each row's samples into one LSH key per band. Different bands get different keys."""
    positional_hashes = mix64(samples + np.arange(samples.shape[1], dtype=np.uint64))
    return (
        positional_hashes.reshape(len(samples), n_bands, -1).sum(axis=2).view(np.int64)
    )


def find_spanning_edges(
    elements: Ragged,
    weights: np.ndarray,
    probes: np.ndarray,
    components: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Compare each row in ``probes`` with all rows and yield one similar pair per merge of two ``components``."""
    unique_elements, columns = np.unique(elements.values, return_inverse=True)
    starts = elements.offsets[:-1]
    components = components.copy()
    totals = np.add.reduceat(weights, starts, dtype=np.float64)
    for probe in probes:
        if (components == components[probe]).all():
            return
        probe_slice = slice(*elements.offsets[probe : probe + 2])
        probe_vector = np.zeros(len(unique_elements), weights.dtype)
        probe_vector[columns[probe_slice]] = weights[probe_slice]
        intersection = np.add.reduceat(
            np.minimum(probe_vector[columns], weights), starts, dtype=np.float64
        )
        matches = np.flatnonzero(
            intersection >= threshold * (totals + totals[probe] - intersection)
        )
        new_matches = matches[components[matches] != components[probe]]
        components_to_merge, first_indices = np.unique(
            components[new_matches], return_index=True
        )
        components[np.isin(components, components_to_merge)] = components[probe]
        yield from ((probe, other) for other in new_matches[first_indices])


def _five_uniforms(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield five arrays of uniform values in the open interval (0, 1), derived deterministically from each key."""
    hashes = mix64(keys)
    for bits, n_fields in ((hashes, 3), (mix64(hashes), 2)):
        for field in range(n_fields):
            field_values = (bits >> field * UNIFORM_BITS).astype(
                np.int32
            ) & 2**UNIFORM_BITS - 1
            yield (field_values.astype(np.float32) + 0.5) * 2.0**-UNIFORM_BITS

"""Weighted MinHash using improved consistent weighted sampling (Ioffe, ICDM 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity. Random numbers are derived by hashing each element, so no lookup table is needed.
"""

import numpy as np

from habitlens.llm.ragged import GOLDEN_RATIO_64, mix64

_ELEMENT_BATCH_SIZE = 128


def compute_weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a signature of ``n_samples`` hashes for 64-bit elements with positive weights."""
    sample_indices = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        uniform = _generate_uniform_samples(elements[batch], n_samples)
        # As in the paper: r, c ~ Gamma(2, 1), beta ~ Uniform(0, 1), and the smallest a is selected.
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(log_weights[batch, None] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = log_a.argmin(axis=0)
        selected_t = t[min_indices, sample_indices].astype(np.int64).view(np.uint64)
        is_new_min = log_a[min_indices, sample_indices] < min_log_a
        min_log_a[is_new_min] = log_a[min_indices, sample_indices][is_new_min]
        signature[is_new_min] = (
            elements[batch][min_indices] + selected_t * GOLDEN_RATIO_64
        )[is_new_min]
    return signature


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band; signatures that agree on a whole band share its key."""
    positional_hashes = mix64(
        signature ^ mix64(np.arange(1, len(signature) + 1, dtype=np.uint64))
    )
    return positional_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def _generate_uniform_samples(elements: np.ndarray, n_samples: int) -> np.ndarray:
    """Generate five uniform values in (0, 1) per element and sample, four per 64-bit hash."""
    counters = (
        np.arange(1, (5 * n_samples + 3) // 4 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    bits = mix64(elements[:, None] + counters).view(np.uint16)[:, : 5 * n_samples]
    draws = (bits.astype(np.float32) + 0.5) * np.float32(2**-16)
    return draws.reshape(len(elements), 5, n_samples).transpose(1, 0, 2)

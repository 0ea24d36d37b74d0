"""Improved consistent weighted sampling (Ioffe, ICDM 2010) and LSH banding of its signatures."""

import numpy as np

from pixelmill.llm.words import mix64


def _uniforms(features: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return two rows of uniform (0, 1) values per seed, determined only by feature and seed."""
    halves = mix64(features ^ seeds[:, None]).view(np.uint32).reshape(len(seeds), -1, 2)
    top_bits = (halves >> 9).transpose(0, 2, 1).astype(np.float32, order="C")
    return (top_bits.reshape(2 * len(seeds), -1) + 0.5) / 2**23


def weighted_minhash_signatures(
    features: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    n_samples: int,
    seed: int,
) -> np.ndarray:
    """Compute one signature per vector. Vectors begin at offsets `starts` and must be non-empty.

    Features are 64-bit hashes and weights are positive. The probability that two vectors match on
    a given sample equals their weighted Jaccard similarity.
    """
    signatures = np.empty((len(starts), n_samples), np.uint64)
    if not len(starts):
        return signatures
    log_weights = np.log(weights, dtype=np.float32)
    indices = np.arange(len(features))
    seeds = mix64(
        np.arange(1, 3 * n_samples + 1, dtype=np.uint64) + np.uint64(seed << 32)
    )
    for sample_idx, sample_seeds in enumerate(seeds.reshape(n_samples, 3)):
        u = _uniforms(features, sample_seeds)
        r = -np.log(u[0] * u[1])
        c = -np.log(u[2] * u[3])
        beta = u[4]
        t = np.floor(log_weights / r + beta)
        a = c * np.exp(-r * (t - beta + 1))
        # Positive floats sort like their bit patterns, so one integer min also gives the argmin.
        packed = (a.view(np.int32).astype(np.int64) << 32) | indices
        min_idx = np.minimum.reduceat(packed, starts) & 0xFFFFFFFF
        level = t[min_idx].astype(np.int64).view(np.uint64)
        signatures[:, sample_idx] = features[min_idx] + mix64(level)
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band's index and samples into one signed LSH key per vector and band."""
    bands = signatures.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    keys = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), bands.shape[:2])
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)

"""Word shingling and SetSketch similarity estimation (Ertl, 2021).

Each set element generates an exponentially distributed value per register. A register stores the minimum,
quantized on a logarithmic scale where smaller values map to higher levels. Sketches merge by element-wise
maximum, and the probability that two sets collide in a register is at least their Jaccard similarity.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vaultpulse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from vaultpulse.llm.words import EncodedWords

# With this base and rate, 16-bit registers support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")
_SIMILARITY_GRID = np.linspace(0, 1, 201)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, and the offsets of each set.

    Only ASCII letters are lowercased. A text shorter than `shingle_size` words yields one shingle, and a text
    without words yields none.
    """
    words = EncodedWords.between_spaces(pc.ascii_lower(texts))
    lengths = words.lengths
    starts = words.offsets[:-1] + shingle_size * np.arange(len(lengths))
    padded = np.zeros(len(words.codes) + shingle_size * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()[words.codes]
    rolling_hashes = padded[:-shingle_size].copy()
    for position in range(1, shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[position : position - shingle_size]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    hashes = rolling_hashes[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = hashes != np.roll(hashes, 1)
    is_new[offsets[:-1][counts > 0]] = True
    return hashes[is_new], lengths_to_offsets(is_new)[offsets]


def sketch(elements: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of SetSketch registers per set. An empty set yields all zeros.

    Each element generates ascending points with exponential gaps (a Poisson process), each assigned to a random
    register. It stops once it exceeds every register minimum of its set, typically after one point in a large set.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_indices = parent_indices(np.diff(offsets))
    last_points = np.zeros(len(elements))
    n_steps = 0
    while len(elements):
        steps = np.arange(n_steps + 1, n_steps + 2 + n_steps // 2, dtype=np.uint64)
        random_bits = mix64(elements + steps[:, None] * GOLDEN_GAMMA)
        points = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2.0**40)
        points[0] += last_points
        if len(steps) > 1:
            points = points.cumsum(axis=0)
        flat_indices = set_indices * n_registers + (
            (random_bits.view(np.int64) & (2**24 - 1)) * n_registers >> 24
        )
        np.minimum.at(minima.reshape(-1), flat_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1, active]
        n_steps += len(steps)
    levels = np.floor(1 - np.log(minima / (n_registers * RATE)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def joint_estimate(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's maximum-likelihood Jaccard similarity and log-likelihood ratio against `threshold`.

    The likelihood is based on the known set sizes and the counts of greater, smaller and equal registers. The
    ratio is the drop in log-likelihood when the similarity is constrained to be at least `threshold`. For a pair
    that meets the threshold, the ratio exceeds `x` with probability at most about `exp(-x)`.
    """
    n_greater = (left > right).sum(axis=1, keepdims=True)
    n_smaller = (left < right).sum(axis=1, keepdims=True)
    n_equal = left.shape[1] - n_greater - n_smaller
    u = (left_sizes / (left_sizes + right_sizes))[:, None]
    v = 1 - u
    max_similarity = np.minimum(u / v, v / u)
    similarity = np.hstack(
        [_SIMILARITY_GRID * max_similarity, np.minimum(threshold, max_similarity)]
    )

    def exceedance_probability(fraction: np.ndarray) -> np.ndarray:
        return np.maximum(
            -np.log1p(-fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-300
        )

    p_greater = exceedance_probability(u - v * similarity)
    p_smaller = exceedance_probability(v - u * similarity)
    log_likelihood = (
        n_greater * np.log(p_greater)
        + n_smaller * np.log(p_smaller)
        + n_equal * np.log(np.maximum(1 - p_greater - p_smaller, 1e-300))
    )
    constrained_log_likelihood = np.where(
        similarity >= threshold - 1e-9, log_likelihood, -np.inf
    )
    estimate = similarity[np.arange(len(similarity)), log_likelihood.argmax(axis=1)]
    return estimate, log_likelihood.max(axis=1) - constrained_log_likelihood.max(axis=1)

"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The leading bits of a shingle's hash select one of 256 buckets. Each bucket's minimum hash is stored in a 16-bit
register as the leading-zero count (6 bits, one-based; 0 marks an empty bucket) and a 10-bit mantissa.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from candlemill.llm.words import (
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_starts,
)

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS

# Hash bits used after the bucket prefix: the most a double can represent exactly.
_VALUE_BITS = 53

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _update_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix `values` into the state of an order-sensitive sequence hash."""
    state = (state ^ values) * _MULTIPLIER
    return state ^ (state >> np.uint64(29))


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    word_hashes = words.hashes()
    ngram_hashes = [word_hashes]
    for offset in range(1, width):
        ngram_hashes.append(
            _update_hash(ngram_hashes[-1][:-1] * _MULTIPLIER, word_hashes[offset:])
        )
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        length = max(min(end - start, width), 1)
        shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        sets.append(shingles[run_starts(shingles)])
    return sets


def build_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of sketch registers for each sorted shingle set."""
    hashes = np.concatenate(sets)
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    register_indices = (
        offsets_to_parent_indices(
            lengths_to_offsets([len(shingles) for shingles in sets])
        )
        * BUCKETS
        + buckets
    )
    min_indices = np.flatnonzero(run_starts(register_indices))
    values = (hashes[min_indices] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _VALUE_BITS
    )
    fractions, bit_lengths = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(sets) * BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        _VALUE_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(-1, BUCKETS)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own probe sequence.

    This keeps LSH banding effective for short texts. Each copied register is tagged with its source bucket.
    """
    seeds = np.arange(BUCKETS * BUCKETS, dtype=np.uint64)
    probe_order = (
        _update_hash(_update_hash(seeds, _MULTIPLIER), seeds)
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
    dense = registers.astype(np.uint64)
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in probe_order:
        if not len(rows):
            break
        source_buckets = probes[buckets]
        source_registers = registers[rows, source_buckets]
        dense[rows, buckets] = (source_buckets + 1) << 16 | source_registers
        rows = rows[source_registers == 0]
        buckets = buckets[source_registers == 0]
    return dense


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width, in registers, whose false-negative rate at `threshold` is at most `miss_rate`."""
    widths = (
        width
        for width in range(1, 17)
        if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
    )
    return max(widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of `width` registers, with one row per sketch."""
    n_bands = BUCKETS // width
    dense = _densify(registers)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * _MULTIPLIER
    for row in range(width):
        keys = _update_hash(keys, dense[:, row * n_bands : (row + 1) * n_bands])
    return keys.view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate how many registers collide between disjoint sets of these sizes due to mantissa truncation."""
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    combined_rates = rate + other_rates
    bin_edges = 0.5 ** np.arange(_VALUE_BITS)
    exponent_probs = np.diff(np.exp(-np.outer(combined_rates, bin_edges)), axis=1)
    return (
        BUCKETS
        * rate
        * other_rates
        / combined_rates
        * (exponent_probs @ bin_edges[1:])
        / (1 << MANTISSA_BITS)
    )


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the collision-corrected Jaccard similarity between one non-empty set and each of several others."""
    n_matching = np.count_nonzero(
        (other_registers == registers) & (registers != 0), axis=1
    )
    n_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (n_matching - expected_collisions(size, other_sizes)) / n_occupied


def min_jaccard_estimate(threshold: float) -> float:
    """Return the lowest estimate at which a pair could plausibly meet `threshold`, allowing six standard errors."""
    return threshold - 6 * np.sqrt(threshold * (1 - threshold) / BUCKETS) - 2 / BUCKETS

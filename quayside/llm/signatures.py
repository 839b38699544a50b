"""MinHash signatures. The fraction of matching positions estimates the Jaccard similarity of two texts."""

import numpy as np

from quayside.llm.arrays import (
    GOLDEN_GAMMA,
    combine,
    mix64,
    sizes_to_row_indices,
    positions_in_runs,
)
from quayside.llm.shingles import Bags

_HALF_BITS = np.uint64(32)
_COLUMNS_PER_STEP = 256
_EMPTY_BIN = np.iinfo(np.uint32).max


class MinHash:
    """One-permutation MinHash: each shingle is hashed into one of ``size`` bins, and each bin keeps its minimum hash.

    Each empty bin copies the first non-empty bin in its own random probe sequence, which avoids bias on short texts
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """

    def __init__(self, size: int):
        self.size = size
        # The high bits of a bin hold the probe number, so taking the minimum selects the first successful probe.
        self.turn_bits = np.uint32(size.bit_length())
        self.turns = (
            np.arange(1, size + 1, dtype=np.uint32)[:, None, None]
            << 32 - self.turn_bits
        )
        self.donors = np.argsort(
            mix64(np.arange(size * size) + 1).reshape(size, size), axis=0
        )

    def __call__(self, counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Compute signatures from per-text shingle ``counts`` (each at least 1) and flattened 32-bit ``hashes``."""
        size, n_texts = self.size, len(counts)
        # Use one column per text, shortest first, so texts that still have empty bins are adjacent.
        columns = np.argsort(np.argsort(counts)).astype(np.uint32)
        flat_idx = (
            (hashes >> self.turn_bits) * np.uint32(size) >> 32 - self.turn_bits
        ) * np.uint32(n_texts)
        flat_idx += np.repeat(columns, counts)
        bins = np.full((size, n_texts), _EMPTY_BIN, np.uint32)
        np.minimum.at(bins.reshape(-1), flat_idx, hashes & _EMPTY_BIN >> self.turn_bits)

        signatures, probe = bins.copy(), 0
        while n_texts and probe < size:
            probes = slice(probe, probe := probe + 1 + _COLUMNS_PER_STEP // n_texts)
            candidates = bins[self.donors[probes], :n_texts]
            pending = signatures[:, :n_texts]
            candidates |= self.turns[probes]
            np.minimum(
                pending,
                candidates.min(axis=0) if len(candidates) > 1 else candidates[0],
                out=pending,
            )
            n_texts = (
                np.flatnonzero(pending.max(axis=0) == _EMPTY_BIN).max(initial=-1) + 1
            )
        return signatures.T[columns]


def bag_minhash(bags: Bags, size: int) -> np.ndarray:
    """Compute signatures of non-empty bags, with a per-position collision probability equal to weighted Jaccard.

    Follows Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are discretised to
    integer counts, and each level of a shingle's weight is a rate-1 Poisson process seeded by the shingle. Each
    point is assigned to a random signature position, which keeps the earliest arrival time among the levels within
    the shingle's weight. Levels are grouped hierarchically rather than simulated individually: level 1, level 2,
    levels 3-4, 5-8 and so on each form one higher-rate process, whose points are assigned to a single level by
    random bisection. A process stops once its arrival time passes the maximum value in its signature.
    """
    signatures = np.full((len(bags.sizes), size), np.inf)
    shingle_idx = sizes_to_row_indices(np.frexp(bags.weights - 1)[1] + 1)
    level_groups = positions_in_runs(shingle_idx)
    level_offsets = (1 << level_groups) >> 1
    rates = np.maximum(level_offsets, 1)
    level_limits = bags.weights[shingle_idx] - level_offsets
    seeds, bag_idx = (
        combine(bags.shingles[shingle_idx], level_groups),
        sizes_to_row_indices(bags.sizes)[shingle_idx],
    )

    elapsed, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        # Step sizes are independent of the input, so a point's arrival time is rounded identically in every bag.
        step = min(1 + n_drawn // 2, 64)
        bits = mix64(
            seeds
            + (
                np.arange(n_drawn + 1, n_drawn + step + 1, dtype=np.uint64)
                * GOLDEN_GAMMA
            )[:, None]
        )
        interarrival_times = (
            -np.log(((bits >> _HALF_BITS).astype(np.int64) + 0.5) / 2**32) / rates
        )
        times = elapsed + np.cumsum(interarrival_times, axis=0)
        elapsed = times[-1].copy()

        partial_groups = np.flatnonzero(level_limits < rates)
        levels = (mix64(bits[:, partial_groups]) >> np.uint64(1)).astype(
            np.int64
        ) % rates[partial_groups]
        times[:, partial_groups] = np.where(
            levels < level_limits[partial_groups], times[:, partial_groups], np.inf
        )
        flat_idx = bag_idx * size + _scale_to_range(bits & np.uint64(_EMPTY_BIN), size)
        np.minimum.at(signatures.reshape(-1), flat_idx.ravel(), times.ravel())

        active = np.flatnonzero(elapsed < signatures.max(axis=1)[bag_idx])
        seeds, bag_idx, rates, level_limits, elapsed = (
            arr[active] for arr in (seeds, bag_idx, rates, level_limits, elapsed)
        )
        n_drawn += step
    # Cast to float32 to drop the low-order digits, where log results can differ between CPUs.
    return signatures.astype(np.float32).view(np.uint32)


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return one 64-bit hash per text and LSH band, combining the band index with the band's signature values."""
    hashes = np.broadcast_to(
        np.arange(bands, dtype=np.uint64), (len(signatures), bands)
    )
    for values in np.split(signatures, signatures.shape[1] // bands, axis=1):
        hashes = combine(hashes, values)
    return hashes


def _scale_to_range(values: np.ndarray, size: int) -> np.ndarray:
    """Map 32-bit values uniformly onto ``range(size)``."""
    return (values * np.uint64(size) >> _HALF_BITS).view(np.int64)

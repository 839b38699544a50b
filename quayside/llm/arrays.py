"""NumPy helpers shared by executor-side code: integer hashing, run detection and ragged arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64, copy=False)
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine hashes and values element-wise into new hashes. The operation is not commutative."""
    return mix64(
        hashes * GOLDEN_GAMMA + np.asarray(values).astype(np.uint64, copy=False)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flattened array, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run, i.e. differ from the previous element in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal elements."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal elements."""
    starts, sizes = find_runs(*columns)
    return concat_ranges(np.zeros_like(starts), sizes)


def occurs_more_than(hashes: np.ndarray, threshold: int) -> np.ndarray:
    """Return a mask of the hashes that occur more than ``threshold`` times."""
    # Counting by the low bits rules most hashes out, so only the remaining candidates need to be sorted.
    slots = (hashes & hashes.dtype.type((2 << len(hashes).bit_length()) - 1)).astype(
        np.int64
    )
    mask = (np.bincount(slots) > threshold)[slots]
    candidate_indices = np.flatnonzero(mask)
    order = candidate_indices[np.argsort(hashes[candidate_indices])]
    _, sizes = find_runs(hashes[order])
    mask[order] = np.repeat(sizes > threshold, sizes)
    return mask


def has_prior_occurrences(hashes: np.ndarray, min_count: int) -> np.ndarray:
    """Return a mask of the hashes that have at least ``min_count`` earlier occurrences."""
    mask = occurs_more_than(hashes, min_count)
    frequent_indices = np.flatnonzero(mask)
    order = frequent_indices[np.argsort(hashes[frequent_indices], kind="stable")]
    mask[order] = positions_in_runs(hashes[order]) >= min_count
    return mask

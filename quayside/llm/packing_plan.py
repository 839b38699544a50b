"""Plan how to pack pieces into fixed-length sequences, using only their length histogram.

Implements non-negative least squares histogram packing from Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). The problem size depends on the window length, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

MAX_PACKING_DEPTH = 3
# Only add a combination if its total residual exceeds this many pieces; smaller gains would be lost to rounding.
TOLERANCE = 0.25
STEPS_PER_LENGTH = 4
UPDATE_BATCH_SIZE = 64

# The layout of one sequence, run-length encoded as (piece length, count) pairs.
Pattern = tuple[tuple[int, int], ...]


def plan_sequences(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per packing pattern, such that every piece has exactly one slot.

    ``histogram[n]`` is the number of pieces of length n, for n from 0 to the window length.
    """
    remaining = histogram.astype(np.int64)
    combinations = exact_fit_combinations(histogram)
    repeats = solve_repeats(combinations, histogram)
    plan: Counter[Pattern] = Counter()
    # Round down so that short pieces from fractional combinations remain available to fill gaps in the greedy pass.
    rounded_repeats = np.floor(repeats + 1e-6).astype(np.int64)
    for index in sorted(
        np.flatnonzero(rounded_repeats), key=lambda index: -repeats[index]
    ):
        length_counts = Counter(
            int(length) for length in combinations[:, index] if length
        )
        # The least squares solution may use more pieces than are available.
        count = int(
            min(
                rounded_repeats[index],
                *(
                    remaining[length] // copies
                    for length, copies in length_counts.items()
                ),
            )
        )
        for length, copies in length_counts.items():
            remaining[length] -= count * copies
        plan[tuple(length_counts.items())] += count
    return plan + pack_greedily(remaining)


def exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return one zero-padded column per way to exactly fill a window with up to ``MAX_PACKING_DEPTH`` observed lengths."""
    window = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_available).astype(np.int32)
    middle, shortest = np.meshgrid(
        lengths[lengths <= window // 2], lengths[lengths <= window // MAX_PACKING_DEPTH]
    )
    longest = window - middle - shortest
    is_valid = (shortest <= middle) & (middle <= longest) & is_available[longest]
    return np.stack((longest[is_valid], middle[is_valid], shortest[is_valid])).astype(
        np.int64
    )


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat counts that best fit the histogram, using non-negative least squares (NNLS).

    The Lawson-Hanson active-set method selects no more combinations than there are lengths, which limits rounding
    loss. The inverse Gram matrix is updated incrementally as combinations enter and leave the active set.
    """
    target_counts = np.append(0.0, histogram[1:])
    active_set = _ActiveSet(combinations, len(target_counts))
    for _ in range(STEPS_PER_LENGTH * len(target_counts) if combinations.size else 0):
        fitted_counts = np.bincount(
            combinations[:, active_set.members].ravel(),
            np.tile(active_set.solution, MAX_PACKING_DEPTH),
            len(target_counts),
        )
        residual = np.append(0.0, (target_counts - fitted_counts)[1:])
        gradient = residual.take(combinations).sum(axis=0)
        candidate = int(gradient.argmax())
        feasible_point = np.append(active_set.solution, 0.0)
        if gradient[candidate] <= TOLERANCE or not active_set.add(
            candidate, gradient[candidate]
        ):
            break
        while len(nonpositive := np.flatnonzero(active_set.solution <= 0)):
            # Move towards the solution until the first count reaches zero, and drop that combination.
            step_sizes = feasible_point[nonpositive] / np.maximum(
                feasible_point[nonpositive] - active_set.solution[nonpositive],
                np.finfo(float).tiny,
            )
            drop_index = nonpositive[step_sizes.argmin()]
            feasible_point = _swap_remove(
                feasible_point
                + step_sizes.min() * (active_set.solution - feasible_point),
                drop_index,
            )
            active_set.remove(drop_index)
    repeats = np.zeros(combinations.shape[1])
    repeats[active_set.members] = active_set.solution
    return repeats


class _ActiveSet:
    """Linearly independent combinations (``members``) and their unconstrained least squares ``solution``.

    Each change is a rank-one update to the inverse Gram matrix. Updates are buffered and applied in batches.
    """

    def __init__(self, combinations: np.ndarray, n_lengths: int):
        self.combinations = combinations
        self.lengths = n_lengths
        self.members = np.empty(0, np.int64)
        self.solution = np.empty(0)
        self._inverse = np.zeros((n_lengths, n_lengths))
        self._directions = np.zeros((UPDATE_BATCH_SIZE, n_lengths))
        self._scales = np.zeros(UPDATE_BATCH_SIZE)
        self._put_off = 0

    def add(self, candidate: int, gradient: float) -> bool:
        """Append a combination unless it is linearly dependent on the members. Return whether it was added."""
        length_counts = np.bincount(
            self.combinations[:, candidate], minlength=self.lengths
        ).astype(float)
        length_counts[0] = 0
        gram_column = length_counts[self.combinations[:, self.members]].sum(axis=0)
        projection = self._times_inverse(gram_column)
        schur_complement = length_counts @ length_counts - gram_column @ projection
        if schur_complement < 1e-9:
            return False
        direction = np.append(-projection, 1.0)
        self.members = np.append(self.members, candidate)
        self.solution = (
            np.append(self.solution, 0.0) + direction * gradient / schur_complement
        )
        self._update(direction, 1 / schur_complement)
        return True

    def remove(self, index: int) -> None:
        """Remove the member at ``index``, replacing it with the last member."""
        last_index = len(self.members) - 1
        direction = self._times_inverse(np.arange(last_index + 1) == index)
        self.solution = _swap_remove(
            self.solution - direction * self.solution[index] / direction[index], index
        )
        self.members = _swap_remove(self.members, index)
        self._update(direction, -1 / direction[index])
        for matrix in (self._inverse, self._inverse.T, self._directions):
            matrix[:, index] = matrix[:, last_index]
            matrix[:, last_index] = 0

    def _times_inverse(self, sparse_vector: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(sparse_vector)
        pending_correction = (
            self._directions[:, nonzero] @ sparse_vector[nonzero] * self._scales
        ) @ self._directions
        return (sparse_vector[nonzero] @ self._inverse[nonzero] + pending_correction)[
            : len(sparse_vector)
        ]

    def _update(self, direction: np.ndarray, scale: float) -> None:
        if self._put_off == UPDATE_BATCH_SIZE:
            self._inverse += (self._directions.T * self._scales) @ self._directions
            self._directions[:], self._put_off = 0, 0
        (
            self._directions[self._put_off, : len(direction)],
            self._scales[self._put_off],
        ) = (direction, scale)
        self._put_off += 1


def _swap_remove(values: np.ndarray, index: int) -> np.ndarray:
    values[index] = values[-1]
    return values[:-1]


def pack_greedily(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces with best-fit decreasing. Identical sequences are filled in bulk, so counts can be arbitrarily large."""
    window = len(histogram) - 1
    bins_by_capacity: list[tuple[int, Pattern, int]] = []
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(bins_by_capacity, (length,))
            capacity, pattern, count = (
                bins_by_capacity.pop(index)
                if index < len(bins_by_capacity)
                else (window, (), remaining)
            )
            copies = min(capacity // length, remaining)
            n_filled = min(count, remaining // copies)
            insort(
                bins_by_capacity,
                (capacity - copies * length, (*pattern, (length, copies)), n_filled),
            )
            if pattern and n_filled < count:
                insort(bins_by_capacity, (capacity, pattern, count - n_filled))
            remaining -= n_filled * copies
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in bins_by_capacity:
        plan[pattern] += count
    return plan

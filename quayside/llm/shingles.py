"""Vectorised shingling of texts into flat arrays, and exact pairwise Jaccard similarity checks."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    GOLDEN_GAMMA,
    combine,
    sizes_to_offsets,
    sizes_to_row_indices,
    positions_in_runs,
    concat_ranges,
    find_runs,
)
from quayside.llm.batches import slice_bounds, text_slices
from quayside.llm.words import Words, utf8_bytes, window_hashes

BITMAP_BITS = 2048
SHINGLES_PER_STEP = 1 << 16

# A shingle is a 48-bit hash. The upper 16 bits hold its text or pair index, so a whole batch needs only one sort.
_HASH_BITS = np.uint64(48)
_HASH_MASK = np.uint64((1 << 48) - 1)


def character_shingles(
    texts: pa.Array, width: int, dtype: type = np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text counts and flattened hashes of all shingles of ``width`` code points.

    ``dtype`` is the unsigned hash type. Texts shorter than ``width`` are padded with newlines and yield one shingle.
    """
    lengths = pc.utf8_length(texts).to_numpy()
    if lengths.min() < width:
        texts = pc.utf8_rpad(texts, width, "\n")
        lengths = np.maximum(lengths, width)
    data, _ = utf8_bytes(texts)
    code_points = np.frombuffer(
        (str(data, "utf-8") + " " * width).encode("utf-32-le"), np.uint32
    )
    bits = np.iinfo(dtype).bits
    multiplier = dtype(GOLDEN_GAMMA >> np.uint64(64 - bits))
    hashes = np.zeros(len(code_points) - width, dtype)
    for shift in range(width):
        hashes ^= code_points[shift : shift - width]
        hashes *= multiplier
    hashes ^= hashes >> dtype(bits // 2)
    hashes *= multiplier

    counts = lengths - width + 1
    is_valid_start = np.ones(lengths.sum(), bool)
    is_valid_start[
        concat_ranges(sizes_to_offsets(lengths)[:-1] + counts, lengths - counts)
    ] = False
    return counts, hashes[: len(is_valid_start)][is_valid_start]


def word_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text counts and flattened hashes of all shingles of ``width`` words.

    Texts with fewer than ``width`` words yield one shingle.
    """
    words = Words.split(texts)
    padded_counts = np.maximum(words.counts(), width)
    offsets = sizes_to_offsets(padded_counts)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts())] = words.hashes()
    counts = padded_counts - width + 1
    return (
        counts,
        window_hashes(padded_hashes, width)[concat_ranges(offsets[:-1], counts)],
    )


@dataclass(frozen=True)
class Bags:
    """Flattened multisets: text ``i`` has the next ``sizes[i]`` distinct ``shingles``, with counts in ``weights``."""

    sizes: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def count(cls, counts: np.ndarray, hashes: np.ndarray) -> "Bags":
        """Count shingle occurrences for one slice of texts."""
        tagged = np.sort(_tag_with_row_index(counts, hashes & _HASH_MASK))
        starts, weights = find_runs(tagged)
        return cls(
            np.diff(np.searchsorted(starts, sizes_to_offsets(counts))),
            tagged[starts] & _HASH_MASK,
            weights,
        )

    def unrolled(self) -> "Bags":
        """Expand the multisets into sets by giving each occurrence of a shingle its own hash.

        The Jaccard similarity of these sets equals the weighted Jaccard similarity of the multisets.
        """
        shingle_idx = sizes_to_row_indices(self.weights)
        hashes = combine(self.shingles[shingle_idx], positions_in_runs(shingle_idx))
        return Bags.count(
            np.diff(sizes_to_offsets(self.weights)[sizes_to_offsets(self.sizes)]),
            hashes,
        )


class ShingleSets:
    """Shingle sets built by ``shingle_fn`` for any number of texts, compared pairwise by row index."""

    def __init__(self, texts: pa.Array, shingle_fn: Callable[[pa.Array], Bags]):
        parts = [shingle_fn(texts[rows]) for rows in text_slices(texts)]
        self.sizes = np.concatenate([part.sizes for part in parts])
        self.shingles = np.concatenate([part.shingles for part in parts])
        self.starts = sizes_to_offsets(self.sizes)

    def are_similar(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return whether the exact Jaccard similarity of each pair is at least ``threshold``."""
        total_sizes = self.sizes[left] + self.sizes[right]
        intersection_sizes = np.zeros(len(total_sizes), np.int64)
        for pairs in slice_bounds(total_sizes + 1, SHINGLES_PER_STEP):
            # Both halves are already sorted, so the stable sort only has to merge them.
            merged = np.sort(
                np.concatenate((self._gather(left[pairs]), self._gather(right[pairs]))),
                kind="stable",
            )
            pair_idx = merged[1:][merged[1:] == merged[:-1]] >> _HASH_BITS
            intersection_sizes[pairs] = np.bincount(
                pair_idx.astype(np.int64), minlength=pairs.stop - pairs.start
            )
        return (
            intersection_sizes >= threshold * (total_sizes - intersection_sizes) - 1e-9
        )

    def bitmaps(self) -> np.ndarray:
        """Build one packed bitmap per set, setting one bit for each shingle."""
        packed = []
        for rows in slice_bounds(self.sizes + BITMAP_BITS // 8, SHINGLES_PER_STEP):
            bits = np.zeros((rows.stop - rows.start, BITMAP_BITS), bool)
            shingles = self.shingles[self.starts[rows.start] : self.starts[rows.stop]]
            bits[
                sizes_to_row_indices(self.sizes[rows]),
                shingles.astype(np.int64) % BITMAP_BITS,
            ] = True
            packed.append(np.packbits(bits, axis=1).view(np.uint64))
        return np.concatenate(packed)

    def may_be_similar(
        self, bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Prefilter pairs cheaply with no false negatives: each differing bit implies an unshared shingle."""
        hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        min_unshared = np.maximum(
            hamming_distance, np.abs(self.sizes[left] - self.sizes[right])
        )
        return (
            min_unshared * (1 + threshold)
            <= (1 - threshold) * (self.sizes[left] + self.sizes[right]) + 1e-6
        )

    def _gather(self, rows: np.ndarray) -> np.ndarray:
        return _tag_with_row_index(
            self.sizes[rows],
            self.shingles[concat_ranges(self.starts[rows], self.sizes[rows])],
        )


def _tag_with_row_index(counts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return (
        np.repeat(np.arange(len(counts), dtype=np.uint64) << _HASH_BITS, counts)
        | shingles
    )

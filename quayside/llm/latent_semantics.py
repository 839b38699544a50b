"""Latent semantic analysis (LSA) on hashed terms: TF-IDF vectors projected onto their top singular vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import combine, occurs_more_than
from quayside.llm.words import Words, window_hashes

WORD_BUCKETS = 1_024
POWER_ITERATIONS = 4

# Byte classes for word-shape features. All other bytes, including lowercase letters, map to class 0.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, chars in enumerate(_BYTE_CLASSES, 1) if byte in chars), 0)
        for byte in range(256)
    ]
)
_LENGTH_BOUNDARIES = (4, 8, 16)
_SHAPE_DIMENSIONS = (
    len(_BYTE_CLASSES) + 1,
    len(_BYTE_CLASSES) + 1,
    len(_LENGTH_BOUNDARIES) + 1,
    2,
)
TERM_BUCKETS = WORD_BUCKETS + int(np.prod(_SHAPE_DIMENSIONS)) + 1


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a term count matrix with one row per text and ``TERM_BUCKETS`` columns.

    Each word increments a hash bucket and a word-shape bucket. The shape encodes the classes of its first and last
    byte, its binned length, and whether it starts a trigram repeated in the text. Shapes generalize to words and
    languages missing from the labeled data. The last bucket is always 1, so even an empty text has a nonzero vector.
    """
    words = Words.split(texts)
    hashes, (text_indices, trigram_starts) = words.hashes(), words.windows(3)
    is_repeated = np.zeros(len(hashes), np.int64)
    is_repeated[trigram_starts] = occurs_more_than(
        combine(window_hashes(hashes, 3)[trigram_starts], text_indices), 1
    )
    length_bin = sum(
        words.ends - words.starts >= boundary for boundary in _LENGTH_BOUNDARIES
    )
    first_class = _BYTE_TO_CLASS[words.data[words.starts]]
    last_class = _BYTE_TO_CLASS[words.data[words.ends - 1]]
    shape_buckets = WORD_BUCKETS + np.ravel_multi_index(
        (first_class, last_class, length_bin, is_repeated), _SHAPE_DIMENSIONS
    )

    row_offsets = words.owners() * TERM_BUCKETS
    flat_indices = np.concatenate(
        (
            row_offsets + (hashes % np.uint64(WORD_BUCKETS)).view(np.int64),
            row_offsets + shape_buckets,
        )
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * TERM_BUCKETS).reshape(
        len(texts), TERM_BUCKETS
    )
    counts[:, -1] = 1
    return counts


@dataclass(frozen=True)
class LatentSpace:
    """Maps the square roots of term counts to latent vectors. The projection includes the IDF weights."""

    projection: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, dimensions: int, seed: int = 0) -> "LatentSpace":
        """Find the leading right singular subspace of the TF-IDF matrix by randomized subspace iteration."""
        idf = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1
        tfidf = np.sqrt(counts, dtype=np.float32)
        tfidf *= idf
        tfidf /= np.sqrt(np.einsum("ij,ij->i", tfidf, tfidf))[:, None]
        basis = np.random.default_rng(seed).standard_normal(
            (TERM_BUCKETS, min(dimensions, len(counts))), np.float32
        )
        for _ in range(POWER_ITERATIONS):
            basis = np.linalg.qr(tfidf.T @ (tfidf @ basis)).Q
        return cls(idf[:, None] * basis)

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Return an L2-normalized embedding per row, or a zero vector if the row is orthogonal to the latent space."""
        vectors = np.sqrt(counts) @ self.projection
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors / np.where(norms > 1e-4, norms, np.inf)

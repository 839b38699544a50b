"""Vectorized tokenization of text batches into words and n-grams, represented as byte ranges and 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.arrays import combine, sizes_to_row_indices, concat_ranges

# Words are delimited by ASCII whitespace.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = ord(" ")
_BLOCK_BYTES = 8
_LONG_RANGE_BYTES = 4 * _BLOCK_BYTES
_BLOCK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64
)


def utf8_bytes(texts: pa.Array, lead: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each prefixed with ``lead``, and their offsets.

    Nulls become empty strings. The buffer is padded with spaces so that an 8-byte block can be read at any offset.
    """
    texts = texts.cast(pa.string()).fill_null("")
    if lead:
        texts = pc.binary_join_element_wise(lead, texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (
        np.concatenate((data, np.full(_BLOCK_BYTES, SPACE, np.uint8))),
        offsets - offsets[0],
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != SPACE) & (data - np.uint8(ord("\t")) > 4)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in a buffer returned by ``utf8_bytes``."""
    blocks = np.ndarray(len(data) - _BLOCK_BYTES + 1, "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = combine(
        sizes.astype(np.uint64),
        blocks[starts] & _BLOCK_MASKS[np.minimum(sizes, _BLOCK_BYTES)],
    )
    pending = np.flatnonzero(sizes > _BLOCK_BYTES)
    for offset in range(_BLOCK_BYTES, _LONG_RANGE_BYTES, _BLOCK_BYTES):
        remaining = sizes[pending] - offset
        hashes[pending] = combine(
            hashes[pending],
            blocks[starts[pending] + offset]
            & _BLOCK_MASKS[np.minimum(remaining, _BLOCK_BYTES)],
        )
        pending = pending[remaining > _BLOCK_BYTES]
    view = memoryview(data)
    bounds = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds), np.uint64
    )
    return hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window by combining shorter windows, in about log2(window_size) steps."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


@dataclass(frozen=True)
class Words:
    """Tokenized texts, as byte ranges of ``data``. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, is_token_byte=is_word_byte) -> "Words":
        """Tokenize texts into runs of bytes that satisfy ``is_token_byte``, which must be false for a space."""
        data, text_offsets = utf8_bytes(texts, lead=" ")
        token_mask = is_token_byte(data)
        boundaries = np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return sizes_to_row_indices(self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each n-gram of ``window_size`` words within a single text."""
        window_counts = np.maximum(self.counts() - window_size + 1, 0)
        return sizes_to_row_indices(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

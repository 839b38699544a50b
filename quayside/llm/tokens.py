"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm.arrays import sizes_to_offsets, concat_ranges
from quayside.llm.words import SPACE, hash_ranges, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 23
FRAGMENTS_PER_CALL = 64

# Lead bytes of the UTF-8 sequences that may encode non-ASCII whitespace.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_STARTS_WORD = np.array(
    [byte > SPACE and byte not in _WIDE_SPACE_LEADS for byte in range(256)]
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The file is read on the driver and its contents are sent to the executors with the tasks.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def supports_word_caching(tokenizer_json: str) -> bool:
    """Whether this is a plain byte-level BPE, in which a word with its leading space has the same ids anywhere."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model.get("type") == "BPE"
        and not config.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(_is_plain_token(token) for token in config.get("added_tokens", ()))
    )


def _is_plain_token(added_token: dict) -> bool:
    content = added_token["content"]
    return (
        content.isascii()
        and " " not in content
        and not (added_token["lstrip"] or added_token["rstrip"])
    )


class Encoder:
    """Encodes texts without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text (0 for null) and the flattened token ids."""
        return self._encode_strings(texts.fill_null("").to_pylist())

    def _encode_strings(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the tokenizer uses only the core assigned to this task.
        encoded = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(map(len, encoded), np.int64), np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )


class WordCachingEncoder(Encoder):
    """Produces the same ids as ``Encoder`` several times faster, for tokenizers that pass ``supports_word_caching``.

    Texts are split before each space that precedes a word. Each fragment's ids are stored in a fixed-size cache
    keyed by a 64-bit hash, so the tokenizer only runs on cache misses.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.slots = np.zeros(
            CACHE_SLOTS,
            [("hash", np.uint64), ("start", np.uint32), ("size", np.uint32)],
        )
        self.ids = np.empty(CACHE_IDS, np.uint32)
        self.used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text (0 for null) and the flattened token ids."""
        data, offsets = utf8_bytes(texts)
        is_word_start = (data[:-1] == SPACE) & _STARTS_WORD[data[1:]]
        is_word_start[offsets[1:] - 1] = False
        is_boundary = is_word_start.copy()
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]

        self._make_room(len(data))
        hashes = hash_ranges(data, starts, ends)
        slots = (hashes % np.uint64(CACHE_SLOTS)).astype(np.int64)
        entries = self.slots.take(slots)
        miss_idx = np.flatnonzero((entries["hash"] != hashes) | (entries["size"] == 0))
        codes, new_hashes = pd.factorize(hashes[miss_idx])
        new_idx = np.empty(len(new_hashes), np.int64)
        new_idx[codes] = miss_idx

        new_entries = np.empty(len(new_idx), self.slots.dtype)
        new_entries["hash"] = new_hashes
        is_word = is_word_start[starts[new_idx]]
        for mask, encode_fn in (
            (is_word, self._encode_words),
            (~is_word, self._encode_each),
        ):
            sizes, ids = encode_fn(data, starts[new_idx[mask]], ends[new_idx[mask]])
            new_entries["size"][mask], new_entries["start"][mask] = (
                sizes,
                self.used + sizes_to_offsets(sizes)[:-1],
            )
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
        self.slots[slots[new_idx]], entries[miss_idx] = new_entries, new_entries[codes]

        sizes = entries["size"].astype(np.int64)
        return (
            np.diff(sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)]),
            self.ids[concat_ranges(entries["start"], sizes)],
        )

    def _make_room(self, max_new_ids: int) -> None:
        if self.used + max_new_ids > len(self.ids):
            self.slots.fill(0)
            self.ids, self.used = np.empty(max(CACHE_IDS, max_new_ids), np.uint32), 0

    def _encode_each(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_strings(
            [str(data[start:end], "utf-8") for start, end in zip(starts, ends)]
        )

    def _encode_words(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode fragments in concatenated batches, then recover per-fragment counts from token byte lengths."""
        offsets = sizes_to_offsets(ends - starts)
        batch_offsets = np.append(offsets[:-1:FRAGMENTS_PER_CALL], offsets[-1])
        _, ids = self._encode_each(
            data[concat_ranges(starts, ends - starts)],
            batch_offsets[:-1],
            batch_offsets[1:],
        )
        return (
            np.diff(np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)),
            ids,
        )

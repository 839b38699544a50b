"""Substring deduplication: remove passages that occur earlier in the corpus, found by level-wise doubling.

A window of words can only be a duplicate if all of its sub-windows are. The search therefore starts with short
windows, and each level extends only the duplicated ones to twice their length (Karp, Miller and Rosenberg,
"Rapid identification of repeated patterns in strings, trees and arrays", 1972). Intermediate levels need only a
32-bit hash per window, because false positives are filtered out later.

A window is extended from its anchor (minimiser): the leftmost half-length sub-window with the smallest hash.
Identical windows have the same anchor at the same offset, so no duplicate is missed. Adjacent windows usually share
an anchor, so one shuffle record can represent several. The final level compares each remaining window in full.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from quayside.llm.arrays import (
    combine,
    mix64,
    occurs_more_than,
    sizes_to_offsets,
    sizes_to_row_indices,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from quayside.llm.batches import lists, slice_batches, text_slices, flatten_lists
from quayside.llm.corpus import Corpus, join_annotations
from quayside.llm.exchange import Exchange, Records, buffer_records, shard_count, take
from quayside.llm.words import Words, window_hashes
from quayside.scratch import materialize, materialize_bucketed, release
from quayside.session import shuffle_partitions

# Windows shorter than this repeat by chance too often to prune many candidates.
SHORTEST_LEVEL = 4
BYTES_PER_WORD = 6
# Each bucket of stored text is one file and one task. Below the minimum, that overhead outweighs the shuffle savings.
MIN_BUCKET_BYTES = 1024**2
MAX_BUCKET_BYTES = 32 * 1024**2

_PLACE = {"key": np.int64, "start": np.int32}
# A run of ``size`` consecutive full-length windows that share an anchor.
_STRETCH = {**_PLACE, "size": np.int32}
_SCREENED = {"digest": np.uint32, "settled": np.bool_, **_STRETCH}
_JUDGED = {"digest": np.uint64, "proof": np.uint64, "settled": np.bool_, **_PLACE}
# Run-length encoded start positions (in words) of full-length windows, per document.
_RUNS = "key bigint, starts array<int>, sizes array<int>"
_CUT = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position. Duplicates are detected on the original input, using
    128-bit hashes of the unnormalised words. Returns every row with the deduplicated ``text``, ``n_words`` (before
    removal), ``n_removed`` and ``removed`` (the removed ranges of word positions). Existing columns with the same
    names are overwritten. Each word is removed together with its trailing whitespace.

    Null text is treated as empty and stays null, and texts shorter than a window are unchanged. Rows with duplicate
    or missing ids are treated as separate documents, ordered by ``Corpus.of``. Empty input produces empty output.
    """
    corpus = _bucket_by_key(Corpus.of(docs))
    shards = shard_count(docs.sparkSession, corpus.extent / BYTES_PER_WORD)
    candidates_df = None
    lengths = level_lengths(window)
    for level, length in enumerate(lengths):
        texts_df = (
            corpus.texts()
            if candidates_df is None
            else join_annotations(corpus.texts(), candidates_df)
        )
        repeated_df = materialize(
            _repeated_runs(texts_df, lengths[level:], shards), "repeated-windows"
        )
        if candidates_df is not None:
            release(candidates_df)
        candidates_df = repeated_df
        if length < window and candidates_df.isEmpty():
            break

    @arrow_udf(_CUT)
    def dedup_udf(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_runs(window, texts[part], starts[part], sizes[part])
                for part in text_slices(texts)
            ]
        )

    df = join_annotations(corpus.rows, candidates_df, "left").withColumn(
        "cut", dedup_udf(corpus.column("text"), "starts", "sizes")
    )
    return corpus.restore(
        df, {name: col("cut")[name] for name in df.schema["cut"].dataType.names}
    )


def level_lengths(window: int) -> list[int]:
    """Return the window length for each level, each half the next (rounded up), e.g. ``[5, 10, 20]`` for 20."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    half = (window + 1) // 2
    return [window] if half < SHORTEST_LEVEL else [*level_lengths(half), window]


def _bucket_by_key(corpus: Corpus) -> Corpus:
    """Bucket a large enough corpus by its join key, so the text is shuffled once instead of at every level."""
    n_buckets = max(
        shuffle_partitions(corpus.rows.sparkSession),
        corpus.extent // MAX_BUCKET_BYTES + 1,
    )
    if corpus.extent < n_buckets * MIN_BUCKET_BYTES:
        return corpus
    return replace(
        corpus,
        rows=materialize_bucketed(corpus.rows, "key", n_buckets, "documents-by-key"),
    )


def _repeated_runs(
    texts_df: DataFrame, lengths: Sequence[int], shards: int
) -> DataFrame:
    """Run one level: find full-length windows with a repeated anchor or, at the final level, an earlier occurrence.

    ``lengths`` holds the window lengths of the current and remaining levels.
    """
    is_last_level = len(lengths) == 1
    window_exchange = Exchange(_JUDGED if is_last_level else _SCREENED, shards)
    doc_exchange = Exchange(_PLACE if is_last_level else _STRETCH, shards)

    def partition_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in buffer_records(
            _candidate_windows(rows, lengths) for rows in slice_batches(batches, "text")
        ):
            # A shard only needs the first two occurrences from each buffer. The rest are known duplicates and are
            # spread across shards by document key, so a very frequent window does not cause skew.
            windows["settled"] = is_known_duplicate = _has_prior_windows(
                windows, copies=2
            )
            partition_keys = windows["digest"].copy()
            partition_keys[is_known_duplicate] = mix64(
                windows["key"][is_known_duplicate]
            )
            yield window_exchange.pack(partition_keys, windows)

    def find_duplicates(windows: Records) -> pa.RecordBatch:
        is_duplicate = (
            _has_prior_windows(windows)
            if is_last_level
            else occurs_more_than(windows["digest"], 1)
        )
        duplicates = take(windows, windows["settled"] | is_duplicate)
        return doc_exchange.pack(mix64(duplicates["key"]), duplicates)

    duplicates_df = window_exchange.reduce(
        window_exchange.send(texts_df, partition_windows),
        find_duplicates,
        doc_exchange.schema,
    )
    return doc_exchange.reduce(duplicates_df, _encode_runs, _RUNS)


def _candidate_windows(rows: pa.RecordBatch, lengths: Sequence[int]) -> Records:
    """Build shuffle records for the candidate windows from the previous level (all windows at the first level).

    The final level hashes the full windows; earlier levels hash their anchors of ``lengths[0]`` words.
    """
    words = Words.split(rows["text"])
    window = lengths[-1]
    if "starts" in rows.schema.names:
        (counts, starts), (_, sizes) = flatten_lists(rows["starts"]), flatten_lists(
            rows["sizes"]
        )
        window_starts = concat_ranges(
            words.offsets[sizes_to_row_indices(counts)] + starts, sizes
        )
    else:
        window_starts = words.windows(window)[1]
    hashes = words.hashes()
    if len(lengths) == 1:
        windows = {
            "digest": window_hashes(hashes, window)[window_starts],
            "proof": window_hashes(combine(hashes, 1), window)[window_starts],
        }
    else:
        anchors = window_starts
        for longer, shorter in pairwise(reversed(lengths)):
            digests = window_hashes(hashes, shorter)
            anchors = anchors + _sliding_argmin(digests, longer - shorter + 1)[anchors]
        run_starts, sizes = find_runs(
            anchors, window_starts - np.arange(len(window_starts))
        )
        window_starts = window_starts[run_starts]
        windows = {
            "digest": digests[anchors[run_starts]],
            "size": sizes.astype(np.int32),
        }
    doc_idx = np.searchsorted(words.offsets, window_starts, "right") - 1
    return {
        "key": rows["key"].to_numpy()[doc_idx],
        "start": (window_starts - words.offsets[doc_idx]).astype(np.int32),
    } | windows


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the minimum within each sliding window of ``width`` values. Ties go to the first."""
    offsets = np.zeros(len(values), np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        offsets = np.where(
            values[step:] < values[:-step], offsets[step:] + step, offsets[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return offsets


def _has_prior_windows(windows: Records, copies: int = 1) -> np.ndarray:
    """Return a mask of the windows that have at least ``copies`` earlier occurrences."""
    mask = occurs_more_than(windows["digest"], copies)
    indices = np.flatnonzero(mask)
    hash_columns = [
        windows[name][indices] for name in ("proof", "digest") if name in windows
    ]
    order = np.lexsort(
        (windows["start"][indices], windows["key"][indices], *hash_columns)
    )
    mask[indices[order]] = (
        positions_in_runs(*(column[order] for column in hash_columns)) >= copies
    )
    return mask


def _encode_runs(found: Records) -> pa.RecordBatch:
    found = take(found, np.lexsort((found["start"], found["key"])))
    keys, starts, ends = _merge_ranges(
        found["key"], found["start"], found["start"] + found.get("size", 1)
    )
    key_offsets, counts = find_runs(keys)
    return pa.record_batch(
        {
            "key": keys[key_offsets],
            "starts": lists(counts, starts),
            "sizes": lists(counts, ends - starts),
        }
    )


def _merge_ranges(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per key. Both ``starts`` and ``ends`` must be sorted within each key."""
    is_new_range = run_start_mask(keys) | (starts > np.roll(ends, 1))
    return keys[is_new_range], starts[is_new_range], ends[np.roll(is_new_range, -1)]


def _remove_runs(
    window: int, texts: pa.Array, run_starts: pa.Array, run_sizes: pa.Array
) -> pa.Array:
    words = Words.split(texts)
    (counts, starts), (_, sizes) = flatten_lists(run_starts), flatten_lists(run_sizes)
    # Merge runs with overlapping or adjacent windows into a single passage.
    doc_idx, starts, ends = _merge_ranges(
        sizes_to_row_indices(counts), starts, starts + sizes + np.int32(window - 1)
    )

    next_word_starts = np.append(words.starts, len(words.data))[
        words.offsets[doc_idx] + ends
    ]
    byte_starts = words.starts[words.offsets[doc_idx] + starts]
    byte_sizes = (
        np.minimum(next_word_starts, words.text_offsets[doc_idx + 1]) - byte_starts
    )
    keep_mask = np.ones(words.text_offsets[-1], bool)
    keep_mask[concat_ranges(byte_starts, byte_sizes)] = keep_mask[
        words.text_offsets[:-1]
    ] = False
    output_sizes = (
        np.diff(words.text_offsets)
        - 1
        - np.bincount(doc_idx, byte_sizes, len(texts)).astype(np.int64)
    )
    offsets = sizes_to_offsets(output_sizes).astype(np.int32)
    data = words.data[: len(keep_mask)][keep_mask]
    deduped_texts = pa.Array.from_buffers(
        pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )

    passages = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    fields = {
        "text": pc.if_else(texts.is_valid(), deduped_texts, None),
        "n_words": words.counts(),
        "n_removed": np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64),
        "removed": lists(np.bincount(doc_idx, minlength=len(texts)), passages),
    }
    return pa.record_batch(fields).to_struct_array()

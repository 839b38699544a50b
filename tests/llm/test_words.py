"""Tests for the array helpers shared by all operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.arrays import mix64, occurs_more_than
from quayside.llm.batches import SLICE_ROWS, text_slices
from quayside.llm.exchange import Exchange
from quayside.llm.union_find import union_pairs
from quayside.llm.words import Words
from tests.llm.corpora import tokenize_text

# The first Arrow array triggers lazy imports. Create it here so they don't count against the Hypothesis deadline.
SKIPPED = pa.array(["skipped"])


@given(st.lists(st.none() | st.text("ab é😀\t\n\x00\x1c", max_size=90), min_size=1))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.split(pa.concat_arrays([SKIPPED, pa.array(texts, pa.string())])[1:])
    expected = [word for text in texts for word in tokenize_text(text)]
    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts().tolist() == [len(tokenize_text(text)) for text in texts]
    assert (
        len(set(words.hashes()))
        == len(set(expected))
        == len(set(zip(expected, words.hashes())))
    )


def test_long_words_differing_by_one_byte_have_distinct_hashes():
    words = [
        "a" * position + "b" + "a" * (size - position)
        for size in range(70)
        for position in range(size + 1)
    ]
    assert len(set(Words.split(pa.array([" ".join(words)])).hashes())) == len(words)


@given(st.lists(st.integers(0, 20)), st.integers(1, 3))
def test_frequent_hashes_match_exact_counts(values, threshold):
    counts = Counter(values)
    assert occurs_more_than(mix64(np.array(values)), threshold).tolist() == [
        counts[value] > threshold for value in values
    ]


def test_slices_cover_all_rows_and_respect_size_limits():
    texts = pa.array([None] * 10_000 + ["x" * 1_000_000] * 2 + [""])
    sizes = [row_slice.stop - row_slice.start for row_slice in text_slices(texts)]
    assert sum(sizes) == len(texts)
    assert max(sizes) <= SLICE_ROWS
    assert sizes[-2:] == [1, 1]


def test_packed_records_round_trip_and_equal_partition_keys_share_a_shard():
    exchange = Exchange({"value": np.int32}, shards=300)
    values = np.arange(5_000) % 700
    packed = pa.Table.from_batches([exchange.pack(mix64(values), {"value": values})])
    shards = [exchange.unpack(packed[i : i + 1])["value"] for i in range(len(packed))]
    assert sorted(np.concatenate(shards)) == sorted(values)
    assert sum(len(set(shard)) for shard in shards) == 700


def test_union_find_merges_shuffled_chain_into_one_component():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert union_pairs(np.arange(501), chain[:-1], chain[1:]).tolist() == [
        0,
        *[1] * 499,
        500,
    ]

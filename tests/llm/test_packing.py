"""Tests for tokenization, the least-squares packing plan and lossless round trips from documents to sequences."""

import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import tokens
from quayside.llm.jobs import packed_pieces
from quayside.llm.packing import assemble_sequences, pack_documents
from quayside.llm.packing_plan import (
    TOLERANCE,
    exact_fit_combinations,
    plan_sequences,
    solve_repeats,
)
from quayside.llm.tokens import (
    WordCachingEncoder,
    supports_word_caching,
    read_tokenizer,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0   　aé😀1.'«ア",
    "'s",
    " the",
    "ing",
    "<|endoftext|>",
    "\x00",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_gapless(pieces: list, max_length: int) -> list[int]:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= max_length
    return list(sequence_lengths.values())


def test_caching_encoder_matches_tokenizer_even_when_cache_overflows(
    ids_of, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "CACHE_IDS", 2_000)
    encoder = WordCachingEncoder(read_tokenizer())

    @settings(max_examples=600, deadline=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        token_counts, token_ids = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(token_ids, np.cumsum(token_counts)[:-1])
        ] == list(map(ids_of, texts))

    assert_matches_tokenizer()


def test_only_plain_byte_level_tokenizers_are_cached():
    assert supports_word_caching(read_tokenizer())
    assert not supports_word_caching(
        json.dumps(json.loads(read_tokenizer()) | {"normalizer": {"type": "Lowercase"}})
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 10**10), min_size=1, max_size=24))
def test_repeat_counts_are_optimal_and_plan_assigns_each_piece_once(counts):
    histogram = np.array([0, *counts])
    combinations = exact_fit_combinations(histogram)
    matrix = np.array(
        [(combinations == length).sum(axis=0) for length in range(1, len(histogram))]
    )
    repeat_counts = solve_repeats(combinations, histogram)
    gradient = matrix.T @ (counts - matrix @ repeat_counts)
    assert (repeat_counts >= 0).all()
    assert (gradient <= TOLERANCE + 0.01).all()
    assert (np.abs(gradient[repeat_counts > 0]) < 0.01).all()

    assigned_counts = Counter()
    for pattern, count in plan_sequences(histogram).items():
        assert sum(length * copies for length, copies in pattern) <= len(counts)
        for length, copies in pattern:
            assigned_counts[length] += count * copies
    assert assigned_counts == Counter(dict(enumerate(histogram)))


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    assert plan_sequences(histogram) == {((4, 1), (3, 2)): 100}


def test_sample_pieces_cover_each_token_once_with_little_padding(
    spark, sample, sample_texts, ids_of
):
    pieces = packed_pieces(spark, sample).collect()
    doc_offsets = defaultdict(int)
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in sample_texts.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert np.mean(assert_gapless(pieces, 1024)) > 0.99 * 1024


def test_edge_case_and_duplicate_rows_round_trip_through_packing(spark, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 90)),
        *[(50, random_text(2, 30))] * 3,
    ]
    packed_df = pack_documents(with_clashing_columns(documents(spark, rows)), window=48)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 48).collect()
    }
    assert_gapless(pieces, 48)
    actual = Counter(
        (
            piece.doc_id,
            piece.start + i,
            sequences[piece.sequence_id].ids[piece.offset + i],
        )
        for piece in pieces
        for i in range(piece.length)
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*ids_of(text), 0])
    )


@pytest.mark.parametrize(("words", "length"), [(3, 4), (4, 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, length):
    (sequence,) = assemble_sequences(
        pack_documents(documents(spark, [(1, " the" * words)]), 16), 16
    ).collect()
    assert (len(sequence.ids), sequence.padding) == (length, length - words - 1)


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []

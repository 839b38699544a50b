"""Test substring deduplication against a brute-force reference that stores every window."""

import hashlib
import random

import pytest

from quayside.llm import substring_dedup
from quayside.llm.exchange import Exchange
from quayside.llm.jobs import repeated_passages
from quayside.llm.substring_dedup import level_lengths, remove_repeated_passages
from tests.helpers import assert_rows_equal, final_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    tokenize_text,
)


def expected_retained_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = tokenize_text(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(window) for window in (3, 20, 50)] == [
        [3],
        [5, 10, 20],
        [4, 7, 13, 25, 50],
    ]


def test_sample_report_matches_brute_force(spark, sample, sample_texts):
    expected = []
    for doc_id, retained_words in expected_retained_words(sample_texts, 20).items():
        n_words = len(tokenize_text(sample_texts[doc_id]))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(retained_words),
                hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert_rows_equal(repeated_passages(spark, sample), expected)


@pytest.mark.parametrize("window", [1, 13, 20])
def test_random_texts_from_two_word_vocabulary_match_brute_force(
    spark, window, fixed_partitions
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(["a ", "é\t", "a \n"], k=rng.randrange(400)))
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "same " * 5_000,
        random_text(1, 60_000),
        random_text(1, 19),
        random_text(1, 20),
    ]
    texts = dict(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    rows = remove_repeated_passages(documents(spark, texts.items()), window).collect()
    assert {
        row.doc_id: tokenize_text(row.text) for row in rows
    } == expected_retained_words(texts, window)
    assert all(
        row.n_words - row.n_removed == len(tokenize_text(row.text)) for row in rows
    )


def test_retained_text_preserves_whitespace(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, " x\n\na b  c y\ta b c\n"), (3, None)]), 3
    )
    assert_rows_equal(
        deduped_df,
        [
            (1, "a b c", 3, 0, []),
            (2, " x\n\ny\t", 8, 6, [(1, 4), (5, 8)]),
            (3, None, 0, 0, []),
        ],
    )


def test_duplicate_and_null_ids_sort_later_and_extra_columns_are_preserved(spark):
    text = random_text(2, 30)
    rows = remove_repeated_passages(
        with_clashing_columns(documents(spark, [(None, text), (7, text), (7, text)]))
    )
    rows = rows.collect()
    assert_rows_equal(
        [(row.doc_id, row.n_removed) for row in rows], [(7, 0), (7, 30), (None, 30)]
    )
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize("texts", [[], [random_text(3, 100)]])
def test_search_terminates_when_no_window_repeats(spark, texts):
    assert_rows_equal(
        remove_repeated_passages(documents(spark, enumerate(texts))),
        [(0, text, 100, 0, []) for text in texts],
    )


@pytest.mark.parametrize("window", [7, 20, 50])
def test_detects_single_window_duplicates_at_any_offset(spark, window):
    rng = random.Random(window)

    def make_unique_words(count: int) -> list[str]:
        return [f"w{rng.getrandbits(48)}" for _ in range(count)]

    texts = []
    for offset in range(window + 2):
        passage = make_unique_words(window)
        short_passage = make_unique_words(window - 1)
        texts += [
            make_unique_words(offset) + passage,
            passage + make_unique_words(offset),
            make_unique_words(offset) + short_passage,
            short_passage + make_unique_words(offset),
        ]
        # In a periodic text, the last window duplicates the first and may overlap it.
        texts.append(
            (make_unique_words(offset + 1) * (window + 1))[: window + offset + 1]
        )
    texts = dict(enumerate([None, "", *map(" ".join, texts)]))
    rows = remove_repeated_passages(documents(spark, texts.items()), window).collect()
    assert {
        row.doc_id: tokenize_text(row.text) for row in rows
    } == expected_retained_words(texts, window)


def test_shuffles_far_fewer_records_than_words(spark, monkeypatch):
    original_reduce = Exchange.reduce
    shuffle_counts = []

    def reduce_spy(exchange, packed, *args):
        shuffle_counts.append(len(exchange.unpack(packed.toArrow())["key"]))
        return original_reduce(exchange, packed, *args)

    monkeypatch.setattr(Exchange, "reduce", reduce_spy)
    texts = [random_text(i % 49, 400) for i in range(50)]
    rows = remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.n_removed for row in rows if row.n_removed} == {49: 400}
    assert sum(shuffle_counts) < 50 * 400 / 3


def test_join_does_not_shuffle_bucketed_texts(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MIN_BUCKET_BYTES", 0)
    tables_before = spark.catalog.listTables()
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, "a b c")]), 3
    )
    assert final_plan(deduped_df).count("Exchange hashpartitioning") == 1
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS),
            *((doc_id, random_text(4, 30)) for doc_id in (None, None, 70, 70)),
            (None, None),
        ],
    ],
    ids=["empty", "odd"],
)
def test_bucketing_does_not_change_results(spark, monkeypatch, texts):
    docs = documents(spark, texts).selectExpr(
        "*", "NULL AS nothing", "map('id', doc_id) AS `odd name.`"
    )
    expected = remove_repeated_passages(docs, 7).collect()
    monkeypatch.setattr(substring_dedup, "MIN_BUCKET_BYTES", 0)
    assert_rows_equal(remove_repeated_passages(docs, 7), expected)

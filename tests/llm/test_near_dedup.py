"""Tests for BagMinHash signatures and near-duplicate clustering, checked against a brute-force reference."""

from collections import Counter

import pyarrow as pa
import pytest

from quayside.llm import duplicates
from quayside.llm.jobs import near_duplicates
from quayside.llm.near_dedup import BagSimilarity, group_near_duplicates
from quayside.llm.shingles import Bags, word_shingles
from quayside.llm.signatures import bag_minhash
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    edited,
    brute_force_components,
    random_text,
    weighted_jaccard,
    with_clashing_columns,
    tokenize_text,
)


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = tokenize_text(text)
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def expected_clusters(texts: dict[int, str | None]) -> list[tuple]:
    roots = brute_force_components(
        {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    )
    return [(doc_id, root, doc_id == root) for doc_id, root in roots.items()]


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ("x " * 3, "x " * 4),
        ("x " * 700 + "y " * 9, "x " * 333 + "y " * 90 + "z"),
        (random_text(1, 900), random_text(1, 600)),
    ],
    ids=["small counts", "large counts", "sets"],
)
def test_signatures_estimate_weighted_jaccard(a, b):
    signatures = bag_minhash(Bags.count(*word_shingles(pa.array([a, b]), 1)), 8_000)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        weighted_jaccard(count_shingles(a, 1), count_shingles(b, 1)), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    single, batched = (
        BagSimilarity().signatures(pa.array([*others, random_text(1, 40)]))
        for others in ([], ["", "a " * 99])
    )
    assert (single[-1] == batched[-1]).all()


def test_sample_clusters_match_brute_force(spark, sample, sample_texts):
    assert_rows_equal(near_duplicates(spark, sample), expected_clusters(sample_texts))


def test_large_clusters_transitive_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch, fixed_partitions
):
    monkeypatch.setattr(duplicates, "BLOCK_WEIGHT", 20_000)
    dense_base = random_text(1, 200)
    sparse_base = random_text(2, 104)
    chain_words = random_text(3, 1_000).split()
    phrase = random_text(4, 10) + " "
    texts = [edited(dense_base, position) for position in range(150)] + [
        dense_base
    ] * 40
    texts += [edited(dense_base, *range(start, 200, 45)) for start in range(20)]
    texts += [
        edited(sparse_base, 5 + n % 7 * 6, 50 + n // 7 * 6, 98, word=f"w{n % 3}")
        for n in range(56)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    texts += [
        random_text(5, 104),
        random_text(5, 84),
        random_text(6, 104),
        random_text(6, 83),
        phrase * 30,
        phrase * 28,
        phrase * 10,
    ]
    texts = dict(
        enumerate(
            [
                *reversed(texts),
                *EDGE_CASE_TEXTS,
                "word\n",
                random_text(7, 60_000),
                random_text(7, 59_000),
            ],
            -5,
        )
    )
    assert_rows_equal(
        group_near_duplicates(documents(spark, texts.items())).drop("text"),
        expected_clusters(texts),
    )


def test_finds_pairs_missed_by_pivot_comparison(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "BLOCK_WEIGHT", 20_000)
    prefix = random_text(0, 150)
    texts = dict(
        enumerate(
            f"{prefix} {random_text(1 + n % 40, 60 + n // 40)}" for n in range(80)
        )
    )
    # With a band size of 1, nearly every LSH bucket contains most of the texts.
    clusters_df = group_near_duplicates(
        documents(spark, texts.items()), BagSimilarity(bands=3, band_size=1)
    )
    assert_rows_equal(clusters_df.drop("text"), expected_clusters(texts))


def test_duplicate_and_null_ids_keep_one_row_per_cluster_and_extra_columns_are_preserved(
    spark,
):
    rows = [
        (None, random_text(1, 50)),
        (4, random_text(1, 50)),
        (4, random_text(1, 50)),
        (4, random_text(2, 50)),
        (None, random_text(3, 50)),
    ]
    actual = group_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    expected = [
        (None, 4, False),
        (4, 4, True),
        (4, 4, False),
        (4, 4, True),
        (None, None, True),
    ]
    assert_rows_equal(
        [(row.doc_id, row.class_id, row.kept) for row in actual], expected
    )
    assert_clashing_columns_preserved(actual)


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []

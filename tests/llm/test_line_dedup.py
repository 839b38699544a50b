"""Tests for line-level MinHash signatures and deduplication, checked against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.jobs import similar_lines
from quayside.llm.line_dedup import remove_similar_lines
from quayside.llm.shingles import character_shingles
from quayside.llm.signatures import MinHash, band_hashes
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    edited,
    brute_force_components,
    random_text,
    with_clashing_columns,
    tokenize_text,
)


def shingles(line: str) -> Counter:
    return Counter({line[start : start + 5] for start in range(max(len(line) - 4, 1))})


def expected_rows(texts: dict[int, str | None]) -> list[tuple]:
    lines_by_doc = {
        doc_id: [] if text is None else text.split("\n")
        for doc_id, text in texts.items()
    }
    indexed_lines = {
        (doc_id, i): line
        for doc_id, lines in lines_by_doc.items()
        for i, line in enumerate(lines)
    }
    roots = brute_force_components(
        {
            key: shingles(line)
            for key, line in indexed_lines.items()
            if tokenize_text(line)
        }
    )
    rows = []
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for i, line in enumerate(lines)
            if roots.get((doc_id, i)) in (None, (doc_id, i))
        ]
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines) if lines else None,
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


@pytest.mark.parametrize("characters", [24, 104, 1_004])
def test_minhash_is_unbiased_and_lsh_recall_is_high_at_threshold(characters):
    longer = [random_text(seed, characters)[:characters] for seed in range(1_000)]
    shorter = [line[: 4 + (characters - 4) * 4 // 5] for line in longer]
    a, b = (
        MinHash(196)(*character_shingles(pa.array(lines), 5, np.uint32))
        for lines in (longer, shorter)
    )
    assert (a == b).mean() == pytest.approx(0.8, abs=0.01)
    assert np.any(band_hashes(a, 28) == band_hashes(b, 28), axis=1).mean() > 0.99


def test_near_duplicates_transitive_chains_and_edge_cases_match_brute_force(
    spark, fixed_partitions
):
    rng = random.Random(0)
    chain_words = random_text(99, 300).split()
    lines = [
        edited(random_text(n % 12, 10 + n % 12 * 4), rng.randrange(40), word="é😀")
        for n in range(300)
    ]
    lines += [" ".join(chain_words[start : start + 40]) for start in range(0, 200, 2)]
    lines += ["", " \t", "ok", "no", "Accept cookies", "Accept cookies\r"] * 30
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    texts = dict(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "x" * 9,
                "\n".join(random_text(n, 3) for n in range(100, 6_000)),
            ],
            -3,
        )
    )
    assert_rows_equal(
        remove_similar_lines(documents(spark, texts.items())), expected_rows(texts)
    )


def test_sample_output_has_unique_lines_and_drops_only_near_duplicates(
    spark, sample, sample_texts
):
    rows = similar_lines(spark, sample).collect()
    retained_counts = Counter(
        line for row in rows for line in row.text.split("\n") if tokenize_text(line)
    )
    assert len(rows) == len(sample_texts)
    assert set(retained_counts.values()) == {1}
    shingle_sets = {
        line: set(shingles(line))
        for text in sample_texts.values()
        for line in text.split("\n")
        if tokenize_text(line)
    }
    removed_lines = shingle_sets.keys() - retained_counts
    assert removed_lines
    for line in removed_lines:
        candidates = (
            other
            for other_line, other in shingle_sets.items()
            if other_line != line
            and 0.8 <= len(other) / len(shingle_sets[line]) <= 1.25
        )
        assert any(
            len(shingle_sets[line] & other) >= 0.8 * len(shingle_sets[line] | other)
            for other in candidates
        )


def test_duplicate_and_null_ids_sort_later_and_extra_columns_are_preserved(spark):
    docs_df = with_clashing_columns(
        documents(
            spark, [(None, "shared line\nown"), (2, "shared line"), (2, "shared line")]
        )
    )
    rows = remove_similar_lines(docs_df).collect()
    assert_rows_equal(
        [(row.doc_id, row.text) for row in rows],
        [(2, "shared line"), (2, ""), (None, "own")],
    )
    assert_clashing_columns_preserved(rows)


def test_empty_table(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []

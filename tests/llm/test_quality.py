"""Test rule statistics against a Python reference, and both quality filters against held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.isolation_forest import IsolationForest
from quayside.llm.jobs import (
    fit_quality_model,
    is_held_out,
    quality_scores,
    quality_verdicts,
)
from quayside.llm.latent_semantics import term_counts
from quayside.llm.quality_classifier import (
    SIMILARITY_SHARPNESS,
    fit_neighbour_vote,
    score_quality,
)
from quayside.llm.quality_rules import AnomalyRule, with_rule_statistics
from quayside.llm.tables import read_corpus_table, read_documents
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    tokenize_text,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_DDL = "doc_id bigint, quality int"


def plain_counts(text: str | None) -> tuple:
    words = tokenize_text(text)
    lines = [line for line in (text or "").split("\n") if tokenize_text(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_isolation_forest_detects_outliers_and_handles_identical_points():
    points = np.random.default_rng(0).normal(size=(500, 3))
    inlier_score, outlier_score = IsolationForest.fit(points, 50, 128).score(
        np.array([[0, 0, 0], [5, 5, -5]])
    )
    assert inlier_score < 0.45 < 0.65 < outlier_score
    assert IsolationForest.fit(np.ones((9, 2)), 5, 8).score(
        np.ones((1, 2))
    ) == pytest.approx(0.5)


def test_sample_statistics_match_reference_counts(spark, sample, sample_texts):
    rows = quality_verdicts(spark, sample).collect()
    assert_rows_equal(
        [row[:7] for row in rows],
        [(doc_id, *plain_counts(text)) for doc_id, text in sample_texts.items()],
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_anomaly_rule_agrees_with_held_out_labels(spark, sample):
    labels = read_corpus_table(spark, sample, "labels")
    labelled_df = with_rule_statistics(
        read_documents(spark, sample).join(labels, "doc_id")
    )
    predictions_df = AnomalyRule.fit(labelled_df.filter(~is_held_out())).apply(
        labelled_df.filter(is_held_out())
    )
    rows = predictions_df.filter("NOT base_failed").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.95
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.25


@pytest.mark.parametrize("label", [None, 1])
def test_rules_handle_edge_cases_and_apply_only_base_checks_without_negative_labels(
    spark, label
):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na\r\n#é|",
        "a a a a",
        random_text(1, 49),
        random_text(1, 50),
        half_repeated,
        half_repeated,
        random_text(3, 60_000),
    ]
    stats_df = with_rule_statistics(
        with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    )
    labelled_df = stats_df.selectExpr("*", f"CAST({label or 'NULL'} AS int) AS quality")
    rows = AnomalyRule.fit(labelled_df).apply(stats_df).collect()
    assert_rows_equal(
        [[row[name] for name in COUNT_COLUMNS] for row in rows],
        map(plain_counts, texts),
    )
    assert all(row.kept != row.base_failed for row in rows)
    assert_clashing_columns_preserved(rows)


def test_classifier_agrees_with_held_out_labels(
    spark, sample, sample_texts, sample_labels
):
    rows = quality_scores(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert len({(sample_texts[row.doc_id], row.score) for row in rows}) == len(
        set(sample_texts.values())
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and sample_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_held_out_labels_do_not_leak_and_scores_match_brute_force_knn(
    spark, sample, sample_texts
):
    docs = read_documents(spark, sample)
    labels = read_corpus_table(spark, sample, "labels")
    flipped_labels = labels.withColumn(
        "quality", labels["quality"].bitwiseXOR(is_held_out().cast("int"))
    )
    model = fit_quality_model(docs, labels)
    texts = pa.array(list(sample_texts.values()))
    assert (
        fit_quality_model(docs, flipped_labels).scores(texts) == model.scores(texts)
    ).all()

    similarities = model.space.embed(term_counts(texts)) @ model.vectors.T
    weights = (
        np.where(
            similarities >= np.sort(similarities)[:, [-model.neighbours]] - 1e-12,
            similarities,
            0,
        )
        ** SIMILARITY_SHARPNESS
    )
    assert model.scores(texts) == pytest.approx(
        weights @ model.labels / weights.sum(axis=1), abs=1e-8
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0), (50, 1), (50, 1), (51, None), (None, 1), (99, 0)]]
)
def test_classifier_handles_edge_case_rows_and_labels(spark, labels):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, random_text(1, 200)),
        (50, random_text(2, 200)),
        (51, "x"),
        (None, random_text(3, 300)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    scored_rows = score_quality(
        docs, fit_neighbour_vote(docs, spark.createDataFrame(labels, LABELS_DDL))
    ).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert scores[None] == scores[""] == pytest.approx(0 if labels else 1, abs=0.01)
    assert scores[random_text(3, 300)] > 0.9
    assert_clashing_columns_preserved(scored_rows)


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], LABELS_DDL)
    stats_df = with_rule_statistics(docs)
    assert (
        AnomalyRule.fit(stats_df.join(labels, "doc_id")).apply(stats_df).collect() == []
    )
    assert score_quality(docs, fit_neighbour_vote(docs, labels)).collect() == []

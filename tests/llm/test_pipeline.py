"""Tests for the corpus pipeline, validating each stage against its own input."""

from collections import Counter

import pytest

import corpus_pipeline
from quayside.llm.tables import SCHEMAS, read_documents
from quayside.scratch import materialize
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    with_clashing_columns,
    tokenize_text,
)


def test_every_stage_takes_effect_and_pipeline_is_deterministic(
    spark, sample, sample_labels
):
    docs = read_documents(spark, sample)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_documents(spark, sample).dtypes
        docs = materialize(stage(spark, docs, sample), name)
        stage_outputs.append(docs.collect())
    filtered, line_deduped, near_deduped, mixed, segments = stage_outputs

    retained_counts = Counter(sample_labels.get(row.doc_id) for row in filtered)
    label_counts = Counter(sample_labels.values())
    assert retained_counts[1] > 0.97 * label_counts[1]
    assert retained_counts[0] < 0.1 * label_counts[0]
    assert (
        max(
            Counter(
                line
                for row in line_deduped
                for line in row.text.split("\n")
                if tokenize_text(line)
            ).values()
        )
        == 1
    )
    assert all(row.text and row.n_chars == len(row.text) for row in line_deduped)
    assert set(mixed) <= set(near_deduped) <= set(line_deduped)
    assert max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(tokenize_text(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(row.doc_id for row in mixed)
    assert_rows_equal(corpus_pipeline.run(spark, sample), segments)


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("quality_classifier", None),
        ("line_dedup", [0, 1, 2, 3, 4, 5, 6, 9, None]),
        ("near_dedup", [0, 3, 4, 5, 6, 9, None]),
        ("source_mixing", None),
        ("packing", None),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, sample, name, expected_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, random_text(1, 80)),
        (9, random_text(1, 80)),
        (None, random_text(2, 80)),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    docs, stage = with_clashing_columns(docs), dict(corpus_pipeline.STAGES)[name]
    id_counts = Counter(row.doc_id for row in stage(spark, docs, sample).collect())
    assert (
        id_counts == Counter(expected_ids)
        if expected_ids
        else id_counts.keys() <= dict(rows).keys()
    )
    assert stage(spark, docs.limit(0), sample).isEmpty()

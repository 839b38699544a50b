"""Tests for source mixing: targets against iterative redistribution, and sampling against a full per-source sort."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit, repeat, when

from quayside.llm import mixing
from quayside.llm.jobs import source_mix
from quayside.llm.mixing import mix_sources, plan_mix
from tests.helpers import assert_rows_equal, final_plan, table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    with_clashing_columns,
    tokenize_text,
)

DOCUMENTS_DDL = "doc_id bigint, source string, text string"


def redistributed_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source
                for source, allocation in allocations.items()
                if allocation > 2 * sizes[source]
            ]
        ):
            return capped_targets | allocations
        for source in over_cap:
            capped_targets[source] = 2.0 * sizes[source]
            del weights[source]


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    expected_sizes = [
        (doc_id, source, len(tokenize_text(text))) for doc_id, source, text in rows
    ]
    assert_rows_equal(
        [(row.doc_id, row.source, row.size) for row in plan], expected_sizes
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in redistributed_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_sample_mix_meets_targets_without_python_udfs(spark, sample):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in table_rows(sample, "documents")
    ]
    plan_df = source_mix(spark, sample)
    assert_meets_targets(plan_df.collect(), rows)
    assert "Python" not in final_plan(plan_df)


def test_edge_case_sources_meet_targets_regardless_of_binning_and_partitioning(
    spark, monkeypatch, fixed_partitions
):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", None, "", "null", "Z", "￿", "😀"], [40, 9, 5, 1, 9, 9, 9], k=400
    )
    rows = [
        (doc_id, source, "w " * rng.randrange(80))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, "hot", text) for text in EDGE_CASE_TEXTS] + [(1, "wordless", None)]
    plan = plan_mix(
        spark.createDataFrame(rows, DOCUMENTS_DDL), (3, 1, 2), 1.5
    ).collect()
    assert_meets_targets(plan, rows)
    monkeypatch.setattr(mixing, "BIN_WIDTH", 1e6)
    assert_rows_equal(
        plan_mix(
            spark.createDataFrame(rows[::-1], DOCUMENTS_DDL).coalesce(1), (3, 1, 2), 1.5
        ),
        plan,
    )


def test_sampling_is_proportional_to_size_and_always_includes_large_documents(spark):
    size = when(col("id") < 5, 2_000).when(col("id") < 3_005, 10).otherwise(30)
    docs_df = spark.range(6_005).select(
        col("id").alias("doc_id"), lit("a").alias("source"), size.alias("size")
    )
    # 10,000 words are always included; another 60,000 are sampled with inclusion probabilities of 0.2 and 0.6.
    plan_df = plan_mix(
        docs_df.withColumn("text", repeat(lit("w "), col("size"))),
        {"a": 1},
        70_000 / 130_000,
    )
    sampling_rates = dict(plan_df.groupBy("size").agg(avg("copies")).collect())
    assert sampling_rates[2_000] == 1
    assert math.isclose(sampling_rates[10], 0.2, abs_tol=0.025)
    assert math.isclose(sampling_rates[30], 0.6, abs_tol=0.025)


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "z"),
        (2, "a", None),
        (3, "b", "unwanted"),
    ]
    mixed_rows = mix_sources(
        with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_DDL)),
        {"a": 1, None: 1},
        9,
    ).collect()
    assert Counter(row[:3] for row in mixed_rows) == {rows[0]: 4, rows[2]: 2}
    assert_clashing_columns_preserved(mixed_rows)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], DOCUMENTS_DDL), (1,)).collect() == []

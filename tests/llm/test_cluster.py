"""Tests for running operators on a cluster: shard balance, task determinism and task serialization."""

import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, concat, lit, when

from quayside.cli import main
from quayside.llm import jobs, union_find
from quayside.llm.banding import find_lsh_candidates
from quayside.llm.duplicates import exact_copies
from quayside.llm.exchange import Exchange
from quayside.llm.near_dedup import BagSimilarity
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.session import scoped_settings
from tests.helpers import assert_rows_equal
from tests.llm.corpora import random_text

SEARCHES = {
    "windows": lambda df: remove_repeated_passages(df.toDF("doc_id", "text")),
    "copies": lambda df: exact_copies(df, 1, BagSimilarity()),
    "bands": lambda df: find_lsh_candidates(df, 1, BagSimilarity(bands=2)),
}


class ShuffleIntercepted(Exception):
    """Raised to abort a search at its first shuffle and capture the shuffle input rows."""


@pytest.mark.parametrize("search", SEARCHES)
def test_sharding_is_balanced_under_skew_and_independent_of_row_order(
    spark, monkeypatch, search
):
    def intercept(exchange, packed_df, *_):
        raise ShuffleIntercepted(packed_df.collect())

    def capture_shuffle_rows(keys_df) -> list:
        # A third of the texts are identical, and another third differ from those only in the last word.
        suffix = when(col("id") % 3 == 1, col("id")).otherwise(0).cast("string")
        text = when(col("id") % 3 < 2, concat(lit("same " * 60), suffix)).otherwise(
            col("id").cast("string")
        )
        with pytest.raises(ShuffleIntercepted) as exc_info, scoped_settings(
            spark, {"spark.sql.shuffle.partitions": "40"}
        ):
            SEARCHES[search](keys_df.select(col("id").alias("key"), text.alias("text")))
        return exc_info.value.args[0]

    monkeypatch.setattr(Exchange, "reduce", intercept)
    ascending = capture_shuffle_rows(spark.range(0, 6_000, 1, 1))
    descending = capture_shuffle_rows(spark.range(5_999, -1, -1, 1))
    assert ascending == descending
    shard_sizes = sum(
        (Counter({row.shard: len(row.key)}) for row in ascending), Counter()
    )
    assert max(shard_sizes.values()) < 2 * shard_sizes.total() / 40


def test_union_find_merges_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(union_find, "RECORDS_PER_BUFFER", 10)
    edges_df = (
        spark.range(60)
        .filter("id != 29")
        .selectExpr("id + 1 AS node", "id AS parent")
        .repartition(6)
    )
    expected = [(node, 0) for node in range(1, 30)] + [
        (node, 30) for node in range(31, 61)
    ]
    assert_rows_equal(union_find.union_find(edges_df), expected)


def test_pickled_task_runs_without_package_installed():
    task = cloudpickle.dumps(
        (BagSimilarity().signatures, pa.array([random_text(1, 30)]))
    )
    script = "import sys, pickle; sys.modules['quayside'] = None"
    script += "; sign, texts = pickle.load(sys.stdin.buffer); print(sign(texts).shape)"
    assert (
        subprocess.run(
            [sys.executable, "-c", script], input=task, capture_output=True
        ).stdout
        == b"(1, 192)\n"
    )


def test_cli_runs_corpus_job(spark, sample, sample_texts, tmp_path, monkeypatch):
    monkeypatch.setattr("quayside.cli.build_session", lambda *_: spark)
    main(
        [
            "quality_scores",
            "--input",
            sample,
            "--output",
            str(tmp_path),
            "--threshold",
            "0",
        ],
        [jobs],
    )
    assert spark.read.parquet(str(tmp_path / "result")).filter(
        "predicted = 1"
    ).count() == len(sample_texts)

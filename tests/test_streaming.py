"""Test that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from quayside.streaming import (
    profiles,
    profiles_sql,
    reviews,
    reviews_sql,
    runner,
    tables,
    transactions,
    transactions_sql,
)
from tests.awkward_rows import EDGE_CASE_TABLES
from tests.helpers import assert_matches_sql, assert_rows_equal, write_tables

STREAMS = [
    (profiles, "stream_profile_ingest", profiles_sql.STREAM_PROFILE_INGEST),
    (profiles, "stream_profile_upsert", profiles_sql.STREAM_PROFILE_UPSERT),
    (reviews, "stream_review_word_counts", reviews_sql.STREAM_REVIEW_WORD_COUNTS),
    (reviews, "stream_review_daily_scores", reviews_sql.STREAM_REVIEW_DAILY_SCORES),
    (
        transactions,
        "stream_transaction_dedupe",
        transactions_sql.STREAM_TRANSACTION_DEDUPE,
    ),
    (transactions, "stream_fraud_alerts", transactions_sql.STREAM_FRAUD_ALERTS),
]


@pytest.fixture
def landing(tmp_path) -> str:
    return write_tables(
        tmp_path / "input",
        cards=EDGE_CASE_TABLES["cards"],
        cardholders=EDGE_CASE_TABLES["cardholders"],
    )


def write_micro_batch(folder: str, batch_index: int) -> None:
    for name in ("profile_messages", "reviews", "card_transactions", "fraud_flags"):
        rows = EDGE_CASE_TABLES[name]
        write_tables(
            folder,
            **{name: random.Random(name).sample(rows, len(rows))[batch_index::3]},
        )


def run_and_stop_before_the_commit(stream, write_batch, *arguments) -> None:
    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    runner.run_stream(stream, write_then_fail, *arguments)


@pytest.mark.parametrize(
    ("module", "name", "statement"), STREAMS, ids=[name for _, name, _ in STREAMS]
)
def test_stream_handles_restarts_late_data_and_redeliveries(
    spark, landing, tmp_path, monkeypatch, module, name, statement
):
    job = getattr(module, name)
    output_dir = str(tmp_path / "output")
    write_micro_batch(landing, 0)
    job(spark, landing, output_dir)

    write_micro_batch(landing, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(module, "run_stream", run_and_stop_before_the_commit)
        job(spark, landing, output_dir)

    write_micro_batch(landing, 2)
    write_micro_batch(landing, 0)
    assert_matches_sql(job(spark, landing, output_dir, max_files=1), landing, statement)
    assert_matches_sql(job(spark, landing, output_dir), landing, statement)


@pytest.mark.parametrize("first", ["card_transactions", "fraud_flags"])
def test_fraud_alert_is_emitted_once_both_join_sides_arrive(
    spark, landing, tmp_path, first
):
    join_inputs = {
        "card_transactions": [{"transaction_id": "t", "credit_card_id": "2222"}],
        "fraud_flags": [{"transaction_id": "t", "fraud_flag": "1"}],
    }
    write_tables(
        landing,
        **{name: rows if name == first else [] for name, rows in join_inputs.items()},
    )
    assert transactions.stream_fraud_alerts(spark, landing, str(tmp_path)).isEmpty()
    write_tables(
        landing, **{name: rows for name, rows in join_inputs.items() if name != first}
    )
    assert_rows_equal(
        transactions.stream_fraud_alerts(spark, landing, str(tmp_path)),
        [("t", None, None, "2222", "c1", "1")],
    )


def test_invalid_rows_are_quarantined_once_and_unmodified(spark, tmp_path):
    # The truncated JSON and the unparseable amount are synthetic test data.
    folder = write_tables(
        tmp_path,
        profile_messages=[{"message_id": 1, "json_data": '{"cut'}] * 2
        + [{"message_id": 2, "json_data": "{}"}],
        card_transactions=[{"transaction_id": "t", "transaction_value": "n/a"}] * 2,
    )
    profiles.stream_profile_ingest(spark, folder, f"{folder}/a")
    assert_rows_equal(
        spark.read.parquet(f"{folder}/a/quarantine").drop("batch"),
        [(1, None, None, '{"cut')],
    )
    transactions.stream_transaction_dedupe(spark, folder, f"{folder}/b")
    assert_rows_equal(
        spark.read.parquet(f"{folder}/b/quarantine").drop("batch"),
        [("t", None, None, "n/a", None)],
    )


def test_small_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    def write_messages(first_id: int, count: int) -> str:
        messages = [
            {"message_id": first_id + n, "user_id": f"u{n}"} for n in range(count)
        ]
        return write_tables(tmp_path / "input", profile_messages=messages)

    profiles.stream_profile_upsert(spark, write_messages(0, 2_000), str(tmp_path))
    files_before = set(tmp_path.glob("profiles/*/*.parquet"))
    profiles_df = profiles.stream_profile_upsert(
        spark, write_messages(5_000, 20), str(tmp_path)
    )
    files_after = set(tmp_path.glob("profiles/*/*.parquet"))
    assert files_before < files_after
    assert spark.read.parquet(*map(str, files_after - files_before)).count() == 20
    assert (profiles_df.count(), profiles_df.filter("message_id >= 5000").count()) == (
        2_000,
        20,
    )


def test_compaction_bounds_part_count_and_handles_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    def make_counts_df(*rows):
        values_df = spark.sql(f"VALUES {', '.join(map(str, rows))}")
        return values_df.selectExpr("nullif(col1, 0) AS key", "bigint(col2) AS n")

    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF(*df.columns)

    monkeypatch.setattr(tables, "FAN_IN", 2)
    table = tables.MergeOnReadTable(
        str(tmp_path), make_counts_df((0, 0)).schema, sum_by_key
    )
    for batch_id in range(7):
        with monkeypatch.context() as skip_commit_marker:
            skip_commit_marker.setattr(tables, "touch", lambda *_: None)
            table.merge(make_counts_df((0, 1_000)), batch_id)
        assert table.read(spark).filter("n >= 1000").isEmpty()
        for _ in range(2):
            table.merge(make_counts_df((0, 1), (batch_id + 1, 5)), batch_id)
        assert_rows_equal(
            table.read(spark),
            [(None, batch_id + 1), *((key + 1, 5) for key in range(batch_id + 1))],
        )
        assert (
            len({file.rpartition("/")[0] for file in table.read(spark).inputFiles()})
            == (batch_id + 1).bit_count()
        )
    with pytest.raises(ValueError, match="holds 7 batches"):
        table.merge(make_counts_df((0, 1)), 0)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path, reviews=[{"review_id": 1, "review_time": "5", "score": 1}]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            reviews.stream_review_daily_scores, spark, folder, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(
                tmp_path / "next",
                reviews=[{"review_id": 2, "review_time": "6", "score": 4}],
            )
            (tmp_path / "next/reviews.parquet/part-000.parquet").rename(
                tmp_path / "reviews.parquet/next.parquet"
            )
            # Wait twice: the first call may return after a poll that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result(), [(None, date(1970, 1, 1), 2, 1, 2.5)])


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table reviews"):
        reviews.stream_review_daily_scores(spark, str(tmp_path))

"""Streaming jobs for card transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.operators.joins import lookup_join
from quayside.plans.cards import amount, paid_at
from quayside.schemas import CARD_TRANSACTIONS
from quayside.scratch import cached
from quayside.sinks.files import resolve_output_folder, stores_result, overwrite_folder
from quayside.sources.tables import read_table, stream_table
from quayside.storage import join_path, max_marker_number, read_or_empty, touch
from quayside.streaming.runner import run_stream
from quayside.streaming.state import (
    drop_local_duplicates,
    deduplicate_stream,
    join_streams,
)
from quayside.streaming.tables import append_batch

# Flags are rare relative to transactions, so replicating them this many times adds only about 50% to the join state.
TRANSACTION_ID_SLICES = 16


@stores_result
def stream_transaction_dedupe(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate raw transactions and append them to ``<output>/transactions`` with a parsed timestamp and amount.

    Rows with a missing ID, invalid amount or invalid timestamp are written unchanged to ``<output>/quarantine``.
    """
    output = resolve_output_folder(spark, output, "transaction-dedupe")
    transactions_path = join_path(output, "transactions")
    deduplicated_df = deduplicate_stream(
        stream_table(spark, folder, "card_transactions", max_files)
    )
    parsed_df = deduplicated_df.withColumns({"paid_at": paid_at(), "amount": amount()})
    is_valid = (
        col("transaction_id").isNotNull()
        & col("paid_at").isNotNull()
        & col("amount").isNotNull()
    )

    def select_valid_transactions(df: DataFrame) -> DataFrame:
        transaction_time = col("paid_at").alias("transaction_time")
        return df.filter(is_valid).select(
            "transaction_id",
            transaction_time,
            "credit_card_id",
            "amount",
            "transaction_segment",
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(
                select_valid_transactions(batch_df), transactions_path, batch_id
            )
            append_batch(
                batch_df.filter(~is_valid).select(*CARD_TRANSACTIONS.names),
                join_path(output, "quarantine"),
                batch_id,
            )

    run_stream(parsed_df, write_batch, output, interval)
    return read_or_empty(
        spark, transactions_path, select_valid_transactions(parsed_df).schema
    )


@stores_result
def stream_fraud_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
    slices: int = TRANSACTION_ID_SLICES,
) -> DataFrame:
    """Append an alert with the customer ID to ``<output>/alerts`` once a transaction and its fraud flag both arrive.

    No alert is emitted twice. Transactions are deduplicated after the join to keep the deduplication state small.
    Each transaction ID is salted across ``slices`` buckets; that number is fixed by the first run.
    """
    output = resolve_output_folder(spark, output, "fraud-alerts")
    alerts_path = join_path(output, "alerts")
    staging_path = join_path(output, "alerts_staged")
    marker_prefix = join_path(output, "_SLICES_")
    slices = max_marker_number(spark, marker_prefix) or slices
    touch(spark, f"{marker_prefix}{slices}")
    transaction_columns = ["transaction_id", "transaction_time", "transaction_value"]
    transactions_df = stream_table(spark, folder, "card_transactions", max_files)
    transactions_df = transactions_df.select(
        *transaction_columns, col("credit_card_id").alias("card_number")
    )
    flagged_df = join_streams(
        drop_local_duplicates(
            transactions_df.dropna(subset=["transaction_id", "card_number"])
        ),
        deduplicate_stream(
            stream_table(spark, folder, "fraud_flags", max_files).dropna()
        ),
        "transaction_id",
        slices,
    ).dropDuplicates()
    cards_df = read_table(spark, folder, "cards").select("card_number", "cust_id")
    cardholders_df = (
        read_table(spark, folder, "cardholders").select("cust_id").distinct()
    )
    card_owners_df = lookup_join(
        cards_df.distinct(), cardholders_df, "cust_id", source=cards_df
    )

    def build_alerts(df: DataFrame) -> DataFrame:
        return df.join(card_owners_df, "card_number").select(
            *transaction_columns, "card_number", "cust_id", "fraud_flag"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch and read it back outside the stateful query to get size statistics and adaptive query
        # execution. Spark then broadcasts a small batch, or splits partitions skewed by a hot card in a large one.
        overwrite_folder(batch_df, staging_path)
        append_batch(
            build_alerts(read_or_empty(spark, staging_path, batch_df.schema)),
            alerts_path,
            batch_id,
        )

    with cached(card_owners_df):
        run_stream(flagged_df, write_batch, output, interval)
    return read_or_empty(spark, alerts_path, build_alerts(flagged_df).schema)

"""Load the raw card datasets into warehouse tables with one row per customer, card and payment."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from quayside.jobs.intake import report_rejected_files
from quayside.operators.aggregates import latest_per_key
from quayside.operators.joins import lookup_join
from quayside.plans.cards import amount, paid_at
from quayside.schemas import CARD_DATASETS, TABLES
from quayside.scratch import materialize, release
from quayside.sinks.files import (
    resolve_output_folder,
    overwrite_and_reload,
    quarantine_rows,
    stores_result,
    overwrite_folder,
)
from quayside.sources.csv_deliveries import ARRIVAL_ORDER, parse_records_by_position
from quayside.sources.deliveries import read_csv_files
from quayside.sources.files import CORRUPT_RECORD
from quayside.storage import join_path


@stores_result
def card_warehouse_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ``customers``, ``cards`` and ``payments`` tables in ``<output>`` and return the payments.

    Valid records are deduplicated by key, keeping the latest arrival. Payments are enriched with the card family,
    cardholder and fraud flag where available. Invalid records go to ``quarantine`` with their file ID and rejection
    reason, and ``record_counts`` reconciles all records read as winning (retained), superseded or quarantined.
    """
    output = resolve_output_folder(spark, output, "card-warehouse")
    files_df = read_csv_files(spark, folder, *CARD_DATASETS)
    report_rejected_files(files_df, output)
    records_df = materialize(
        _union(_validate_records(files_df, dataset) for dataset in CARD_DATASETS),
        "card-records",
    )
    quarantine_rows(
        records_df.dropna(subset="reason").select(
            "dataset", "file_id", "record", "reason"
        ),
        output,
        "quarantine",
    )

    customers_df = overwrite_and_reload(
        _latest_valid_records(records_df, "cardholders"), join_path(output, "customers")
    )
    cards_df = overwrite_and_reload(
        _latest_valid_records(records_df, "cards"), join_path(output, "cards")
    )
    flags_df = materialize(_latest_valid_records(records_df, "fraud_flags"), "flags")
    payments_df = _build_payments(
        _latest_valid_records(records_df, "card_transactions"),
        cards_df,
        customers_df,
        flags_df,
    )
    payments_df = overwrite_and_reload(payments_df, join_path(output, "payments"))

    loaded_dfs = {
        "cardholders": customers_df,
        "cards": cards_df,
        "card_transactions": payments_df,
        "fraud_flags": flags_df,
    }
    overwrite_folder(
        _record_counts(records_df, loaded_dfs), join_path(output, "record_counts")
    )
    release(records_df, flags_df)
    return payments_df


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _quarantine_reason(dataset: str) -> Column:
    reason = when(col(CORRUPT_RECORD).isNotNull(), "wrong field count")
    reason = reason.when(col(TABLES[dataset].names[0]).isNull(), "no key")
    if dataset == "card_transactions":
        return reason.when(amount().isNull(), "unreadable amount").when(
            paid_at().isNull(), "unreadable time"
        )
    return reason


def _validate_records(files_df: DataFrame, dataset: str) -> DataFrame:
    records_df = parse_records_by_position(
        files_df, dataset, [*ARRIVAL_ORDER, "record"]
    ).withColumn("reason", _quarantine_reason(dataset))
    invalid_record = when(col("reason").isNotNull(), col("record"))
    return records_df.withColumns(
        {"dataset": lit(dataset), "record": invalid_record}
    ).drop(CORRUPT_RECORD)


def _latest_valid_records(records_df: DataFrame, dataset: str) -> DataFrame:
    columns = TABLES[dataset].names
    valid_df = records_df.filter(
        (col("dataset") == dataset) & col("reason").isNull()
    ).select(*columns, *ARRIVAL_ORDER)
    return latest_per_key(valid_df, columns[:1], ARRIVAL_ORDER).select(*columns)


def _build_payments(
    transactions_df: DataFrame,
    cards_df: DataFrame,
    customers_df: DataFrame,
    flags_df: DataFrame,
) -> DataFrame:
    enriched_cards_df = lookup_join(
        cards_df, customers_df, "cust_id", "left"
    ).withColumnRenamed("card_number", "credit_card_id")
    return (
        transactions_df.join(flags_df, "transaction_id", "left")
        .join(enriched_cards_df, "credit_card_id", "left")
        .select(
            "transaction_id",
            paid_at().alias("transaction_time"),
            "credit_card_id",
            amount().alias("amount"),
            *(
                "transaction_segment",
                "card_family",
                "cust_id",
                "customer_segment",
                "fraud_flag",
            ),
        )
    )


def _record_counts(
    records_df: DataFrame, loaded_dfs: dict[str, DataFrame]
) -> DataFrame:
    loaded_count = count("*").alias("winning")
    loaded_counts_df = _union(
        df.agg(lit(dataset).alias("dataset"), loaded_count)
        for dataset, df in loaded_dfs.items()
    )
    input_counts_df = records_df.groupBy("dataset").agg(
        count("*").alias("read"), count("reason").alias("quarantined")
    )
    counts_df = loaded_counts_df.join(input_counts_df, "dataset", "left").fillna(0)
    superseded_count = col("read") - col("winning") - col("quarantined")
    return counts_df.select(
        "dataset",
        "read",
        "winning",
        superseded_count.alias("superseded"),
        "quarantined",
    )

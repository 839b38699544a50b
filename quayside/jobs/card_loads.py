"""Ingestion and reporting jobs for the raw CSV files of the four card datasets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.jobs.intake import report_rejected_files
from quayside.plans.cards import flagged_with_customers
from quayside.schemas import CARD_DATASETS, TABLES
from quayside.sinks.files import (
    resolve_output_folder,
    overwrite_and_reload,
    stores_result,
)
from quayside.sources.csv_deliveries import parse_records_by_position
from quayside.sources.deliveries import read_csv_files
from quayside.sources.files import CORRUPT_RECORD
from quayside.storage import join_path


def customer_fraud_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return all transactions that have a fraud flag, joined with their card and customer.

    Records with too few or too many fields are included using the fields available.
    """
    files_df = read_csv_files(spark, folder, *CARD_DATASETS)
    report_rejected_files(files_df, output)

    def parse_dataset(dataset: str) -> DataFrame:
        return parse_records_by_position(files_df, dataset).select(
            *TABLES[dataset].names
        )

    return flagged_with_customers(
        parse_dataset("cardholders"),
        parse_dataset("cards"),
        parse_dataset("card_transactions"),
        parse_dataset("fraud_flags"),
    )


@stores_result
def card_csv_corrupt_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write lines with the wrong field count to ``<output>/corrupt_records`` so they can be fixed upstream."""
    output = resolve_output_folder(spark, output, "card-quarantine")
    files_df = read_csv_files(spark, folder, *CARD_DATASETS)
    report_rejected_files(files_df, output)

    def get_corrupt_records(dataset: str) -> DataFrame:
        corrupt_df = parse_records_by_position(files_df, dataset).filter(
            col(CORRUPT_RECORD).isNotNull()
        )
        return corrupt_df.select(
            "file_id", lit(dataset).alias("dataset"), CORRUPT_RECORD
        )

    return overwrite_and_reload(
        reduce(DataFrame.union, map(get_corrupt_records, CARD_DATASETS)),
        join_path(output, "corrupt_records"),
    )

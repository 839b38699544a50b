"""Incrementally append delivered transaction files to a table, exactly once per file even if the job fails.

Each load first records its input files in a ledger, then writes their records to partitions keyed by its
load number, and only then is marked as done. A run that finds an incomplete load retries it with the same
files, overwriting any partial output. The output folder layout is::

    transactions/transaction_month=2022-01/load=1/
    loaded_files/load=1/
    rejected_files/load=1/
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, substring, when
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampNTZType

from quayside.plans.cards import paid_at
from quayside.schemas import CARD_TRANSACTIONS, TEXT, record
from quayside.sinks.files import (
    resolve_output_folder,
    quarantine_rows,
    stores_result,
    overwrite_folder,
    overwrite_partitions,
)
from quayside.sources.csv_deliveries import parse_records_by_position, rejected_files
from quayside.sources.deliveries import read_csv_files
from quayside.storage import join_path, max_marker_number, read_or_empty, touch

DATASET = "card_transactions"

_LEDGER = record(
    file_name=TEXT,
    arrived_at=TimestampNTZType(),
    file_id=LongType(),
    load=IntegerType(),
)
_TABLE = StructType(
    [
        *record(file_id=LongType()),
        *CARD_TRANSACTIONS,
        *record(transaction_month=TEXT, load=IntegerType()),
    ]
)


@stores_result
def load_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append transaction files that have not been loaded yet to a table partitioned by month."""
    output = resolve_output_folder(spark, output, "transactions")
    loaded = _read_ledger(spark, output).filter(
        col("load") <= max_marker_number(spark, _marker_path(output, "DONE"))
    )
    return append_new_files(
        read_csv_files(spark, folder, DATASET, unwanted=loaded), output
    )


def append_new_files(files: DataFrame, output: str) -> DataFrame:
    """Load the earliest delivery of each new file name and return the full table."""
    spark = files.sparkSession
    last_planned_load = max_marker_number(spark, _marker_path(output, "PLANNED"))
    if last_planned_load > max_marker_number(spark, _marker_path(output, "DONE")):
        _execute_load(files, output, last_planned_load)
    _plan_load(files, output, last_planned_load + 1)
    _execute_load(files, output, last_planned_load + 1)
    return loaded_transactions(spark, output)


def loaded_transactions(spark: SparkSession, output: str) -> DataFrame:
    """Return the records from all completed loads."""
    last_completed = max_marker_number(spark, _marker_path(output, "DONE"))
    return (
        read_or_empty(spark, join_path(output, "transactions"), _TABLE)
        .filter(col("load") <= last_completed)
        .drop("load")
    )


def _marker_path(output: str, state: str, load: int | str = "") -> str:
    return join_path(output, "loaded_files", f"_{state}_{load}")


def _read_ledger(spark: SparkSession, output: str) -> DataFrame:
    return read_or_empty(spark, join_path(output, "loaded_files"), _LEDGER)


def _plan_load(files: DataFrame, output: str, load: int) -> None:
    spark = files.sparkSession
    first_arrivals = files.groupBy("file_name").agg(
        F.min(struct("arrived_at", "file_id")).alias("first")
    )
    new_files = first_arrivals.join(
        _read_ledger(spark, output).filter(col("load") < load), "file_name", "left_anti"
    )
    overwrite_folder(
        new_files.select("file_name", "first.*"),
        join_path(output, "loaded_files", f"load={load}"),
    )
    touch(spark, _marker_path(output, "PLANNED", load))


def _execute_load(files: DataFrame, output: str, load: int) -> None:
    spark = files.sparkSession
    planned_files = _read_ledger(spark, output).filter(col("load") == load)
    (min_arrived_at,) = planned_files.agg(F.min("arrived_at").cast("string")).first()
    if min_arrived_at is not None:
        # The arrival time filter is pushed down to the scan, which then skips the content of older files.
        recent_files = files.filter(
            col("arrived_at") >= lit(min_arrived_at).cast("timestamp_ntz")
        )
        files_to_load = recent_files.join(planned_files, "file_id", "left_semi")
        quarantine_rows(
            rejected_files(files_to_load), output, f"rejected_files/load={load}"
        )
        _write_records(files_to_load, join_path(output, "transactions"), load)
    touch(spark, _marker_path(output, "DONE", load))


def _write_records(files: DataFrame, table: str, load: int) -> None:
    month = when(paid_at().isNotNull(), substring("transaction_time", 1, 7)).otherwise(
        "unknown"
    )
    records = parse_records_by_position(files, DATASET).withColumns(
        {"transaction_month": month, "load": lit(load)}
    )
    # Rebalance to avoid writing one small file per task per month, while still splitting skewed months.
    records = records.select(*_TABLE.names).hint("rebalance", "transaction_month")
    overwrite_partitions(records, table, ["transaction_month", "load"])

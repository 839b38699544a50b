"""Shared ingestion step for the load jobs: quarantine invalid files and parse the valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.sinks.files import resolve_output_folder, quarantine_rows
from quayside.sources.csv_deliveries import parse_records_by_position, rejected_files
from quayside.sources.json_deliveries import corrupt_files, parse_typed_records


def report_rejected_files(files: DataFrame, output: str | None) -> None:
    """List the CSV files that are empty or have the wrong header in ``<output>/rejected_files``."""
    quarantine_rows(
        rejected_files(files),
        resolve_output_folder(files.sparkSession, output, "intake"),
        "rejected_files",
    )


def ingest_csv(files: DataFrame, dataset: str, output: str | None) -> DataFrame:
    """Report a dataset's rejected files and parse the valid ones into string columns."""
    report_rejected_files(files, output)
    return parse_records_by_position(files, dataset)


def ingest_json(files: DataFrame, schema: StructType, output: str | None) -> DataFrame:
    """Parse the valid JSON files. If ``output`` is set, quarantine corrupt files in ``<output>/corrupt_files``."""
    if output:
        quarantine_rows(corrupt_files(files), output, "corrupt_files")
    return parse_typed_records(files, schema)

"""Convert exports of any size and layout into Parquet tables for downstream jobs.

``rename`` takes entries like "Type=show_type" that map source column names to target column names.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim, xxhash64
from pyspark.sql.types import StructField, StructType

from quayside.schemas import CSV_DATASETS, JSON_DATASETS, TABLES
from quayside.sinks.files import (
    overwrite_and_reload,
    quarantine_rows,
    stores_result,
    overwrite_folder,
)
from quayside.sources.deliveries import BYTE_ORDER_MARK, read_raw_files
from quayside.sources.files import CORRUPT_RECORD, read_csv, read_json
from quayside.sources.json_deliveries import corrupt_files, parse_typed_records
from quayside.sources.large_csv import WHOLE_FILE_PARQUET_OPTIONS, read_in_parallel
from quayside.sources.tables import table_path


def _parse_renames(rename: Sequence[str]) -> dict[str, str]:
    if invalid_entries := [entry for entry in rename if "=" not in entry]:
        raise ValueError(f"expected OLD=NEW, got {invalid_entries[0]!r}")
    return dict(entry.rsplit("=", 1) for entry in rename)


def _export_schema(
    table: str, columns: str | None, rename: Sequence[str]
) -> StructType | None:
    """Return the table's schema with the source column names, or None if no schema is defined."""
    schema = StructType.fromDDL(columns) if columns else TABLES.get(table)
    if schema is None:
        return None
    source_names = {new: old for old, new in _parse_renames(rename).items()}
    return StructType(
        [
            StructField(source_names.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )


def _write_table(
    df: DataFrame, output: str, table: str, rename: Sequence[str]
) -> DataFrame:
    return overwrite_and_reload(
        df.withColumnsRenamed(_parse_renames(rename)), table_path(output, table)
    )


def _write_file_table(files_df: DataFrame, output: str, table: str) -> DataFrame:
    overwrite_folder(files_df, table_path(output, table), **WHOLE_FILE_PARQUET_OPTIONS)
    return files_df.sparkSession.read.schema(files_df.schema).parquet(
        table_path(output, table)
    )


@stores_result
def convert_csv(
    spark: SparkSession,
    folder: str,
    output: str,
    table: str,
    columns: str | None = None,
    rename: Sequence[str] = (),
    multiline: bool = False,
    null_marker: str | None = None,
    separator: str = ",",
    escape: str = '"',
    date_format: str | None = None,
) -> DataFrame:
    """Convert CSV files with a common header into the table ``<output>/<table>.parquet``.

    The schema comes from ``columns`` (like "id bigint, name string") or the declared schema of a known table. With
    a schema, the raw text of malformed records is kept in ``corrupt_record``; without one, all columns are strings.
    Large files are read in parallel, even if their fields contain line breaks.
    """
    schema = _export_schema(table, columns, rename)
    read_fn = partial(
        read_csv,
        spark,
        schema=schema,
        multiline=multiline,
        null_marker=null_marker,
        keep_corrupt=schema is not None,
        separator=separator,
        escape=escape,
        date_format=date_format,
    )
    df = (
        read_in_parallel(spark, folder, read_fn, separator, escape)
        if multiline
        else read_fn(folder)
    )
    return _write_table(df, output, table, rename)


@stores_result
def convert_json(
    spark: SparkSession,
    folder: str,
    output: str,
    table: str,
    columns: str | None = None,
    rename: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Convert JSON Lines files or JSON documents into the table ``<output>/<table>.parquet``.

    The schema comes from ``columns`` or the declared schema of a known table, and is otherwise inferred. Fields of
    the wrong type become null. Each invalid line or document yields no rows and is written once to
    ``<output>/<table>_corrupt``. A document must fit in a task's memory; JSON Lines files can be any size.
    """
    schema = _export_schema(table, columns, rename)
    schema = (
        schema
        or read_json(spark, folder, multiline=multiline).drop(CORRUPT_RECORD).schema
    )
    documents_df = spark.read.text(folder, wholetext=multiline).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        lit(table).alias("dataset"),
        col("_metadata.file_path").alias("file_name"),
        ltrim("value", lit(BYTE_ORDER_MARK)).alias("file_text"),
    )
    quarantine_rows(corrupt_files(documents_df), output, f"{table}_corrupt")
    return _write_table(
        parse_typed_records(documents_df, schema), output, table, rename
    )


@stores_result
def convert_parquet(
    spark: SparkSession,
    folder: str,
    output: str,
    table: str,
    rename: Sequence[str] = (),
) -> DataFrame:
    """Rewrite Parquet files as the table ``<output>/<table>.parquet``, applying any column renames."""
    return _write_table(spark.read.parquet(folder), output, table, rename)


@stores_result
def pack_csv_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Compact raw CSV files into ``<output>/csv_files.parquet`` so downstream jobs skip file listing and splitting."""
    return _write_file_table(
        read_raw_files(spark, folder, "csv", CSV_DATASETS), output, "csv_files"
    )


@stores_result
def pack_json_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Compact raw JSON files into ``<output>/json_files.parquet`` so downstream jobs skip file listing."""
    return _write_file_table(
        read_raw_files(spark, folder, "json", JSON_DATASETS), output, "json_files"
    )

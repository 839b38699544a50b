"""Validation checks to run on delivered files before loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    substring_index,
    when,
    xxhash64,
)

from quayside.functions.arrays import string_array_literal
from quayside.functions.csv_text import csv_header, csv_records
from quayside.functions.json_text import is_blank_json, json_record_count
from quayside.operators.json_paths import infer_path_types
from quayside.sources.csv_deliveries import expected_header
from quayside.sources.deliveries import read_csv_files, read_json_files
from quayside.sources.files import CORRUPT_RECORD
from quayside.sources.json_deliveries import filter_valid_files


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each CSV file's status, differences from the expected header, and record count.

    The status is "ok", "mismatch", "empty", or "unreadable" for a large file with an unterminated quote.
    """
    text = col("file_text")
    has_repeated_header = col("piece") > 1
    files = read_csv_files(spark, folder).withColumns(
        {
            "header": coalesce(csv_header(text), string_array_literal([])),
            "records": array_size(csv_records(text))
            - has_repeated_header.cast("bigint"),
        }
    )
    if not files.filter(has_repeated_header).isEmpty():
        files = files.groupBy("file_id", "dataset")
        files = files.agg(
            F.max("header").alias("header"), F.sum("records").alias("records")
        )
    files = files.withColumn("expected", expected_header(col("dataset")))
    header = col("header")
    expected = col("expected")
    record_count = col("records")
    extra_columns = F.filter(header, lambda name: ~array_contains(expected, name))
    status = when(record_count.isNull(), "unreadable").when(record_count == 0, "empty")
    return files.select(
        "file_id",
        "dataset",
        status.when(header == expected, "ok").otherwise("mismatch").alias("status"),
        array_except(expected, header).alias("missing_columns"),
        array_size(extra_columns).cast("bigint").alias("extra_count"),
        greatest(record_count - 1, lit(0)).alias("record_count"),
    )


def json_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each JSON file's status ("ok", "corrupt" or "empty"), record count, and raw text if corrupt."""
    text = col("file_text")
    record_count = col("records")
    status = (
        when(record_count.isNotNull(), "ok")
        .when(is_blank_json(text), "empty")
        .otherwise("corrupt")
    )
    files = (
        read_json_files(spark, folder)
        .withColumn("records", json_record_count(text))
        .withColumn("status", status)
    )
    return files.select(
        "file_id",
        "dataset",
        "status",
        coalesce(record_count, lit(0)).alias("record_count"),
        when(col("status") == "corrupt", text).alias(CORRUPT_RECORD),
    )


def csv_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find CSV file names that were delivered more than once, which cause duplicate records in a full load.

    Files are matched by base name. A ``version_count`` above 1 means that the content changed between deliveries.
    """
    base_name = substring_index("file_name", "/", -1).alias("file_name")
    files = read_csv_files(spark, folder).groupBy(
        "file_id", "dataset", base_name, "arrived_at"
    )
    files = files.agg(bit_xor(xxhash64("piece", "file_text")).alias("digest"))
    arrivals = files.groupBy("dataset", "file_name").agg(
        count("*").alias("arrival_count"),
        count_distinct("digest").alias("version_count"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return arrivals.filter(col("arrival_count") > 1)


def json_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of every path, such as ``laureates[].id``, from the valid files of each JSON dataset.

    This reveals fields missing from the declared schema, and mixed-type fields, which are reported as "string".
    """
    return infer_path_types(
        filter_valid_files(read_json_files(spark, folder)), "file_text", by="dataset"
    )

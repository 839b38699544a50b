"""Read delivered files as rows: ``file_id``, ``dataset``, ``file_name``, ``arrived_at`` and ``file_text``.

Deliveries consist of many small files, each of which needs its header or syntax validated. With one file per
row, validation is a filter and loading needs no shuffle. An input folder stores the files either

* packed into the Parquet tables ``csv_files`` and ``json_files``, which avoids listing and opening millions
  of objects, or
* as raw files whose relative path starts with the dataset name: ``titles/a.csv`` or ``titles-0001.csv``. That
  whole path is used as ``file_name``, so daily folders can reuse the same base names.

A raw CSV file that is too large for one row is split into chunks. Each chunk has the file's id and name, starts
with its header, and has a 1-based index in ``piece``; unsplit CSV files have ``piece`` 1. A large file with an
unclosed quote yields a single row with null text. A JSON document must fit in a task's memory.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    current_timezone,
    lit,
    ltrim,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from quayside.operators.layout import repartition_small_scan
from quayside.schemas import (
    CSV_DATASETS,
    DELIVERED_FILES,
    JSON_DATASETS,
    MULTILINE_DATASETS,
)
from quayside.sources.large_csv import split_into_chunks
from quayside.sources.tables import read_table, table_path
from quayside.storage import glob_exists, join_path, depth, exists

log = logging.getLogger(__name__)

MAX_WHOLE_CSV_BYTES = 32 * 1024**2
BYTE_ORDER_MARK = "\ufeff"

_PACKED_CSV_FILES_SCHEMA = StructType(
    [*DELIVERED_FILES, StructField("piece", LongType())]
)


def read_csv_files(
    spark: SparkSession, folder: str, *datasets: str, unwanted: DataFrame | None = None
) -> DataFrame:
    """Read the delivered CSV files for the given datasets, or for all datasets if none are given.

    Large raw files whose ``file_name`` is in ``unwanted`` are skipped to avoid reading and chunking them.
    """
    if not exists(spark, packed_path := table_path(folder, "csv_files")):
        return read_raw_files(spark, folder, "csv", datasets or CSV_DATASETS, unwanted)
    return _filter_by_dataset(
        spark.read.schema(_PACKED_CSV_FILES_SCHEMA)
        .parquet(packed_path)
        .fillna({"piece": 1}),
        datasets,
    )


def read_json_files(spark: SparkSession, folder: str, *datasets: str) -> DataFrame:
    """Read the delivered JSON files for the given datasets, or for all datasets if none are given."""
    if not exists(spark, table_path(folder, "json_files")):
        return repartition_small_scan(
            read_raw_files(spark, folder, "json", datasets or JSON_DATASETS)
        )
    return repartition_small_scan(
        _filter_by_dataset(read_table(spark, folder, "json_files"), datasets)
    )


def _filter_by_dataset(files_df: DataFrame, datasets: Sequence[str]) -> DataFrame:
    return files_df.filter(col("dataset").isin(*datasets)) if datasets else files_df


def read_raw_files(
    spark: SparkSession,
    folder: str,
    extension: str,
    datasets: Sequence[str],
    unwanted: DataFrame | None = None,
) -> DataFrame:
    """Read the raw files for the given datasets. Raises ``FileNotFoundError`` if none of the datasets is present."""
    available_datasets = [
        dataset
        for dataset in datasets
        if glob_exists(spark, join_path(folder, f"{dataset}*"))
    ]
    if not available_datasets:
        raise FileNotFoundError(
            f"{folder} holds no {extension} files of {', '.join(datasets)}"
        )
    return reduce(
        DataFrame.union,
        (
            _read_raw_dataset_files(spark, folder, dataset, extension, unwanted)
            for dataset in available_datasets
        ),
    )


def _read_raw_dataset_files(
    spark: SparkSession,
    folder: str,
    dataset: str,
    extension: str,
    unwanted: DataFrame | None,
) -> DataFrame:
    def create_reader() -> DataFrameReader:
        return spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
        )

    def to_relative_path(path_column: str) -> Column:
        return regexp_replace(
            path_column, f"^[^/]*(//[^/]*)?(/[^/]+){{{depth(spark, folder)}}}/", ""
        )

    path_glob = join_path(folder, f"{dataset}*")
    binary_files_df = create_reader().load(path_glob, format="binaryFile")
    if extension != "csv":
        return _to_delivered_files(binary_files_df, dataset).withColumn(
            "file_name", to_relative_path("file_name")
        )

    is_large = col("_metadata.file_size") > MAX_WHOLE_CSV_BYTES
    path_column = "_metadata.file_path"
    files_df = _to_delivered_files(
        binary_files_df.filter(~is_large), dataset
    ).withColumn("piece", lit(1).cast("bigint"))
    large_files_df = binary_files_df.filter(is_large).select(
        path_column, to_relative_path(path_column).alias("file_name")
    )
    large_files_df = (
        large_files_df
        if unwanted is None
        else large_files_df.join(unwanted, "file_name", "left_anti")
    )
    # Safe to collect: these paths are already in Spark's in-memory file listing.
    if large_paths := [row.file_path for row in large_files_df.collect()]:
        lines_df = (
            create_reader()
            .text(path_glob, lineSep="\n")
            .filter(col(path_column).isin(large_paths))
        )
        chunks_df = split_into_chunks(lines_df, dataset in MULTILINE_DATASETS)
        for row in chunks_df.filter(col("text").isNull()).select("path").collect():
            log.warning(
                "%s has a quote that does not close, and gives no records", row.path
            )
        files_df = files_df.union(chunks_to_delivered_files(chunks_df, dataset))
    return files_df.withColumn("file_name", to_relative_path("file_name"))


def _to_delivered_files(binary_files_df: DataFrame, dataset: str) -> DataFrame:
    # Spark pushes filters on columns derived from _metadata down to the file listing, so pruned files are never opened.
    return binary_files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        lit(dataset).alias("dataset"),
        col("_metadata.file_path").alias("file_name"),
        _to_utc(col("_metadata.file_modification_time")).alias("arrived_at"),
        ltrim(col("content").cast("string"), lit(BYTE_ORDER_MARK)).alias("file_text"),
    )


def chunks_to_delivered_files(chunks_df: DataFrame, dataset: str) -> DataFrame:
    """Convert chunks of large CSV files to the delivered files schema, one row per chunk."""
    return chunks_df.select(
        xxhash64("path").alias("file_id"),
        lit(dataset).alias("dataset"),
        col("path").alias("file_name"),
        _to_utc(col("modified")).alias("arrived_at"),
        col("text").alias("file_text"),
        "piece",
    )


def _to_utc(timestamp: Column) -> Column:
    return convert_timezone(
        current_timezone(), lit("UTC"), timestamp.cast("timestamp_ntz")
    )

"""Read Parquet tables from an input folder. Table ``name`` is the file or folder ``<folder>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.parsing import replace_null_marker
from quayside.operators.layout import repartition_small_scan
from quayside.schemas import TABLES, TITLES
from quayside.storage import join_path, exists

BATCH_BYTES_PER_CORE = 512 * 1024**2


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in an input folder."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job over the file footers."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a table as a stream, with micro-batches limited to ``max_files`` or, by default, sized to the cluster."""
    if not exists(spark, table_path(folder, name)):
        raise FileNotFoundError(f"{folder} holds no table {name}")
    if max_files:
        rate_limit = {"maxFilesPerTrigger": max_files}
    else:
        rate_limit = {
            "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    # Use a glob so that the path can be either a single file or a folder.
    return (
        spark.readStream.schema(TABLES[name])
        .options(**rate_limit)
        .parquet(join_path(folder, f"{{{name}.parquet}}"))
    )


def replace_null_markers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the string "null" with SQL NULL in the given columns."""
    return df.withColumns({name: replace_null_marker(col(name)) for name in columns})


def read_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the title catalogue, replacing the exporter's "null" placeholders with SQL NULL."""
    return replace_null_markers(read_table(spark, folder, "titles"), TITLES.names)


def read_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reviews, repartitioning small inputs so that text processing uses all cores."""
    return repartition_small_scan(read_table(spark, folder, "reviews"))

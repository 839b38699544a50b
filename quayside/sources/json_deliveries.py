"""Parse records from delivered JSON files. A valid file contains a single object or a single array of objects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StructType

from quayside.functions.json_text import is_blank_json, json_record_count, json_records
from quayside.sources.files import CORRUPT_RECORD


def filter_valid_files(files_df: DataFrame) -> DataFrame:
    """Return the valid JSON files. A truncated file is excluded even if its first records are well formed."""
    return files_df.filter(json_record_count(col("file_text")).isNotNull())


def corrupt_files(files_df: DataFrame) -> DataFrame:
    """Return the files that are neither valid nor blank, with their raw text as ``corrupt_record``."""
    file_text = col("file_text")
    corrupt_df = files_df.filter(
        ~is_blank_json(file_text) & json_record_count(file_text).isNull()
    )
    return corrupt_df.select(
        "file_id", "dataset", "file_name", file_text.alias(CORRUPT_RECORD)
    )


def parse_typed_records(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each valid file into one row per JSON object, with the fields declared in ``schema``."""
    return filter_valid_files(files_df).select(
        inline(json_records(col("file_text"), schema))
    )

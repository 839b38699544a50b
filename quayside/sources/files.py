"""Spark's built-in CSV and JSON readers with safe defaults, for files of any size and schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quayside.functions.csv_text import DIALECT

CORRUPT_RECORD = "corrupt_record"


def with_corrupt_record(schema: StructType) -> StructType:
    """Append the corrupt record column, which Spark needs to retain the raw text of malformed records."""
    return StructType([*schema.fields, StructField(CORRUPT_RECORD, StringType())])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = False,
    null_marker: str | None = None,
    keep_corrupt: bool = False,
    separator: str = DIALECT["sep"],
    escape: str = DIALECT["escape"],
    date_format: str | None = None,
) -> DataFrame:
    """Read CSV files that share the same header.

    Without a schema, every column is a string. With one, unparseable values become null, and a header that does
    not match the schema fails the read instead of shifting values into the wrong columns. ``keep_corrupt`` adds
    the raw text of each malformed record. ``multiline`` allows line breaks in quoted fields, but Spark then
    reads each file in a single task.
    """
    if keep_corrupt and schema is None:
        raise ValueError("keep_corrupt needs a schema to judge records by")
    return spark.read.options(**DIALECT).csv(
        path,
        schema=with_corrupt_record(schema) if keep_corrupt else schema,
        header=True,
        enforceSchema=False,
        sep=separator,
        escape=escape,
        multiLine=multiline,
        nullValue=null_marker,
        dateFormat=date_format,
        columnNameOfCorruptRecord=CORRUPT_RECORD,
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = False,
    keep_corrupt: bool = False,
) -> DataFrame:
    """Read JSON Lines or, with ``multiline``, one document per file. An array yields one row per element.

    Without a schema, Spark infers one in an extra pass and adds the corrupt record column if any document is
    malformed. With a schema, set ``keep_corrupt`` to include that column.
    """
    return spark.read.json(
        path,
        schema=(
            with_corrupt_record(schema)
            if keep_corrupt and schema is not None
            else schema
        ),
        multiLine=multiline,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD,
    )

"""Parsers for delivered CSV files that map fields to columns by a declared schema or by each file's header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from quayside.functions.arrays import string_array_literal
from quayside.functions.csv_text import csv_fields, csv_header, csv_records
from quayside.functions.reuse import with_pushdown_barrier
from quayside.schemas import MULTILINE_DATASETS, TABLES
from quayside.sources.files import CORRUPT_RECORD

# Maximum number of table columns that can be inferred from file headers.
MAX_COLUMNS = 10_000

ARRIVAL_ORDER = ("arrived_at", "file_id", "piece", "record_number")

_FILE_COLUMNS = ("file_id", "arrived_at", "piece")


def expected_header(dataset: Column) -> Column:
    """Return the dataset's declared column names, or an empty array for an unknown dataset."""
    headers = string_array_literal(",".join(schema.names) for schema in TABLES.values())
    header = try_element_at(
        map_from_arrays(string_array_literal(TABLES), headers), dataset
    )
    return coalesce(split(header, ","), string_array_literal([]))


def rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the files that ``parse_records_by_position`` skips, with the reason and the actual header."""
    return _report_invalid_files(
        files_df,
        ~col("header").eqNullSafe(expected_header(col("dataset"))),
        "header mismatch",
    )


def incomplete_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the files that ``parse_records_by_name`` cannot fully load into ``columns``.

    The result has the same schema as ``rejected_files``.
    """
    extra_columns = array_except("header", string_array_literal([*columns, ""]))
    return _report_invalid_files(
        files_df,
        col("file_text").isNull() | (array_size(extra_columns) > 0),
        "too many columns",
    )


def _report_invalid_files(
    files_df: DataFrame, is_invalid: Column, header_error: str
) -> DataFrame:
    invalid_df = (
        files_df.filter(col("piece") == 1)
        .withColumn("header", csv_header(col("file_text")))
        .filter(is_invalid)
    )
    reason = when(col("file_text").isNull(), "unclosed quote").when(
        col("header").isNull(), "empty"
    )
    return invalid_df.select(
        "file_id",
        "dataset",
        "file_name",
        "header",
        reason.otherwise(header_error).alias("reason"),
    )


def parse_records_by_position(
    files_df: DataFrame, dataset: str, passthrough_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse records from the dataset's files whose header matches the declared schema, ignoring case.

    Fields are mapped by position, so any other header would shift values into the wrong columns. Returns
    ``file_id``, the declared columns as strings, and ``corrupt_record``: the raw text of a record with too few or
    too many fields, whose other columns are still populated where possible. Empty fields become null.
    ``passthrough_columns`` defaults to ``file_id`` and may include any of ``ARRIVAL_ORDER`` and the raw ``record``.
    """
    columns = TABLES[dataset].names
    valid_files_df = files_df.filter(
        (col("dataset") == dataset)
        & (csv_header(col("file_text")) == string_array_literal(columns))
    )
    records_df = _parse_numbered_records(
        valid_files_df, _FILE_COLUMNS, multiline=dataset in MULTILINE_DATASETS
    )
    fields = [
        _field_or_null(lit(position)).alias(name)
        for position, name in enumerate(columns)
    ]
    corrupt_record = when(array_size("values") != len(columns), col("record"))
    return records_df.select(
        *passthrough_columns, *fields, corrupt_record.alias(CORRUPT_RECORD)
    )


def parse_records_by_name(
    files_df: DataFrame, columns: Sequence[str], null_marker: str = ""
) -> DataFrame:
    """Parse records from all files, resolving the lowercase ``columns`` against each file's header.

    Returns ``file_id``, ``arrived_at``, ``piece``, ``record_number`` (1-based within the chunk) and ``fields``, a
    struct of the columns as strings. Fields that are missing, empty or equal to ``null_marker`` become null.
    """
    with_header_df = files_df.withColumn("header", csv_header(col("file_text")))
    positions = transform(
        string_array_literal(columns),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    with_positions_df = with_header_df.withColumn("positions", positions)
    records_df = _parse_numbered_records(
        with_positions_df, [*_FILE_COLUMNS, "positions"], multiline=True
    )
    fields = [
        _field_or_null(col("positions")[index], null_marker).alias(name)
        for index, name in enumerate(columns)
    ]
    return records_df.select(
        *_FILE_COLUMNS, "record_number", struct(*fields).alias("fields")
    )


def collect_header_names(files_df: DataFrame) -> list[str]:
    """Return the sorted, distinct, lowercased column names from all file headers.

    If there are more than ``MAX_COLUMNS``, the widest headers are skipped; ``incomplete_files`` reports those files.
    """
    headers_df = files_df.select(
        with_pushdown_barrier(csv_header(col("file_text"))).alias("header")
    )
    names_df = headers_df.select(
        array_size("header").alias("width"), explode("header").alias("name")
    ).filter("name != ''")
    name_widths = (
        names_df.groupBy("name")
        .agg(F.min("width").alias("width"))
        .orderBy("width")
        .take(MAX_COLUMNS + 1)
    )
    return sorted(
        name
        for name, width in name_widths
        if len(name_widths) <= MAX_COLUMNS or width < name_widths[-1].width
    )


def _parse_numbered_records(
    files_df: DataFrame, passthrough_columns: Sequence[str], multiline: bool
) -> DataFrame:
    """Explode files into one row per ``record`` after the header, with its ``record_number`` and field ``values``."""
    exploded_records = posexplode(csv_records(col("file_text"), multiline)).alias(
        "record_number", "record"
    )
    records_df = files_df.select(*passthrough_columns, exploded_records).filter(
        col("record_number") > 0
    )
    return records_df.withColumn(
        "values", with_pushdown_barrier(csv_fields(col("record")))
    )


def _field_or_null(position: Column, null_marker: str = "") -> Column:
    value = get("values", position)
    return when(~value.isin("", null_marker), value)

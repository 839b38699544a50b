"""Data-quality reports on columns and keys. Summaries pre-aggregate by value, so skew adds no extra cost."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from quayside.functions.arrays import string_array_literal
from quayside.functions.parsing import NULL_MARKER, is_blank
from quayside.operators.joins import lookup_join


def _weighted_count_if(weight_col: str, condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col(weight_col))), lit(0))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column, cast to string: null, null-marker, blank and distinct counts, and maximum length."""
    names = string_array_literal(df.columns)
    values = array(*(col(name).cast("string") for name in df.columns))
    unpivoted = df.select(
        inline(arrays_zip(names.alias("column_name"), values.alias("value")))
    )
    counts = unpivoted.groupBy("column_name", "value").count()
    # Add an uncounted placeholder row per column so that an empty table still reports every column.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(names).alias("column_name")
    )

    value = col("value")
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            _weighted_count_if("count", lit(True)).alias("row_count"),
            _weighted_count_if("count", value.isNull()).alias("null_count"),
            _weighted_count_if("count", value == NULL_MARKER).alias(
                "null_marker_count"
            ),
            _weighted_count_if("count", is_blank(value)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).cast("bigint").alias("max_length"),
        )
    )


def audit_foreign_key(
    keys: DataFrame, references: DataFrame, key_name: str, reference_name: str
) -> DataFrame:
    """Return one summary row each for a key and a foreign key that references it, given as single-column DataFrames.

    Reports null, distinct and duplicate counts and, for the foreign key, the number of orphan rows with no
    matching key. Both columns are counted in a single aggregation, which avoids a join.
    """
    combined = keys.toDF("value").withColumn("is_key", lit(True))
    combined = combined.union(references.toDF("value").withColumn("is_key", lit(False)))
    counts = combined.groupBy("value").agg(
        count_if("is_key").alias("key_rows"),
        count_if(~col("is_key")).alias("reference_rows"),
    )
    is_not_null = col("value").isNotNull()

    def summarize(name: str, weight_col: str, orphan_rows: Column) -> Column:
        return struct(
            lit(name).alias("key_column"),
            _weighted_count_if(weight_col, lit(True)).alias("row_count"),
            _weighted_count_if(weight_col, ~is_not_null).alias("null_rows"),
            count_if(is_not_null & (col(weight_col) > 0)).alias("distinct_values"),
            count_if(is_not_null & (col(weight_col) > 1)).alias("repeated_values"),
            coalesce(F.max(when(is_not_null, col(weight_col))), lit(0)).alias(
                "max_rows_per_value"
            ),
            orphan_rows.cast("bigint").alias("orphan_rows"),
        )

    orphan_rows = _weighted_count_if(
        "reference_rows", is_not_null & (col("key_rows") == 0)
    )
    summaries = array(
        summarize(key_name, "key_rows", lit(None)),
        summarize(reference_name, "reference_rows", orphan_rows),
    )
    return counts.agg(summaries.alias("both")).select(inline("both"))


def changed_cells(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the distinct changes from ``old_value`` to ``new_value`` for each key and column.

    ``new`` must have one row per key. Values are compared as strings using null-safe equality. Keys missing from
    either side are excluded.
    """
    names = [name for name in new.columns if name != key]
    values = array(*(col(name).cast("string") for name in names))
    joined = lookup_join(
        old.select(key, values.alias("old_value")),
        new.select(key, values.alias("new_value")),
        key,
    )
    unpivoted = joined.select(
        key,
        inline(
            arrays_zip(
                string_array_literal(names).alias("column_name"),
                "old_value",
                "new_value",
            )
        ),
    )
    return unpivoted.filter(~col("old_value").eqNullSafe(col("new_value"))).distinct()


def repair_references(
    keys: DataFrame, references: DataFrame, normalize: Callable[[Column], Column]
) -> DataFrame:
    """Return orphan references (``written``) that match exactly one key (``repaired``) after ``normalize``.

    Both inputs are single-column DataFrames. ``row_count`` is the number of rows with the ``written`` value.
    """
    key = col("key")
    original = col("written")
    repaired = col("repaired")
    unique_key = when(F.min(key) == F.max(key), F.min(key))
    normalized_keys = (
        keys.toDF("key")
        .groupBy(normalize(key).alias("form"))
        .agg(unique_key.alias("repaired"))
    )
    counts = (
        references.toDF("written").groupBy(original).agg(count("*").alias("row_count"))
    )
    matches = counts.withColumn("form", normalize(original)).join(
        normalized_keys, "form"
    )
    return matches.filter(original != repaired).select(original, repaired, "row_count")

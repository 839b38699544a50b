"""Grouped aggregations. All except ``collect_in_order`` reduce data map-side before the shuffle."""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, max_by, sort_array, struct, when


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, sorted with null first.

    Intended for pivot columns or directory names. Raises ``ValueError`` above ``spark.sql.pivotMaxValues`` values.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        row[0]
        for row in df.select(column).distinct().orderBy(column).take(max_values + 1)
    ]
    if len(values) > max_values:
        raise ValueError(
            f"{column} has more than {max_values} different values (spark.sql.pivotMaxValues)"
        )
    return values


def pivot_count(
    df: DataFrame,
    group_col: str,
    pivot_col: str,
    value_col: str,
    aliases: Mapping[object, str] | None = None,
) -> DataFrame:
    """Count non-null ``value_col`` values per ``group_col``, with a column for each value of ``pivot_col``.

    A cell is null if the group has no rows with that pivot value, and 0 if ``value_col`` is null in all of them.
    ``aliases`` maps pivot values to column names; if omitted, an extra pass finds all values, including null.
    """
    if aliases is None:
        aliases = _column_names(
            collect_distinct_values(df, pivot_col), reserved=group_col
        )
    return (
        df.groupBy(group_col)
        .pivot(pivot_col, list(aliases))
        .agg(F.count(value_col))
        .toDF(group_col, *aliases.values())
    )


def _column_names(values: Sequence, reserved: str) -> dict[object, str]:
    # Spark resolves column names case-insensitively, so "Movie" and "movie" become "Movie" and "movie_2".
    aliases, used_names = {}, {reserved.lower()}
    for value in values:
        name = base_name = "null" if value is None else str(value) or "empty"
        suffixes = count(2)
        while name.lower() in used_names:
            name = f"{base_name}_{next(suffixes)}"
        aliases[value] = name
        used_names.add(name.lower())
    return aliases


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    Unlike a ranking window, this keeps a single candidate per key in each task, regardless of group size.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def collect_in_order(value_col: str, order_by: str) -> Column:
    """Aggregate a group's non-null values into an array sorted by ``order_by``. The group must fit in one row."""
    entry = when(
        col(value_col).isNotNull(),
        struct(col(order_by).alias("place"), col(value_col).alias("value")),
    )
    return sort_array(collect_list(entry))["value"]

"""Top-k selection and row numbering that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from quayside.scratch import materialize

Ordering = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Ordering, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank. Each task emits only its local top ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number.cast("bigint"))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Ordering, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank.

    For ``k`` up to 1,000, Spark plans this as a window group limit that also runs before the shuffle, so even a
    skewed group shuffles at most ``k`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Ordering, row_number_col: str
) -> DataFrame:
    """Add a 1-based row number within each group in the given order. Ties are broken arbitrarily.

    A window would sort each group in a single task. Range partitioning instead spreads a large group over many
    partitions; a row's number is its local position plus the group's row count in preceding partitions.
    """
    sort_cols = [*by, *order_by]
    # Use the input partition ID as a tiebreaker so that rows with equal sort keys can be split across partitions.
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_cols, "_origin"
    )
    indexed = partitioned.sortWithinPartitions(*sort_cols).select(
        *df.columns,
        spark_partition_id().alias("_range"),
        monotonically_increasing_id().alias("_place")
    )
    indexed = materialize(indexed, "row-numbers").withColumn("_group", struct(*by))

    range_stats = indexed.groupBy("_group", "_range").agg(
        F.min("_place").alias("start"), count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - col("size")
    offsets = range_stats.select(
        "_group", "_range", (preceding_count - col("start") + 1).alias("_offset")
    )
    with_offsets = indexed.join(offsets, ["_group", "_range"])
    return with_offsets.select(
        *df.columns, (col("_place") + col("_offset")).alias(row_number_col)
    )

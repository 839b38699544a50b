"""Approximate aggregations. Each task reduces its rows to a small sketch, and only sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

QUARTILES = (0.25, 0.5, 0.75)

# Merge table-wide sketches in two stages so that no task receives one from every input partition.
MERGE_GROUPS = 512


def approx_quantiles(
    df: DataFrame,
    column: str,
    rank_error: float,
    by: Sequence[str] = (),
    probabilities: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Return one row per group and ``probability``, with the exact ``value_count`` and approximate ``quantile``.

    Each quantile is a value from the column whose rank is off by at most ``rank_error`` times the count. Nulls
    are ignored, and groups with no non-null values are omitted.
    """
    levels = lit([float(probability) for probability in probabilities])
    # Merging many sketches adds error, so use ten times the requested accuracy.
    quantiles = percentile_approx(
        col(column).cast("double"), levels, math.ceil(10 / rank_error)
    )
    summary = df.groupBy(*by).agg(
        count(column).alias("value_count"), quantiles.alias("quantile")
    )
    exploded = summary.select(
        *by, "value_count", inline(arrays_zip(levels.alias("probability"), "quantile"))
    )
    return exploded.select(*by, "probability", "value_count", "quantile")


def approx_distinct(column: str) -> Column:
    """Estimate the number of distinct non-null values, with a standard error of about 1%.

    This HyperLogLog sketch starts as a compact list, whereas ``approx_count_distinct`` shuffles all its
    registers for even the smallest group.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, 13))


def approx_frequent_items(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return each ``item`` making up at least ``min_share`` of a column, with its ``estimate`` and the exact ``total``.

    Estimated counts are off by at most ``error`` times the total, and no item below ``min_share - error`` is returned.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    max_results = math.ceil(1 / (min_share - error))
    # A sketch that tracks n items overcounts by less than 3/n of the total: here, half the allowed error.
    max_items_tracked = lit(max(max_results, math.ceil(6 / error)))

    items = df.filter(col(column).isNotNull()).select(
        column, (spark_partition_id() % MERGE_GROUPS).alias("group")
    )
    partial_sketches = items.groupBy("group").agg(
        call_function("approx_top_k_accumulate", col(column), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    # Group by a constant so that an empty table, which has no sketch to read, produces no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    entries = inline(
        call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    )
    estimates = merged.select(entries.alias("item", "estimate"), "total")
    return estimates.filter(col("estimate") >= (min_share - error / 2) * col("total"))

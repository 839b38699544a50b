"""Skew-resistant equi-joins for tables in which a few keys account for many of the rows.

Adaptive query execution (AQE) splits a skewed join automatically if both sides come directly from a shuffle;
use a plain ``join`` in that case. AQE cannot do so when one side is an aggregate on the join key, or for the
right side of a left join. ``lookup_join`` and ``expanding_join`` cover those two cases.
"""

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)

from quayside.operators.layout import is_broadcastable
from quayside.session import shuffle_partitions

ROWS_PER_SLICE = 20_000
SAMPLED_PER_SLICE = 100
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# Together these limit the keys that ``join_counts`` broadcasts to 32 MB.
MAX_COMMON_KEYS = 1_000_000
MAX_COMMON_KEY_BYTES = 32

JoinType = Literal["inner", "left", "left_anti"]


class HotKey(NamedTuple):
    """A skewed key value and the number of salt buckets (``slices``) to split its rows into."""

    value: object
    slices: int


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to a ``lookup`` table with one row per key.

    Spark broadcasts a small lookup table; for a large one, hot keys are detected and salted. If ``rows`` is
    expensive to compute, pass its upstream scan as ``source`` to sample the keys from that instead.
    """
    hot = (
        ()
        if is_broadcastable(lookup)
        else hot_keys(rows if source is None else source, key)
    )
    return salted_join(rows, lookup, key, how, left_hot=hot)


def distinct_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``rows`` and join them as ``lookup_join`` does, shuffling each row once rather than twice."""
    if is_broadcastable(lookup):
        return rows.distinct().join(lookup, key, how)
    is_hot = (
        _salt_bucket_count(key, hot_keys(rows if source is None else source, key)) > 1
    )
    # One repartition by the join key serves both the deduplication and the join.
    non_hot_df = rows.filter(~is_hot).repartition(key).distinct().join(lookup, key, how)
    # Hot-key rows are partitioned by all columns and joined to a broadcast of at most MAX_HOT_KEYS rows.
    hot_df = (
        rows.filter(is_hot).distinct().join(broadcast(lookup.filter(is_hot)), key, how)
    )
    return non_hot_df.unionByName(hot_df)


def expanding_join(rows: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join, salting the hot keys of ``details`` unless it can be broadcast."""
    hot = () if is_broadcastable(details) else hot_keys(details, key)
    return salted_join(rows, details, key, "left", right_hot=hot)


def join_counts(rows: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to ``counts``, their ``count`` per value of a heavily skewed string ``key``, such as a word.

    Counts for common keys are broadcast, so only the long tail is shuffled. Both inputs are read more than
    once and should be materialized.
    """
    total = counts.agg(F.sum("count")).scalar()
    # At most n keys can each account for 1/n of the rows.
    is_common = (col("count") >= total / MAX_COMMON_KEYS) & (
        octet_length(key) <= MAX_COMMON_KEY_BYTES
    )
    common_counts = broadcast(counts.filter(is_common))
    long_tail = rows.join(common_counts, key, "left_anti").join(
        counts.filter(~is_common), key
    )
    return rows.join(common_counts, key).unionByName(long_tail)


def hot_keys(
    rows: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SLICE
) -> list[HotKey]:
    """Return the keys with more than ``rows_per_slice`` rows, estimated from a sample of the key column.

    The estimate only affects partitioning; the join result is the same for any list of hot keys.
    """
    fraction = min(1.0, SAMPLED_PER_SLICE / rows_per_slice)
    samples_per_bucket = rows_per_slice * fraction
    counts = (
        rows.select(col(key).alias("value"))
        .sample(fraction, seed=1)
        .groupBy("value")
        .count()
    )
    top_keys = (
        counts.filter(col("count") > samples_per_bucket)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    max_buckets = shuffle_partitions(rows.sparkSession)
    return [
        HotKey(value, min(max_buckets, math.ceil(count / samples_per_bucket)))
        for value, count in top_keys
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    left_hot: Sequence[HotKey] = (),
    right_hot: Sequence[HotKey] = (),
) -> DataFrame:
    """Compute ``left.join(right, key, how)``, distributing hot-key rows across salt buckets.

    The other side's rows for a hot key are replicated once per bucket, so every pair still matches exactly once.
    In a left join, the keys in ``right_hot`` must exist in ``right``, which holds for the output of
    ``hot_keys(right, key)``.
    """
    if how not in get_args(JoinType) or (how == "left_anti" and right_hot):
        raise ValueError(
            f"salting these sides would change the result of a {how!r} join"
        )
    right_hot = [hot_key for hot_key in right_hot if hot_key.value is not None]
    salt_cols = []
    if left_hot:
        left, right = _add_salt(
            left, right, _salt_bucket_count(key, left_hot), "_left_slice"
        )
        salt_cols.append("_left_slice")
    if not right_hot:
        return left.join(right, [key, *salt_cols], how).drop(*salt_cols)

    right, left = _add_salt(
        right, left, _salt_bucket_count(key, right_hot), "_right_slice"
    )
    salt_cols.append("_right_slice")
    joined = left.join(right.withColumn("_matched", lit(True)), [key, *salt_cols], how)
    # Drop replicated left rows that land in an empty bucket: they match in another bucket, so are not unmatched.
    return joined.filter(
        col("_matched") | (_salt_bucket_count(key, right_hot) == 1)
    ).drop(*salt_cols, "_matched")


def _salt_bucket_count(key: str, hot: Sequence[HotKey]) -> Column:
    non_null_keys = [entry for entry in hot if entry.value is not None]
    num_buckets = when(
        col(key).isNull(),
        next((entry.slices for entry in hot if entry.value is None), 1),
    )
    if non_null_keys:
        lookup = create_map(*(lit(field) for entry in non_null_keys for field in entry))
        num_buckets = num_buckets.when(
            col(key).isin([entry.value for entry in non_null_keys]), lookup[col(key)]
        )
    return num_buckets.otherwise(1)


def _add_salt(
    skewed: DataFrame, other: DataFrame, num_buckets: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Salt by partition ID: unlike a random salt it is stable across task retries, and unlike a row hash
    # it can also separate duplicate rows.
    return (
        skewed.withColumn(salt_col, spark_partition_id() % num_buckets),
        other.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1))),
    )

"""Exact co-occurrence counts for array items, without exploding long arrays into all their pairs.

Short baskets are exploded in place, at a bounded cost per item. Long baskets go through a prefix filter
(Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006): each item
skips its ``min_support - 1`` longest baskets. Two items that share ``min_support`` baskets still co-occur in the
shortest of them, and the skipped baskets are then probed only for these candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    zeroifnull,
)

from quayside.functions.arrays import chunks
from quayside.operators.ranking import top_k_per_group
from quayside.scratch import materialize
from quayside.session import shuffle_partitions

MAX_SHORT_BASKET_SIZE = 128
ITEMS_PER_TILE = 32


def frequent_pairs(
    baskets: DataFrame, min_support: int, max_short_size: int = MAX_SHORT_BASKET_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets, with their ``support``.

    Each row of ``baskets`` is one basket, whose ``items`` column is an array of distinct, non-null items.
    """
    is_long = array_size("items") > max_short_size
    short_tiles = baskets.filter(~is_long).select(
        F.col("items").alias("left"),
        F.col("items").alias("right"),
        lit(1).alias("copies"),
    )
    if baskets.filter(is_long).isEmpty():
        return _count_pairs(short_tiles).filter(F.col("support") >= min_support)

    deduped = (
        baskets.filter(is_long)
        .groupBy(sort_array("items").alias("items"))
        .agg(count("*").alias("copies"))
    )
    long_baskets = materialize(
        deduped.withColumn("basket", monotonically_increasing_id()), "long-baskets"
    )
    basket_items = long_baskets.select(
        "basket",
        "copies",
        array_size("items").alias("size"),
        explode("items").alias("item"),
    )
    skipped = materialize(
        _longest_baskets(basket_items, min_support - 1), "skipped-baskets"
    )
    long_tiles = _build_pair_tiles(
        basket_items.join(skipped, ["basket", "item"], "left_anti"), max_short_size
    )
    candidates = materialize(
        _count_pairs(short_tiles.unionByName(long_tiles)), "candidate-pairs"
    )
    grouped = candidates.unionByName(
        _skipped_support(candidates, skipped, basket_items)
    ).groupBy("item_a", "item_b")
    return grouped.agg(F.sum("support").alias("support")).filter(
        F.col("support") >= min_support
    )


def pair_lift(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return ``frequent_pairs`` with ``lift``: observed support divided by the support expected under independence."""
    baskets = materialize(baskets.select("items"), "baskets")
    non_empty_count = baskets.agg(count_if(array_size("items") > 0)).scalar()
    # Materialize the counts so they enter each join through their own shuffle, which lets AQE split skewed items.
    counts = materialize(
        baskets.select(explode("items").alias("item")).groupBy("item").count(),
        "item-usage",
    )

    pairs = frequent_pairs(baskets, min_support)
    pairs = pairs.join(counts.toDF("item_a", "uses_a"), "item_a").join(
        counts.toDF("item_b", "uses_b"), "item_b"
    )
    lift = (
        F.col("support").cast("double")
        * non_empty_count
        / (F.col("uses_a").cast("double") * F.col("uses_b"))
    )
    return pairs.select("item_a", "item_b", "support", lift.alias("lift"))


def frequent_cross_pairs(
    df: DataFrame, key: str, left_col: str, right_col: str, min_support: int
) -> DataFrame:
    """Return item pairs across two array columns that share a row for at least ``min_support`` distinct keys.

    Rows with two long arrays are first pruned of items that occur under too few keys to qualify. The arrays are
    then split into tiles before the deduplication shuffle, so many tasks each explode a bounded piece.
    """
    tiles = (
        _prune_infrequent_items(df.select(key, left_col, right_col), min_support)
        .withColumn(left_col, explode(chunks(F.col(left_col), ITEMS_PER_TILE)))
        .withColumn(right_col, explode(chunks(F.col(right_col), ITEMS_PER_TILE)))
        .distinct()
    )
    pairs = tiles.withColumn(left_col, explode(left_col)).withColumn(
        right_col, explode(right_col)
    )
    counts = pairs.groupBy(left_col, right_col).agg(
        count_distinct(key).alias("support")
    )
    return counts.filter(F.col("support") >= min_support)


def _prune_infrequent_items(df: DataFrame, min_support: int) -> DataFrame:
    key, *array_cols = df.columns
    is_long = (
        least(*(zeroifnull(array_size(col)) for col in array_cols)) > ITEMS_PER_TILE
    )
    if df.filter(is_long).isEmpty():
        return df
    long_rows = materialize(
        df.filter(is_long).distinct().withColumn("_row", monotonically_increasing_id()),
        "lists",
    )
    pruned = long_rows.select("_row", key)
    for col in array_cols:
        key_counts = (
            df.select(key, explode(col).alias(col))
            .groupBy(col)
            .agg(count_distinct(key).alias("_keys"))
        )
        frequent_items = materialize(
            key_counts.filter(F.col("_keys") >= min_support), "frequent-items"
        )
        filtered = long_rows.select("_row", explode(col).alias(col)).join(
            frequent_items, col, "left_semi"
        )
        pruned = pruned.join(
            filtered.groupBy("_row").agg(collect_list(col).alias(col)), "_row"
        )
    return df.filter(~is_long).unionByName(pruned.drop("_row"))


def _count_pairs(tiles: DataFrame) -> DataFrame:
    pairs = tiles.withColumn("item_a", explode("left")).withColumn(
        "item_b", explode("right")
    )
    ordered_pairs = pairs.filter(F.col("item_a") < F.col("item_b"))
    return ordered_pairs.groupBy("item_a", "item_b").agg(
        F.sum("copies").alias("support")
    )


def _longest_baskets(basket_items: DataFrame, max_baskets: int) -> DataFrame:
    """Return each item's longest baskets while their cumulative ``copies`` do not exceed ``max_baskets``."""
    longest = top_k_per_group(
        basket_items, ["item"], [desc("size"), "basket"], max_baskets, "place"
    )
    running_total = F.sum("copies").over(Window.partitionBy("item").orderBy("place"))
    return (
        longest.withColumn("so_far", running_total)
        .filter(F.col("so_far") <= max_baskets)
        .select("basket", "item")
    )


def _build_pair_tiles(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Split the upper triangle of each basket's pair matrix into square tiles and repartition them across tasks."""
    items = sort_array(collect_list("item"))
    baskets = basket_items.groupBy("basket", "copies").agg(
        chunks(items, tile_size).alias("chunks")
    )
    left_chunks = baskets.select(
        "copies", "chunks", posexplode("chunks").alias("position", "left")
    )
    right_chunks = F.slice("chunks", F.col("position") + 1, array_size("chunks"))
    tiles = left_chunks.select("left", explode(right_chunks).alias("right"), "copies")
    return tiles.repartition(shuffle_partitions(basket_items.sparkSession))


def _skipped_support(
    pairs: DataFrame, skipped: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per pair and basket that contains both items but was skipped by either."""

    def build_probes(skipped_col: str, other_col: str) -> DataFrame:
        joined = pairs.join(skipped.withColumnRenamed("item", skipped_col), skipped_col)
        return joined.select(
            "item_a", "item_b", "basket", F.col(other_col).alias("item")
        )

    matches = (
        build_probes("item_a", "item_b")
        .union(build_probes("item_b", "item_a"))
        .join(basket_items, ["basket", "item"])
    )
    return (
        matches.select("item_a", "item_b", "basket", F.col("copies").alias("support"))
        .distinct()
        .drop("basket")
    )

"""Reports on recipes and their ingredients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, explode_outer, lower, trim

from quayside.functions.arrays import distinct_items
from quayside.operators.layout import repartition_small_scan
from quayside.operators.pairs import pair_lift
from quayside.sources.tables import read_table


def recipes_with_ingredient(
    spark: SparkSession, folder: str, ingredient: str = "apple"
) -> DataFrame:
    """Return recipes that contain an exact match for ``ingredient``."""
    return read_table(spark, folder, "recipes").filter(
        array_contains("ingredient_parts", ingredient)
    )


def recipe_ingredient_flag(
    spark: SparkSession, folder: str, ingredient: str = "apple"
) -> DataFrame:
    """Flag whether each recipe contains ``ingredient``; null if the array is null, or contains nulls and no match."""
    flag = array_contains("ingredient_parts", ingredient).alias(
        f"contains_{ingredient}"
    )
    return read_table(spark, folder, "recipes").select(
        "recipe_id", "ingredient_parts", flag
    )


def recipe_ingredient_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode recipes to one row per ingredient. A recipe with none yields one row with a null ingredient."""
    ingredient = explode_outer("ingredient_parts").alias("ingredient")
    return read_table(spark, folder, "recipes").select(
        "recipe_id", "recipe_name", ingredient
    )


def recipe_ingredient_pairs(
    spark: SparkSession, folder: str, min_recipes: int = 3
) -> DataFrame:
    """Find ingredient pairs that co-occur in at least ``min_recipes`` recipes, ignoring case and surrounding spaces.

    ``lift`` is the ratio of observed co-occurrence to the co-occurrence expected under independence.
    """
    items = distinct_items(
        col("ingredient_parts"), lambda ingredient: lower(trim(ingredient))
    )
    baskets = repartition_small_scan(read_table(spark, folder, "recipes")).select(
        items.alias("items")
    )
    return pair_lift(baskets, min_recipes).toDF(
        "ingredient_a", "ingredient_b", "recipe_count", "lift"
    )

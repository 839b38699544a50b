"""Reports on awarded prizes and their laureates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    transform,
)

from quayside.sources.tables import read_table

# Composite key that identifies a prize.
PRIZE_KEY = ["category", "overall_motivation", "prize_year"]


def prize_full_names(spark: SparkSession, folder: str) -> DataFrame:
    """Add laureate full names to each prize. A name is null if either part is null, as for organizations."""
    names = transform(
        "laureates",
        lambda laureate: concat(laureate["firstname"], lit(" "), laureate["surname"]),
    )
    prizes = read_table(spark, folder, "prizes").select(
        "overall_motivation", "prize_year", "category", "laureates"
    )
    return prizes.withColumn("laureates_full_name", names)


def prizes_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate prizes by key, keeping the maximum laureates array so that the result is deterministic."""
    return (
        read_table(spark, folder, "prizes")
        .groupBy(*PRIZE_KEY)
        .agg(F.max("laureates").alias("laureates"))
    )


def laureate_repeat_winners(
    spark: SparkSession, folder: str, min_prizes: int = 2
) -> DataFrame:
    """Return laureates with at least ``min_prizes`` distinct (category, year) wins, and their first and last years."""
    prize_laureates = read_table(spark, folder, "prizes").select(
        explode("laureates.id").alias("laureate_id"), "category", "prize_year"
    )
    wins = prize_laureates.filter(col("laureate_id").isNotNull()).distinct()
    laureate_stats = wins.groupBy("laureate_id").agg(
        count("*").alias("prize_count"),
        count_distinct("category").alias("category_count"),
        F.min("prize_year").alias("first_year"),
        F.max("prize_year").alias("last_year"),
    )
    return laureate_stats.filter(col("prize_count") >= min_prizes)

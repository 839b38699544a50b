"""Reports on product reviews: scores, reviewers and duplicate reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from quayside.functions.arrays import digest
from quayside.functions.json_text import json_members
from quayside.functions.parsing import (
    epoch_second,
    parse_digits,
    parse_epoch_day,
    time_at_second,
)
from quayside.operators.graph import connected_components
from quayside.operators.joins import lookup_join
from quayside.operators.sketches import approx_distinct
from quayside.operators.timelines import join_as_of
from quayside.plans.profiles import latest_profiles
from quayside.scratch import materialize
from quayside.sources.tables import read_table

LOWEST_SCORE, HIGHEST_SCORE = 1, 5

# Reviews on or after this date are held out when fitting a vocabulary or model.
TRAINING_END = "2021-07-01"

# Reviews with the same values in these columns are duplicates.
DEDUP_COLUMNS = ("user_id", "review_time", "review_text")


def valid_score() -> Column:
    """Return the review score if it is in the valid range, otherwise null."""
    return when(col("score").between(LOWEST_SCORE, HIGHEST_SCORE), col("score"))


def review_day() -> Column:
    """Return the review's UTC date, or null if its time cannot be parsed."""
    return parse_epoch_day(col("review_time"))


def written_before(cutoff_date: str) -> Column:
    """Return whether a review predates ``cutoff_date``; an unknown review date yields false, never null."""
    return coalesce(review_day() < lit(cutoff_date).cast("date"), lit(False))


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the review with the lowest ID in each duplicate group, adding ``copy_count`` and ``product_count``."""
    # Count duplicates by hash so that the text is shuffled only once, on the unique review ID.
    duplicate_groups = reviews.groupBy(digest(*DEDUP_COLUMNS).alias("review")).agg(
        F.min("review_id").alias("review_id"),
        count("*").alias("copy_count"),
        count_distinct("product_id").alias("product_count"),
    )
    return reviews.join(duplicate_groups.drop("review"), "review_id")


def duplicate_review_edges(reviews: DataFrame) -> DataFrame:
    """Build edges between products that share a duplicate review.

    Linking each product only to the review's lowest product ID gives the same connected components as all pairs.
    """
    complete_reviews = reviews.dropna(subset=[*DEDUP_COLUMNS, "product_id"])
    postings = materialize(
        complete_reviews.select(digest(*DEDUP_COLUMNS).alias("review"), "product_id"),
        "postings",
    )
    bounds = postings.groupBy("review").agg(
        F.min("product_id").alias("lowest"), F.max("product_id").alias("highest")
    )
    shared_reviews = bounds.filter(col("lowest") != col("highest"))
    return lookup_join(postings, shared_reviews, "review").select(
        "product_id", "lowest"
    )


def variant_families(reviews: DataFrame) -> DataFrame:
    """Assign each reviewed product the ``family_id`` and ``family_size`` of its duplicate-review graph component."""
    variants = connected_components(duplicate_review_edges(reviews)).toDF(
        "product_id", "family_id"
    )
    sizes = variants.groupBy("family_id").agg((count("*") + 1).alias("family_size"))
    members = lookup_join(variants, sizes, "family_id").unionByName(
        sizes.withColumn("product_id", col("family_id"))
    )
    products = (
        reviews.select("product_id").filter(col("product_id").isNotNull()).distinct()
    )
    return products.join(members, "product_id", "left").select(
        "product_id",
        coalesce("family_id", "product_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def review_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review and reviewer counts, score distribution, mean score and helpful vote share per product.

    Votes are included only if both counts can be parsed and the helpful count does not exceed the total.
    """
    helpful, votes = col("helpful"), col("votes")
    reviews = read_table(spark, folder, "reviews").withColumns(
        {
            "helpful": parse_digits(col("helpfulness_numerator"), 9),
            "votes": parse_digits(col("helpfulness_denominator"), 9),
        }
    )
    votes_valid = helpful <= votes
    scores = range(LOWEST_SCORE, HIGHEST_SCORE + 1)
    return reviews.groupBy("product_id").agg(
        count("*").alias("review_count"),
        count_distinct("user_id").alias("reviewer_count"),
        *(count_if(col("score") == score).alias(f"score_{score}") for score in scores),
        avg(valid_score()).alias("avg_score"),
        try_divide(
            F.sum(when(votes_valid, helpful)), F.sum(when(votes_valid, votes))
        ).alias("helpful_share"),
    )


def review_approx_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews and estimate distinct reviewers per product, without shuffling user IDs."""
    by_product = read_table(spark, folder, "reviews").groupBy("product_id")
    return by_product.agg(
        count("*").alias("review_count"),
        approx_distinct("user_id").alias("approx_reviewers"),
    )


def reviews_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest-ID review in each duplicate group, with the group's row count and distinct product count."""
    return deduplicate_reviews(read_table(spark, folder, "reviews")).select(
        "review_id",
        "product_id",
        "user_id",
        "score",
        "review_time",
        "review_text",
        "copy_count",
        "product_count",
    )


def product_variant_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products transitively linked by duplicate reviews into families, identified by their lowest product ID."""
    return variant_families(read_table(spark, folder, "reviews"))


def review_scores_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review and reviewer counts and mean score per 10-year age band, using each reviewer's latest profile."""
    messages = read_table(spark, folder, "profile_messages").select(
        "user_id", "sent_at", "message_id", "json_data"
    )
    ages = latest_profiles(messages).withColumn(
        "age", json_members(col("json_data"), ["age"])["age"]
    )
    age_band = (floor(parse_digits(col("age"), 3) / 10) * 10).cast("int")
    # Pre-aggregate per reviewer so that both sides of the join have one row per key.
    reviewer_totals = (
        read_table(spark, folder, "reviews")
        .groupBy("user_id")
        .agg(
            count("*").alias("reviews"),
            F.sum(valid_score()).alias("points"),
            count(valid_score()).alias("scores"),
        )
    )
    return (
        reviewer_totals.join(
            ages.select("user_id", age_band.alias("age_band")), "user_id", "left"
        )
        .groupBy("age_band")
        .agg(
            F.sum("reviews").alias("review_count"),
            count("user_id").alias("reviewer_count"),
            try_divide(F.sum("points"), F.sum("scores")).alias("avg_score"),
        )
    )


def review_profile_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each review to its author's latest profile as of the review time; the highest message ID breaks ties."""
    review_epoch_seconds = parse_digits(col("review_time"), 10).alias("second")
    reviews = read_table(spark, folder, "reviews").select(
        "review_id", "user_id", review_epoch_seconds
    )
    profile_versions = read_table(spark, folder, "profile_messages").withColumns(
        {
            "second": epoch_second(col("sent_at")),
            "version": struct("sent_at", "message_id", "json_data"),
        }
    )
    return join_as_of(reviews, profile_versions, "user_id").select(
        "review_id",
        "user_id",
        time_at_second(col("second")).alias("reviewed_at"),
        *("version.message_id", "version.sent_at", "version.json_data"),
    )

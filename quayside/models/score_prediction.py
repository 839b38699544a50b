"""Predict the score that a user will give a product, as a basis for recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from quayside.operators.joins import lookup_join
from quayside.plans.reviews import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    TRAINING_END,
    written_before,
)
from quayside.scratch import materialize
from quayside.sources.tables import read_table


def with_predicted_score(reviews_df: DataFrame, shrinkage: float) -> DataFrame:
    """Add ``predicted_score``: the global mean plus the product bias and the user bias.

    This is the baseline predictor of Koren, "Factor in the Neighbors" (2010). Each bias is the mean residual
    over the ``is_training`` rows, shrunk towards 0 as if there were ``shrinkage`` additional average reviews.
    User biases are computed after subtracting product biases. Unseen users and products have a bias of 0.
    """
    (global_mean,) = reviews_df.filter("is_training").agg(avg("score")).first()
    predicted_df = reviews_df.withColumn(
        "estimate", lit(global_mean or (LOWEST_SCORE + HIGHEST_SCORE) / 2)
    )

    bias = (F.sum(col("score") - col("estimate")) / (count("*") + shrinkage)).alias(
        "tendency"
    )
    for key_col in ("product_id", "user_id"):
        biases_df = materialize(
            predicted_df.filter("is_training").groupBy(key_col).agg(bias), "tendencies"
        )
        predicted_df = lookup_join(
            predicted_df, biases_df, key_col, "left", source=reviews_df
        )
        predicted_df = predicted_df.withColumn(
            "estimate", col("estimate") + zeroifnull("tendency")
        ).drop("tendency")

    clipped_score = least(
        greatest("estimate", lit(float(LOWEST_SCORE))), lit(float(HIGHEST_SCORE))
    )
    return predicted_df.select(
        *reviews_df.columns, clipped_score.alias("predicted_score")
    )


def review_score_prediction(
    spark: SparkSession,
    folder: str,
    training_end: str = TRAINING_END,
    shrinkage: float = 3.0,
) -> DataFrame:
    """Predict each review's score from product and user biases fitted on reviews before ``training_end``."""
    reviews_df = (
        read_table(spark, folder, "reviews")
        .filter(col("score").between(LOWEST_SCORE, HIGHEST_SCORE))
        .filter(col("user_id").isNotNull() & col("product_id").isNotNull())
        .select(
            "review_id",
            "user_id",
            "product_id",
            "score",
            written_before(training_end).alias("is_training"),
        )
    )
    return with_predicted_score(reviews_df, shrinkage).drop("user_id", "product_id")

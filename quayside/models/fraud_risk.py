"""Fraud risk scoring based on a payment's amount, hour of day and merchant category.

The model is a naive Bayes scorecard: each feature value is assigned points, and a payment's points sum to
its log odds of fraud. It is fitted in one aggregation, and stored as a small table that analysts can read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    lit,
    log,
    log2,
    upper,
    when,
    zeroifnull,
)

from quayside.operators.joins import lookup_join
from quayside.plans.cards import amount, mark_fraud, paid_at
from quayside.schemas import CARD_TRANSACTIONS
from quayside.scratch import materialize
from quayside.sinks.files import resolve_output_folder, overwrite_and_reload
from quayside.sources.tables import read_table
from quayside.storage import join_path

# The baseline is the intercept: a constant feature whose points are the overall log odds of fraud.
FEATURES = ["baseline", "amount_from", "hour", "merchant"]
# These have 1, at most 40, and 24 distinct values respectively. Merchant cardinality is unbounded.
BOUNDED_FEATURES = ("baseline", "amount_from", "hour")


def extract_payment_features(transactions_df: DataFrame) -> DataFrame:
    """Filter to transactions with an id and a parseable amount and timestamp, and add string feature columns.

    Amounts are bucketed by powers of two; refunds and very small amounts fall in the lowest bucket.
    """
    amount_bucket = F.pow(
        2, floor(log2(greatest(amount().cast("double"), lit(1.0))))
    ).cast("bigint")
    exprs = [
        lit("all"),
        amount_bucket,
        hour(paid_at()),
        coalesce(upper("transaction_segment"), lit("")),
    ]
    valid_df = transactions_df.filter(
        col("transaction_id").isNotNull() & amount().isNotNull() & paid_at().isNotNull()
    )
    return valid_df.withColumns(
        {
            feature: expr.cast("string")
            for feature, expr in zip(FEATURES, exprs, strict=True)
        }
    )


def fit_scorecard(payments_df: DataFrame) -> DataFrame:
    """Compute ``points`` per ``trait`` and ``value`` from payments with feature columns and a 0/1 ``label``.

    Each value is smoothed with a pseudocount of one fraud at the overall odds, to avoid overfitting rare values.
    """
    long_df = payments_df.unpivot("label", FEATURES, "trait", "value")
    counts_df = long_df.groupBy("trait", "value").agg(
        count("*").alias("payments"), F.sum("label").alias("frauds")
    )

    fraud_count = col("frauds")
    non_fraud_count = col("payments") - col("frauds")
    label = col("label")
    overall_odds = payments_df.agg((F.sum(label) + 1) / (F.sum(1 - label) + 1)).scalar()
    odds_ratio = (fraud_count + 1) / (non_fraud_count * overall_odds + 1)
    points = log(when(col("trait") == "baseline", overall_odds).otherwise(odds_ratio))
    return counts_df.select(
        "trait", "value", "payments", "frauds", points.alias("points")
    )


def with_risk(payments_df: DataFrame, scorecard_df: DataFrame) -> DataFrame:
    """Add ``risk`` (0 to 1) to payments with feature columns. They are shuffled only if the scorecard is large."""
    scored_df = payments_df.withColumn("log_odds", lit(0.0))
    for feature in FEATURES:
        points_df = scorecard_df.filter(col("trait") == feature).select(
            col("value").alias(feature), "points"
        )
        if feature in BOUNDED_FEATURES:
            scored_df = scored_df.join(broadcast(points_df), feature, "left")
        else:
            scored_df = lookup_join(
                scored_df, points_df, feature, "left", source=payments_df
            )
        scored_df = scored_df.withColumn(
            "log_odds", col("log_odds") + zeroifnull("points")
        ).drop("points")
    return scored_df.select(
        *payments_df.columns, (1 / (1 + exp(-col("log_odds")))).alias("risk")
    )


def fraud_risk_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    training_end: str = "2021-10-01",
) -> DataFrame:
    """Train on confirmed fraud labels before ``training_end``, and score each distinct valid transaction.

    The scorecard is saved in ``<output>/scorecard``.
    """
    labelled_df = mark_fraud(
        read_table(spark, folder, "card_transactions"),
        read_table(spark, folder, "fraud_flags"),
    )
    payments_df = extract_payment_features(labelled_df).withColumns(
        {
            "label": col("is_fraud").cast("int"),
            "is_training": paid_at() < lit(training_end).cast("timestamp_ntz"),
        }
    )
    payments_df = materialize(payments_df, "labelled-payments")
    scorecard_path = join_path(
        resolve_output_folder(spark, output, "fraud-risk"), "scorecard"
    )
    scorecard_df = overwrite_and_reload(
        fit_scorecard(payments_df.filter("is_training")), scorecard_path
    )
    return with_risk(payments_df, scorecard_df).select(
        *CARD_TRANSACTIONS.names, "label", "is_training", "risk"
    )


def fraud_risk_scores(
    spark: SparkSession, folder: str, scorecard_path: str
) -> DataFrame:
    """Score every valid transaction using a previously saved scorecard."""
    payments_df = extract_payment_features(
        read_table(spark, folder, "card_transactions")
    )
    return with_risk(payments_df, spark.read.parquet(scorecard_path)).drop(*FEATURES)

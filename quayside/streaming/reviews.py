"""Streaming aggregations over reviews. Late reviews are counted by event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, try_divide

from quayside.operators.words import explode_words
from quayside.plans.reviews import review_day, valid_score
from quayside.sinks.files import resolve_output_folder
from quayside.sources.tables import stream_table
from quayside.storage import join_path
from quayside.streaming.runner import run_stream
from quayside.streaming.tables import MergeOnReadTable

HIGHEST_LOW_SCORE = 2


def _totals_table(
    folder: str, increments_df: DataFrame, measure_columns: Sequence[str]
) -> MergeOnReadTable:
    key_columns = [
        name for name in increments_df.columns if name not in measure_columns
    ]

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in measure_columns)
        )

    return MergeOnReadTable(folder, increments_df.schema, sum_measures)


def stream_review_word_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain monthly word counts in ``<output>/word_counts``. Reviews without a valid timestamp get a null month."""
    output = resolve_output_folder(spark, output, "word-counts")
    reviews_df = stream_table(spark, folder, "reviews", max_files)
    reviews_df = reviews_df.withColumn("month_start", trunc(review_day(), "month"))
    words_df = explode_words(reviews_df, "review_text", ["month_start"]).withColumn(
        "word_count", lit(1).cast("bigint")
    )
    table = _totals_table(join_path(output, "word_counts"), words_df, ["word_count"])
    run_stream(words_df, table.merge, output, interval)
    return table.read(spark)


def stream_review_daily_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each product's daily review count, low-score count and average score in ``<output>/daily_scores``.

    The table stores the sum and count of scores instead of the average, so that late reviews merge exactly.
    """
    output = resolve_output_folder(spark, output, "daily-scores")
    measures = {
        "review_count": lit(1),
        "low_count": valid_score() <= HIGHEST_LOW_SCORE,
        "score_count": valid_score().isNotNull(),
        "score_sum": valid_score(),
    }
    reviews_df = stream_table(spark, folder, "reviews", max_files).withColumn(
        "review_day", review_day()
    )
    increments_df = reviews_df.filter(col("review_day").isNotNull()).select(
        "product_id",
        "review_day",
        trunc("review_day", "month").alias("month_start"),
        *(
            coalesce(expr.cast("bigint"), lit(0)).alias(name)
            for name, expr in measures.items()
        ),
    )
    table = _totals_table(
        join_path(output, "daily_scores"), increments_df, list(measures)
    )
    run_stream(increments_df, table.merge, output, interval)
    avg_score = try_divide("score_sum", "score_count").alias("avg_score")
    return table.read(spark).select(
        "product_id", "review_day", "review_count", "low_count", avg_score
    )

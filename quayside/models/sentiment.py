"""Bag-of-words sentiment classification for reviews."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, count, count_if, lit, when

from quayside.operators.words import with_words
from quayside.plans.reviews import TRAINING_END, written_before
from quayside.scratch import materialize
from quayside.sources.tables import read_review_texts

# Feature hashing keeps the model size fixed regardless of the vocabulary size.
NUM_HASH_FEATURES = 2**16


def with_probability(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Fit on the ``features`` and ``label`` of ``training_df``, and add the ``probability`` of label 1 to ``df``.

    If either class is missing from the training data, no model is fitted and every row gets the smoothed base rate.
    """
    num_examples, num_positives = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    # Skip standardization so that regularization penalizes rare words more than common ones.
    model = LogisticRegression(regParam=0.02, standardization=False, maxIter=15).fit(
        training_df
    )
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def review_sentiment_model(
    spark: SparkSession,
    folder: str,
    training_end: str = TRAINING_END,
    hashed_words: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Predict each review's probability of being positive, using logistic regression on hashed word counts.

    Scores 4 and 5 are label 1, scores 1 and 2 label 0. Training uses labelled reviews before ``training_end``.
    ``hashed_words`` is the number of hash buckets; increase it for larger vocabularies to limit collisions.
    """
    label = when(col("score").isin(4, 5), 1).when(col("score").isin(1, 2), 0)
    reviews_df = with_words(read_review_texts(spark, folder), "review_text")
    hashing_tf = HashingTF(
        numFeatures=hashed_words, inputCol="terms", outputCol="features"
    )
    reviews_df = hashing_tf.transform(
        reviews_df.withColumn("terms", array_remove("filtered_words", ""))
    ).select(
        "review_id",
        label.alias("label"),
        (label.isNotNull() & written_before(training_end)).alias("is_training"),
        "features",
    )
    reviews_df = materialize(reviews_df, "review-features")
    return with_probability(reviews_df, reviews_df.filter("is_training")).drop(
        "features"
    )

"""Topic modelling for reviews, using latent Dirichlet allocation over word counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    broadcast,
    col,
    explode,
    lit,
    when,
)

from quayside.models.lda import FullBatchLDA, FullBatchLDAModel
from quayside.operators.layout import estimated_bytes
from quayside.operators.vocabulary import (
    DEFAULT_VOCABULARY_SIZE,
    fit_vocabulary,
    collect_terms,
    vectorize,
)
from quayside.operators.words import with_words
from quayside.scratch import materialize, release
from quayside.sinks.files import resolve_output_folder, overwrite_and_reload
from quayside.sources.tables import read_review_texts
from quayside.storage import join_path

# Both priors are flatter than Spark's defaults, which let a few topics absorb the words common to all reviews.
CONCENTRATION = 0.5

FILE_BYTES = 64 * 1024**2

_TOPIC_WORDS_SCHEMA = pa.schema(
    {"topic": pa.int32(), "topic_words": pa.list_(pa.string())}
)


def review_topics(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topics: int = 16,
    leading_words: int = 10,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
    steps: int = 15,
) -> DataFrame:
    """Return each review's topic distribution, its dominant topic and that topic's top words.

    Training makes ``steps`` full passes over the reviews. The top words of all topics are written to
    ``<output>/topics``. A review with no in-vocabulary words gets a uniform distribution and a null topic.
    """
    reviews_df = with_words(read_review_texts(spark, folder), "review_text")
    reviews_df = materialize(
        reviews_df.select(
            "review_id", array_remove("filtered_words", "").alias("words")
        ),
        "words",
    )
    vocabulary_df = fit_vocabulary(
        reviews_df.select(explode("words").alias("word")), vocabulary_size
    )
    vocabulary_df = materialize(vocabulary_df, "vocabulary")
    vectors_df = vectorize(reviews_df, "words", vocabulary_df)
    vectors_df = vectors_df.select(
        "review_id", "features", (array_size("terms") > 0).alias("has_words")
    )
    # Each iteration waits for its slowest task, so write evenly sized files, the same number per core.
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * (
        estimated_bytes(reviews_df) // (num_cores * FILE_BYTES) + 1
    )
    vectors_df = materialize(vectors_df.repartition(num_partitions), "review-vectors")
    release(reviews_df)

    mixture = array_repeat(lit(1 / topics), topics)
    top_words = []
    if terms := collect_terms(vocabulary_df).to_pylist():
        model = _fit_lda(vectors_df.filter("has_words"), topics, steps)
        vectors_df = model.transform(vectors_df)
        mixture = when(col("has_words"), col("topicDistribution")).otherwise(mixture)
        top_words = _top_topic_words(model, terms, leading_words)
    topics_table = pa.table(
        {"topic": range(len(top_words)), "topic_words": top_words}, _TOPIC_WORDS_SCHEMA
    )
    topics_df = spark.createDataFrame(topics_table)
    topics_df = overwrite_and_reload(
        topics_df.coalesce(1),
        join_path(resolve_output_folder(spark, output, "review-topics"), "topics"),
    )

    dominant_topic = when(
        col("has_words"),
        array_position("topic_mixture", array_max("topic_mixture")) - 1,
    )
    mixtures_df = vectors_df.withColumn("topic_mixture", mixture).withColumn(
        "topic", dominant_topic.cast("int")
    )
    # The broadcast side has one row per topic.
    labelled_df = mixtures_df.join(broadcast(topics_df), "topic", "left")
    return labelled_df.select("review_id", "topic_mixture", "topic", "topic_words")


def _fit_lda(vectors_df: DataFrame, topics: int, steps: int) -> FullBatchLDAModel:
    return FullBatchLDA(
        k=topics,
        maxIter=steps,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[CONCENTRATION],
        topicConcentration=CONCENTRATION,
        optimizeDocConcentration=False,
        seed=1,
    ).fit(vectors_df)


def _top_topic_words(
    model: FullBatchLDAModel, terms: list[str], num_words: int
) -> list[list[str]]:
    """Return each topic's top words by contribution to its KL divergence from the corpus, to demote common words."""
    weights = model.topicsMatrix().toArray()
    topic_probs = weights / weights.sum(axis=0)
    corpus_probs = weights.sum(axis=1, keepdims=True) / weights.sum()
    divergence = topic_probs * np.log(topic_probs / corpus_probs)
    return [
        [terms[index] for index in np.argsort(-scores)[:num_words]]
        for scores in divergence.T
    ]

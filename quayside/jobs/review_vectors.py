"""Jobs that convert reviews to term-count vectors for use as text model features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, sort_array, unwrap_udt

from quayside.jobs.intake import ingest_csv
from quayside.operators.layout import repartition_small_scan
from quayside.operators.vocabulary import (
    DEFAULT_VOCABULARY_SIZE,
    fit_vocabulary,
    load_vocabulary,
    save_vocabulary,
    vectorize,
)
from quayside.operators.words import with_words, explode_words
from quayside.plans.reviews import TRAINING_END, written_before
from quayside.schemas import REVIEWS
from quayside.sinks.files import (
    resolve_output_folder,
    overwrite_and_reload,
    stores_result,
)
from quayside.sources.deliveries import read_csv_files
from quayside.sources.tables import read_review_texts
from quayside.storage import join_path


def _vector_entries() -> Column:
    vector = unwrap_udt("features")
    return arrays_zip(
        col("terms").alias("term"),
        vector["indices"].alias("term_index"),
        vector["values"].cast("array<bigint>").alias("term_count"),
    )


@stores_result
def review_vectorize_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files: int | None = None,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
) -> DataFrame:
    """Write each delivered review with its tokens and term-count vector as JSON Lines.

    Reviews are written to ``<output>/reviews_vectorized`` and the vocabulary to ``<output>/vocabulary``. If set,
    ``files`` is the number of review files to write. Returns the written vectors with entries sorted by term.
    """
    output = resolve_output_folder(spark, output, "review-vectors")
    reviews = repartition_small_scan(
        ingest_csv(read_csv_files(spark, folder, "reviews"), "reviews", output).select(
            *REVIEWS.names
        )
    )
    vocabulary_path = join_path(output, "vocabulary")
    save_vocabulary(
        fit_vocabulary(
            explode_words(reviews, "review_text", keep_empty=True), vocabulary_size
        ),
        vocabulary_path,
    )

    vectors = vectorize(
        with_words(reviews, "review_text"),
        "filtered_words",
        load_vocabulary(spark, vocabulary_path),
    )
    saved_vectors = overwrite_and_reload(
        vectors, join_path(output, "reviews_vectorized"), "json", files
    )
    return saved_vectors.withColumn("entries", sort_array(_vector_entries())).select(
        "review_id",
        unwrap_udt("features")["size"].alias("vocabulary_size"),
        col("entries.term").alias("terms"),
        col("entries.term_count").alias("term_counts"),
        col("entries.term_index").alias("term_indices"),
    )


def review_vectors_saved_vocabulary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    training_end: str = TRAINING_END,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
) -> DataFrame:
    """Fit and save a vocabulary on the reviews before ``training_end``, then count its terms in all reviews.

    The vocabulary is saved to ``<output>/vocabulary``, so term indices stay stable as new reviews arrive.
    """
    vocabulary_path = join_path(
        resolve_output_folder(spark, output, "review-vocabulary"), "vocabulary"
    )
    training_reviews = read_review_texts(spark, folder).filter(
        written_before(training_end)
    )
    save_vocabulary(
        fit_vocabulary(
            explode_words(training_reviews, "review_text", keep_empty=True),
            vocabulary_size,
        ),
        vocabulary_path,
    )
    return review_term_counts(spark, folder, vocabulary_path)


def review_term_counts(
    spark: SparkSession, folder: str, vocabulary_path: str
) -> DataFrame:
    """Apply a saved vocabulary and return one row per review and term, with the term's index and count."""
    reviews = with_words(read_review_texts(spark, folder), "review_text").select(
        "review_id", "filtered_words"
    )
    vectors = vectorize(
        reviews, "filtered_words", load_vocabulary(spark, vocabulary_path)
    )
    return vectors.select("review_id", inline(_vector_entries()))

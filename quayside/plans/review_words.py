"""Reports on review text: cleaning, tokenization and word frequencies. All counts exclude stop words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from quayside.operators.ranking import top_k
from quayside.operators.sketches import approx_frequent_items
from quayside.operators.word_statistics import (
    tfidf_keywords,
    top_words,
    word_frequencies,
)
from quayside.operators.words import with_words, explode_words
from quayside.plans.reviews import HIGHEST_SCORE, LOWEST_SCORE
from quayside.sources.tables import read_review_texts


def review_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Strip markup, digits, punctuation and repeated spaces from each review's text."""
    return with_words(read_review_texts(spark, folder), "review_text").select(
        "review_id", "clean_text"
    )


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each review into lowercase words in their original order, with and without stop words."""
    tokens = with_words(read_review_texts(spark, folder), "review_text")
    return tokens.select("review_id", "words", "filtered_words")


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each word's occurrences and the reviews that contain it."""
    reviews = with_words(read_review_texts(spark, folder), "review_text")
    return word_frequencies(reviews, "filtered_words").withColumnRenamed(
        "document_count", "review_count"
    )


def review_top_words(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """Return the most frequent words across all reviews."""
    words = explode_words(
        read_review_texts(spark, folder), "review_text", keep_empty=True
    )
    counts = words.groupBy("word").agg(count("*").alias("word_count"))
    return top_k(counts, [desc("word_count"), "word"], top, "word_rank").select(
        "word_rank", "word", "word_count"
    )


def review_top_words_by_score(
    spark: SparkSession, folder: str, top: int = 50
) -> DataFrame:
    """Return the most frequent words per score, with each word's share of that score's total word count."""
    reviews = read_review_texts(spark, folder).filter(
        col("score").between(LOWEST_SCORE, HIGHEST_SCORE)
    )
    return top_words(explode_words(reviews, "review_text", ["score"]), "score", top)


def review_product_keywords(
    spark: SparkSession, folder: str, top: int = 5
) -> DataFrame:
    """Return the top TF-IDF keywords per product, treating all reviews of a product as one document."""
    reviews = read_review_texts(spark, folder).filter(col("product_id").isNotNull())
    return tfidf_keywords(
        explode_words(reviews, "review_text", ["product_id"]), "product_id", top
    )


def review_approx_frequent_words(
    spark: SparkSession, folder: str, min_share: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Estimate which words make up at least ``min_share`` of all words, using sketches to avoid shuffling rare ones."""
    words = explode_words(read_review_texts(spark, folder), "review_text")
    return approx_frequent_items(words, "word", min_share, error).toDF(
        "word", "approx_count", "total_words"
    )

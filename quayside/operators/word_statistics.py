"""Word frequencies and TF-IDF keyword extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    log,
    posexplode,
    rint,
)

from quayside.operators.joins import join_counts
from quayside.operators.ranking import top_k_per_group
from quayside.scratch import materialize


def word_frequencies(documents: DataFrame, words_col: str) -> DataFrame:
    """Return the ``word_count`` and ``document_count`` of each ``word`` in the array column ``words_col``."""
    # Append each row's distinct words to its full word list, so one aggregation yields both counts without
    # shuffling a document ID.
    exploded_words = posexplode(concat(words_col, array_distinct(words_col))).alias(
        "place", "word"
    )
    words = documents.withColumn("length", array_size(words_col)).select(
        "length", exploded_words
    )
    is_occurrence = col("place") < col("length")
    return words.groupBy("word").agg(
        count_if(is_occurrence).alias("word_count"),
        count_if(~is_occurrence).alias("document_count"),
    )


def top_words(occurrences: DataFrame, by: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent ``word`` values per non-null ``by``, with their share of the group's words."""
    counts = occurrences.groupBy(by, "word").agg(count("*").alias("word_count"))
    # Both branches reuse the same shuffle, so the occurrences are computed once.
    ranked = top_k_per_group(counts, [by], [desc("word_count"), "word"], k, "word_rank")
    totals = counts.groupBy(by).agg(F.sum("word_count").alias("total"))
    share = (col("word_count") / col("total")).alias("word_share")
    return ranked.join(totals, by).select(by, "word_rank", "word", "word_count", share)


def tfidf_keywords(occurrences: DataFrame, doc_col: str, k: int) -> DataFrame:
    """Return the ``k`` values of ``word`` with the highest TF-IDF ``weight`` for each non-null ``doc_col``.

    The weight is the word's count in the document times ln((document count + 1) / (document frequency + 1)).
    """
    term_freqs = materialize(
        occurrences.groupBy(doc_col, "word").agg(count("*").alias("word_count")),
        "word-usage",
    )
    doc_freqs = materialize(term_freqs.groupBy("word").count(), "word-spread")
    num_docs = term_freqs.agg(count_distinct(doc_col)).scalar()

    idf = log((num_docs + 1) / (col("count") + 1))
    weighted = join_counts(term_freqs, doc_freqs, "word").withColumn(
        "weight", col("word_count") * idf
    )
    # Round to six decimals so that floating-point error in the logarithm does not break ties between equal weights.
    order_by = [rint(col("weight") * 1e6).desc(), "word"]
    ranked = top_k_per_group(weighted, [doc_col], order_by, k, "word_rank")
    return ranked.select(doc_col, "word_rank", "word", "word_count", "weight")

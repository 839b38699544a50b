"""Tokenize a raw text column. These transformations are stateless, so they also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr

from quayside.functions.text import NOISE_PATTERN, STOP_WORDS, clean_text, split_words

# Passing the list as a SQL string takes one JVM call instead of one per word; Spark converts it to a hash set.
STOP_WORDS_SQL = ", ".join(
    "'{}'".format(word.replace("'", "''")) for word in STOP_WORDS
)


def with_words(
    df: DataFrame, text_col: str, noise_pattern: str = NOISE_PATTERN
) -> DataFrame:
    """Add ``clean_text``, its lowercase tokens as ``words``, and ``filtered_words`` with stop words removed."""
    return (
        df.withColumn("clean_text", clean_text(col(text_col), noise_pattern))
        .withColumn("words", split_words(col("clean_text")))
        .withColumn(
            "filtered_words",
            expr(f"filter(words, word -> word NOT IN ({STOP_WORDS_SQL}))"),
        )
    )


def explode_words(
    df: DataFrame,
    text_col: str,
    keep_cols: Sequence[str] = (),
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per ``word`` occurrence, excluding stop words, with the ``keep_cols`` of its source row.

    ``keep_empty`` retains the empty token that the tokenizer yields for empty text or leading whitespace.
    """
    words = with_words(df, text_col).select(
        *keep_cols, explode_outer("words").alias("word")
    )
    words = words.filter(f"word NOT IN ({STOP_WORDS_SQL})")
    return words if keep_empty else words.filter(col("word") != "")

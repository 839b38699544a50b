"""The word reports in DuckDB SQL."""

from quayside.functions.expressions_sql import CLEAN_TEXT, FILTERED_WORDS, WORDS

WORD_ROWS = f"(SELECT review_id, product_id, score, review_time, unnest({FILTERED_WORDS}) AS word FROM reviews)"

REVIEW_TEXT_CLEAN = f"SELECT review_id, {CLEAN_TEXT} AS clean_text FROM reviews"

REVIEW_TOKENS = f"SELECT review_id, {WORDS} AS words, {FILTERED_WORDS} AS filtered_words FROM reviews"

REVIEW_WORD_COUNTS = f"""
    SELECT word, count(*) AS word_count, count(DISTINCT review_id) AS review_count FROM {WORD_ROWS} GROUP BY word
"""

REVIEW_TOP_WORDS = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS word_rank, word, count(*) AS word_count
    FROM {WORD_ROWS} GROUP BY word
    QUALIFY word_rank <= 50
"""

REVIEW_TOP_WORDS_BY_SCORE = f"""
    SELECT score, row_number() OVER (PARTITION BY score ORDER BY count(*) DESC, word) AS word_rank, word,
           count(*) AS word_count, count(*) / sum(count(*)) OVER (PARTITION BY score) AS word_share
    FROM {WORD_ROWS} WHERE word <> '' AND score BETWEEN 1 AND 5 GROUP BY score, word
    QUALIFY word_rank <= 50
"""

REVIEW_PRODUCT_KEYWORDS = f"""
    WITH usage AS (
        SELECT product_id, word, count(*) AS word_count
        FROM {WORD_ROWS} WHERE word <> '' AND product_id IS NOT NULL GROUP BY ALL
    ),
    weighted AS (
        SELECT *, word_count * ln(
            ((SELECT count(DISTINCT product_id) FROM usage) + 1) / (count(*) OVER (PARTITION BY word) + 1)
        ) AS weight
        FROM usage
    )
    SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY round(weight, 6) DESC, word) AS word_rank,
           word, word_count, weight
    FROM weighted
    QUALIFY word_rank <= 5
"""

"""DuckDB SQL equivalents of the review vectorization jobs."""

from quayside.functions.expressions_sql import FILTERED_WORDS, REVIEW_DAY
from quayside.plans.review_words_sql import WORD_ROWS
from quayside.sources.deliveries_sql import records_by_position_sql


def _vocabulary(words_table: str) -> str:
    return f"""
        SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word) - 1)::INTEGER AS term_index
        FROM {words_table} GROUP BY word QUALIFY term_index < 262144
    """


REVIEW_VECTORIZE_EXPORT = f"""
    WITH records AS MATERIALIZED (SELECT row_number() OVER () AS record, * FROM {records_by_position_sql("reviews")}),
    words AS (SELECT record, unnest({FILTERED_WORDS}) AS word FROM records),
    vocabulary AS ({_vocabulary("words")}),
    vectors AS (
        SELECT record, list(word ORDER BY word) AS terms, list(n ORDER BY word) AS term_counts,
               list(term_index ORDER BY word) AS term_indices
        FROM (SELECT record, word, count(*) AS n FROM words GROUP BY ALL) JOIN vocabulary USING (word)
        GROUP BY record
    )
    SELECT review_id, (SELECT count(*) FROM vocabulary)::INTEGER AS vocabulary_size, coalesce(terms, []) AS terms,
           coalesce(term_counts, []) AS term_counts, coalesce(term_indices, []) AS term_indices
    FROM records LEFT JOIN vectors USING (record)
"""

REVIEW_VECTORS_SAVED_VOCABULARY = f"""
    WITH words AS {WORD_ROWS},
    earlier_words AS (SELECT word FROM words WHERE {REVIEW_DAY} < DATE '2021-07-01')
    SELECT review_id, word AS term, term_index, count(*) AS term_count
    FROM words JOIN ({_vocabulary("earlier_words")}) USING (word)
    GROUP BY ALL
"""

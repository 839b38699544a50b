"""DuckDB SQL for the expected output of the review streaming jobs after all input is processed."""

from quayside.functions.expressions_sql import REVIEW_DAY, VALID_SCORE
from quayside.plans.review_words_sql import WORD_ROWS

STREAM_REVIEW_WORD_COUNTS = f"""
    SELECT date_trunc('month', {REVIEW_DAY})::DATE AS month_start, word, count(*) AS word_count
    FROM {WORD_ROWS} WHERE word <> '' GROUP BY 1, 2
"""

STREAM_REVIEW_DAILY_SCORES = f"""
    SELECT product_id, {REVIEW_DAY} AS review_day, count(*) AS review_count,
           count(*) FILTER (score IN (1, 2)) AS low_count, avg({VALID_SCORE}) AS avg_score
    FROM reviews WHERE review_day IS NOT NULL GROUP BY 1, 2
"""

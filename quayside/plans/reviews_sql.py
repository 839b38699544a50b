"""The review reports in DuckDB SQL."""

from quayside.functions.expressions_sql import VALID_SCORE, parse_digits, json_member
from quayside.plans.profiles_sql import LATEST_PROFILES

REVIEW_PRODUCT_SUMMARY = f"""
    SELECT product_id, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
           {", ".join(f"count(*) FILTER (score = {score}) AS score_{score}" for score in range(1, 6))},
           avg({VALID_SCORE}) AS avg_score,
           sum(helpful) FILTER (helpful <= votes) / nullif(sum(votes) FILTER (helpful <= votes), 0) AS helpful_share
    FROM (
        SELECT *, {parse_digits("helpfulness_numerator", 9)} AS helpful, {parse_digits("helpfulness_denominator", 9)} AS votes
        FROM reviews
    )
    GROUP BY product_id
"""

REVIEWS_DEDUPLICATED = """
    SELECT review_id, product_id, user_id, score, review_time, review_text,
           count(*) OVER copies AS copy_count, count(DISTINCT product_id) OVER copies AS product_count
    FROM reviews
    WINDOW copies AS (PARTITION BY user_id, review_time, review_text)
    QUALIFY review_id = min(review_id) OVER copies
"""

PRODUCT_VARIANT_FAMILIES = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.product_id AS here, b.product_id AS there
        FROM reviews a JOIN reviews b USING (user_id, review_time, review_text)
        WHERE a.product_id <> b.product_id
    ),
    reached(product_id, relative) AS (
        SELECT DISTINCT product_id, product_id FROM reviews WHERE product_id IS NOT NULL
        UNION
        SELECT product_id, there FROM reached JOIN links ON here = relative
    )
    SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY product_id
"""

REVIEW_SCORES_BY_AGE = f"""
    SELECT (({parse_digits("age", 3)}) // 10 * 10)::INTEGER AS age_band, count(*) AS review_count,
           count(DISTINCT user_id) AS reviewer_count, avg({VALID_SCORE}) AS avg_score
    FROM reviews
    LEFT JOIN (SELECT user_id, {json_member("json_data", "$.age")} AS age FROM {LATEST_PROFILES}) USING (user_id)
    GROUP BY 1
"""

REVIEW_PROFILE_AS_OF = f"""
    SELECT review_id, r.user_id, reviewed_at, message_id, sent_at, json_data
    FROM (SELECT *, TIMESTAMP '1970-01-01' + to_seconds({parse_digits("review_time", 10)}) AS reviewed_at FROM reviews) AS r
    LEFT JOIN profile_messages AS m ON m.user_id = r.user_id AND sent_at <= reviewed_at
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY sent_at DESC, message_id DESC) = 1
"""

"""The prize reports in DuckDB SQL."""

PRIZE_FULL_NAMES = """
    SELECT overall_motivation, prize_year, category, laureates,
           [laureate.firstname || ' ' || laureate.surname FOR laureate IN laureates] AS laureates_full_name
    FROM prizes
"""

LAUREATE_REPEAT_WINNERS = """
    SELECT laureate_id, count(*) AS prize_count, count(DISTINCT category) AS category_count,
           min(prize_year) AS first_year, max(prize_year) AS last_year
    FROM (SELECT DISTINCT laureate.id AS laureate_id, category, prize_year FROM prizes, unnest(laureates) l(laureate))
    WHERE laureate_id IS NOT NULL
    GROUP BY laureate_id
    HAVING prize_count >= 2
"""

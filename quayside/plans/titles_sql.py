"""DuckDB SQL equivalents of the catalogue reports."""

from quayside.functions.expressions_sql import list_items, parse_long_date
from quayside.schemas import TITLES

CLEAN_TITLES = "(SELECT {} FROM titles)".format(
    ", ".join(f"nullif({name}, 'null') AS {name}" for name in TITLES.names)
)

DATED_TITLES = f"(SELECT * REPLACE ({parse_long_date('date_added')} AS date_added) FROM {CLEAN_TITLES})"

TITLE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} = 'null') AS null_marker_count,
           count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
           count(DISTINCT {name}) AS distinct_count, max(length({name})) AS max_length
    FROM titles""" for name in TITLES.names)

TITLE_DATES_PARSED = f"""
    SELECT *, CASE WHEN date_added IS NOT NULL THEN 'parsed'
                   WHEN date_text IS NULL OR date_text = 'null' OR trim(date_text, ' ') = '' THEN 'missing'
                   ELSE 'rejected' END AS status
    FROM (SELECT show_id, date_added AS date_text, {parse_long_date("date_added")} AS date_added FROM titles)
"""

TITLE_COUNTRY_TYPE_PIVOT = f"""
    SELECT country, max(n) FILTER (show_type = 'Movie') AS movie, max(n) FILTER (show_type = 'TV Show') AS tv_show
    FROM (SELECT country, show_type, count(show_id) AS n FROM {CLEAN_TITLES} GROUP BY ALL)
    GROUP BY country
    ORDER BY movie NULLS FIRST
"""

TITLE_NEWEST_PER_COUNTRY = f"""
    SELECT country,
           row_number() OVER (
               PARTITION BY country ORDER BY date_added DESC, show_id NULLS LAST, title NULLS LAST
           ) AS recency_rank,
           show_id, title, date_added
    FROM (SELECT DISTINCT country, show_id, title, date_added FROM {DATED_TITLES})
    WHERE country IS NOT NULL AND date_added IS NOT NULL
    QUALIFY recency_rank <= 5
"""

TITLE_COUNTRY_SEQUENCE = f"""
    SELECT title, country, date_added,
           row_number() OVER (PARTITION BY country ORDER BY date_added NULLS FIRST, title NULLS FIRST) AS row_number
    FROM {DATED_TITLES}
"""

TITLE_MONTHLY_ADDITIONS = f"""
    SELECT *, (sum(titles_added) OVER (PARTITION BY show_type ORDER BY month_start))::BIGINT AS running_total
    FROM (
        SELECT show_type, date_trunc('month', date_added)::DATE AS month_start, count(*) AS titles_added
        FROM {DATED_TITLES} WHERE date_added IS NOT NULL GROUP BY ALL
    )
"""

TITLE_GENRES_BY_COUNTRY = f"""
    SELECT countries.name AS country, genres.name AS genre, count(DISTINCT show_id) AS title_count,
           count(DISTINCT show_id) FILTER (show_type = 'Movie') AS movie_count
    FROM {CLEAN_TITLES} t,
         unnest({list_items("t.country")}) countries(name),
         unnest({list_items("t.listed_in")}) genres(name)
    WHERE show_id IS NOT NULL
    GROUP BY 1, 2
"""

TITLE_DIRECTOR_CAST_PAIRS = f"""
    SELECT directors.name AS director, performers.name AS performer, count(DISTINCT show_id) AS title_count
    FROM {CLEAN_TITLES} t,
         unnest({list_items("t.director")}) directors(name),
         unnest({list_items("t.cast_members")}) performers(name)
    GROUP BY 1, 2
    HAVING title_count >= 2
"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""
    rank_{iteration + 1} AS (
        SELECT p.performer, count(*) AS partner_count,
               0.15 / (SELECT n FROM network) + 0.85 * sum(r.influence / r.partner_count) AS influence
        FROM partners p JOIN rank_{iteration} r ON r.performer = p.partner
        GROUP BY p.performer
    )""" for iteration in range(10))

CAST_INFLUENCE_RANK = f"""
    WITH partners AS MATERIALIZED (
        SELECT DISTINCT a.name AS performer, b.name AS partner
        FROM (SELECT {list_items("cast_members")} AS names FROM {CLEAN_TITLES}),
             unnest(names) a(name), unnest(names) b(name)
        WHERE a.name <> b.name
    ),
    network AS (SELECT count(DISTINCT performer)::DOUBLE AS n FROM partners),
    rank_0 AS (
        SELECT performer, count(*) AS partner_count, 1 / (SELECT n FROM network) AS influence
        FROM partners GROUP BY performer
    ), {_PAGERANK_ITERATION_CTES}
    SELECT * FROM rank_10
"""

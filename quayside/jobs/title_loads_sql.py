"""DuckDB SQL equivalents of the title load jobs."""

from quayside.functions.expressions_sql import parse_integer, parse_long_date
from quayside.schemas import TITLES
from quayside.sources.deliveries_sql import (
    records_by_position_sql,
    title_records_by_name_sql,
)

TITLE_CSV_TEXT_LOAD = f"""
    SELECT * EXCLUDE (arrived_at, line_number) FROM {title_records_by_name_sql([*TITLES.names, "audio_language"])}
"""

TITLE_CSV_TYPED_LOAD = f"""
    SELECT * REPLACE ({parse_long_date("date_added")} AS date_added, {parse_integer("release_year")} AS release_year)
    FROM (
        SELECT file_id, {", ".join(f"nullif({name}, 'null') AS {name}" for name in TITLES.names)}
        FROM {records_by_position_sql("titles")}
    )
"""

TITLE_FILTER_EXTRACTS = f"""
    WITH delivered AS (SELECT * EXCLUDE (file_id) FROM ({TITLE_CSV_TYPED_LOAD}))
    SELECT 'recent' AS filter_name, * FROM delivered WHERE release_year > 2020
    UNION ALL SELECT 'us_recent', * FROM delivered WHERE release_year > 2020 AND country = 'United States'
    UNION ALL SELECT 'countries', * FROM delivered WHERE country IN ('United States', 'United Kingdom', 'India')
    UNION ALL SELECT 'crime_thriller', * FROM delivered WHERE listed_in LIKE '%Crime%' OR listed_in LIKE '%Thriller%'
    UNION ALL SELECT 'added_in_range', * FROM delivered WHERE date_added BETWEEN '2021-02-01' AND '2021-03-01'
"""

TITLE_COUNTRY_REPORT = f"""
    SELECT country, count(*) AS row_count, count(show_id) AS number_of_releases,
           min(added) AS first_release_date, max(added) AS last_release_date
    FROM (SELECT *, {parse_long_date("date_added")} AS added FROM {title_records_by_name_sql(TITLES.names)})
    GROUP BY country
    ORDER BY number_of_releases DESC
"""

"""DuckDB SQL queries that reproduce the contents of the stored title tables."""

from quayside.functions.expressions_sql import parse_long_date
from quayside.plans.titles_sql import CLEAN_TITLES
from quayside.schemas import TITLES
from quayside.sources.deliveries_sql import title_records_by_name_sql

TITLE_TABLE_PUBLISH = (
    f"SELECT {', '.join(TITLES.names)} FROM {title_records_by_name_sql(TITLES.names)}"
)

TITLE_TABLE_RECREATE = f"SELECT * EXCLUDE (title) FROM {CLEAN_TITLES}"

_LATEST_RECORDS = f"""(
    {TITLE_TABLE_PUBLISH} WHERE show_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY arrived_at DESC, file_id DESC, line_number DESC) = 1
)"""

TITLE_CORRECTIONS = f"WITH winners AS MATERIALIZED {_LATEST_RECORDS}" + " UNION ".join(
    f"""
    SELECT show_id, '{name}' AS column_name, t.{name} AS stored_value, winners.{name} AS delivered_value
    FROM {CLEAN_TITLES} AS t JOIN winners USING (show_id) WHERE stored_value IS DISTINCT FROM delivered_value"""
    for name in TITLES.names
)

TITLE_TABLE_UPSERT = f"""
    WITH winners AS {_LATEST_RECORDS}
    SELECT *, 'kept' AS merge_action FROM {CLEAN_TITLES} ANTI JOIN winners USING (show_id)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN {CLEAN_TITLES} USING (show_id)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN {CLEAN_TITLES} USING (show_id)
"""

TITLE_TABLE_REWRITE = f"""
    SELECT DISTINCT *, {parse_long_date("date_added")} AS added_on
    FROM (SELECT nullif(nullif(trim(COLUMNS(*), ' '), ''), 'null') FROM titles) WHERE show_id IS NOT NULL
"""

_COLUMN_LIST = ", ".join(TITLES.names)

TITLE_TABLE_HISTORY = f"""
    WITH originals AS (SELECT DISTINCT * FROM {CLEAN_TITLES} WHERE show_id IS NOT NULL),
    sole AS (SELECT show_id, first([{_COLUMN_LIST}]) AS original FROM originals GROUP BY show_id HAVING count(*) = 1),
    records AS (
        SELECT * FROM {title_records_by_name_sql(TITLES.names)} WHERE show_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY show_id, arrived_at ORDER BY file_id DESC, line_number DESC) = 1
    ),
    changes AS (
        SELECT * FROM records LEFT JOIN sole USING (show_id)
        QUALIFY [{_COLUMN_LIST}] IS DISTINCT FROM lag([{_COLUMN_LIST}], 1, original) OVER (PARTITION BY show_id ORDER BY arrived_at)
    ),
    versions AS (
        SELECT {_COLUMN_LIST}, row_number() OVER later AS version, arrived_at AS valid_from,
               lead(arrived_at) OVER later AS valid_to
        FROM changes WINDOW later AS (PARTITION BY show_id ORDER BY arrived_at)
        UNION ALL
        SELECT *, 0, NULL, (SELECT min(arrived_at) FROM changes WHERE show_id = originals.show_id) FROM originals
    )
    SELECT *, valid_to IS NULL AS is_current FROM versions
"""

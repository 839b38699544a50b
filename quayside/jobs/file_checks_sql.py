"""DuckDB SQL equivalents of the file validation checks."""

from quayside.schemas import TABLES
from quayside.sources.deliveries_sql import CSV_FILES, JSON_FILES

_EXPECTED = " ".join(
    f"WHEN '{name}' THEN {schema.names}" for name, schema in TABLES.items()
)

CSV_HEADER_CHECK = f"""
    SELECT file_id, dataset,
           CASE WHEN header IS NULL THEN 'empty' WHEN header = expected THEN 'ok' ELSE 'mismatch' END AS status,
           [name FOR name IN expected IF header IS NULL OR NOT list_contains(header, name)] AS missing_columns,
           coalesce(len([name FOR name IN header IF NOT list_contains(expected, name)]), 0) AS extra_count,
           greatest(len(lines) - 1, 0) AS record_count
    FROM (SELECT *, CASE dataset {_EXPECTED} ELSE [] END AS expected FROM {CSV_FILES})
"""

JSON_FILE_CHECK = rf"""
    SELECT file_id, dataset,
           CASE WHEN sound THEN 'ok' WHEN regexp_full_match(file_text, '[ \t\r\n]*') THEN 'empty'
                ELSE 'corrupt' END AS status,
           if(sound, len(objects), 0) AS record_count,
           CASE WHEN status = 'corrupt' THEN file_text END AS corrupt_record
    FROM {JSON_FILES}
"""

CSV_RESENT_FILES = """
    SELECT dataset, file_name, count(*) AS arrival_count, count(DISTINCT file_text) AS version_count,
           min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
    FROM csv_files GROUP BY ALL HAVING count(*) > 1
"""

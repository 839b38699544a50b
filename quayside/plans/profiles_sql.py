"""The profile reports in DuckDB SQL."""

from quayside.functions.expressions_sql import json_member
from quayside.plans.profiles import EXAMPLE_PATHS

LATEST_PROFILES = """(
    SELECT * FROM profile_messages WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
)"""

PROFILE_JSON_FIELDS = f"""
    SELECT message_id, {json_member("json_data", "$.name")} AS name, {json_member("json_data", "$.age")} AS age
    FROM profile_messages
"""

PROFILE_JSON_PATHS = f"""
    SELECT message_id, {json_member("json_data", "$.address.city")} AS city,
           {json_member("json_data", "$.interests[0]")} AS first_interest,
           {json_member("json_data", "$.address")} AS address_json
    FROM profile_messages
"""

PROFILE_JSON_EXTRACT = " UNION ALL ".join(
    f"SELECT message_id, '{path}' AS path, {json_member('json_data', path)} AS value FROM profile_messages"
    for path in EXAMPLE_PATHS
)

PROFILE_MAP_KEYS_VALUES = """
    SELECT message_id, list_sort(map_keys(user_info)) AS extracted_keys,
           [user_info[name] FOR name IN list_sort(map_keys(user_info))] AS extracted_values
    FROM profile_messages
"""

PROFILE_LISTS_FLATTENED = """
    SELECT message_id,
           CASE WHEN len(number_lists) = list_count(number_lists) THEN flatten(number_lists) END AS numbers
    FROM profile_messages
"""

PROFILE_LISTS_COLLECTED = """
    SELECT user_id, count(number_lists) AS list_count,
           coalesce(list(number_lists ORDER BY message_id) FILTER (number_lists IS NOT NULL), []) AS collected
    FROM profile_messages GROUP BY user_id
"""

PROFILE_LISTS_PAGED = """
    SELECT user_id, (place - 1) // 1000 + 1 AS page, count(*) AS list_count,
           list(number_lists ORDER BY place) AS collected
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY message_id) AS place
        FROM profile_messages WHERE number_lists IS NOT NULL
    )
    GROUP BY 1, 2
"""

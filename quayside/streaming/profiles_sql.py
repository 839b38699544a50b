"""DuckDB SQL for the expected output of the profile streaming jobs after all input is processed."""

from quayside.functions.expressions_sql import json_member
from quayside.plans.profiles_sql import LATEST_PROFILES

STREAM_PROFILE_INGEST = f"""
    SELECT DISTINCT message_id, user_id, sent_at,
           {json_member("json_data", "$.name")} AS name, {json_member("json_data", "$.age")} AS age
    FROM profile_messages
    WHERE ({json_member("json_data", "$")}) IS NOT NULL
"""

STREAM_PROFILE_UPSERT = f"""
    SELECT user_id, message_id, sent_at, json_data, user_info['email'] AS email FROM {LATEST_PROFILES}
"""

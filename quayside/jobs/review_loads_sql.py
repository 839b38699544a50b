"""DuckDB SQL equivalent of the review load job."""

from quayside.functions.expressions_sql import parse_integer
from quayside.sources.deliveries_sql import records_by_position_sql

REVIEW_CSV_TYPED_LOAD = f"""
    SELECT r.* EXCLUDE (corrupt_record, id_number, score_number)
               REPLACE (id_number AS review_id, score_number AS score),
           corrupt_record IS NOT NULL OR (r.review_id IS NOT NULL AND id_number IS NULL)
               OR (r.score IS NOT NULL AND score_number IS NULL) AS is_malformed
    FROM (
        SELECT *, {parse_integer("review_id", "BIGINT")} AS id_number, {parse_integer("score")} AS score_number
        FROM {records_by_position_sql("reviews")}
    ) r
"""

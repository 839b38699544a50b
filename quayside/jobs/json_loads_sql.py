"""DuckDB SQL equivalents of the JSON load jobs and the article export."""

from quayside.plans.articles_sql import distinct_in_order
from quayside.sources.deliveries_sql import json_objects_sql, text_field_sql

_LAUREATE_FIELDS = ("id", "firstname", "surname", "share", "motivation")

PRIZE_LAUREATE_LOAD = f"""
    SELECT {text_field_sql("item", "category")} AS category,
           {text_field_sql("item", "overall_motivation")} AS overall_motivation,
           {", ".join(f"{text_field_sql('laureate', name)} AS {name}" for name in _LAUREATE_FIELDS)}
    FROM (SELECT item, unnest(json_extract(item, '$.laureates[*]')) AS laureate FROM {json_objects_sql("prizes")})
"""

PRIZE_TOPIC_LIST = f"""
    SELECT DISTINCT {text_field_sql("item", "category")} AS topic,
           CASE WHEN json_type(item, '$.prize_year') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(json_extract_string(item, '$.prize_year') AS DOUBLE) END AS year,
           {text_field_sql("item", "overall_motivation")} AS motivation
    FROM {json_objects_sql("prizes")}
"""

_ANSWERS = f"[a FOR a IN {distinct_in_order('q.answers')} IF a.text IS NOT NULL]"
_QUESTIONS = f"[{{id: q.id, question: q.question, answers: {_ANSWERS}}} FOR q IN p.qas]"
_PARAGRAPHS = f"""[
    {{context: p.context, qas: list_filter({_QUESTIONS}, lambda kept: len(kept.answers) > 0)}} FOR p IN paragraphs
]"""

QA_NESTED_EXPORT = f"""
    SELECT *
    FROM (SELECT title, list_filter({_PARAGRAPHS}, lambda kept: len(kept.qas) > 0) AS paragraphs FROM qa_articles)
    WHERE len(paragraphs) > 0
"""

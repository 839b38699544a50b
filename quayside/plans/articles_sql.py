"""The article reports in DuckDB SQL."""


def distinct_in_order(list_expr: str) -> str:
    """Build a SQL expression that deduplicates a list while preserving order."""
    return f"list_filter({list_expr}, lambda item, place: list_position({list_expr}, item) = place)"


QA_QUESTIONS_FLAT = f"""
    SELECT title, context, q.id AS question_id, q.question AS question_text,
           {distinct_in_order("q.answers")} AS answers, q.answers[1].text AS first_answer
    FROM (
        SELECT title, p.context, unnest(p.qas) AS q FROM (SELECT title, unnest(paragraphs) AS p FROM qa_articles)
    )
"""

QA_ANSWER_SPAN_CHECK = f"""
    SELECT title, question_id, a.answer_start, a.text AS answer_text,
           CASE WHEN context IS NULL OR a.answer_start IS NULL OR coalesce(a.text, '') = '' THEN 'incomplete'
                WHEN a.answer_start >= 0
                     AND starts_with(context[least(a.answer_start, length(context)) + 1:], a.text) THEN 'exact'
                WHEN contains(context, a.text) THEN 'elsewhere'
                ELSE 'absent' END AS status
    FROM (SELECT title, context, question_id, unnest(answers) AS a FROM ({QA_QUESTIONS_FLAT}))
    WHERE a IS NOT NULL
"""

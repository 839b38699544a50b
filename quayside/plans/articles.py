"""Reports on reading-comprehension articles with nested paragraphs, questions and annotator answers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    get,
    inline,
    length,
    substring,
    transform,
    when,
)

from quayside.sources.tables import read_table


def flatten_questions(articles: DataFrame) -> DataFrame:
    """Return one row per question, with the article title, paragraph text and distinct answers."""
    paragraphs = articles.select("title", inline("paragraphs"))
    questions = paragraphs.select(
        "title",
        "context",
        inline("qas").alias("question_id", "question_text", "answers"),
    )
    return questions.withColumn("answers", array_distinct("answers"))


def first_answer() -> Column:
    """Return the text of a flattened question's first answer, or null if it has none."""
    return get("answers", 0)["text"]


def prune_unanswered(articles: DataFrame) -> DataFrame:
    """Drop duplicate answers and answers with null text, then any question, paragraph or article left empty.

    Nested arrays are transformed within each row, which preserves order and avoids a shuffle.
    """

    def prune_nested(
        parents: Column, child_field: str, prune: Callable[[Column], Column]
    ) -> Column:
        pruned = transform(
            parents,
            lambda parent: parent.withField(child_field, prune(parent[child_field])),
        )
        return F.filter(pruned, lambda parent: array_size(parent[child_field]) > 0)

    def prune_answers(answers: Column) -> Column:
        return array_distinct(
            F.filter(answers, lambda answer: answer["text"].isNotNull())
        )

    paragraphs = prune_nested(
        col("paragraphs"),
        "qas",
        lambda qas: prune_nested(qas, "answers", prune_answers),
    )
    return articles.withColumn("paragraphs", paragraphs).filter(
        array_size("paragraphs") > 0
    )


def qa_questions_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Return every question, answered or not, with its distinct answers and the text of the first answer."""
    return flatten_questions(read_table(spark, folder, "qa_articles")).withColumn(
        "first_answer", first_answer()
    )


def qa_answer_span_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each answer occurs in its paragraph at the stated zero-based code point offset.

    The status is "exact", "elsewhere", "absent", or "incomplete" if an input is null or the answer text is empty.
    """
    questions = flatten_questions(read_table(spark, folder, "qa_articles"))
    answers = questions.select(
        "title",
        "context",
        "question_id",
        inline(array_compact("answers")).alias("answer_start", "answer_text"),
    )
    context = col("context")
    start = col("answer_start")
    text = col("answer_text")
    span = when(
        start.between(0, length(context)),
        substring(context, start.cast("int") + 1, length(text)),
    )
    status = (
        when(
            context.isNull() | start.isNull() | text.isNull() | (text == ""),
            "incomplete",
        )
        .when(span == text, "exact")
        .when(context.contains(text), "elsewhere")
        .otherwise("absent")
    )
    return answers.select("title", "question_id", start, text, status.alias("status"))

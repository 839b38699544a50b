"""Jobs that load the delivered prize and article JSON files and export cleaned articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from quayside.jobs.intake import ingest_json
from quayside.plans.articles import first_answer, flatten_questions, prune_unanswered
from quayside.plans.prizes import PRIZE_KEY
from quayside.schemas import PRIZES, QA_ARTICLES
from quayside.sinks.files import (
    resolve_output_folder,
    overwrite_and_reload,
    stores_result,
)
from quayside.sources.deliveries import read_json_files
from quayside.sources.tables import read_table
from quayside.storage import join_path


def prize_laureate_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """One row per laureate of each delivered prize. Corrupt files are kept in ``<output>/corrupt_files``."""
    output = resolve_output_folder(spark, output, "prize-load")
    prizes = ingest_json(read_json_files(spark, folder, "prizes"), PRIZES, output)
    laureates = prizes.select("category", "overall_motivation", inline("laureates"))
    return laureates.select(
        "category",
        "overall_motivation",
        "id",
        "firstname",
        "surname",
        "share",
        "motivation",
    )


def prize_topic_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the distinct delivered prizes as ``topic``, ``year`` and ``motivation``.

    Corrupt files are skipped, and quarantined in ``<output>/corrupt_files`` if ``output`` is set.
    """
    key_schema = StructType([PRIZES[name] for name in PRIZE_KEY])
    prizes = ingest_json(read_json_files(spark, folder, "prizes"), key_schema, output)
    return (
        prizes.select("category", "prize_year", "overall_motivation")
        .distinct()
        .toDF("topic", "year", "motivation")
    )


def qa_answered_questions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the delivered questions whose first answer has non-null text, with their distinct answers.

    Corrupt files are skipped, and quarantined in ``<output>/corrupt_files`` if ``output`` is set.
    """
    articles = ingest_json(
        read_json_files(spark, folder, "qa_articles"), QA_ARTICLES, output
    )
    return flatten_questions(articles).filter(first_answer().isNotNull())


@stores_result
def qa_nested_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Prune unanswered content from the articles and write them to ``<output>/articles`` as JSON Lines."""
    articles = prune_unanswered(read_table(spark, folder, "qa_articles"))
    return overwrite_and_reload(
        articles,
        join_path(resolve_output_folder(spark, output, "article-export"), "articles"),
        "json",
        files,
    )

"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, ltrim, when

from quayside.llm.jobs import MAX_REPEATS, MIX_BUDGET, SOURCE_WEIGHTS, fit_quality_model
from quayside.llm.line_dedup import remove_similar_lines
from quayside.llm.mixing import mix_sources
from quayside.llm.near_dedup import group_near_duplicates
from quayside.llm.packing import pack_documents
from quayside.llm.quality_classifier import score_quality
from quayside.llm.tables import read_corpus_table, read_documents
from quayside.llm.words import WHITE_SPACE
from quayside.scratch import materialize, release

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(
        read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        score_quality(docs.select(*COLUMNS), model)
        .filter(col("predicted") == 1)
        .select(*COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents that have no words left as a result.

    ``n_chars`` is recomputed for modified documents. Documents with null or empty text pass through unchanged.
    """
    has_removed_lines = col("n_removed") > 0
    deduped_df = remove_similar_lines(docs.select(*COLUMNS)).filter(
        ~has_removed_lines | (ltrim("text", lit(WHITE_SPACE)) != "")
    )
    return deduped_df.withColumn(
        "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    ).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group. Exact duplicates form a group, as do texts with no words."""
    return group_near_duplicates(docs.select(*COLUMNS)).filter("kept").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Copies keep their ID; texts with no words are dropped."""
    return mix_sources(docs.select(*COLUMNS), SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPEATS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including copies, and pack the token IDs into sequences. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    intermediates = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*intermediates)
        intermediates = [docs]
    return docs

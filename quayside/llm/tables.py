"""Schemas and readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.layout import repartition_small_scan
from quayside.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(corpus_dir, table_name)
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to parallelise text processing across cores."""
    return repartition_small_scan(read_corpus_table(spark, corpus_dir, "documents"))

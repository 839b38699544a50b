"""Vocabularies and word-count vectors.

A vocabulary is an ordinary table of ``term`` and ``term_index``, so it is saved and loaded like any other.
The vectors match those of Spark ML's CountVectorizer, except that ties between words are broken
deterministically and fitting never collects every partition's top words on a single node.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    from_json,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType

from quayside.operators.ranking import top_k
from quayside.schemas import TEXT, record
from quayside.scratch import materialize
from quayside.sinks.files import overwrite_folder

DEFAULT_VOCABULARY_SIZE = 262_144
MAX_BROADCAST_BYTES = 64 * 1024**2

VOCABULARY_SCHEMA = record(term=TEXT, term_index=IntegerType())
_VECTOR_SCHEMA = record(terms=ArrayType(TEXT), features=VectorUDT())


def fit_vocabulary(
    words: DataFrame, max_size: int = DEFAULT_VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``max_size`` most frequent ``word`` values, indexed from 0, breaking ties in code point order."""
    counts = words.groupBy("word").count().withColumn("octave", floor(log2("count")))
    # Derive a minimum frequency from a histogram of at most 64 log2 buckets, which keeps the
    # long tail out of the final sort.
    histogram = counts.groupBy("octave").agg(count("*").alias("words"))
    cumulative = histogram.withColumn(
        "words", F.sum("words").over(Window.orderBy(desc("octave")))
    )
    cutoff = cumulative.agg(
        coalesce(F.max(when(col("words") >= max_size, col("octave"))), lit(0))
    )

    ranked = top_k(
        counts.filter(col("octave") >= cutoff.scalar()),
        [desc("count"), "word"],
        max_size,
        "place",
    )
    return ranked.select(
        col("word").alias("term"), (col("place") - 1).cast("int").alias("term_index")
    )


def save_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Write a vocabulary, overwriting any existing one at ``path``."""
    overwrite_folder(vocabulary, path)


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved vocabulary."""
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(path)


def collect_terms(vocabulary: DataFrame) -> pa.Array:
    """Collect the terms to the driver in index order. The vocabulary must fit in memory."""
    return vocabulary.toArrow().sort_by("term_index")["term"].combine_chunks()


def vectorize(
    df: DataFrame,
    words_col: str,
    vocabulary: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``features``, a sparse vector of each row's word counts, and ``terms``, the word at each index.

    Out-of-vocabulary words are ignored. A vocabulary within ``max_broadcast_bytes`` is broadcast to avoid
    a shuffle; a larger one is joined.
    """
    vocab_size, vocab_bytes = vocabulary.agg(
        count("*"), F.sum(octet_length("term") + 8)
    ).first()
    if (vocab_bytes or 0) <= max_broadcast_bytes:
        vectors = _vectorize_with_broadcast(df, words_col, vocabulary)
    else:
        vectors = _vectorize_with_join(df, words_col, vocabulary, vocab_size)
    return vectors.select(*df.columns, "_vector.*")


def _vectorize_with_broadcast(
    df: DataFrame, words_col: str, vocabulary: DataFrame
) -> DataFrame:
    broadcast_terms = df.sparkSession.sparkContext.broadcast(collect_terms(vocabulary))

    @arrow_udf(_VECTOR_SCHEMA)
    def count_terms(word_lists: pa.Array) -> pa.Array:
        terms = broadcast_terms.value
        num_rows = len(word_lists)
        num_cols = max(len(terms), 1)
        term_indices = pc.index_in(pc.list_flatten(word_lists), value_set=terms)
        row_indices = (
            pc.list_parent_indices(word_lists)
            .filter(term_indices.is_valid())
            .to_numpy()
        )
        flat_indices, counts = np.unique(
            row_indices * num_cols + term_indices.drop_null().to_numpy(),
            return_counts=True,
        )
        offsets = pa.array(
            np.searchsorted(flat_indices, np.arange(num_rows + 1) * num_cols),
            pa.int32(),
        )
        indices = pa.array(flat_indices % num_cols, pa.int32())
        sparse_fields = {
            "type": pa.array(np.zeros(num_rows, np.int8)),
            "size": pa.array(np.full(num_rows, len(terms), np.int32)),
            "indices": pa.ListArray.from_arrays(offsets, indices),
            "values": pa.ListArray.from_arrays(offsets, counts.astype(np.float64)),
        }
        features = pa.record_batch(sparse_fields).to_struct_array()
        vectors = {
            "terms": pa.ListArray.from_arrays(offsets, terms.take(indices)),
            "features": features,
        }
        return pa.record_batch(vectors).to_struct_array()

    return df.withColumn("_vector", count_terms(words_col))


def _vectorize_with_join(
    df: DataFrame, words_col: str, vocabulary: DataFrame, vocab_size: int
) -> DataFrame:
    indexed = materialize(
        df.withColumn("_row", monotonically_increasing_id()), "numbered-rows"
    )
    counts = (
        indexed.select("_row", explode(words_col).alias("term"))
        .groupBy("_row", "term")
        .count()
    )
    entry = struct("term_index", "term", "count")
    row_terms = (
        counts.join(vocabulary, "term")
        .groupBy("_row")
        .agg(sort_array(collect_list(entry)).alias("_cells"))
    )

    def extract_field(field: str) -> Column:
        return coalesce(col("_cells")[field], array())

    # Spark SQL has no vector constructor, but it can parse a vector's JSON representation.
    features = struct(
        lit(0).alias("type"),
        lit(vocab_size).alias("size"),
        extract_field("term_index").alias("indices"),
        extract_field("count").alias("values"),
    )
    vector = from_json(
        to_json(
            struct(extract_field("term").alias("terms"), features.alias("features"))
        ),
        _VECTOR_SCHEMA,
    )
    return indexed.join(row_terms, "_row", "left").withColumn("_vector", vector)

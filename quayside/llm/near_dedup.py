"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from quayside.llm.corpus import Corpus, join_annotations
from quayside.llm.duplicates import exact_copies, near_copies
from quayside.llm.shingles import Bags, word_shingles
from quayside.llm.signatures import bag_minhash
from quayside.scratch import materialize_and_clean_up


@dataclass(frozen=True)
class BagSimilarity:
    """Weighted Jaccard similarity on multisets of word shingles: sum of min counts divided by sum of max counts."""

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    band_size: int = 6

    def parts(self, text: Column) -> Column:
        """Wrap the text in a single-element array, since documents are compared whole."""
        return array(text)

    def split(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Add a ``part`` column of zeros, treating each text as a single part."""
        return batch.append_column("part", pa.array(np.zeros(len(batch), np.int32)))

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute the BagMinHash signature of each text."""
        return bag_minhash(
            Bags.count(*word_shingles(texts, self.width)), self.bands * self.band_size
        )

    def sets(self, texts: pa.Array) -> Bags:
        """Expand the shingle multisets into sets whose Jaccard similarity equals the weighted similarity."""
        return Bags.count(*word_shingles(texts, self.width)).unrolled()


def group_near_duplicates(
    docs: DataFrame, similarity: BagSimilarity = BagSimilarity()
) -> DataFrame:
    """Add ``class_id``, the lowest ``doc_id`` in each row's cluster, and a ``kept`` flag marking the canonical row.

    A cluster is a connected component of documents that meet the similarity threshold. BagMinHash LSH generates
    candidate pairs (by default with 99.99% recall at similarity 0.8), and each match is verified exactly. Words
    are not normalized, and a text shorter than one shingle only matches texts with the same words.

    Existing columns of the same name are overwritten. Null, empty and blank texts form one cluster. Rows with
    duplicate or null ids are treated as separate documents, ordered as in ``Corpus.of``, so exactly one row per
    cluster is kept. If that row has a null id, ``class_id`` is null. Empty input returns an empty result.
    """
    corpus = Corpus.of(docs, lambda _: lit(1))
    annotations_df = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_duplicates(corpus, similarity), "duplicates"
    )
    is_canonical = col("first_key").isNull()
    output_columns = {
        "class_id": when(is_canonical, corpus.column("doc_id")).otherwise(
            col("first_id")
        ),
        "kept": is_canonical,
    }
    return corpus.restore(
        join_annotations(corpus.rows, annotations_df, "left"), output_columns
    )


def _find_duplicates(corpus: Corpus, similarity: BagSimilarity) -> DataFrame:
    """Map the ``key`` of each duplicate to the ``first_key`` and ``first_id`` of its canonical document."""
    exact_df = exact_copies(corpus.texts(), corpus.extent, similarity).select(
        "key", col("first_key").alias("original")
    )
    near_df = near_copies(corpus.texts(), corpus.extent, similarity).select(
        "key", "first_key"
    )
    # An exact duplicate inherits the cluster of its original.
    exact_df = exact_df.join(
        near_df.withColumnRenamed("key", "original"), "original", "left"
    )
    duplicates_df = (
        exact_df.select("key", coalesce("first_key", "original").alias("first_key"))
        .union(near_df)
        .distinct()
    )
    return duplicates_df.join(
        corpus.rows.select("key", corpus.column("doc_id")).toDF(
            "first_key", "first_id"
        ),
        "first_key",
    )

"""Corpus-wide removal of exact and near-duplicate lines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    replace,
    sequence,
    transform,
    when,
    zeroifnull,
)

from quayside.llm.arrays import positions_in_runs
from quayside.llm.corpus import Corpus, join_annotations
from quayside.llm.duplicates import exact_copies, near_copies
from quayside.llm.shingles import Bags, character_shingles
from quayside.llm.signatures import MinHash
from quayside.llm.words import WORD_PATTERN
from quayside.scratch import materialize_and_clean_up


class LineSimilarity:
    """Jaccard similarity between lines, computed on sets of character shingles."""

    def __init__(self, threshold: float, width: int, bands: int, band_size: int):
        self.threshold = threshold
        self.width = width
        self.bands = bands
        self.minhash = MinHash(bands * band_size)

    def parts(self, text: Column) -> Column:
        """Split a text column into an array of lines."""
        return F.split(text, "\n")

    def split(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Explode a batch of texts into one row per non-blank line."""
        lines = pc.split_pattern(batch["text"], "\n")
        row_indices = pc.list_parent_indices(lines).to_numpy()
        columns = {
            "key": batch["key"].take(row_indices),
            "part": positions_in_runs(row_indices),
            "text": lines.flatten(),
        }
        return pa.record_batch(columns).filter(
            pc.match_substring_regex(columns["text"], WORD_PATTERN)
        )

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute the MinHash signature of each line."""
        return self.minhash(*character_shingles(texts, self.width, np.uint32))

    def sets(self, texts: pa.Array) -> Bags:
        """Return the distinct shingles of each line."""
        return Bags.count(*character_shingles(texts, self.width))


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    bands: int = 28,
    band_size: int = 7,
) -> DataFrame:
    """Deduplicate lines, keeping the first of each connected component of similar lines by ``doc_id`` and position.

    Texts are split on line feeds. Two lines are similar if they are equal, or if their ``width``-character shingle
    sets have a Jaccard similarity of at least ``threshold``. MinHash LSH generates candidate pairs, and each match
    is verified exactly. With the defaults, candidate recall is 99.8% at similarity 0.8 and 99.99% at 0.85.

    Returns every row with the remaining lines as ``text``, plus ``n_lines`` (before deduplication) and
    ``n_removed``, overwriting columns of the same name. Blank lines are always kept, and a text with all its lines
    removed becomes empty. A null text stays null and has no lines; an empty text has one. Rows with duplicate or
    null ids are treated as separate documents, ordered as in ``Corpus.of``. Empty input returns an empty result.
    """
    corpus = Corpus.of(docs, _line_count)
    similarity = LineSimilarity(threshold, width, bands, band_size)

    def find_duplicate_lines() -> DataFrame:
        exact_df, near_df = (
            find(corpus.texts(), corpus.extent, similarity)
            for find in (exact_copies, near_copies)
        )
        return (
            exact_df.union(near_df)
            .groupBy("key")
            .agg(collect_set("part").alias("removed"))
        )

    annotations_df = materialize_and_clean_up(
        docs.sparkSession, find_duplicate_lines, "removed-lines"
    )
    text = corpus.column("text")
    lines = col("lines")
    removed_indices = col("removed")
    annotated_df = join_annotations(corpus.rows, annotations_df, "left").withColumn(
        "lines", explode(array(similarity.parts(text)))
    )
    retained_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), removed_indices
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: lines[index]), "\n"
    )
    output_columns = {
        "text": when(removed_indices.isNull(), text).otherwise(deduplicated_text),
        "n_lines": zeroifnull(array_size(lines)).cast("bigint"),
        "n_removed": zeroifnull(array_size(removed_indices)).cast("bigint"),
    }
    return corpus.restore(annotated_df, output_columns)


def _line_count(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n"))) + 1

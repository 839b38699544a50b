"""Document quality scoring with a k-nearest-neighbours (k-NN) classifier in a latent semantic space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from quayside.llm.batches import make_text_udf
from quayside.llm.latent_semantics import TERM_BUCKETS, LatentSpace, term_counts

ROWS_PER_BLOCK = 128
# Votes are weighted by cosine similarity raised to this power, so a few close neighbours outweigh many distant ones.
SIMILARITY_SHARPNESS = 8


@dataclass(frozen=True)
class NeighbourVote:
    """Weighted k-NN model over the latent ``vectors`` and ``labels`` of the training examples.

    ``prior`` is the fallback score for a text with no similar examples.
    """

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted mean label of each text's nearest neighbours, using exact cosine similarity."""
        vectors = self.space.embed(term_counts(texts))
        block_starts = range(0, len(vectors), ROWS_PER_BLOCK)
        return np.concatenate(
            [
                self._vote(vectors[start : start + ROWS_PER_BLOCK])
                for start in block_starts
            ]
        )

    def _vote(self, block: np.ndarray) -> np.ndarray:
        scores = np.full(len(block), self.prior)
        if k := min(self.neighbours, len(self.labels)):
            similarities = block @ self.vectors.T
            # Include all ties with the k-th neighbour so the result does not depend on example order.
            rows, cols = np.nonzero(
                similarities >= np.partition(similarities, -k)[:, [-k]] - 1e-12
            )
            weights = np.maximum(similarities[rows, cols], 0) ** SIMILARITY_SHARPNESS
            totals = np.bincount(rows, weights)
            np.divide(
                np.bincount(rows, weights * self.labels[cols]),
                totals,
                out=scores,
                where=totals > 0,
            )
        return scores.round(9)


def fit_neighbour_vote(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6_000,
    dimensions: int = 48,
    neighbours: int = 25,
) -> NeighbourVote:
    """Fit a k-NN model on at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

    Labels other than 0 and 1, and labels with no matching document, are ignored. For duplicate ids, the labels are
    averaged and a single text is used. If there are no training examples, the model scores every text as 1.
    """
    labels_df = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
    )
    texts_df = docs.select("doc_id", "text")
    sample_df = (
        labels_df.join(texts_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    train_df = texts_df.join(broadcast(sample_df), "doc_id")
    train_df = train_df.select(
        "doc_id",
        "label",
        make_text_udf(_packed_term_counts, "binary")("text").alias("counts"),
    )
    table = (
        train_df.groupBy("doc_id", "label")
        .agg(F.max("counts").alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )

    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32).reshape(
        -1, TERM_BUCKETS
    )
    space = LatentSpace.fit(counts, dimensions)
    targets = table["label"].to_numpy()
    vectors = np.concatenate(
        [
            space.embed(part)
            for part in np.array_split(counts, 1 + len(counts) // ROWS_PER_BLOCK)
        ]
    )
    return NeighbourVote(
        space,
        vectors,
        targets,
        neighbours,
        float(targets.mean()) if len(targets) else 1.0,
    )


def score_quality(
    docs: DataFrame, model: NeighbourVote, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` between 0 and 1 and a ``predicted`` label (1 if the score is at least ``threshold``, else 0).

    The score depends only on the full ``text``; null is treated as empty. Existing columns with the same names are
    overwritten. No shuffle is needed: Spark broadcasts the model with the UDF, and its size is bounded by
    ``max_examples``.
    """
    score_udf = make_text_udf(lambda texts: pa.array(model.scores(texts)), "double")
    return docs.withColumn("score", score_udf("text")).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def _packed_term_counts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in term_counts(texts).astype(np.int32)], pa.binary()
    )

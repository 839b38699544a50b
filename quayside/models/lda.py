"""Vectorized latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach, 2010).

The model and convergence criterion match Spark ML's online optimizer, whose runtime is dominated by many small updates
on one document at a time. Here each task runs vectorized inference on blocks of documents in a few large steps, and
Spark sums the task results by word. Only the model is collected to the driver: one weight per word and topic.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.clustering import LDA, _LDAParams
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt
from pyspark.sql.types import ArrayType, DoubleType

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in Spark ML: the tolerance on the mean change in a document's weights, and the gamma shape for initialization.
TOLERANCE = 1e-3
START_SHAPE = 100.0

# Quasi-Newton steps may not converge. After this many, fall back to fixed-point updates until convergence.
NEWTON_STEPS = 50

# The word weights of a block are read twice per iteration, so they should fit in the CPU cache.
BLOCK_BYTES = 2 * 1024**2


class FullBatchLDAModel(Model, _LDAParams):
    """A fitted LDA model. ``transform`` adds each document's topic distribution as an array column."""

    def __init__(self, weights: np.ndarray) -> None:
        super().__init__()
        self._weights = weights

    def vocabSize(self) -> int:
        """Return the vocabulary size."""
        return len(self._weights)

    def topicsMatrix(self) -> DenseMatrix:
        """Return the weight of each word (row) in each topic (column)."""
        return DenseMatrix(*self._weights.shape, self._weights.ravel(order="F"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        broadcast_factors = dataset.sparkSession.sparkContext.broadcast(
            _word_factors(self._weights)
        )
        prior = np.array(self.getDocConcentration())

        @arrow_udf(ArrayType(DoubleType(), containsNull=False))
        def infer_topics(vectors: pa.Array) -> pa.Array:
            weights, _ = infer(vectors, broadcast_factors.value, prior)
            offsets = pa.array(
                np.arange(len(weights) + 1) * weights.shape[1], pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, (weights / weights.sum(axis=1, keepdims=True)).ravel()
            )

        return dataset.withColumn(
            self.getTopicDistributionCol(),
            infer_topics(unwrap_udt(self.getFeaturesCol())),
        )


class FullBatchLDA(LDA):
    """LDA over sparse count vectors with fixed priors. Each iteration makes one full pass over the corpus."""

    def _fit(self, dataset: DataFrame) -> FullBatchLDAModel:
        if (
            self.getOptimizer() != "online"
            or self.getSubsamplingRate() != 1
            or self.getOptimizeDocConcentration()
        ):
            raise ValueError(
                "use optimizer='online', subsamplingRate=1.0 and optimizeDocConcentration=False"
            )
        vectors_df = dataset.select(unwrap_udt(self.getFeaturesCol()).alias("vector"))
        shape = vectors_df.first().vector.size, self.getK()
        weights = np.random.default_rng(self.getSeed() % 2**64).gamma(
            START_SHAPE, 1 / START_SHAPE, shape
        )
        for iteration in range(1, self.getMaxIter() + 1):
            counts = _expected_counts(
                vectors_df, _word_factors(weights), np.array(self.getDocConcentration())
            )
            learning_rate = (
                self.getLearningOffset() + iteration
            ) ** -self.getLearningDecay()
            weights += learning_rate * (counts + self.getTopicConcentration() - weights)
        return self._copyValues(FullBatchLDAModel(weights))


def _expected_counts(
    vectors: DataFrame, factors: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Compute the expected word-topic counts over all documents (the E-step)."""
    broadcast_factors = vectors.sparkSession.sparkContext.broadcast(factors)
    topic_cols = [f"topic_{topic}" for topic in range(factors.shape[1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(broadcast_factors.value.shape[::-1])
        for batch in batches:
            weights, ratios = infer(batch["vector"], broadcast_factors.value, prior)
            lengths, word_ids, _ = _cells(batch["vector"])
            for total, shares in zip(totals, exp_digamma(weights).T):
                np.add.at(total, word_ids, ratios * np.repeat(shares, lengths))
        seen_word_ids = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [seen_word_ids, *(total[seen_word_ids] for total in totals)],
            ["word", *topic_cols],
        )

    partials_df = vectors.mapInArrow(
        aggregate_partition,
        ", ".join(["word long", *(f"{name} double" for name in topic_cols)]),
    )
    try:
        word_ids, *sums = partials_df.groupBy("word").sum(*topic_cols).toArrow().columns
    finally:
        broadcast_factors.destroy()
    counts = np.zeros_like(factors)
    counts[word_ids.to_numpy()] = np.column_stack(sums)
    return counts * factors


def infer(
    vectors: pa.StructArray, factors: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Infer each document's topic weights and the count-to-likelihood ratio of each of its words."""
    lengths, word_ids, counts = _cells(vectors)
    starts = np.cumsum(lengths) - lengths
    weights = np.full((len(lengths), factors.shape[1]), prior)
    ratios = np.empty(len(word_ids))
    for block in _batch_by_length(lengths, BLOCK_BYTES // factors[0].nbytes):
        positions = np.arange(lengths[block].max())
        valid_mask = positions < lengths[block, None]
        # Shorter documents are padded with their first word, at a count of zero.
        indices = starts[block, None] + positions * valid_mask
        block_factors = factors.take(word_ids[indices], axis=0)
        block_counts = counts[indices] * valid_mask
        weights[block] = _infer_topic_weights(block_factors, block_counts, prior)
        ratios[indices[valid_mask]] = _ratios(
            block_factors, block_counts, exp_digamma(weights[block])
        )[valid_mask]
    return weights, ratios


def _cells(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of entries in each sparse vector, and the flattened word ids and counts."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    return (
        indices.value_lengths().to_numpy(),
        indices.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )


def _batch_by_length(lengths: np.ndarray, max_entries: int) -> Iterator[np.ndarray]:
    """Yield indices of non-empty documents, grouped by similar length. Any over ``max_entries`` is yielded alone."""
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        max_length = lengths[remaining[0]]
        candidate_lengths = lengths[remaining[: max(max_entries // max_length, 1)]]
        block, remaining = np.split(
            remaining, [np.count_nonzero(candidate_lengths >= max_length / 2)]
        )
        yield block


def _infer_topic_weights(
    factors: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer topic weights for a block of documents, checking convergence independently for each document."""
    num_docs, _, num_topics = factors.shape
    topic_counts = np.repeat(
        counts.sum(axis=1, keepdims=True) / num_topics, num_topics, axis=1
    )
    final_counts, doc_indices, active = (
        np.empty_like(topic_counts),
        np.arange(num_docs),
        np.ones(num_docs, bool),
    )
    previous = []
    for iteration in itertools.count():
        shares = exp_digamma(topic_counts + prior)
        grads = (_ratios(factors, counts, shares)[:, None] @ factors)[:, 0]
        updated = shares * grads
        converged = active & ~(
            np.einsum("ij->i", np.abs(updated - topic_counts)) > TOLERANCE * num_topics
        )
        final_counts[doc_indices[converged]] = updated[converged]
        active ^= converged
        if not active.any():
            return final_counts + prior
        # Dropping converged documents copies the block, so wait until enough have converged to justify the cost.
        if np.count_nonzero(active) < 0.8 * len(doc_indices):
            (
                factors,
                counts,
                topic_counts,
                updated,
                shares,
                grads,
                doc_indices,
                active,
                *previous,
            ) = [
                arr[active]
                for arr in (
                    factors,
                    counts,
                    topic_counts,
                    updated,
                    shares,
                    grads,
                    doc_indices,
                    active,
                    *previous,
                )
            ]
        if 0 < iteration <= NEWTON_STEPS:
            updated = _newton_step(
                topic_counts,
                updated,
                prior,
                np.log(shares / previous[0]),
                np.log(previous[1] / grads),
            )
        topic_counts, previous = updated, [shares, grads]


def _newton_step(
    topic_counts: np.ndarray,
    updated: np.ndarray,
    prior: np.ndarray,
    share_increase: np.ndarray,
    grad_decrease: np.ndarray,
) -> np.ndarray:
    """Accelerate convergence by extrapolating an update of the topic counts towards its fixed point.

    This is a quasi-Newton step in log space, which keeps the counts positive. The prior's curvature is known. The
    likelihood's is estimated from the last iteration's increase in log shares (``share_increase``) and the resulting
    decrease in log gradients (``grad_decrease``).
    """
    doc_totals = np.einsum("ij->i", updated)[:, None]
    mixture = updated / doc_totals
    grad_decrease = grad_decrease - _dot(mixture, grad_decrease)
    weighted = mixture * grad_decrease
    curvature = np.clip(
        _dot(weighted, grad_decrease)
        / np.maximum(_dot(weighted, share_increase), 1e-30),
        1e-4,
        1,
    )
    weights = topic_counts + prior
    inverse = 1 / (weights + 0.5)
    trigamma = 1 / (weights * weights) + inverse * (1 - inverse * inverse / 12)
    step_scale = 1 / (1 - np.minimum(topic_counts * trigamma, 1) * (1 - curvature))
    step = step_scale * np.log(updated / topic_counts)
    step -= step_scale * (_dot(mixture, step) / _dot(mixture, step_scale))
    extrapolated = topic_counts * np.exp(np.clip(step, -1, 1))
    return extrapolated * (doc_totals / np.einsum("ij->i", extrapolated)[:, None])


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)[:, None]


def _ratios(factors: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    return counts / (factors @ shares[:, :, None])[:, :, 0]


def _word_factors(weights: np.ndarray) -> np.ndarray:
    """Compute exp(E[log p(word | topic)]), with one row per word."""
    chunks = np.array_split(weights, 16 * weights.nbytes // BLOCK_BYTES + 1)
    return np.concatenate([exp_digamma(chunk) for chunk in chunks]) / exp_digamma(
        weights.sum(axis=0)
    )


def exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) for x > 0 to eight digits, using a series at x + 4 and the digamma recurrence."""
    shifted = values + 3.5
    inv_sq = 1 / (shifted * shifted)
    series = inv_sq * (
        1 / 24
        + inv_sq
        * (
            -7 / 960
            + inv_sq * (31 / 8064 + inv_sq * (-127 / 30720 + inv_sq * 511 / 67584))
        )
    )
    # 1/x + 1/(x+1) + 1/(x+2) + 1/(x+3), over a common denominator.
    quadratic = values * (values + 3)
    return shifted * np.exp(
        series - (4 * values + 6) * (quadratic + 1) / (quadratic * (quadratic + 2))
    )

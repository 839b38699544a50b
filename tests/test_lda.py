"""Tests that block-wise LDA matches standard variational updates and converges in far fewer iterations."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from quayside.models import lda

DOC_CONCENTRATION = np.array([0.5])
LDA_PARAMS = {
    "k": 3,
    "maxIter": 2,
    "subsamplingRate": 1.0,
    "learningOffset": 1.0,
    "docConcentration": [0.5],
    "topicConcentration": 0.5,
    "optimizeDocConcentration": False,
    "seed": 1,
}


def word_counts(num_documents: int, vocab_size: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return rng.poisson(
        rng.uniform(10, 80, (num_documents, 1)) / vocab_size,
        (num_documents, vocab_size),
    ).astype(float)


def to_sparse_vectors(counts: np.ndarray) -> pa.StructArray:
    return pa.array(
        [{"indices": np.flatnonzero(row), "values": row[row > 0]} for row in counts]
    )


def create_features_df(spark, counts: np.ndarray):
    vectors = [
        Vectors.sparse(len(row), np.flatnonzero(row), row[row > 0]) for row in counts
    ]
    return spark.createDataFrame(zip(vectors), ["features"])


def compute_reference_weights(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    weights = np.ones((len(counts), factors.shape[1]))
    for _ in range(5_000):
        doc_factors = lda.exp_digamma(weights)
        weights = (
            doc_factors * ((counts / (doc_factors @ factors.T)) @ factors)
            + DOC_CONCENTRATION
        )
    return weights


def normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def test_exp_digamma_matches_known_values():
    expected = np.array(
        [-np.pi / 2 - 3 * np.log(2), -2 * np.log(2), 0, (1 / np.arange(1, 1000)).sum()]
    )
    assert lda.exp_digamma(np.array([0.25, 0.5, 1, 1000])) == pytest.approx(
        np.exp(expected - np.euler_gamma), 1e-8
    )


@pytest.mark.parametrize("newton_steps", [lda.NEWTON_STEPS, 1])
def test_topic_distributions_match_reference_for_any_block_size(
    monkeypatch, newton_steps
):
    monkeypatch.setattr(lda, "NEWTON_STEPS", newton_steps)
    empty_doc = np.zeros(200)
    single_word_doc = np.eye(200)[0]
    repeated_word_doc = 1e6 * np.eye(200)[1]
    long_doc = np.full(200, 500)
    counts = np.vstack(
        [word_counts(40, 200), empty_doc, single_word_doc, repeated_word_doc, long_doc]
    )
    factors = np.random.default_rng(3).gamma(0.5, 1, (200, 16))
    weights, _ = lda.infer(to_sparse_vectors(counts), factors, DOC_CONCENTRATION)
    assert normalize_weights(weights) == pytest.approx(
        normalize_weights(compute_reference_weights(counts, factors)), abs=0.01
    )
    monkeypatch.setattr(lda, "BLOCK_BYTES", 1)
    assert lda.infer(to_sparse_vectors(counts)[5:], factors, DOC_CONCENTRATION)[
        0
    ] == pytest.approx(weights[5:])


def test_inference_converges_quickly_for_nearly_identical_topics(monkeypatch):
    block_sizes, original_ratios = [], lda._ratios
    monkeypatch.setattr(
        lda,
        "_ratios",
        lambda factors, *args: block_sizes.append(len(factors))
        or original_ratios(factors, *args),
    )
    lda.infer(
        to_sparse_vectors(word_counts(500, 200)),
        np.random.default_rng(3).gamma(100, 0.01, (200, 16)),
        DOC_CONCENTRATION,
    )
    assert sum(block_sizes) < 15 * 500


def test_fit_matches_online_variational_updates(spark):
    counts = word_counts(30, 40).clip(max=1)
    expected = np.random.default_rng(1).gamma(100, 0.01, (40, 3))
    for learning_rate in 2**-0.51, 3**-0.51:
        factors = lda.exp_digamma(expected) / lda.exp_digamma(expected.sum(axis=0))
        doc_factors = lda.exp_digamma(compute_reference_weights(counts, factors))
        expected = (1 - learning_rate) * expected + learning_rate * (
            factors * ((counts / (doc_factors @ factors.T)).T @ doc_factors) + 0.5
        )
    model = lda.FullBatchLDA(**LDA_PARAMS).fit(create_features_df(spark, counts))
    assert model.topicsMatrix().toArray() == pytest.approx(expected, rel=0.02)


def test_topic_distributions_match_spark_ml_given_same_topics(spark):
    features_df = create_features_df(spark, word_counts(20, 300))
    spark_model = LDA(**LDA_PARAMS, topicDistributionCol="expected").fit(features_df)
    full_batch_model = lda.FullBatchLDAModel(spark_model.topicsMatrix().toArray())
    full_batch_model.set(full_batch_model.docConcentration, [0.5])
    for row in full_batch_model.transform(spark_model.transform(features_df)).collect():
        assert row.topicDistribution == pytest.approx(row.expected.toArray(), abs=0.01)


@pytest.mark.parametrize(
    "other",
    [{"subsamplingRate": 0.5}, {"optimizeDocConcentration": True}, {"optimizer": "em"}],
)
def test_full_batch_fit_rejects_unsupported_params(spark, other):
    with pytest.raises(ValueError, match=next(iter(other))):
        lda.FullBatchLDA(**LDA_PARAMS | other).fit(
            create_features_df(spark, word_counts(2, 5))
        )


def test_pickled_inference_runs_without_importing_package():
    payload = cloudpickle.dumps(
        (
            lda.infer,
            to_sparse_vectors(word_counts(2, 5)),
            np.ones((5, 3)),
            DOC_CONCENTRATION,
        )
    )
    script = "import sys, pickle; sys.modules['quayside'] = None"
    script += (
        "; infer, *given = pickle.load(sys.stdin.buffer); print(infer(*given)[0].shape)"
    )
    assert (
        subprocess.run(
            [sys.executable, "-c", script], input=payload, capture_output=True
        ).stdout
        == b"(2, 3)\n"
    )

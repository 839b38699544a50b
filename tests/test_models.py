"""Tests that models perform well on holdout data, avoid data leakage and handle empty or degenerate training sets."""

import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from quayside.models.fraud_risk import fraud_risk_model, fraud_risk_scores
from quayside.models.score_prediction import review_score_prediction
from quayside.models.sentiment import review_sentiment_model
from quayside.models.topics import review_topics
from quayside.schemas import CARD_TRANSACTIONS
from tests.helpers import assert_rows_equal, table_rows, write_tables

EARLY, LATE = "1625097599", "1625097600"


def compute_holdout_auc(scored_df, score_col: str) -> float:
    holdout = scored_df.where("NOT is_training AND label IS NOT NULL").toPandas()
    positives = (holdout.label == 1).sum()
    negatives = (holdout.label == 0).sum()
    return (
        holdout[score_col].rank()[holdout.label == 1].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)


def write_reviews(path, columns: str, rows: list[tuple]) -> str:
    return write_tables(
        path,
        reviews=[
            {"review_id": n, **dict(zip(columns.split(), r))}
            for n, r in enumerate(rows)
        ],
    )


def test_sentiment_holdout_auc_exceeds_threshold(spark, sample):
    assert (
        compute_holdout_auc(review_sentiment_model(spark, sample), "probability") > 0.85
    )


def test_fraud_risk_holdout_auc_exceeds_threshold(spark, sample):
    assert compute_holdout_auc(fraud_risk_model(spark, sample), "risk") > 0.8


def test_score_prediction_beats_mean_baseline_on_holdout(spark, sample):
    predictions = review_score_prediction(spark, sample).toPandas()
    holdout = predictions[~predictions.is_training]
    training_mean = predictions[predictions.is_training].score.mean()
    assert np.linalg.norm(
        holdout.score - holdout.predicted_score
    ) < 0.9 * np.linalg.norm(holdout.score - training_mean)


def test_sentiment_depends_only_on_word_counts_and_training_labels(spark, tmp_path):
    training_rows = [(5, EARLY, "good tea"), (1, EARLY, "bad tea")] * 5
    holdout_rows = [
        (1, LATE, "Tea, good!"),
        (3, EARLY, "good <b>tea"),
        (2, "soon", "the good tea"),
    ] * 20
    folder = write_reviews(
        tmp_path,
        "score review_time review_text",
        [*training_rows, *holdout_rows, (None, None, None)],
    )
    rows = review_sentiment_model(spark, folder).orderBy("review_id").collect()
    labels = [(row.label, row.is_training) for row in rows[8:13]]
    assert labels == [(1, True), (0, True), (0, False), (None, False), (0, False)]
    assert {row.probability for row in rows[10:-1]} == {rows[0].probability}
    assert rows[1].probability < rows[-1].probability < rows[0].probability


def test_sentiment_ignores_whitespace_and_empty_tokens(spark, tmp_path):
    training_rows = [(5, EARLY, " good"), (1, EARLY, "bad")] * 5
    holdout_rows = [(3, LATE, text) for text in ["good", "1 good", "", " ", None]]
    folder = write_reviews(
        tmp_path, "score review_time review_text", training_rows + holdout_rows
    )
    probabilities = [
        row.probability
        for row in review_sentiment_model(spark, folder).sort("review_id").collect()
    ]
    assert (
        probabilities[-5]
        == probabilities[-4]
        > probabilities[-3]
        == probabilities[-2]
        == probabilities[-1]
    )


def test_fraud_risk_scores_each_distinct_valid_transaction(spark, awkward):
    scored_df = fraud_risk_model(spark, awkward)
    scored_df = scored_df.selectExpr(
        "transaction_id", "label", "is_training", "risk BETWEEN 0 AND 1"
    )
    labels = [
        ("t1", 1, True),
        ("t1", 1, True),
        ("t2", 0, True),
        ("t3", 0, True),
        ("t7", 1, False),
    ]
    assert_rows_equal(scored_df, [(*row, True) for row in labels])


def test_saved_scorecard_ignores_holdout_labels_and_scores_new_transactions(
    spark, tmp_path
):
    def make_transactions(
        prefix: str, timestamp: str, amount: str, segment: str | None
    ) -> list[dict]:
        return [
            dict(
                zip(
                    CARD_TRANSACTIONS.names,
                    (f"{prefix}{n}", timestamp, None, amount, segment),
                )
            )
            for n in range(5)
        ]

    fraudulent = make_transactions("r", "2021-01-01 03:00:00", "900", "BET")
    legitimate = make_transactions("s", "2021-01-01 12:00:00", "-5", None)
    holdout = make_transactions("l", "2021-10-01 00:00:00", "50", "NEW")
    flags = [
        {"transaction_id": row["transaction_id"], "fraud_flag": "1"}
        for row in fraudulent + holdout
    ]
    folder = write_tables(
        tmp_path, card_transactions=fraudulent + legitimate + holdout, fraud_flags=flags
    )
    risks = {
        row.transaction_id: row.risk
        for row in fraud_risk_model(spark, folder, folder).collect()
    }
    assert risks["s0"] < risks["l0"] == 0.5 < risks["r0"]
    assert_rows_equal(
        fraud_risk_scores(spark, folder, f"{folder}/scorecard").select(
            "transaction_id", "risk"
        ),
        risks.items(),
    )


def test_rare_merchant_segment_retains_risk_at_high_cardinality(
    spark, tmp_path, fixed_partitions
):
    segments = [*(f"M{n % 1_500}" for n in range(15_000)), *["RARE"] * 9]
    rows = [
        (f"t{n}", "2021-01-01 03:00:00", None, "9", segment)
        for n, segment in enumerate(segments)
    ]
    rows.append(("later", "2021-12-01 03:00:00", None, "9", "UNSEEN"))
    folder = write_tables(
        tmp_path,
        card_transactions=[dict(zip(CARD_TRANSACTIONS.names, row)) for row in rows],
        fraud_flags=[
            {"transaction_id": row[0], "fraud_flag": "1"}
            for row in rows
            if row[-1] == "RARE"
        ],
    )
    risks = {
        row.transaction_segment: row.risk
        for row in fraud_risk_model(spark, folder).collect()
    }
    assert risks["RARE"] > 9 * risks["UNSEEN"]


def test_cold_start_prediction_falls_back_to_mean_score(spark, tmp_path):
    valid_rows = [
        ("u", "p", 5, EARLY),
        ("v", "q", 2, EARLY),
        ("u", "p", 1, LATE),
        ("new", "new", 1, None),
    ]
    invalid_rows = [(None, "p", 5, EARLY), ("u", None, 5, EARLY), ("u", "p", 47, EARLY)]
    folder = write_reviews(
        tmp_path, "user_id product_id score review_time", valid_rows + invalid_rows
    )
    predictions = review_score_prediction(spark, folder).sort("review_id").collect()
    high_score, low_score, repeat_score, cold_start_score = (
        row.predicted_score for row in predictions
    )
    assert low_score < cold_start_score == 3.5 < high_score == repeat_score


def test_topic_model_recovers_distinct_topics(spark, tmp_path):
    rng = random.Random(1)
    topic_words = [["tea", "cup", "brew", "leaf"], ["dog", "bone", "chew", "paw"]]
    texts = [
        " ".join(rng.choices([*topic_words[n % 2], "great"], k=15)) for n in range(100)
    ] + [None]
    folder = write_reviews(tmp_path, "review_text", [(text,) for text in texts])
    *rows, empty_review = (
        review_topics(spark, folder, folder, topics=2, leading_words=4)
        .sort("review_id")
        .collect()
    )
    for row in rows:
        assert set(row.topic_words) == set(topic_words[row.review_id % 2])
        assert sum(row.topic_mixture) == pytest.approx(1)
        assert row.topic_mixture[row.topic] > 0.8
    assert empty_review == (100, [0.5, 0.5], None, None)
    assert spark.read.parquet(f"{folder}/topics").count() == 2


def test_topic_fit_uses_all_reviews_and_full_vocabulary(spark, tmp_path, monkeypatch):
    models, original_fit = [], LDA.fit
    monkeypatch.setattr(
        LDA, "fit", lambda lda, df: models.append(original_fit(lda, df)) or models[0]
    )
    words = ["zz" + "".join(letters) for letters in product(ascii_lowercase, repeat=3)][
        :6_000
    ]
    review_topics(
        spark,
        write_reviews(tmp_path, "review_text", list(zip(words))),
        topics=2,
        steps=2,
    )
    assert (models[0].vocabSize(), models[0].getSubsamplingRate()) == (6_000, 1.0)


def test_topic_fit_counts_each_review_once_per_iteration(spark, tmp_path, monkeypatch):
    models, original_fit = [], LDA.fit
    monkeypatch.setattr(
        LDA, "fit", lambda lda, df: models.append(original_fit(lda, df)) or models[0]
    )
    texts = [f"zz{letter} " * 100 for letter in ascii_lowercase]
    review_topics(
        spark,
        write_reviews(tmp_path, "review_text", list(zip(texts))),
        topics=2,
        steps=1,
    )
    initial = 2
    target = 100 + 2 * 0.5
    learning_rate = 2**-0.51
    assert models[0].topicsMatrix().toArray().sum(axis=1) == pytest.approx(
        initial + learning_rate * (target - initial), abs=0.5
    )


@pytest.mark.parametrize("model", [review_sentiment_model, review_topics])
def test_every_edge_case_review_is_scored(spark, awkward, model):
    expected = [(row["review_id"],) for row in table_rows(awkward, "reviews")]
    assert_rows_equal([row[:1] for row in model(spark, awkward).collect()], expected)


def test_single_class_training_set_predicts_base_rate(spark, tmp_path):
    folder = write_reviews(
        tmp_path, "score review_time review_text", [(5, EARLY, "good")] * 2
    )
    assert [
        row.probability for row in review_sentiment_model(spark, folder).collect()
    ] == [0.75, 0.75]


@pytest.mark.parametrize(
    "model",
    [review_sentiment_model, fraud_risk_model, review_score_prediction, review_topics],
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty).collect() == []

"""Quality filtering on text statistics: two fixed rules, then an isolation forest with a calibrated threshold."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, greatest, lit, when, xxhash64

from quayside.llm.arrays import combine, occurs_more_than, sizes_to_offsets
from quayside.llm.batches import make_text_udf
from quayside.llm.corpus import with_struct_fields
from quayside.llm.isolation_forest import IsolationForest
from quayside.llm.words import Words, window_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3
SYMBOLS = b"#*$%&|<>"
# Quantise scores to this many steps so that a bounded histogram can summarise all labelled rows.
SCORE_STEPS = 1_000
# Low-quality documents of the same type are very similar. A small subsample keeps them isolated rather than clustered.
POINTS_PER_TREE = 64
TREES = 400

STATISTICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_capitals", "n_punctuation", "n_short_words"),
)

_IS_SYMBOL = np.array([byte in SYMBOLS for byte in range(256)])
_IS_CAPITAL = np.array([bytes([byte]).isupper() for byte in range(256)])
_IS_PUNCTUATION = np.array(
    [0x20 < byte < 0x7F and not chr(byte).isalnum() for byte in range(256)]
)


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full ``text``, overwriting any with the same names.

    They count words; code points in words; ``SYMBOLS``; non-blank lines that duplicate an earlier line; words in a
    trigram that occurs more than once in the text; ASCII capitals and punctuation; and words of up to three bytes
    that do not start with punctuation (mostly function words in many languages). All counts are 0 for null text.
    """
    return with_struct_fields(
        docs,
        make_text_udf(
            _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
        )("text"),
    )


def fails_base_rules() -> Column:
    """Return a predicate that is true for documents that are too short or too repetitive."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


@dataclass(frozen=True)
class AnomalyRule:
    """Rejects documents whose anomaly score is above ``threshold``. Without a forest, every score is 0."""

    forest: IsolationForest | None
    threshold: float = 1.0

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label_col: str = "quality",
        max_examples: int = 20_000,
    ) -> "AnomalyRule":
        """Fit on rows with the statistics columns and a label of 1 (good) or 0 (bad). Other labels are ignored.

        Only rows that pass the base rules are used. The forest is trained unsupervised on at most ``max_examples``
        of them, sampled by hash. The threshold minimises misclassifications over all of them, not just the sample.
        """
        train_df = labelled_df.filter(col(label_col).isin(0, 1) & ~fails_base_rules())
        sample = (
            train_df.select(_features().alias("point"))
            .orderBy(xxhash64("point"))
            .limit(max_examples)
            .toArrow()
        )
        if len(sample) < 2:
            return cls(None)
        rule = cls(
            IsolationForest.fit(
                _to_matrix(sample["point"].combine_chunks()), TREES, POINTS_PER_TREE
            )
        )
        good_minus_bad = F.sum(when(col(label_col) == 1, 1).otherwise(-1))
        histogram = (
            train_df.select(rule.score().alias("score"), label_col)
            .groupBy("score")
            .agg(good_minus_bad)
            .collect()
        )
        return cls(rule.forest, _best_threshold(*np.array(sorted(histogram)).T))

    def score(self) -> Column:
        """Return an expression that computes the anomaly score from the statistics columns."""
        if (forest := self.forest) is None:
            return lit(0.0)

        @arrow_udf("double")
        def anomaly_score_udf(features: pa.Array) -> pa.Array:
            return pa.array(
                np.rint(forest.score(_to_matrix(features)) * SCORE_STEPS) / SCORE_STEPS
            )

        return anomaly_score_udf(_features())

    def apply(self, stats_df: DataFrame) -> DataFrame:
        """Add the ``base_failed``, ``anomaly_score`` and ``kept`` columns, overwriting any with the same names.

        Null and empty texts fail the base rules. Identical texts get identical results, and no id is required.
        """
        scored_df = stats_df.withColumns(
            {"base_failed": fails_base_rules(), "anomaly_score": self.score()}
        )
        return scored_df.withColumn(
            "kept", ~col("base_failed") & (col("anomaly_score") <= self.threshold)
        )


def _best_threshold(scores: np.ndarray, good_minus_bad: np.ndarray) -> float:
    """Return the threshold with the fewest errors, midway between the last accepted score and the next.

    Ties go to the threshold that keeps the most rows.
    """
    gains = np.cumsum(good_minus_bad)
    best_idx = len(gains) - 1 - int(gains[::-1].argmax())
    return (
        1.0
        if best_idx == len(scores) - 1
        else float(scores[best_idx : best_idx + 2].mean())
    )


def _features() -> Column:
    """Build the feature vector from ratios of the statistics, so length alone does not make a text anomalous.

    Repetition is left to the base rule: a small amount is common in good texts, and deduplication removes it.
    """
    ratios = {
        "n_words": ("word_chars", "n_short_words", "n_symbols"),
        "word_chars": ("n_capitals", "n_punctuation"),
    }
    return array(
        *(
            col(name) / greatest(denom, lit(1))
            for denom, names in ratios.items()
            for name in names
        )
    )


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    word_bytes = words.ends - words.starts

    def count_matching_bytes(lookup_table: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(lookup_table.take(words.data)), words.text_offsets
            )
        )

    def sum_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[words.offsets])

    whitespace_counts = pc.binary_length(texts).to_numpy() - sum_over_words(word_bytes)
    doc_lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    statistics = {
        "n_words": words.counts(),
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": count_matching_bytes(_IS_SYMBOL),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in doc_lines],
        "n_repeat_words": sum_over_words(_in_repeated_window(words)),
        "n_capitals": count_matching_bytes(_IS_CAPITAL),
        "n_punctuation": count_matching_bytes(_IS_PUNCTUATION),
        "n_short_words": sum_over_words(
            (word_bytes <= SHORT_WORD_BYTES)
            & ~_IS_PUNCTUATION[words.data[words.starts]]
        ),
    }
    return pa.record_batch(statistics).to_struct_array()


def _in_repeated_window(words: Words) -> np.ndarray:
    doc_idx, starts = words.windows(REPEAT_WINDOW)
    dup_starts = starts[
        occurs_more_than(
            combine(window_hashes(words.hashes(), REPEAT_WINDOW)[starts], doc_idx), 1
        )
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[dup_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated

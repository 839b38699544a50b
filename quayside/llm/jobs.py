"""Jobs that apply each corpus operator to a full table in a folder and return a summary row per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from quayside.llm.identifiers import IDENTIFIER_KINDS
from quayside.llm.line_dedup import remove_similar_lines
from quayside.llm.mixing import plan_mix
from quayside.llm.near_dedup import BagSimilarity, group_near_duplicates
from quayside.llm.nearest_neighbours import nearest_neighbours
from quayside.llm.packing import pack_documents
from quayside.llm.quality_classifier import (
    NeighbourVote,
    fit_neighbour_vote,
    score_quality,
)
from quayside.llm.quality_rules import AnomalyRule, with_rule_statistics
from quayside.llm.sanitisation import sanitise
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.tables import read_corpus_table, read_documents
from quayside.llm.url_filter import Rule, UrlModel, classify_urls, label_by_rules
from quayside.scratch import materialize

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def personal_data(
    spark: SparkSession, folder: str, threshold: float = 0.95, min_texts: int = 3
) -> DataFrame:
    """Find each document's identifiers and the terms that disclose them.

    A term is flagged if it discloses at least ``threshold`` of an entity's information content and co-occurs with
    the entity in at least ``min_texts`` distinct texts.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(
        read_documents(spark, folder).select("doc_id", "text"), threshold, min_texts
    ).select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def similar_lines(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines and return each document's remaining text."""
    deduplicated = remove_similar_lines(
        read_documents(spark, folder).select("doc_id", "text"), threshold
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def embedding_neighbours(
    spark: SparkSession,
    folder: str,
    top: int = 20,
    recall: float = 0.96,
    every: int = 20,
) -> DataFrame:
    """Find the nearest neighbours by inner product for each embedding whose id is a multiple of ``every``."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % every == 0), top, recall
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's rule statistics and mark it as kept unless it fails a rule or is an anomaly."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    statistics = materialize(with_rule_statistics(docs).drop("text"), "rule-statistics")
    rule = AnomalyRule.fit(
        statistics.join(read_corpus_table(spark, folder, "labels"), "doc_id")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rule.apply(statistics).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> NeighbourVote:
    """Train the quality classifier on the labels that are not held out."""
    return fit_neighbour_vote(docs, labels.filter(~is_held_out()))


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score the quality of every document by the labels of its nearest neighbours."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = score_quality(
        docs,
        fit_quality_model(docs, read_corpus_table(spark, folder, "labels")),
        threshold,
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents and mark the first in each cluster as kept."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return group_near_duplicates(docs, BagSimilarity(threshold)).drop("text")


def packed_pieces(
    spark: SparkSession, folder: str, window: int = 1024, tokenizer: str | None = None
) -> DataFrame:
    """Pack tokenized documents into sequences and return each chunk's position and token id checksum."""
    return pack_documents(
        read_documents(spark, folder), window, tokenizer, keep_ids=False
    )


def source_mix(
    spark: SparkSession,
    folder: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Mix sources to target weights and return the number of words sampled from each document.

    Weights are assigned round-robin to sources sorted by name. ``budget`` is a multiple of the total word count.
    """
    plan = plan_mix(read_documents(spark, folder), weights, budget, max_repeats)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, folder: str, window: int = 20) -> DataFrame:
    """Remove duplicates of earlier passages and return each document's word counts and remaining text digest."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, folder).select("doc_id", "text"), window
    )
    # Most separators are already a single space, so the pattern skips those.
    normalised = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(normalised, 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to a model trained on the URLs that match a rule."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    model = UrlModel.fit(label_by_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")

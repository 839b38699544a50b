"""URL filtering with allow/block rules, falling back to gradient-boosted trees on lexical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.corpus import unwrap_row, wrap_row
from quayside.scratch import materialize, release

# Pseudocount used to smooth each suffix's block rate towards the overall block rate.
SUFFIX_PRIOR = 10


class Rule(NamedTuple):
    """An allow/block rule matching URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if missing."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest match, or null if none. Block rules win ties."""
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, result)
    return best_match


def label_by_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Derive training labels from a rule list: each ``url`` that matches a rule, with its ``blocked`` flag."""
    verdict = longest_matching_rule(url_host(col("url")), url_path(col("url")), rules)[
        "verdict"
    ]
    return pages_df.select("url", (verdict == "block").alias("blocked")).dropna()


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted URL classifier and its suffix statistics. ``trees`` is None if all labels were equal."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 100_000,
        rounds: int = 12,
        max_depth: int = 4,
    ) -> "UrlModel":
        """Train on at most ``max_examples`` distinct (``url``, ``blocked``) pairs, sampled by hash.

        Rows with a null in either column are ignored.
        """
        sample_df = (
            labelled_df.select("url", col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        sample_df = materialize(
            sample_df.orderBy(xxhash64("url"), "url", "label").limit(max_examples),
            "url-examples",
        )
        block_rate = sample_df.agg(avg("label")).first()[0] or 0.0
        suffix_keys = array(*_suffix_hashes(url_host(col("url")), url_path(col("url"))))
        exploded_df = sample_df.select("label", explode(suffix_keys).alias("suffix"))
        suffixes_df = exploded_df.groupBy("suffix").agg(
            count("*").alias("seen"), F.sum("label").alias("blocked")
        )
        suffixes_df = materialize(suffixes_df, "url-suffixes")
        gbt_model = None
        if 0 < block_rate < 1:
            training_df = materialize(
                _with_features(sample_df, suffixes_df, block_rate).drop("url"),
                "url-features",
            )
            gbt_model = GBTClassifier(
                maxIter=rounds, maxDepth=max_depth, stepSize=0.3, seed=0
            ).fit(training_df)
            release(training_df)
        release(sample_df)
        return cls(gbt_model, suffixes_df, block_rate)

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add ``block_score``, the predicted probability that each ``url`` should be blocked."""
        if self.trees is None:
            return urls_df.withColumn("block_score", lit(self.blocked_share))
        scored_df = self.trees.transform(
            _with_features(urls_df, self.suffixes, self.blocked_share)
        )
        return scored_df.select(
            *urls_df.columns, vector_to_array("probability")[1].alias("block_score")
        )


def classify_urls(
    pages_df: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, a ``verdict`` and the model's ``block_score`` to every row.

    A URL that matches no rule is blocked if its score exceeds ``threshold``. A null ``url``, or one without
    ``://``, has an empty host and path and falls back to the model. Identical URLs get the same verdict.
    Existing columns with the same names are overwritten, and the input is not shuffled.
    """
    urls_df = wrap_row(pages_df, url=coalesce("url", lit("")))
    urls_df = model.score(urls_df).withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    urls_df = urls_df.withColumn(
        "ruled", longest_matching_rule(col("host"), col("path"), rules)
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    output_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("ruled.rule"),
        "verdict": coalesce("ruled.verdict", model_verdict),
        "block_score": col("block_score"),
    }
    return unwrap_row(urls_df, output_cols)


def _suffix_hashes(host: Column, path: Column) -> list[Column]:
    """Hash the top-level domain, the domain (last two host labels), and the domain plus the first path segment."""
    domain = substring_index(host, ".", -2)
    suffixes = (
        substring_index(host, ".", -1),
        domain,
        concat(domain, substring_index(path, "/", 2)),
    )
    return [xxhash64(lit(level), suffix) for level, suffix in enumerate(suffixes)]


def _with_features(
    urls_df: DataFrame, suffixes_df: DataFrame, block_rate: float
) -> DataFrame:
    url = col("url")
    host = col("host")
    path = col("path")
    enriched_df = urls_df.withColumns({"host": url_host(url), "path": url_path(url)})
    features = list(lexical_features(url, host, path).values())
    for level, suffix_hash in enumerate(_suffix_hashes(host, path)):
        join_key, total, blocked = col_names = [
            f"{name}_{level}" for name in suffixes_df.columns
        ]
        # Small enough to broadcast: three numbers per suffix, and at most three suffixes per training example.
        enriched_df = enriched_df.join(
            broadcast(suffixes_df.toDF(*col_names)),
            suffix_hash == col(join_key),
            "left",
        )
        total = zeroifnull(total)
        blocked = zeroifnull(blocked)
        features += [
            total,
            (blocked + SUFFIX_PRIOR * block_rate) / (total + SUFFIX_PRIOR),
        ]
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return enriched_df.select(*urls_df.columns, vector.alias("features"))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the lexical features of a URL, keyed by name. All are non-null."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "host_hyphens": count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "suffix_length": length(substring_index(host, ".", -1)),
        "extension_length": length(regexp_extract(path, r"\.([^./]*+)$", 1)),
    }


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""
    distinct_chars = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probabilities = transform(
        distinct_chars, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(
        probabilities, lit(0.0), lambda acc, p: acc - zeroifnull(p * log2(p))
    )

"""Test URL parsing and rules on known examples, and the model on held-out URLs. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from quayside.llm.jobs import URL_RULES, url_verdicts
from quayside.llm.url_filter import (
    UrlModel,
    classify_urls,
    label_by_rules,
    lexical_features,
    url_host,
    url_path,
)
from tests.helpers import assert_rows_equal, table_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)

EXAMPLES = {
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
    "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "ftp://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
    "://a.com/fr/http://b.com/de/": (
        "a.com",
        "/fr/http://b.com/de/",
        "com/fr/",
        "allow",
    ),
    "http://example.org?q=/es/": ("example.org", "", None, None),
    "http://É.org:80/": ("É.org:80", "/", None, None),
    "http://a.net/" + "é" * 50_000: ("a.net", "/" + "é" * 50_000, None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_longest_matching_rule_takes_precedence_and_unmatched_urls_are_classified(
    spark,
):
    pages = spark.createDataFrame(
        [(url, "old") for url in EXAMPLES] * 2, "url string, host string"
    )
    pages = with_clashing_columns(pages)
    rows = classify_urls(
        pages, URL_RULES, UrlModel.fit(label_by_rules(pages, URL_RULES), rounds=2)
    ).collect()
    actual = [
        (row.url, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in rows
    ]
    assert_rows_equal(
        actual, [(url, *expected) for url, expected in EXAMPLES.items()] * 2
    )
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert_clashing_columns_preserved(rows)


def test_lexical_features_for_single_url(spark):
    url = lit("http://aa-1.bb.c/x/22.html?p=1&q=%20#r&s")
    features = lexical_features(url, url_host(url), url_path(url))
    row = (
        spark.range(1)
        .select(*(value.alias(name) for name, value in features.items()))
        .first()
    )
    assert (
        row.length,
        row.host_depth,
        row.path_depth,
        row.parameters,
        row.extension_length,
    ) == (40, 3, 2, 2, 4)
    assert row.digit_ratio == 6 / 40
    assert row.host_entropy == pytest.approx(math.log2(9) - 6 / 9)


def test_model_detects_generated_hosts_in_held_out_urls(spark):
    rng = random.Random(0)
    rows = [
        (
            f"https://{random_text(n, 1)}.example/{random_text(n, 3).replace(' ', '/')}",
            False,
        )
        for n in range(300)
    ]
    rows += [
        (f"https://{rng.getrandbits(40):x}.example/{random_text(n, 1)}?id={n}", True)
        for n in range(300)
    ]
    train_df, test_df = (
        spark.createDataFrame(rows[offset::2], "url string, blocked boolean")
        for offset in (0, 1)
    )
    predictions = classify_urls(test_df, [], UrlModel.fit(train_df, rounds=3)).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in predictions
    ) > 0.97 * len(predictions)


def test_all_sample_pages_are_classified_and_model_learns_rules(spark, sample):
    rows = url_verdicts(spark, sample).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        row["page_id"] for row in table_rows(sample, "pages")
    )
    matched_rows = [row for row in rows if row.rule]
    assert sum(
        (row.block_score > 0.5) == (row.verdict == "block") for row in matched_rows
    ) > 0.9 * len(matched_rows)


@pytest.mark.parametrize("urls", [[], [("http://a.net/",)]])
def test_allows_all_urls_when_there_are_no_labels(spark, urls):
    pages = spark.createDataFrame(urls, "url string")
    predictions_df = classify_urls(
        pages, URL_RULES, UrlModel.fit(label_by_rules(pages, URL_RULES))
    )
    assert [row.verdict for row in predictions_df.collect()] == ["allow"] * len(urls)

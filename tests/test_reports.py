"""Test reports that cannot be compared row by row with SQL against exact counts, and check report sort order."""

import math
import re
from collections import Counter, defaultdict

import pytest

from quayside.jobs.review_loads import review_score_quartiles
from quayside.jobs.review_loads_sql import REVIEW_CSV_TYPED_LOAD
from quayside.jobs.title_loads import title_country_report
from quayside.plans import titles
from quayside.plans.cards import transaction_quartiles_by_segment
from quayside.plans.prizes import PRIZE_KEY, prizes_deduplicated
from quayside.plans.profiles import profile_lists_paged
from quayside.plans.review_words import review_approx_frequent_words
from quayside.plans.review_words_sql import REVIEW_WORD_COUNTS
from quayside.plans.reviews import review_approx_reviewers
from tests.helpers import assert_rows_equal, run_sql, table_rows


def assert_quartiles(rows, values, rank_error):
    sorted_values, size = sorted(values), len(values)
    assert sorted(row.probability for row in rows) == (
        [0.25, 0.5, 0.75] if values else []
    )
    for row in rows:
        low = math.floor((row.probability - rank_error) * size)
        high = math.ceil((row.probability + rank_error) * size)
        assert row.quantile in sorted_values[max(low - 1, 0) : high]


def test_preview_returns_unmodified_source_rows(spark, folder):
    source_counts = Counter(tuple(row.values()) for row in table_rows(folder, "titles"))
    preview_counts = Counter(map(tuple, titles.title_preview(spark, folder).collect()))
    assert preview_counts <= source_counts
    assert preview_counts.total() == min(20, source_counts.total())


def test_dynamic_pivot_has_one_column_per_show_type(spark, folder):
    counts = defaultdict(Counter)
    for row in table_rows(folder, "titles"):
        country, show_type, show_id = (
            None if row[n] == "null" else row[n]
            for n in ("country", "show_type", "show_id")
        )
        counts[country][show_type] += show_id is not None
    show_types = sorted(
        {t for type_counts in counts.values() for t in type_counts},
        key=lambda t: (t is not None, t),
    )
    pivot_df = titles.title_pivot_discovered(spark, folder)
    assert_rows_equal(
        pivot_df,
        [
            (country, *map(type_counts.get, show_types))
            for country, type_counts in counts.items()
        ],
    )
    assert len({name.lower() for name in pivot_df.columns}) == len(show_types) + 1


def test_sorted_reports_are_in_order(spark, sample):
    movie_counts = [
        -1 if row.movie is None else row.movie
        for row in titles.title_country_type_pivot(spark, sample).collect()
    ]
    assert movie_counts == sorted(movie_counts)
    release_counts = [
        row.number_of_releases for row in title_country_report(spark, sample).collect()
    ]
    assert release_counts == sorted(release_counts, reverse=True)


def test_rejected_dates_are_counted_and_raise_in_strict_mode(
    spark, awkward, empty, caplog
):
    titles.title_dates_parsed(spark, awkward)
    assert "rejected dates: 12" in caplog.text
    with pytest.raises(ValueError, match="rejected dates: 12"):
        titles.title_dates_parsed(spark, awkward, strict=True)
    assert titles.title_dates_parsed(spark, empty, strict=True).isEmpty()


def test_prize_deduplication_keeps_one_source_row_per_key(spark, folder):
    source_rows = table_rows(folder, "prizes")
    deduplicated_df = prizes_deduplicated(spark, folder)
    assert_rows_equal(
        deduplicated_df.select(*PRIZE_KEY),
        {tuple(row[name] for name in PRIZE_KEY) for row in source_rows},
    )
    assert all(
        row.asDict(recursive=True) in source_rows for row in deduplicated_df.collect()
    )


def test_profile_history_is_paginated_in_message_order(spark, awkward):
    pages_df = profile_lists_paged(spark, awkward, page_size=2).filter("user_id = 'u1'")
    assert_rows_equal(
        pages_df,
        [("u1", 1, 2, [[[2, None]], [[3], []]]), ("u1", 2, 2, [[[3], []], []])],
    )


def test_score_quartiles_are_within_rank_error(spark, folder):
    scores = run_sql(folder, REVIEW_CSV_TYPED_LOAD)["score"].drop_null().to_pylist()
    assert_quartiles(review_score_quartiles(spark, folder).collect(), scores, 0.1)


def test_amount_quartiles_are_within_rank_error(spark, folder):
    amounts = defaultdict(list)
    for row in table_rows(folder, "card_transactions"):
        if re.fullmatch(
            r"-?[0-9]{1,12}(\.[0-9]{1,2})?", row["transaction_value"] or ""
        ):
            amounts[row["transaction_segment"]].append(float(row["transaction_value"]))
    actual = transaction_quartiles_by_segment(spark, folder).collect()
    assert {row.transaction_segment: row.amount_count for row in actual} == {
        k: len(v) for k, v in amounts.items()
    }
    for segment, values in amounts.items():
        assert_quartiles(
            [row for row in actual if row.transaction_segment == segment], values, 0.01
        )


def test_approx_reviewer_counts_are_within_tolerance(spark, folder):
    users_by_product = defaultdict(list)
    for row in table_rows(folder, "reviews"):
        users_by_product[row["product_id"]].append(row["user_id"])
    actual = review_approx_reviewers(spark, folder).collect()
    assert {row.product_id: row.review_count for row in actual} == {
        k: len(v) for k, v in users_by_product.items()
    }
    for row in actual:
        assert row.approx_reviewers == pytest.approx(
            len(set(users_by_product[row.product_id]) - {None}), rel=0.05
        )


def test_approx_frequent_words_are_complete_and_within_tolerance(spark, folder):
    exact_counts = {
        row["word"]: row["word_count"]
        for row in run_sql(folder, REVIEW_WORD_COUNTS).to_pylist()
        if row["word"]
    }
    total = sum(exact_counts.values())
    actual = review_approx_frequent_words(spark, folder).collect()
    assert {row.word for row in actual} >= {
        word for word, count in exact_counts.items() if count >= 0.001 * total
    }
    for row in actual:
        assert row.total_words == total
        assert (
            abs(row.approx_count - exact_counts[row.word])
            <= 0.0005 * total
            <= exact_counts[row.word]
        )

"""End-to-end job tests against hand-computed results. All rows and file contents are synthetic."""

from datetime import datetime
from decimal import Decimal

from quayside.jobs.card_warehouse import card_warehouse_load
from quayside.jobs.file_checks import csv_resent_files
from quayside.jobs.review_loads import review_csv_typed_load
from quayside.jobs.title_tables import title_table_history
from quayside.plans.articles import qa_questions_flat
from quayside.plans.cards import card_key_audit, transaction_card_velocity
from quayside.plans.reviews import (
    review_product_summary,
    review_profile_as_of,
    reviews_deduplicated,
)
from quayside.plans.titles import title_column_profile, title_genres_by_country
from tests.awkward_rows import make_delivered_files, header
from tests.helpers import assert_rows_equal, write_tables


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_csv_file(dataset: str, *lines: str) -> tuple[str, str]:
    return dataset, "\n".join([header(dataset), *lines])


def make_february_datetime(day: int) -> datetime:
    return datetime(2022, 2, day)


def test_key_audit(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        cardholders=rows("cust_id", ("c1",), ("c1",), ("c2",), (None,)),
        cards=rows(
            "card_number cust_id", ("1", "c1"), ("2", "C1"), ("2", "C1"), (None, None)
        ),
        card_transactions=rows(
            "transaction_id credit_card_id",
            ("t", "1"),
            ("t", "1 "),
            ("t", "1"),
            ("u", None),
        ),
        fraud_flags=[],
    )
    expected = [
        ("cardholders.cust_id", 4, 1, 2, 1, 2, None),
        ("cards.card_number", 4, 1, 2, 1, 2, None),
        ("card_transactions.transaction_id", 4, 0, 2, 1, 3, None),
        ("cards.cust_id", 4, 1, 2, 1, 2, 2),
        ("card_transactions.credit_card_id", 4, 1, 2, 1, 2, 1),
        ("fraud_flags.transaction_id", 0, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(card_key_audit(spark, folder), expected)


def test_product_summary(spark, tmp_path):
    reviews = rows(
        "review_id product_id user_id score helpfulness_numerator helpfulness_denominator",
        (1, "p", "u", 5, "1", "2"),
        (2, "p", "u", 2, "0", "02"),
        (3, "p", None, 9, "3", "2"),
        (4, "p", "v", 5, "-1", "4"),
        (5, None, None, None, "0", "0"),
    )
    expected = [
        ("p", 4, 2, 0, 1, 0, 0, 2, 4.0, 0.25),
        (None, 1, 0, 0, 0, 0, 0, 0, None, None),
    ]
    assert_rows_equal(
        review_product_summary(spark, write_tables(tmp_path, reviews=reviews)), expected
    )


def test_review_deduplication(spark, tmp_path):
    reviews = rows(
        "review_id product_id user_id score review_time review_text",
        (7, "p", "u", 5, "1", "Good"),
        (3, None, "u", 4, "1", "Good"),
        (9, "q", "u", 5, "1", "Good"),
        (4, "p", "u", 5, "1", "good"),
        (5, "p", None, 1, None, None),
        (6, "p", None, 2, None, None),
    )
    expected = [
        (3, None, "u", 4, "1", "Good", 3, 2),
        (4, "p", "u", 5, "1", "good", 1, 1),
    ]
    expected.append((5, "p", None, 1, None, None, 2, 1))
    assert_rows_equal(
        reviews_deduplicated(spark, write_tables(tmp_path, reviews=reviews)), expected
    )


def test_genres_by_country(spark, tmp_path):
    titles = rows(
        "show_id show_type country listed_in",
        ("s1", "Movie", "Peru, Chad,,Peru", "Drama"),
        ("s1", "TV Show", "Peru", "Drama , Kids"),
        ("s2", "movie", "Peru", "Drama"),
        ("null", "Movie", "Peru", "Drama"),
        ("s3", "Movie", "null", "Drama"),
    )
    expected = [
        ("Peru", "Drama", 2, 1),
        ("Chad", "Drama", 1, 1),
        ("Peru", "Kids", 1, 0),
    ]
    assert_rows_equal(
        title_genres_by_country(spark, write_tables(tmp_path, titles=titles)), expected
    )


def test_column_profile(spark, tmp_path):
    titles = [
        {"title": value}
        for value in (None, "null", "Null", "", "  ", "\t", "😀😀😀😀😀", "😀😀😀😀😀")
    ]
    profile = {
        row[0]: row[1:]
        for row in title_column_profile(
            spark, write_tables(tmp_path, titles=titles)
        ).collect()
    }
    assert profile.pop("title") == (8, 1, 1, 2, 6, 5)
    assert list(profile.values()) == [(8, 8, 0, 0, 0, None)] * 11


def test_resent_files(spark, tmp_path):
    files = make_delivered_files(
        ("cards", "a"), ("cards", "a"), ("titles", "a"), ("cards", "b")
    )
    folder = write_tables(
        tmp_path, csv_files=[file | {"file_name": "same.csv"} for file in files]
    )
    assert_rows_equal(
        csv_resent_files(spark, folder),
        [
            (
                "cards",
                "same.csv",
                3,
                2,
                make_february_datetime(1),
                make_february_datetime(3),
            )
        ],
    )


def test_flattens_nested_questions(spark, tmp_path):
    yes = {"answer_start": 0, "text": "yes"}
    no = {"answer_start": None, "text": "no"}
    questions = rows(
        "id question answers",
        ("1", "Q?", [no, yes, None, no, None]),
        ("2", "R?", []),
        ("3", None, None),
    )
    paragraphs = [
        {"context": "c", "qas": [*questions, None]},
        {"context": "d", "qas": []},
        None,
    ]
    folder = write_tables(
        tmp_path,
        qa_articles=[{"title": "t", "paragraphs": paragraphs}, {"title": "bare"}],
    )
    expected = [
        ("t", "c", "1", "Q?", [(None, "no"), (0, "yes"), None], "no"),
        ("t", "c", "2", "R?", [], None),
        ("t", "c", "3", None, None, None),
        ("t", "c", None, None, None, None),
    ]
    assert_rows_equal(qa_questions_flat(spark, folder), expected)


def test_review_csv_typed_load(spark, tmp_path):
    valid_record = '+5000000000,p,null, n ,1,2,-3,9,,"a,\n""b"""'
    files = make_delivered_files(
        make_csv_file(
            "reviews", valid_record, "x,p,,,,,4,,,", "7,p", "8,,,,,,3000000000,,,"
        ),
        ("reviews", "id\n1"),
    )
    expected = [
        (
            1,
            5_000_000_000,
            "p",
            "null",
            " n ",
            "1",
            "2",
            -3,
            "9",
            None,
            'a,\n"b"',
            False,
        ),
        (1, None, "p", None, None, None, None, 4, None, None, None, True),
        (1, 7, "p", *[None] * 8, True),
        (1, 8, *[None] * 9, True),
    ]
    assert_rows_equal(
        review_csv_typed_load(spark, write_tables(tmp_path, csv_files=files)), expected
    )


def test_card_velocity_at_window_boundaries(spark, tmp_path):
    transactions = rows(
        "transaction_id transaction_time credit_card_id transaction_value",
        *[("a", "2021-03-14 02:30:00", "1", "10")] * 2,
        ("b", "2021-03-14 02:30:00", "1", "-2.5"),
        ("c", "2021-03-15 02:30:00", "1", "1"),
        ("d", "2021-03-15 02:30:01", "1", "4"),
        ("e", "2021-04-14 02:30:01", "1", "0"),
        ("other card", "2021-03-15 00:00:00", "2", "9"),
        ("unreadable", "2021-03-15 00:00:00", "1", "n/a"),
    )
    actual = transaction_card_velocity(
        spark, write_tables(tmp_path, card_transactions=transactions)
    ).collect()
    assert {row[0]: row[5:] for row in actual} == {
        "a": (None, 0, 0, 0, 0),
        "b": (None, 0, 0, 0, 0),
        "c": (86_400, 2, Decimal("7.5"), 2, Decimal("7.5")),
        "d": (1, 1, 1, 3, Decimal("8.5")),
        "e": (2_592_000, 0, 0, 1, 4),
        "other card": (None, 0, 0, 0, 0),
    }
    assert len(actual) == 6


def test_as_of_join_selects_profile_effective_at_review_time(spark, tmp_path):
    boundary_ts = datetime(1970, 1, 1, 0, 0, 10)
    after_boundary_ts = datetime(1970, 1, 1, 0, 0, 10, 1)
    messages = [
        (2, "u", boundary_ts),
        (3, "u", boundary_ts),
        (1, "u", after_boundary_ts),
        (8, "u", None),
        (9, None, boundary_ts),
    ]
    reviews = [
        (1, "u", "9"),
        (2, "u", "10"),
        (3, "u", "9999999999"),
        (4, None, "11"),
        (5, "u", "x"),
    ]
    folder = write_tables(
        tmp_path,
        profile_messages=rows("message_id user_id sent_at", *messages),
        reviews=rows("review_id user_id review_time", *reviews),
    )
    actual = review_profile_as_of(spark, folder).sort("review_id").collect()
    assert [row.message_id for row in actual] == [None, 3, 1, None, None]
    assert (actual[1].reviewed_at, actual[2].reviewed_at) == (
        boundary_ts,
        datetime(2286, 11, 20, 17, 46, 39),
    )


def test_title_history_merges_late_arriving_files_incrementally(spark, tmp_path):
    titles = rows(
        "show_id title",
        ("s1", "A"),
        ("s1", "A"),
        ("s2", "X"),
        ("s2", "Y"),
        ("null", "lost"),
    )
    csv_bodies = ["s1,A\ns2,X", "s1,ignored", "s1,other\ns1,B", "s1,A\ns3,New"]
    files = make_delivered_files(
        *(("titles", f"show_id,title\n{body}") for body in csv_bodies)
    )
    title_table_history(
        spark,
        write_tables(tmp_path / "a", titles=titles, csv_files=files[::3]),
        str(tmp_path),
    )
    late_input_dir = write_tables(tmp_path / "b", titles=titles, csv_files=files[1:3])
    expected = [
        ("s1", "A", 0, None, make_february_datetime(2), False),
        ("s1", "B", 1, make_february_datetime(2), make_february_datetime(3), False),
        ("s1", "A", 2, make_february_datetime(3), None, True),
        ("s2", "X", 0, None, make_february_datetime(1), False),
        ("s2", "Y", 0, None, make_february_datetime(1), False),
        ("s2", "X", 1, make_february_datetime(1), None, True),
        ("s3", "New", 1, make_february_datetime(3), None, True),
    ]
    for _ in range(2):
        history_df = title_table_history(spark, late_input_dir, str(tmp_path))
        assert_rows_equal(
            history_df.select(
                "show_id", "title", "version", "valid_from", "valid_to", "is_current"
            ),
            expected,
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "records_without_id")).select("title"),
        [("lost",)],
    )


def test_warehouse_load_reconciles_record_counts(spark, tmp_path):
    timestamp = "2022-01-01 10:00:00"
    files = make_delivered_files(
        make_csv_file("cardholders", "c1,30,Old", "c1,31,Gold", ",5,Gold"),
        make_csv_file("cards", "1,Plus,5,c1", "1,Cut"),
        make_csv_file(
            "card_transactions",
            f"t1,{timestamp},1,5,A",
            f"t2,{timestamp},9,7,B",
            "t3,soon,1,5,A",
        ),
        make_csv_file(
            "card_transactions", f"t1,{timestamp},1,6.5,A", f"t2,{timestamp},1,n/a,B"
        ),
        ("fraud_flags", "t1,1"),
    )
    transactions_df = card_warehouse_load(
        spark, write_tables(tmp_path, csv_files=files), str(tmp_path)
    )
    expected = [
        (
            "t1",
            datetime.fromisoformat(timestamp),
            "1",
            Decimal("6.50"),
            "A",
            "Plus",
            "c1",
            "Gold",
            None,
        ),
        (
            "t2",
            datetime.fromisoformat(timestamp),
            "9",
            Decimal("7.00"),
            "B",
            None,
            None,
            None,
            None,
        ),
    ]
    assert_rows_equal(transactions_df, expected)
    expected_counts = [
        ("cardholders", 3, 1, 1, 1),
        ("cards", 2, 1, 0, 1),
        ("card_transactions", 5, 2, 1, 2),
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "record_counts")),
        [*expected_counts, ("fraud_flags", 0, 0, 0, 0)],
    )
    expected_reasons = [
        (1, "no key"),
        (2, "wrong field count"),
        (3, "unreadable time"),
        (4, "unreadable amount"),
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).select("file_id", "reason"),
        expected_reasons,
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected_files")).select("file_id"), [(5,)]
    )

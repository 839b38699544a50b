"""Small test cases with hand-computed expected results. All personal and card data is synthetic."""

import math
from datetime import date
from decimal import Decimal

from quayside.jobs.title_tables import title_corrections
from quayside.plans import cards, prizes, profiles, recipes, review_words, titles
from tests.awkward_rows import make_delivered_files
from tests.helpers import assert_rows_equal, write_tables


def test_profiles(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        profile_messages=[
            {
                "message_id": 2,
                "json_data": '{"name": "Kim", "age": 41}',
                "number_lists": [[8, 9], [7]],
            },
            {
                "message_id": 1,
                "user_info": [("name", "Lu"), ("age", "19")],
                "number_lists": [[4], None],
            },
        ],
    )
    assert_rows_equal(
        profiles.profile_json_fields(spark, input_dir),
        [(2, "Kim", "41"), (1, None, None)],
    )
    assert_rows_equal(
        profiles.profile_map_keys_values(spark, input_dir),
        [(2, None, None), (1, ["age", "name"], ["19", "Lu"])],
    )
    assert_rows_equal(
        profiles.profile_lists_flattened(spark, input_dir), [(2, [8, 9, 7]), (1, None)]
    )
    assert_rows_equal(
        profiles.profile_lists_collected(spark, input_dir),
        [(None, 2, [[[4], None], [[8, 9], [7]]])],
    )


def test_ingredients(spark, tmp_path):
    ingredient_lists = [
        ["apple", "oats"],
        ["Oats ", "Apple"],
        ["pineapple", None],
        [],
        None,
    ]
    input_dir = write_tables(
        tmp_path,
        recipes=[
            {"recipe_id": n, "ingredient_parts": p}
            for n, p in enumerate(ingredient_lists)
        ],
    )
    assert_rows_equal(
        recipes.recipes_with_ingredient(spark, input_dir).select("recipe_id"), [(0,)]
    )
    flags_df = recipes.recipe_ingredient_flag(spark, input_dir).drop("ingredient_parts")
    assert_rows_equal(flags_df, enumerate([True, False, None, False, None]))
    null_ingredients_df = recipes.recipe_ingredient_rows(spark, input_dir).filter(
        "ingredient IS NULL"
    )
    assert_rows_equal(null_ingredients_df.select("recipe_id"), [(2,), (3,), (4,)])
    assert_rows_equal(
        recipes.recipe_ingredient_pairs(spark, input_dir, min_recipes=2),
        [("apple", "oats", 2, 1.5)],
    )


def test_full_names(spark, tmp_path):
    laureate_lists = [
        [{"firstname": "Mo", "surname": "Ray"}, {"firstname": "Relief Fund"}, None],
        [],
        None,
    ]
    input_dir = write_tables(
        tmp_path, prizes=[{"laureates": laureates} for laureates in laureate_lists]
    )
    names_df = prizes.prize_full_names(spark, input_dir).select("laureates_full_name")
    assert_rows_equal(names_df, [(["Mo Ray", None, None],), ([],), (None,)])


def test_words_and_keywords(spark, tmp_path):
    texts = {"P": " The <b>tea</b>, 2 TEA   cups! ", "Q": "Cups don't"}
    rows = [
        {"review_id": n, "product_id": p, "review_text": texts[p]}
        for n, p in enumerate(texts)
    ]
    input_dir = write_tables(tmp_path, reviews=rows)
    assert_rows_equal(
        review_words.review_text_clean(spark, input_dir),
        [(0, " The tea TEA cups "), (1, "Cups dont")],
    )
    expected_counts = [("", 1, 1), ("tea", 2, 1), ("cups", 2, 2), ("dont", 1, 1)]
    assert_rows_equal(
        review_words.review_word_counts(spark, input_dir), expected_counts
    )
    expected_keywords = [
        ("P", 1, "tea", 2, 2 * math.log(1.5)),
        ("Q", 1, "dont", 1, math.log(1.5)),
    ]
    assert_rows_equal(
        review_words.review_product_keywords(spark, input_dir, top=1), expected_keywords
    )


def test_catalogue(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        titles=[
            {
                "show_id": "s1",
                "show_type": "Movie",
                "title": "Late",
                "country": "Peru",
                "date_added": "May 1, 2020",
            },
            {
                "show_type": "TV Show",
                "title": "Early",
                "country": "Peru",
                "date_added": " October 9, 2019",
            },
            {
                "show_id": "s3",
                "show_type": "Movie",
                "title": "Undated",
                "country": "null",
            },
        ],
        csv_files=make_delivered_files(
            (
                "titles",
                "show_id,show_type,title,country\ns1,Movie,Later,Peru\ns4,Movie,New,Peru\n",
            )
        ),
    )
    assert_rows_equal(
        titles.title_country_type_pivot(spark, input_dir),
        [("Peru", 1, 0), (None, 1, None)],
    )
    row_numbers_df = titles.title_country_sequence(spark, input_dir).select(
        "title", "row_number"
    )
    assert_rows_equal(row_numbers_df, [("Early", 1), ("Late", 2), ("Undated", 1)])
    expected_changes = [
        ("s1", "title", "Late", "Later"),
        ("s1", "date_added", "May 1, 2020", None),
    ]
    assert_rows_equal(title_corrections(spark, input_dir), expected_changes)


def test_cards(spark, tmp_path):
    base_transaction = {
        "transaction_time": "2021-03-05 14:07:09",
        "credit_card_id": "11-22",
    }
    input_dir = write_tables(
        tmp_path,
        cardholders=[{"cust_id": "c1"}, {"cust_id": "c2"}],
        cards=[{"card_number": "11-22", "cust_id": "c1", "credit_limit": "50"}] * 2,
        card_transactions=[
            *[
                {
                    **base_transaction,
                    "transaction_id": "t1",
                    "transaction_value": "60.50",
                }
            ]
            * 2,
            {**base_transaction, "transaction_id": "t2", "transaction_value": "-10"},
            {**base_transaction, "transaction_id": "t3", "credit_card_id": " 1122"},
        ],
        fraud_flags=[
            {"transaction_id": "t1", "fraud_flag": flag} for flag in ("1", "1", "0")
        ],
    )
    assert_rows_equal(
        cards.customer_fraud_exposure(spark, input_dir),
        [("c1", 1, 2, 1, Decimal("60.50")), ("c2", 0, 0, 0, 0)],
    )
    assert_rows_equal(
        cards.fraud_rate_by_segment(spark, input_dir), [(None, None, 2, 1, 0.5)]
    )
    assert_rows_equal(
        cards.card_months_over_limit(spark, input_dir),
        [("11-22", date(2021, 3, 1), 50, 2, Decimal("50.50"))],
    )
    assert_rows_equal(
        cards.card_key_repairs(spark, input_dir),
        [("card_transactions.credit_card_id", " 1122", "11-22", 1)],
    )

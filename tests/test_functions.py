"""Test column expressions against expected values and Python's standard parsers. All text is synthetic."""

import csv
import io
import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import col, transform

from quayside.functions import parsing
from quayside.functions.arrays import chunks, digest, split_list
from quayside.functions.csv_text import csv_fields, csv_header, csv_records
from quayside.functions.json_text import (
    is_json,
    json_members,
    json_record_count,
    json_records,
)
from quayside.functions.text import STOP_WORDS, STRICT_NOISE_PATTERN, clean_text
from quayside.operators.words import with_words
from quayside.schemas import string_struct
from quayside.session import scoped_settings
from tests.awkward_rows import TEXTS
from tests.helpers import assert_rows_equal

few_large_examples = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def apply(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    return [row[0] for row in df.select(function(col("text"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            parsing.parse_written_date,
            {
                " august 04, 2017 ": date(2017, 8, 4),
                "FEBRUARY 29, 2020": date(2020, 2, 29),
            },
            [
                "Aug 4, 2017",
                "February 30, 2021",
                "2020-06-15",
                "May 1, 17",
                "May 1, 2017\n",
                "",
            ],
        ),
        (
            parsing.parse_timestamp,
            {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)},
            [
                "2021-02-30 00:00:00",
                "2021-03-05T14:07:09",
                "2021-03-05 24:00:00",
                " 2021-03-05 14:07:09",
            ],
        ),
        (
            parsing.parse_integer,
            {"+7": 7, "-007": -7},
            ["2147483648", "7.0", " 7", "7\n", "1e3", "٧", "-"],
        ),
        (
            parsing.parse_amount,
            {"-0.5": Decimal("-0.50")},
            ["12,50", "$1", "1.234", "1.", ".5", "+1", "1" * 13],
        ),
        (
            parsing.parse_epoch_day,
            {"86399": date(1970, 1, 1), "86400": date(1970, 1, 2)},
            ["1" * 13, "-1", "now"],
        ),
    ],
)
def test_parsers_accept_one_format_and_return_null_otherwise(
    spark, ansi, function, accepted, refused
):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = apply(spark, function, [*accepted, *refused, None])
    assert parsed == [*accepted.values(), *[None] * (len(refused) + 1)]


def test_lists_are_split_trimmed_and_chunked(spark):
    assert apply(spark, split_list, [" a, b ,,a, ", "", None]) == [["a", "b"], [], None]
    assert apply(spark, lambda text: chunks(split_list(text), 2), ["a,b,c", ""]) == [
        [["a", "b"], ["c"]],
        None,
    ]


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        (None, None),
    ]
    df = spark.createDataFrame(pairs * 2, "x string, y string")
    assert df.select(digest("x", "y")).distinct().count() == len(pairs)


@few_large_examples
@given(
    st.lists(st.text(alphabet="<>/aZ _[\n\t1é'", max_size=25), min_size=40, max_size=60)
)
def test_cleaning_removes_tags_and_noise_characters_in_one_pass(spark, texts):
    expected = [
        re.sub(" +", " ", re.sub("<[^>]*>|[^A-z ]", "", text)) for text in texts
    ]
    assert apply(spark, clean_text, texts) == expected


def test_strict_cleaning_keeps_only_letters(spark):
    assert apply(
        spark, lambda text: clean_text(text, STRICT_NOISE_PATTERN), ["a_b [c] <i>d"]
    ) == ["ab c d"]


def test_tokenization_matches_spark_ml(spark):
    assert StopWordsRemover.loadDefaultStopWords("english") == STOP_WORDS
    words_df = with_words(
        spark.createDataFrame(
            [(text,) for text in TEXTS if text is not None], "text string"
        ),
        "text",
    )
    ml_tokens_df = Tokenizer(inputCol="clean_text", outputCol="words").transform(
        words_df.select("text", "clean_text")
    )
    assert_rows_equal(
        words_df,
        StopWordsRemover(inputCol="words", outputCol="filtered_words").transform(
            ml_tokens_df
        ),
    )


@few_large_examples
@given(
    st.lists(
        st.lists(st.text(alphabet='a ,"\\\n\ré', max_size=6), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_text_round_trips(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply(
        spark,
        lambda text: transform(csv_records(text), csv_fields),
        [buffer.getvalue()],
    ) == [records]


def test_unescaped_quotes_do_not_merge_records(spark):
    assert apply(spark, csv_records, ['5" nail,x\n6" nail,y\n']) == [
        ['5" nail,x', '6" nail,y']
    ]
    assert apply(
        spark, lambda text: csv_records(text, multiline=False), ['"a\r\n\nb"\n']
    ) == [['"a', 'b"']]


def test_header_is_lowercased_first_record(spark):
    assert apply(spark, csv_header, ['\n\r\nA, b,"C,d",\n1\n', "\n"]) == [
        ["a", " b", "c,d", ""],
        None,
    ]


def _is_valid_in_python(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_json_validation_matches_python(spark):
    document = '{"a": [1, -2.5e3, true, null], "b": {"c": "x\\"\\u00e9"}, "a": ""}'
    texts = [document[:end] for end in range(len(document) + 1)]
    texts += [
        document[:position] + document[position + 1 :]
        for position in range(len(document))
    ]
    texts += [
        document + suffix for suffix in [" \n", "}", "]", ",", ",1", ",1]", " x", "//"]
    ]
    texts += [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
        "[1,]",
        "1 2",
    ]
    assert apply(spark, is_json, texts) == [_is_valid_in_python(text) for text in texts]


def test_json_members_are_returned_as_strings(spark):
    texts = [
        '{"name": "Kim", "age": 41}',
        '{"name": {"b": 1, "a": [2, 3]}}',
        '{"age": 1, "age": 1}',
        "[{}]",
    ]
    members = apply(spark, lambda text: json_members(text, ["name", "age"]), texts)
    assert members == [("Kim", "41"), ('{"b":1,"a":[2,3]}', None), (None, "1"), None]


def test_string_fields_preserve_number_formatting(spark):
    numbers = [
        "4",
        "-4",
        "4.0",
        "0.0",
        "0.5",
        "0.0001",
        "12345678.5",
        "20000000.0",
        "12345678901234567890123",
    ]
    documents = [f'{{"share": {number}}}' for number in numbers]
    assert (
        apply(
            spark,
            lambda text: json_records(text, string_struct("share"))[0]["share"],
            documents,
        )
        == numbers
    )


def test_only_objects_count_as_records(spark):
    texts = ["{}", "[]", "[{}, {}]", "[{}, null]", "[[{}]]", "1", None]
    assert apply(spark, json_record_count, texts) == [1, 0, 2, None, None, None, None]


def test_record_count_is_null_for_malformed_json(spark):
    document = (
        '[{"a": [1, -2.5e3, true, null], "b": {"c": "x\\"\\u00e9"}}, {"_closing": 1}]'
    )
    texts = [document[:end] for end in range(len(document) + 1)]
    texts += [
        document[:position] + document[position + 1 :]
        for position in range(len(document))
    ]
    texts += [document + suffix for suffix in ["]", ",[]", ',[{"_closing": 1}]]', " x"]]
    texts += [
        "{},{}",
        "{}],[{}",
        "null",
        '""',
        '[""]',
        '{"a": NaN}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
        "{'a': 1}",
    ]

    def count_records(text: str) -> int | None:
        value = json.loads(text) if _is_valid_in_python(text) else None
        items = value if isinstance(value, list) else [value]
        return len(items) if all(isinstance(item, dict) for item in items) else None

    assert apply(spark, json_record_count, texts) == [
        count_records(text) for text in texts
    ]

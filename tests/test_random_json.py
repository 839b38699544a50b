"""Fuzz tests comparing JSON extraction with Python's parser on random documents with frequent type mismatches."""

import json
import random

import pytest
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from quayside.plans.profiles import (
    profile_json_extract,
    profile_json_fields,
    profile_json_paths,
)
from quayside.schemas import PRIZES, QA_ARTICLES
from quayside.sources.json_deliveries import parse_typed_records
from quayside.streaming.profiles import stream_profile_ingest
from tests.helpers import assert_rows_equal, write_tables

PROFILE_SCHEMA = "name string, age string, address struct<city string, zone string>, interests array<string>"
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "null",
    "x",
    'é "😀"\n',
    "[1]",
    '{"city": "x"}',
    "NaN",
    "7",
    7,
    -0.25,
    True,
    [],
    {},
    [[1]],
]


def generate_random_value(data_type: DataType, rng: random.Random):
    """Generate a random value that usually matches the given type, with struct fields in random order."""
    if rng.random() < 0.15:
        return rng.choice(
            [
                [generate_random_value(data_type, rng)],
                {"other": generate_random_value(data_type, rng)},
            ]
        )
    if isinstance(data_type, StructType) and rng.random() < 0.85:
        fields = rng.sample(data_type.fields, len(data_type))
        return {
            field.name: generate_random_value(field.dataType, rng)
            for field in fields
            if rng.random() < 0.9
        }
    if isinstance(data_type, ArrayType) and rng.random() < 0.85:
        return [
            generate_random_value(data_type.elementType, rng)
            for _ in range(rng.randrange(4))
        ]
    return rng.choice(EDGE_CASE_VALUES)


def coerce_to_type(value, data_type: DataType):
    match data_type, value:
        case _, bool():
            return None
        case StructType(), dict():
            return [
                coerce_to_type(value.get(field.name), field.dataType)
                for field in data_type
            ]
        case ArrayType(), list():
            return [coerce_to_type(element, data_type.elementType) for element in value]
        case StringType(), str() | int() | float():
            return str(value)
        case DoubleType(), int() | float():
            return float(value)
        case LongType(), int():
            return value
    return None


def extract_json_text(value, *path: str | int) -> str | None:
    for step in path:
        members = (
            dict(enumerate(value))
            if isinstance(value, list)
            else value if isinstance(value, dict) else {}
        )
        value = members.get(step)
    if value is None or isinstance(value, str):
        return value
    # Spark serializes characters outside the Basic Multilingual Plane as escaped surrogate pairs in JSON.
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False).replace(
        "😀", r"\uD83D\uDE00"
    )


def test_profile_field_extraction_matches_python_reference(spark, tmp_path):
    rng = random.Random(1)
    schema = StructType.fromDDL(PROFILE_SCHEMA)
    profiles = dict(enumerate(generate_random_value(schema, rng) for _ in range(3_000)))
    messages = [
        {"message_id": n, "json_data": json.dumps(p, ensure_ascii=n % 2)}
        for n, p in profiles.items()
    ]
    folder = write_tables(tmp_path, profile_messages=messages)

    def build_expected_rows(*paths: tuple) -> list[tuple]:
        return [
            (n, *(extract_json_text(profile, *path) for path in paths))
            for n, profile in profiles.items()
        ]

    assert_rows_equal(
        profile_json_fields(spark, folder), build_expected_rows(("name",), ("age",))
    )
    assert_rows_equal(
        profile_json_paths(spark, folder),
        build_expected_rows(("address", "city"), ("interests", 0), ("address",)),
    )


def test_json_path_extraction_matches_python_reference(spark, tmp_path):
    rng = random.Random(3)
    schema = StructType.fromDDL(PROFILE_SCHEMA)
    profiles = dict(enumerate(generate_random_value(schema, rng) for _ in range(2_000)))
    messages = [
        {"message_id": n, "json_data": json.dumps(profile)}
        for n, profile in profiles.items()
    ]
    folder = write_tables(tmp_path, profile_messages=messages)
    paths = {
        "$": (),
        "$.name.city": ("name", "city"),
        "$.interests[1]": ("interests", 1),
        "$.age[0][0]": ("age", 0, 0),
    }
    expected = [
        (
            n,
            path,
            extract_json_text(profile, *steps) if isinstance(profile, dict) else None,
        )
        for n, profile in profiles.items()
        for path, steps in paths.items()
    ]
    assert_rows_equal(profile_json_extract(spark, folder, list(paths)), expected)
    with pytest.raises(ValueError, match="steps like"):
        profile_json_extract(spark, folder, ["$.interests[*]"])


def test_numeric_literals_are_preserved_verbatim(spark, tmp_path):
    numbers = dict(
        enumerate(
            ["31.50", "12345678.9", "1e999", "-0", "1E+2", "0.12345678901234567890123"]
        )
    )
    template = '{"name": "7 \\" 8", "age": N, "address": {"city": N, "at": [N, null, "N"]}, "interests": [N]}'
    messages = [
        {"message_id": n, "json_data": template.replace("N", number)}
        for n, number in numbers.items()
    ]
    folder = write_tables(tmp_path, profile_messages=messages)

    expected_profiles = [(n, '7 " 8', number) for n, number in numbers.items()]
    assert_rows_equal(profile_json_fields(spark, folder), expected_profiles)
    assert_rows_equal(
        stream_profile_ingest(spark, folder).select("message_id", "name", "age"),
        expected_profiles,
    )
    expected_nested = [
        (n, number, number, '{"city":N,"at":[N,null,"N"]}'.replace("N", number))
        for n, number in numbers.items()
    ]
    assert_rows_equal(profile_json_paths(spark, folder), expected_nested)
    files_df = spark.createDataFrame(
        [(f'{{"category": {number}}}',) for number in numbers.values()],
        "file_text string",
    )
    assert_rows_equal(
        parse_typed_records(files_df, PRIZES).select("category"), zip(numbers.values())
    )


def test_parse_typed_records_matches_python_reference(spark):
    rng = random.Random(2)
    for schema in (PRIZES, QA_ARTICLES):
        records = [
            record
            for _ in range(1_500)
            if isinstance(record := generate_random_value(schema, rng), dict)
        ]
        # VARIANT parsing rejects duplicate keys, so repeating a key exercises the fallback path.
        texts = [json.dumps(record) for record in records]
        texts += [
            json.dumps({"twice": 1, "again": 2, **record}).replace("again", "twice")
            for record in records
        ]
        files_df = spark.createDataFrame(
            [(text,) for text in texts], "file_text string"
        )
        assert_rows_equal(
            parse_typed_records(files_df, schema),
            [coerce_to_type(record, schema) for record in records] * 2,
        )

"""Tests for reading CSV and JSON files. The malformed files are synthetic."""

import csv
import io
import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from quayside.jobs.convert import (
    convert_csv,
    convert_json,
    convert_parquet,
    pack_json_files,
)
from quayside.jobs.json_loads import prize_topic_list
from quayside.plans.cards import cards_with_holders
from quayside.schemas import CSV_DATASETS, TABLES
from quayside.sources.csv_deliveries import (
    parse_records_by_position,
    parse_records_by_name,
    rejected_files,
)
from quayside.sources.deliveries import read_csv_files
from quayside.sources.files import read_csv, read_json
from tests.awkward_rows import make_delivered_files, header
from tests.helpers import assert_rows_equal, table_rows, write_tables

csv.field_size_limit(2**24)


@pytest.fixture
def file_with(tmp_path):
    def write_file(text: str, name: str = "input") -> str:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        return str(path)

    return write_file


def parse_reference_csv(folder: str, dataset: str):
    for file in table_rows(folder, "csv_files"):
        if file["dataset"] == dataset:
            records = [
                record
                for record in csv.reader(io.StringIO(file["file_text"], newline=""))
                if record
            ]
            yield file["file_id"], (
                [name.lower() for name in records[0]] if records else None
            ), records[1:]


def test_csv_without_schema_reads_all_columns_as_strings(spark, file_with):
    df = read_csv(spark, file_with("id,name\n1,null\n"))
    assert df.dtypes == [("id", "string"), ("name", "string")]
    assert_rows_equal(df, [("1", "null")])


def test_csv_with_line_breaks_doubled_quotes_and_null_marker(spark, file_with):
    path = file_with('id,note\n1,"say ""hi""\nthen go"\n2,null\n')
    assert_rows_equal(
        read_csv(spark, path, multiline=True, null_marker="null"),
        [("1", 'say "hi"\nthen go'), ("2", None)],
    )


def test_csv_with_custom_separator_and_escape(spark, file_with):
    assert_rows_equal(
        read_csv(spark, file_with('a;b\n1;"x\\"y"\n'), separator=";", escape="\\"),
        [("1", 'x"y')],
    )


def test_csv_with_schema_casts_values_and_keeps_corrupt_records(spark, file_with):
    path = file_with('N,Day\n1,"May 5, 2020"\nzz,"May 6, 2020"\n3\n')
    df = read_csv(
        spark,
        path,
        StructType.fromDDL("n int, day date"),
        keep_corrupt=True,
        date_format="MMMM d, yyyy",
    )
    assert_rows_equal(
        df,
        [
            (1, date(2020, 5, 5), None),
            (None, date(2020, 5, 6), 'zz,"May 6, 2020"'),
            (3, None, "3"),
        ],
    )


def test_csv_header_schema_mismatch_raises(spark, file_with):
    with pytest.raises(Exception, match="CSV header"):
        read_csv(
            spark, file_with("a,extra,b\n1,2,3\n"), StructType.fromDDL("a int, b int")
        ).collect()


def test_json_keeps_corrupt_records_with_inferred_or_explicit_schema(
    spark, tmp_path, file_with
):
    file_with('[\n {"a": 1, "b": [{"c": "x"}]},\n {"a": 2}\n]', "good.json")
    file_with("<html>", "bad.json")
    inferred_df = read_json(spark, str(tmp_path), multiline=True)
    assert_rows_equal(
        inferred_df, [(1, [("x",)], None), (2, None, None), (None, None, "<html>")]
    )
    explicit_df = read_json(
        spark,
        str(tmp_path),
        StructType.fromDDL("a double"),
        multiline=True,
        keep_corrupt=True,
    )
    assert_rows_equal(explicit_df, [(1.0, None), (2.0, None), (None, "<html>")])


def test_converted_exports_are_readable_as_tables(spark, tmp_path, file_with):
    tables_dir = str(tmp_path / "tables")
    convert_csv(
        spark,
        file_with(f"{header('cards')}\n1111,Plus,5,c1\n", "cards.csv"),
        tables_dir,
        "cards",
    )
    convert_json(
        spark,
        file_with('{"cust_id": "c1", "age": "30"}\n', "holders.json"),
        tables_dir,
        "cardholders",
    )
    assert_rows_equal(
        cards_with_holders(spark, tables_dir), [("c1", "1111", "Plus", "5", "30", None)]
    )


def test_conversion_renames_columns(spark, tmp_path, file_with):
    tables_dir = str(tmp_path / "tables")
    flags_path = file_with("ID;Fraud_Flag\nt1;1\n", "flags.csv")
    converted_df = convert_csv(
        spark,
        flags_path,
        tables_dir,
        "fraud_flags",
        rename=["ID=transaction_id"],
        separator=";",
    )
    assert converted_df.first().asDict() == {
        "transaction_id": "t1",
        "fraud_flag": "1",
        "corrupt_record": None,
    }
    prizes_path = file_with('{"year": 1990}', "prizes.json")
    assert (
        convert_json(
            spark, prizes_path, tables_dir, "prizes", rename=["year=prize_year"]
        )
        .first()
        .prize_year
        == 1990.0
    )
    renamed_df = convert_parquet(
        spark,
        f"{tables_dir}/fraud_flags.parquet",
        tables_dir,
        "outcomes",
        ["fraud_flag=outcome"],
    )
    assert renamed_df.first().outcome == "1"
    with pytest.raises(ValueError, match="OLD=NEW"):
        convert_csv(spark, flags_path, tables_dir, "fraud_flags", rename=["ID"])


def test_convert_json_keeps_valid_records_and_quarantines_each_corrupt_file_once(
    spark, tmp_path, file_with
):
    file_with(
        '[\n{"n": "unknown", "day": "2020-05-05", "tags": {"a": 1}},\n{"n": 2, "day": "soon"}]',
        "export/a.json",
    )
    file_with('[{"n": 3}, {"n": 4}, {"cut', "export/b.json")
    schema_ddl = "n int, day date, tags map<string, int>"
    converted_df = convert_json(
        spark,
        str(tmp_path / "export"),
        str(tmp_path),
        "things",
        schema_ddl,
        multiline=True,
    )
    assert_rows_equal(
        converted_df, [(None, date(2020, 5, 5), {"a": 1}), (2, None, None)]
    )
    corrupt_df = spark.read.parquet(str(tmp_path / "things_corrupt"))
    assert_rows_equal(
        corrupt_df.select("corrupt_record"), [('[{"n": 3}, {"n": 4}, {"cut',)]
    )


def test_convert_json_infers_schema_for_json_lines(spark, tmp_path, file_with):
    path = file_with('{"a.b": 1, "ok": true, "c": [{"d": 0.5}]}\n\n{"a.b": "x"}\n{"cut')
    assert_rows_equal(
        convert_json(spark, path, str(tmp_path), "things"),
        [("1", [(0.5,)], True), ("x", None, None)],
    )


def test_raw_and_packed_json_files_load_identically(spark, tmp_path, file_with):
    file_with('[\n {"category": "optics", "prize_year": 1990}\n]', "prizes/a.json")
    file_with('[{"cut', "prizes/b.json")
    assert pack_json_files(spark, str(tmp_path), str(tmp_path / "packed")).count() == 2
    for folder in (tmp_path, tmp_path / "packed"):
        assert_rows_equal(
            prize_topic_list(spark, str(folder)), [("optics", 1990.0, None)]
        )


@pytest.mark.parametrize("dataset", CSV_DATASETS)
def test_parse_by_position_matches_csv_module(spark, folder, dataset):
    columns = TABLES[dataset].names
    accepted = []
    rejected = []
    for file_id, file_header, records in parse_reference_csv(folder, dataset):
        if file_header == columns:
            accepted += [
                (
                    file_id,
                    *(dict(zip(columns, r)).get(name) or None for name in columns),
                )
                for r in records
            ]
        else:
            rejected.append((file_id, "header mismatch" if file_header else "empty"))
    files_df = read_csv_files(spark, folder, dataset)
    assert_rows_equal(
        parse_records_by_position(files_df, dataset).drop("corrupt_record"), accepted
    )
    assert_rows_equal(rejected_files(files_df).select("file_id", "reason"), rejected)


def test_parse_by_name_matches_csv_module(spark, folder):
    columns = ["title", "director", "audio_language", "odd.name", "description"]
    expected = [
        (
            file_id,
            record_number,
            [dict(zip(file_header, record)).get(name) or None for name in columns],
        )
        for file_id, file_header, records in parse_reference_csv(folder, "titles")
        for record_number, record in enumerate(records, 1)
    ]
    assert_rows_equal(
        parse_records_by_name(read_csv_files(spark, folder, "titles"), columns).drop(
            "arrived_at", "piece"
        ),
        expected,
    )


def test_random_records_round_trip_through_both_parsers(spark, tmp_path):
    rng = random.Random(1)
    columns = TABLES["titles"].names
    buffer = io.StringIO()
    alphabet = 'aé😀 ,""\\\n\r\t#\'\x00\x1a\x85\ufeff\uffff'
    records = [
        [
            "".join(rng.choices(alphabet, k=rng.randrange(4)))
            for _ in range(rng.choice([1, 11, 12, 12, 13]))
        ]
        for _ in range(5_000)
    ]
    csv.writer(buffer).writerows([columns, *records])
    files_df = read_csv_files(
        spark,
        write_tables(
            tmp_path, csv_files=make_delivered_files(("titles", buffer.getvalue()))
        ),
    )
    expected = [
        [dict(zip(columns, record)).get(name) or None for name in columns]
        for record in records
    ]

    assert_rows_equal(
        parse_records_by_name(files_df, columns).select("fields.*"), expected
    )
    positional_df = parse_records_by_position(files_df, "titles").selectExpr(
        *columns, "corrupt_record IS NULL"
    )
    assert_rows_equal(
        positional_df,
        [(*row, len(record) == len(columns)) for row, record in zip(expected, records)],
    )


def test_raw_files_are_discovered_by_directory_or_file_name(spark, tmp_path, file_with):
    for text, name in [
        ("\ufeffa\n", "cards/2022/x.csv"),
        ("b\r\n", "cards-1.csv"),
        ("c", "cardholders-1.csv"),
    ]:
        os.utime(file_with(text, name), (86_400, 86_400))
    file_with("not a delivery", "cards/notes.txt")
    files_df = read_csv_files(spark, str(tmp_path), "cards").drop("file_id", "piece")
    arrived_at = datetime(1970, 1, 2)
    assert_rows_equal(
        files_df,
        [
            ("cards", "cards/2022/x.csv", arrived_at, "a\n"),
            ("cards", "cards-1.csv", arrived_at, "b\r\n"),
        ],
    )
    assert (
        read_csv_files(spark, str(tmp_path)).select("file_id").distinct().count() == 3
    )
    with pytest.raises(FileNotFoundError):
        read_csv_files(spark, str(tmp_path), "titles")


def test_arrival_time_filter_prunes_older_raw_files(spark, tmp_path, file_with):
    old_path = file_with("a", "cards-1.csv")
    os.utime(old_path, (86_400, 86_400))
    file_with("b", "cards-2.csv")
    files_df = read_csv_files(spark, str(tmp_path), "cards")
    os.remove(old_path)
    assert_rows_equal(
        files_df.filter("arrived_at >= TIMESTAMP_NTZ '2000-01-01'").select("file_text"),
        [("b",)],
    )

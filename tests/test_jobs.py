"""Tests for batch job outputs, error reporting and fault tolerance. File contents are synthetic."""

import json
import logging
from collections import defaultdict
from datetime import date, datetime

import pytest

from quayside.jobs import incremental_load
from quayside.jobs.card_loads import card_csv_corrupt_records
from quayside.jobs.file_checks import json_schema_discovery
from quayside.jobs.incremental_load import load_transactions, loaded_transactions
from quayside.jobs.json_loads import (
    prize_laureate_load,
    prize_topic_list,
    qa_answered_questions,
    qa_nested_export,
)
from quayside.jobs.review_vectors import (
    review_term_counts,
    review_vectorize_export,
    review_vectors_saved_vocabulary,
)
from quayside.jobs.title_loads import title_csv_typed_load, title_filter_extracts
from quayside.jobs.title_tables import (
    clean_titles,
    title_table_publish,
    title_table_rewrite,
    title_table_upsert,
)
from quayside.plans.articles import prune_unanswered
from quayside.schemas import REVIEWS
from tests.awkward_rows import make_delivered_files, header
from tests.helpers import assert_rows_equal, table_rows, write_tables


def read_json_objects(folder: str):
    for file in table_rows(folder, "json_files"):
        try:
            document = json.loads(file["file_text"])
        except ValueError:
            continue
        objects = document if isinstance(document, list) else [document]
        if all(isinstance(item, dict) for item in objects):
            yield from ((file["dataset"], item) for item in objects)


def infer_field_types(objects: list[dict], prefix: str = ""):
    for name in {name for item in objects for name in item}:
        yield from infer_value_types(
            prefix + name, [item.get(name) for item in objects]
        )


def infer_value_types(path: str, values: list):
    values = [value for value in values if value is not None]
    types = {
        float if type(value) is int and not -(2**63) <= value < 2**63 else type(value)
        for value in values
    }
    type_names = {
        dict: "struct",
        list: "array",
        bool: "boolean",
        int: "bigint",
        float: "double",
        str: "string",
    }
    yield path, (
        type_names[next(iter(types))]
        if len(types) == 1
        else "double" if types == {int, float} else "string"
    )
    if types == {dict}:
        yield from infer_field_types(values, f"{path}.")
    if types == {list}:
        yield from infer_value_types(
            f"{path}[]", [element for value in values for element in value]
        )


def get_typed_field(item, name: str, expected_type: type):
    value = item.get(name) if isinstance(item, dict) else None
    if expected_type is str and type(value) in (int, float):
        return str(value)
    return (
        value
        if type(value) is expected_type and (expected_type is not int or value < 2**63)
        else None
    )


def test_schema_discovery_matches_recursive_merge(spark, folder):
    datasets = defaultdict(list)
    for dataset, item in read_json_objects(folder):
        datasets[dataset].append(item)
    expected = [
        (dataset, *field)
        for dataset, objects in datasets.items()
        for field in infer_field_types(objects)
    ]
    assert_rows_equal(json_schema_discovery(spark, folder), expected)


def test_schema_discovery_handles_deep_nesting_and_invalid_unicode(spark, tmp_path):
    nested_json = '{"a":' * 900 + "1" + "}" * 900
    folder = write_tables(
        tmp_path,
        json_files=make_delivered_files(
            ("deep", nested_json), ("broken", '{"x\\ud800": {"y": 1}}')
        ),
    )
    paths = json_schema_discovery(spark, folder).collect()
    assert sum(row.dataset == "deep" for row in paths) == 900
    assert_rows_equal(
        [row[1:] for row in paths if row.dataset == "broken"],
        [("x?", "struct"), ("x?.y", "bigint")],
    )


def test_answered_questions_match_python_reference(spark, folder):
    expected = []
    for article in (
        item for dataset, item in read_json_objects(folder) if dataset == "qa_articles"
    ):
        for paragraph in get_typed_field(article, "paragraphs", list) or []:
            for question in get_typed_field(paragraph, "qas", list) or []:
                answers = [
                    (
                        (
                            get_typed_field(a, "answer_start", int),
                            get_typed_field(a, "text", str),
                        )
                        if isinstance(a, dict)
                        else None
                    )
                    for a in get_typed_field(question, "answers", list) or []
                ]
                if answers and answers[0] and answers[0][1] is not None:
                    parent_fields = get_typed_field(
                        article, "title", str
                    ), get_typed_field(paragraph, "context", str)
                    question_fields = get_typed_field(
                        question, "id", str
                    ), get_typed_field(question, "question", str)
                    expected.append(
                        (*parent_fields, *question_fields, list(dict.fromkeys(answers)))
                    )
    assert_rows_equal(qa_answered_questions(spark, folder), expected)


def test_rejected_files_are_reported_and_logged(spark, awkward, tmp_path, caplog):
    with caplog.at_level(logging.WARNING, "quayside"):
        title_csv_typed_load(spark, awkward, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_files")).select(
        "file_id", "reason"
    )
    assert_rows_equal(
        rejected_df,
        [(2, "header mismatch"), (3, "header mismatch"), (5, "empty"), (6, "empty")],
    )
    assert "rejected_files: 4" in caplog.text


def test_extracts_apply_filter_parameters(spark, awkward):
    extracts_df = title_filter_extracts(
        spark,
        awkward,
        released_after=2021,
        countries=["India"],
        genre_pattern="^c",
        added_from="2021-03-01",
    )
    expected = [("countries", "s2"), ("crime_thriller", "s2"), ("added_in_range", "s2")]
    assert_rows_equal(extracts_df.select("filter_name", "show_id"), expected)


def test_malformed_card_lines_are_quarantined_verbatim(spark, awkward, tmp_path):
    card_csv_corrupt_records(spark, awkward, str(tmp_path))
    corrupt_df = spark.read.parquet(str(tmp_path / "corrupt_records")).filter(
        "dataset IN ('cards', 'cardholders')"
    )
    assert_rows_equal(
        corrupt_df.select("corrupt_record"),
        [("c2",), ("c4,1,a,",), ('2222,,,c2,"x""",y',)],
    )


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (prize_laureate_load, "prizes"),
        (prize_topic_list, "prizes"),
        (qa_answered_questions, "qa_articles"),
    ],
)
def test_corrupt_json_files_are_quarantined(spark, tmp_path, job, dataset):
    folder = write_tables(
        tmp_path,
        json_files=make_delivered_files(
            (dataset, '[{"cut'), (dataset, " "), (dataset, "[]")
        ),
    )
    assert job(spark, folder, folder).isEmpty()
    assert_rows_equal(
        spark.read.parquet(f"{folder}/corrupt_files"),
        [(1, dataset, f"{dataset}-1", '[{"cut')],
    )


def test_article_export_writes_fully_pruned_json_lines(spark, awkward, tmp_path):
    exported_df = qa_nested_export(spark, awkward, str(tmp_path), files=1)
    (output_file,) = (tmp_path / "articles").glob("*.json")
    assert len([json.loads(line) for line in output_file.read_text().splitlines()]) == 3
    assert_rows_equal(prune_unanswered(exported_df), exported_df)


def test_vector_export_includes_intermediate_columns(spark, tmp_path):
    text = f'{header("reviews")}\n7,P,U,N,0,1,5,1,S,"The <b>tea</b>, good tea, bad"\n'
    folder = write_tables(tmp_path, csv_files=make_delivered_files(("reviews", text)))
    review_vectorize_export(spark, folder, folder)
    vectors_df = review_vectorize_export(
        spark, folder, folder, files=1, vocabulary_size=2
    )
    assert_rows_equal(vectors_df, [("7", 2, ["bad", "tea"], [1, 2], [1, 0])])

    (output_file,) = (tmp_path / "reviews_vectorized").glob("*.json")
    record = json.loads(output_file.read_text())
    assert list(record) == [
        *REVIEWS.names,
        "clean_text",
        "words",
        "filtered_words",
        "terms",
        "features",
    ]
    assert record["clean_text"] == "The tea good tea bad"
    assert record["features"] == {
        "type": 0,
        "size": 2,
        "indices": [0, 1],
        "values": [2.0, 1.0],
    }


def test_saved_vocabulary_applies_to_new_reviews(spark, tmp_path):
    training_review = {"review_id": 1, "review_time": "5", "review_text": "tea cup tea"}
    training_folder = write_tables(tmp_path / "early", reviews=[training_review])
    inference_folder = write_tables(
        tmp_path / "later", reviews=[{"review_id": 2, "review_text": "cup new cup"}]
    )
    review_vectors_saved_vocabulary(spark, training_folder, training_folder)
    assert_rows_equal(
        review_term_counts(spark, inference_folder, f"{training_folder}/vocabulary"),
        [(2, "cup", 1, 2)],
    )


def test_republish_overwrites_rows_and_preserves_columns(spark, awkward, tmp_path):
    title_table_publish(spark, awkward, table="published_twice")
    assert (
        spark.table("datasets.published_twice")
        .filter("audio_language = 'Hindi'")
        .count()
        == 1
    )
    updated_folder = write_tables(
        tmp_path, csv_files=make_delivered_files(("titles", "Show_Id,Studio\ns1,Big\n"))
    )
    assert_rows_equal(
        title_table_publish(spark, updated_folder, table="published_twice"),
        [("s1", *[None] * 11)],
    )
    assert spark.table("datasets.published_twice").columns[12:] == [
        "audio_language",
        "odd.name",
        "studio",
    ]


def test_header_over_column_limit_is_reported_without_blocking_publish(spark, tmp_path):
    oversized_header = ",".join(["show_id", *map(str, range(10_001))])
    files = make_delivered_files(
        ("titles", "show_id,studio\ns1,Big"), ("titles", f"{oversized_header}\ns2")
    )
    folder = write_tables(tmp_path, csv_files=files)
    published_df = title_table_publish(
        spark, folder, f"{folder}/output", schema="with_junk"
    )
    assert_rows_equal(published_df.select("show_id"), [("s1",), ("s2",)])
    assert spark.table("with_junk.titles").columns[12:] == ["studio"]
    assert_rows_equal(
        spark.read.parquet(f"{folder}/output/incomplete_files").select("file_id"),
        [(2,)],
    )


def test_load_and_publish_support_non_default_file_system(spark, tmp_path):
    for dataset, record in (
        ("titles", "s1,Movie"),
        ("card_transactions", "t1,2022-01-01 00:00:00"),
    ):
        (tmp_path / dataset).mkdir()
        (tmp_path / dataset / "a.csv").write_text(f"{header(dataset)}\n{record}")
    base_uri = f"viewfs://store/bucket/{tmp_path.name}"
    for _ in range(2):
        published_df = title_table_publish(
            spark, base_uri, f"{base_uri}/lake", schema="in_store"
        )
        assert_rows_equal(
            published_df.select("show_id", "show_type"), [("s1", "Movie")]
        )
        assert_rows_equal(
            load_transactions(spark, base_uri, f"{base_uri}/loads").select(
                "transaction_month"
            ),
            [("2022-01",)],
        )
    assert all(file.startswith(base_uri) for file in published_df.inputFiles())
    assert_rows_equal(
        spark.read.parquet(f"{base_uri}/loads/loaded_files").select("file_name"),
        [("card_transactions/a.csv",)],
    )


def test_title_rewrite_trims_and_deduplicates_idempotently(spark, tmp_path):
    raw_rows = [(" s1", "null ", " MAY 05, 2020"), ("s1", "", "MAY 05, 2020")]
    raw_rows += [("s1", "\tNull", "soon"), (" null", "x", None)]
    folder = write_tables(
        tmp_path,
        titles=[dict(zip(("show_id", "title", "date_added"), row)) for row in raw_rows],
    )
    titles_df = title_table_rewrite(spark, folder)
    assert_rows_equal(
        titles_df.select("show_id", "title", "added_on"),
        [("s1", None, date(2020, 5, 5)), ("s1", "\tNull", None)],
    )
    assert_rows_equal(clean_titles(titles_df), titles_df)


def test_title_upsert_is_idempotent(spark, awkward, tmp_path):
    initial_rows = (
        title_table_upsert(spark, awkward, str(tmp_path)).drop("merge_action").collect()
    )
    assert_rows_equal(
        title_table_upsert(spark, awkward, str(tmp_path)).drop("merge_action"),
        initial_rows,
    )
    missing_id_df = spark.read.parquet(str(tmp_path / "records_without_id"))
    assert_rows_equal(
        missing_id_df.select("file_id", "record_number", "title"),
        [(1, 6, None), (2, 2, "No id")],
    )


def write_transactions_csv(
    folder,
    file_id: int,
    file_name: str,
    *lines: str,
    top: str = header("card_transactions"),
) -> str:
    metadata = {
        "file_id": file_id,
        "file_name": file_name,
        "arrived_at": datetime(2022, 1, 1 + file_id % 10),
    }
    file = {
        **metadata,
        "dataset": "card_transactions",
        "file_text": "\n".join([top, *lines]),
    }
    return write_tables(folder, csv_files=[file])


def test_each_file_name_is_loaded_once_including_late_arrivals(spark, tmp_path):
    output = str(tmp_path / "output")
    write_transactions_csv(tmp_path, 15, "a", "tie,2022-01-01 00:00:00")
    folder = write_transactions_csv(
        tmp_path, 5, "a", "t1,2022-01-01 00:00:00", "t2,soon"
    )
    load_transactions(spark, folder, output)
    write_transactions_csv(tmp_path, 6, "a", "resent,2022-01-01 00:00:00")
    write_transactions_csv(tmp_path, 1, "late", "t3,2021-12-31 23:59:59")
    write_transactions_csv(tmp_path, 7, "headless", "t4,", top="t5,")
    for _ in range(2):
        loaded_df = load_transactions(spark, folder, output).select(
            "file_id", "transaction_id", "transaction_month"
        )
        assert_rows_equal(
            loaded_df,
            [(5, "t1", "2022-01"), (5, "t2", "unknown"), (1, "t3", "2021-12")],
        )
    assert (tmp_path / "output/transactions/transaction_month=2021-12").is_dir()
    assert_rows_equal(
        spark.read.parquet(f"{output}/rejected_files").select("file_name"),
        [("headless",)],
    )


def test_raw_files_with_same_name_in_different_folders_are_all_loaded(spark, tmp_path):
    for expected_count, day in enumerate(["monday", "tuesday"], 1):
        (tmp_path / "card_transactions" / day).mkdir(parents=True)
        (tmp_path / "card_transactions" / day / "part.csv").write_text(
            f"{header('card_transactions')}\n{day}"
        )
        assert (
            load_transactions(spark, str(tmp_path), str(tmp_path / "output")).count()
            == expected_count
        )


@pytest.mark.parametrize("unwritten_marker", ["PLANNED", "DONE"])
def test_interrupted_load_stays_uncommitted_until_next_run(
    spark, tmp_path, monkeypatch, unwritten_marker
):
    output = str(tmp_path / "output")
    original_touch = incremental_load.touch

    def failing_touch(session, path):
        if f"/_{unwritten_marker}_" in path:
            raise InterruptedError
        original_touch(session, path)

    folder = write_transactions_csv(tmp_path, 1, "a", "t1,2022-01-01 00:00:00")
    load_transactions(spark, folder, output)
    write_transactions_csv(tmp_path, 2, "b", "t2,2022-01-02 00:00:00")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental_load, "touch", failing_touch)
        load_transactions(spark, folder, output)
    assert loaded_transactions(spark, output).count() == 1

    write_transactions_csv(tmp_path, 3, "c", "t3,2022-01-03 00:00:00")
    assert_rows_equal(
        load_transactions(spark, folder, output).select("transaction_id"),
        [("t1",), ("t2",), ("t3",)],
    )

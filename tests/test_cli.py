"""Tests for the command-line interface."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from quayside.cli import build_parser, find_jobs, main
from quayside.jobs import title_tables
from quayside.session import DELTA_SETTINGS, object_store_settings
from quayside.sources.files import read_csv
from tests.awkward_rows import TITLES, header
from tests.helpers import assert_rows_equal


@pytest.fixture(autouse=True)
def settings_used(spark, monkeypatch) -> dict:
    """Run commands in the shared SparkSession and capture the settings they request."""
    captured = {}
    monkeypatch.setattr(
        "quayside.cli.build_session",
        lambda name, settings: captured.update(settings) or spark,
    )
    return captured


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--input" in capsys.readouterr().out
    assert "title_country_report" in parser.format_help()


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []


def test_job_parameters_map_to_typed_options():
    parse = build_parser().parse_args
    args = parse(
        "title_filter_extracts --input in --released-after 1999 --countries Peru Chile".split()
    )
    assert (args.released_after, args.countries, args.added_from) == (
        1999,
        ["Peru", "Chile"],
        "2021-02-01",
    )
    assert (
        parse("review_vectorize_export --input in --output out --files 1".split()).files
        == 1
    )
    assert parse("title_dates_parsed --input in --strict".split()).strict


def test_job_reads_raw_files_and_writes_output(spark, tmp_path):
    (tmp_path / "titles-1.csv").write_text(
        f"{header('titles')}\ns1,Movie,,,,Peru,,2021\n"
    )
    (tmp_path / "titles-2.csv").write_text("show_id\ns2\n")
    main(
        [
            "title_csv_typed_load",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/result")).select(
            "country", "release_year"
        ),
        [("Peru", 2021)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/rejected_files")).select("file_name"),
        [("titles-2.csv",)],
    )


def test_output_is_not_duplicated_when_job_writes_its_own_table(awkward, tmp_path):
    main(["qa_nested_export", "--input", awkward, "--output", str(tmp_path)])
    assert [path.name for path in tmp_path.iterdir()] == ["articles"]


def test_previews_result_when_output_is_omitted(awkward, capsys, settings_used):
    session_args = [
        "--s3-endpoint",
        "http://store.example",
        "--conf",
        "spark.executor.memory=2g",
    ]
    main(
        [
            "recipes_with_ingredient",
            "--input",
            awkward,
            "--ingredient",
            "pineapple",
            *session_args,
        ]
    )
    assert "[pineapple]" in capsys.readouterr().out
    assert settings_used == {
        **object_store_settings("http://store.example"),
        "spark.executor.memory": "2g",
    }


def test_delta_format_applies_delta_session_settings(
    awkward, monkeypatch, settings_used
):
    monkeypatch.setattr(title_tables, "dataset_table", Mock())
    main(["title_table_recreate", "--input", awkward, "--file-format", "delta"])
    assert settings_used == DELTA_SETTINGS


def test_intermediate_results_are_cleaned_up_on_exit(spark, awkward, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    main(
        [
            "title_country_sequence",
            "--input",
            awkward,
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert read_csv(spark, str(tmp_path / "result"), multiline=True).count() == len(
        TITLES
    )

"""Load and report jobs for the title catalogue's delivered CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from quayside.functions.parsing import NULL_MARKER, parse_integer, parse_written_date
from quayside.jobs.intake import ingest_csv
from quayside.operators.filters import label_matches
from quayside.schemas import TITLES
from quayside.sources.csv_deliveries import parse_records_by_name
from quayside.sources.deliveries import read_csv_files
from quayside.sources.tables import replace_null_markers

# Columns that are present in only some deliveries.
OPTIONAL_COLUMNS = ("audio_language",)


def cast_title_columns(titles: DataFrame) -> DataFrame:
    """Parse ``date_added`` as a date and ``release_year`` as an integer. Unparseable values become null."""
    return titles.withColumns(
        {
            "date_added": parse_written_date(col("date_added")),
            "release_year": parse_integer(col("release_year")),
        }
    )


def releases_by_country(titles: DataFrame) -> DataFrame:
    """Aggregate row count, release count (non-null ids) and ``date_added`` range by country, most releases first."""
    return (
        titles.groupBy("country")
        .agg(
            count("*").alias("row_count"),
            count("show_id").alias("number_of_releases"),
            F.min("date_added").alias("first_release_date"),
            F.max("date_added").alias("last_release_date"),
        )
        .orderBy(desc("number_of_releases"), "country")
    )


def title_csv_text_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all delivered title records as strings. Columns are resolved by name, so file layouts may differ."""
    columns = [*TITLES.names, *OPTIONAL_COLUMNS]
    records = parse_records_by_name(
        read_csv_files(spark, folder, "titles"), columns, NULL_MARKER
    )
    return records.select("file_id", "fields.*")


def title_csv_typed_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the title files that have the expected header, parsing the date and year columns.

    Unparseable values become null; their records are not dropped.
    """
    records = ingest_csv(read_csv_files(spark, folder, "titles"), "titles", output)
    return cast_title_columns(replace_null_markers(records, TITLES.names)).select(
        "file_id", *TITLES.names
    )


def title_filter_extracts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    released_after: int = 2020,
    home_country: str = "United States",
    countries: Sequence[str] = ("United States", "United Kingdom", "India"),
    genre_pattern: str = "Crime|Thriller",
    added_from: str = "2021-02-01",
    added_until: str = "2021-03-01",
) -> DataFrame:
    """Apply five filters to the delivered titles in a single pass, labelling each match with ``filter_name``."""
    is_recent = col("release_year") > released_after
    filters = {
        "recent": is_recent,
        "us_recent": is_recent & (col("country") == home_country),
        "countries": col("country").isin(list(countries)),
        "crime_thriller": col("listed_in").rlike(genre_pattern),
        "added_in_range": col("date_added").between(
            lit(added_from).cast("date"), lit(added_until).cast("date")
        ),
    }
    return label_matches(
        title_csv_typed_load(spark, folder, output).drop("file_id"),
        filters,
        "filter_name",
    )


def title_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report delivered record and release counts and the ``date_added`` range by country, most releases first."""
    files = read_csv_files(spark, folder, "titles")
    titles = parse_records_by_name(
        files, ["country", "show_id", "date_added"], NULL_MARKER
    ).select("fields.*")
    return releases_by_country(
        titles.withColumn("date_added", parse_written_date(col("date_added")))
    )

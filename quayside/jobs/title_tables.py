"""Jobs that store the title catalogue as a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from quayside.functions.parsing import NULL_MARKER, parse_written_date
from quayside.operators.aggregates import latest_per_key
from quayside.operators.profiling import changed_cells
from quayside.operators.timelines import build_version_history
from quayside.schemas import TITLES, string_struct
from quayside.scratch import materialize
from quayside.sinks.catalog import CatalogTable, ensure_schema
from quayside.sinks.files import resolve_output_folder, quarantine_rows, stores_result
from quayside.sinks.snapshots import SnapshotTable
from quayside.sources.csv_deliveries import (
    ARRIVAL_ORDER,
    collect_header_names,
    incomplete_files,
    parse_records_by_name,
)
from quayside.sources.deliveries import read_csv_files
from quayside.sources.tables import read_table, read_titles
from quayside.storage import join_path

SCHEMA_NAME = "datasets"
SCHEMA_COMMENT = "Tables loaded from delivered files"

TITLE_DETAILS = string_struct(*(name for name in TITLES.names if name != "title"))


def dataset_table(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    file_format: str = "parquet",
    schema: str = SCHEMA_NAME,
) -> CatalogTable:
    """Return a handle to a table in ``schema``, creating the schema at ``location`` if it does not exist."""
    ensure_schema(spark, schema, location, SCHEMA_COMMENT)
    return CatalogTable(spark, schema, name, file_format)


@stores_result
def title_table_publish(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    table: str = "titles",
    file_format: str = "parquet",
    schema: str = SCHEMA_NAME,
) -> DataFrame:
    """Overwrite a managed table with all delivered title records, then read it back by path.

    Every column found in any header is stored, but only the standard ones are returned. Files that are unreadable
    or exceed the table's column limit are listed in ``<output>/incomplete_files``.
    """
    files = read_csv_files(spark, folder, "titles")
    columns = list(dict.fromkeys([*TITLES.names, *collect_header_names(files)]))
    target = dataset_table(spark, table, output, file_format, schema)
    quarantine_rows(
        incomplete_files(files, columns),
        resolve_output_folder(spark, output, "intake"),
        "incomplete_files",
    )
    target.overwrite(
        parse_records_by_name(files, columns, NULL_MARKER).select("fields.*")
    )
    return target.read_by_path().select(*TITLES.names)


@stores_result
def title_table_recreate(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    table: str = "title_details",
    file_format: str = "parquet",
    schema: str = SCHEMA_NAME,
) -> DataFrame:
    """Rebuild the title details table with its declared schema, replacing any existing table of that name."""
    target = dataset_table(spark, table, output, file_format, schema)
    target.recreate(TITLE_DETAILS)
    target.overwrite(read_titles(spark, folder).select(*TITLE_DETAILS.names))
    return target.read()


@stores_result
def title_table_rewrite(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    table: str = "titles_clean",
    file_format: str = "parquet",
    schema: str = SCHEMA_NAME,
) -> DataFrame:
    """Save the raw catalogue as a managed table, then clean it in place. If cleaning fails, the raw table is kept."""
    target = dataset_table(spark, table, output, file_format, schema)
    target.recreate(TITLES)
    target.overwrite(read_table(spark, folder, "titles"))
    target.overwrite(clean_titles(target.read()))
    return target.read()


def clean_titles(titles: DataFrame) -> DataFrame:
    """Trim values, normalize nulls, drop rows without an id, deduplicate, and add the parsed ``added_on`` date."""
    cleaned_columns = (
        when(~trim(name).isin("", NULL_MARKER), trim(name)).alias(name)
        for name in TITLES.names
    )
    distinct_titles = (
        titles.select(*cleaned_columns).dropna(subset="show_id").distinct()
    )
    return distinct_titles.withColumn("added_on", parse_written_date(col("date_added")))


@stores_result
def title_table_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered corrections and new titles into the stored catalogue, keyed on ``show_id``.

    The first run initializes ``<output>/titles`` from the titles table. Only the latest record for each id is
    applied. Records without an id are quarantined in ``<output>/records_without_id``.
    """
    output = resolve_output_folder(spark, output, "title-upsert")
    target = SnapshotTable(spark, join_path(output, "titles"))
    if not target.version():
        target.replace(read_titles(spark, folder))

    records = materialize(_read_raw_records(spark, folder), "title-records")
    quarantine_rows(
        records.filter(col("show_id").isNull()), output, "records_without_id"
    )
    target.upsert(_latest_records(records), "show_id")
    return target.read()


@stores_result
def title_table_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 table in ``<output>/history`` with every title version and its validity interval.

    Records are deduplicated to the last one per title and arrival time, then saved to ``<output>/records``, so later
    runs need only the new files and late-arriving data is ordered correctly. Catalogue rows and delivered records
    without an id are quarantined in ``<output>/records_without_id``.
    """
    output = resolve_output_folder(spark, output, "title-history")
    records_table = SnapshotTable(spark, join_path(output, "records"))
    history_table = SnapshotTable(spark, join_path(output, "history"))
    titles = read_titles(spark, folder)
    records = materialize(_read_raw_records(spark, folder), "title-records")
    has_id = col("show_id").isNotNull()
    quarantine_rows(
        records.unionByName(titles, allowMissingColumns=True).filter(~has_id),
        output,
        "records_without_id",
    )

    records = (
        records.unionByName(records_table.read())
        if records_table.version()
        else records
    )
    records_table.replace(
        latest_per_key(records.filter(has_id), ["show_id", "arrived_at"], ARRIVAL_ORDER)
    )
    history_table.replace(
        build_version_history(
            titles.filter(has_id), records_table.read(), "show_id", "arrived_at"
        )
    )
    return history_table.read()


def title_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Preview an upsert by listing each stored value that would change, with its delivered replacement.

    Run it before ``title_table_upsert`` to catch a delivery that would null out a column. New titles are not listed.
    """
    updates = _latest_records(_read_raw_records(spark, folder))
    changes = changed_cells(read_titles(spark, folder), updates, "show_id")
    return changes.withColumnsRenamed(
        {"old_value": "stored_value", "new_value": "delivered_value"}
    )


def _read_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    records = parse_records_by_name(
        read_csv_files(spark, folder, "titles"), TITLES.names, NULL_MARKER
    )
    return records.select(*ARRIVAL_ORDER, "fields.*")


def _latest_records(records: DataFrame) -> DataFrame:
    return latest_per_key(
        records.dropna(subset="show_id"), ["show_id"], ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)

"""File writers for job results and quarantined rows."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.csv_text import DIALECT
from quayside.scratch import unique_work_folder
from quayside.storage import join_path, require_replaceable

log = logging.getLogger(__name__)


def stores_result(job: Callable) -> Callable:
    """Mark a job as writing its own result, so that the CLI does not write a second copy."""
    job.stores_result = True
    return job


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared checkpoint folder."""
    return str(output) if output else unique_work_folder(spark, purpose)


def overwrite_folder(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: object
) -> None:
    """Overwrite previous output at ``path`` with ``rows``. Fails without deleting if it contains anything else."""
    require_replaceable(rows.sparkSession, path)
    writer = rows.write.options(**_format_options(file_format) | options)
    writer.save(
        path,
        file_format,
        "overwrite",
        list(partition_by) or None,
        partitionOverwriteMode="static",
    )
    log.info("wrote %s", path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the Parquet table partitions present in ``rows`` (dynamic partition overwrite)."""
    rows.write.save(
        path,
        "parquet",
        "overwrite",
        list(partition_by),
        partitionOverwriteMode="dynamic",
    )
    log.info("wrote partitions of %s", path)


def overwrite_and_reload(
    rows: DataFrame, path: str, file_format: str = "parquet", files: int | None = None
) -> DataFrame:
    """Overwrite previous output at ``path`` with ``rows`` and read them back with the same schema.

    JSON is written as JSON Lines, CSV with a header. ``files`` sets the number of output files at the cost of
    a shuffle; by default each task writes its own file.
    """
    overwrite_folder(
        rows if files is None else rows.repartition(files), path, file_format
    )
    return rows.sparkSession.read.load(
        path, file_format, rows.schema, **_format_options(file_format)
    )


def _format_options(file_format: str) -> dict[str, str | bool]:
    if file_format != "csv":
        return {}
    # Spark's CSV writer trims whitespace from every value by default.
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return {
        **DIALECT,
        **whitespace_options,
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
    }


def quarantine_rows(rows: DataFrame, output: str, name: str) -> int:
    """Write rejected rows to ``<output>/<name>``, then log and return the row count."""
    path = join_path(output, name)
    row_count = overwrite_and_reload(rows, path).count()
    log.log(
        logging.WARNING if row_count else logging.INFO,
        "%s: %d, listed in %s",
        name,
        row_count,
        path,
    )
    return row_count

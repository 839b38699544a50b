"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quayside.session import scoped_settings
from quayside.storage import join_path, resolve_hadoop_path

# Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized: ContextVar[list[str]] = ContextVar("materialized")
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def unique_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _checkpoint_folder(spark)
    return join_path(root, f"{purpose}-{uuid.uuid4().hex}")


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_folder = tempfile.mkdtemp(prefix="quayside-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
        sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def intermediate_folder(spark: SparkSession, purpose: str) -> str:
    """Return a ``unique_work_folder`` path registered for cleanup by ``discarding_intermediates``."""
    folder = unique_work_folder(spark, purpose)
    _materialized.get([]).append(folder)
    return folder


def materialize(rows: DataFrame, purpose: str, **options: object) -> DataFrame:
    """Write ``rows`` to the checkpoint folder with the given Parquet ``options`` and read them back.

    This truncates the lineage, so a lost executor costs only a re-read, and gives the optimizer accurate size
    statistics for deciding whether to broadcast the result.
    """
    return _write_and_reload(
        rows, intermediate_folder(rows.sparkSession, purpose), **options
    )


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_fn``, then delete the intermediate results it created."""
    folder = intermediate_folder(spark, purpose)
    with discarding_intermediates(spark):
        return _write_and_reload(build_fn(), folder)


def materialize_bucketed(
    rows: DataFrame, key: str, num_buckets: int, purpose: str
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that joins on that key shuffle only the other side.

    Spark stores bucketing metadata only in the catalog, so the files are registered as an external table until
    they are read back.
    """
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.quayside_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    with scoped_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        writer.saveAsTable(
            table_name, "parquet", path=intermediate_folder(spark, purpose)
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _write_and_reload(rows: DataFrame, folder: str, **options: object) -> DataFrame:
    spark = rows.sparkSession
    with scoped_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options).parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _folders[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing the given ``materialize`` results, which must not be read afterwards."""
    for df in materialized_dfs:
        _delete_folder(df.sparkSession, _folders.pop(df))


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate folders created inside the ``with`` block.

    DataFrames built in the block may depend on those folders, so write them out before it exits.
    """
    created_folders: list[str] = []
    token = _materialized.set(created_folders)
    try:
        yield
    finally:
        _materialized.reset(token)
        for folder in created_folders:
            _delete_folder(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

"""Path utilities for any Hadoop file system: local, HDFS or an object store."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Job output files: Spark data files, their checksums, and markers such as _SUCCESS or _DONE_3.
_DATA_FILE_GLOB = (
    "part-[0-9][0-9][0-9][0-9][0-9]*-????????-????-????-????-????????????*"
)
_JOB_FILE_GLOBS = f"{_DATA_FILE_GLOB},.*.crc,_SUCCESS,_[A-Z]*_[0-9]*"
# Staging and metadata folders used by writers, and partition folders.
_WRITER_FOLDER_GLOBS = "_temporary,.spark-staging-*,_delta_log"
_PARTITION_GLOB = "*=*"


def join_path(folder: str, *segments: str) -> str:
    """Join path segments with forward slashes, which works for both URIs and local paths."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, folder: str) -> int:
    """Return the depth of a folder below its file system root."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.makeQualified(hadoop_path).depth()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal when fully qualified."""
    first, second = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (
            resolve_hadoop_path(spark, path),
            resolve_hadoop_path(spark, other_path),
        )
    )
    return first.equals(second)


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    return len(_glob_status(spark, pattern)) > 0


def is_replaceable(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` does not exist or is a folder containing only earlier job output, at any depth."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    level_glob, folders = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path)), [
        fs.getFileStatus(hadoop_path)
    ]
    while folders:
        job_entries = _glob_status(
            spark,
            join_path(
                level_glob,
                f"{{{_JOB_FILE_GLOBS},{_WRITER_FOLDER_GLOBS},{_PARTITION_GLOB}}}",
            ),
        )
        if any(folder.isFile() for folder in folders) or len(job_entries) < len(
            _glob_status(spark, join_path(level_glob, "*"))
        ):
            return False
        level_glob = join_path(level_glob, _PARTITION_GLOB)
        folders = list(_glob_status(spark, level_glob))
    return True


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless ``path`` is safe to overwrite (see ``is_replaceable``)."""
    if not is_replaceable(spark, path):
        raise FileExistsError(
            f"{path} holds files that are not the output of a job; choose another output folder"
        )


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def max_marker_number(spark: SparkSession, prefix: str) -> int:
    """Return the largest n for which a file ``<prefix><n>`` exists, or 0. The prefix must end in an underscore."""
    marker_names = [
        status.getPath().getName() for status in _glob_status(spark, f"{prefix}*")
    ]
    return max((int(name.rpartition("_")[2]) for name in marker_names), default=0)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Because it has no content, readers never see a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from a Parquet folder, or return an empty DataFrame if it does not exist."""
    if not exists(spark, folder):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)

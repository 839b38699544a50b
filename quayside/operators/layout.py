"""DataFrame size estimation and partitioning helpers."""

from pyspark.sql import DataFrame

# Spark creates one scan task per 4 MB, so below this threshold more than half of the cores are idle.
SMALL_SCAN_BYTES_PER_CORE = 2 * 1024**2


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes. Does not trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark will broadcast the rows in a join, going by ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * SMALL_SCAN_BYTES_PER_CORE
        else df
    )

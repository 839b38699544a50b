"""Run streaming queries with checkpointing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.session import scoped_settings
from quayside.storage import join_path

BatchWriter = Callable[[DataFrame, int], None]

# These jobs accept arbitrarily late data, so they have no watermark and their state is unbounded. RocksDB
# keeps the state on disk and uploads only each batch's changelog to the checkpoint.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With version 3, a join uses one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def run_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    output: str,
    interval: str | None = None,
) -> None:
    """Call ``write_batch`` for each micro-batch, resuming from ``<output>/checkpoint``.

    Returns once all available input is processed. With a trigger ``interval`` such as "1 minute", it keeps
    polling for new input. The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
    with scoped_settings(
        stream_df.sparkSession, _state_settings(stream_df.sparkSession)
    ):
        query = writer.start(checkpointLocation=join_path(output, "checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings, excluding any already set on the session."""
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens its own state store, and the default of 200 is far too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }

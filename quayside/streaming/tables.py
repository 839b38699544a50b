"""Idempotent Parquet sinks for streaming jobs. Replaying a batch leaves the table unchanged."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sinks.files import overwrite_folder
from quayside.storage import join_path, max_marker_number, empty_dataframe, touch

FAN_IN = 8

_MARKER = "_BATCHES_"


def append_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Append a batch as its own partition, which is overwritten on retry."""
    overwrite_folder(rows, join_path(folder, f"batch={batch_id}"))


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one row per key, where each batch appends only its own rows and reads merge them.

    ``combine`` reduces rows matching ``schema`` to one per key, and must be associative and commutative. Every
    ``FAN_IN``-th batch is compacted with the preceding parts into one part at the next level (tiered compaction).
    Each row is therefore rewritten once per level, and a read scans fewer than ``FAN_IN`` parts per level.
    Superseded parts are overwritten by later batches. The table is the stream's only state.
    """

    folder: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the merged rows of all committed batches."""
        parts = self._parts(self._batches(spark))
        return (
            self.combine(self._scan(spark, parts))
            if len(parts) > 1
            else self._scan(spark, parts)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, skipping it if it is already committed.

        The batch is written to a part that is not yet visible to readers, then committed with a marker file.
        A failure at any point therefore neither loses rows nor applies the batch twice.
        """
        spark = batch_df.sparkSession
        batch_count = batch_id + 1
        if (committed_count := self._batches(spark)) == batch_count:
            return
        if committed_count != batch_id:
            raise ValueError(
                f"{self.folder} holds {committed_count} batches, but the stream's checkpoint has seen {batch_id}"
            )
        current_parts, (*retained_parts, target_part) = self._parts(
            committed_count
        ), self._parts(batch_count)
        overwrite_folder(
            self.combine(
                batch_df.unionByName(
                    self._scan(spark, current_parts[len(retained_parts) :])
                )
            ),
            target_part,
        )
        touch(spark, join_path(target_part, f"{_MARKER}{batch_count}"))

    def _batches(self, spark: SparkSession) -> int:
        return max_marker_number(spark, join_path(self.folder, "level-*", _MARKER))

    def _parts(self, batch_count: int, level: int = 0) -> list[str]:
        """Return the part folders that store ``batch_count`` batches, oldest first.

        The number of parts at each level is the corresponding digit of ``batch_count`` in base ``FAN_IN``.
        """
        if not batch_count:
            return []
        level_parts = [
            join_path(self.folder, f"level-{level}-part-{index}")
            for index in range(batch_count % FAN_IN)
        ]
        return self._parts(batch_count // FAN_IN, level + 1) + level_parts

    def _scan(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        return (
            spark.read.schema(self.schema).parquet(*parts)
            if parts
            else empty_dataframe(spark, self.schema)
        )

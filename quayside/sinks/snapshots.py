"""A Parquet table that can be replaced atomically, even by a query that reads from it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.operators.joins import lookup_join
from quayside.scratch import materialize
from quayside.sinks.files import overwrite_folder
from quayside.storage import join_path, max_marker_number, touch

_VERSION_MARKER_PREFIX = "_VERSION_"


@dataclass(frozen=True)
class SnapshotTable:
    """A double-buffered table: one folder holds the current snapshot while the other is being written.

    A snapshot is committed by adding the next version marker after all its rows are written. A write that
    fails before then is invisible to readers. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist yet."""
        return max_marker_number(
            self.spark, join_path(self.folder, "snapshot-[01]", _VERSION_MARKER_PREFIX)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        if not (version := self.version()):
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return self.spark.read.parquet(self._snapshot(version))

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents with ``rows``."""
        next_version = self.version() + 1
        overwrite_folder(rows, self._snapshot(next_version))
        touch(
            self.spark,
            join_path(
                self._snapshot(next_version), f"{_VERSION_MARKER_PREFIX}{next_version}"
            ),
        )

    def upsert(self, changes_df: DataFrame, key: str) -> None:
        """Upsert by ``key``: each change replaces all matching rows, or is inserted if there are none.

        ``changes_df`` must have one row per non-null key. Existing rows are not shuffled as long as the change
        keys are small enough to broadcast. The table's last column, ``merge_action``, records whether this merge
        "updated", "inserted" or "kept" each row.
        """
        changes_df = materialize(changes_df, "changes")
        existing_df = self.read().select(*changes_df.columns)
        change_keys_df = changes_df.select(key)
        unchanged_df = lookup_join(
            existing_df, change_keys_df, key, "left_anti"
        ).withColumn("merge_action", lit("kept"))
        matched_keys_df = (
            existing_df.select(key)
            .distinct()
            .join(change_keys_df, key, "left_semi")
            .withColumn("merge_action", lit("updated"))
        )
        upserts_df = changes_df.join(matched_keys_df, key, "left").fillna(
            {"merge_action": "inserted"}
        )
        self.replace(
            unchanged_df.unionByName(upserts_df).select(
                *changes_df.columns, "merge_action"
            )
        )

    def _snapshot(self, version: int) -> str:
        return join_path(self.folder, f"snapshot-{version % 2}")

"""Shuffle large numbers of small numeric records, such as one per word in a corpus.

As individual rows, these records would take several times their size and dominate a job's runtime. Instead, each
task packs its records for a shard into a single row of binary columns, and Spark groups those rows by shard.

The shard count grows with the corpus, until a buffer holds barely one record per shard. Records are then shuffled in
two stages: first as one row per range of shards, then as one row per shard. With n shards, a buffer thus produces
about sqrt(n) rows, each of which stays densely packed.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from quayside.llm.arrays import sizes_to_offsets, find_runs
from quayside.llm.batches import slice_batches
from quayside.session import shuffle_partitions

RECORDS_PER_SHARD = 500_000
RECORDS_PER_BUFFER = 500_000
SHARDS_PER_CORE = 8
# Above this shard count, a full buffer would average fewer than 16 records per packed row.
MAX_DIRECT_SHARDS = RECORDS_PER_BUFFER // 16

Fields = Mapping[str, type]
Records = Mapping[str, np.ndarray]


def shard_count(
    spark: SparkSession, n_records: float, per_shard: int = RECORDS_PER_SHARD
) -> int:
    """Return a shard count large enough to keep shards small and use every core."""
    min_shards = min(
        shuffle_partitions(spark),
        SHARDS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return max(min_shards, math.ceil(n_records / per_shard))


def take(records: Records, index: np.ndarray) -> dict[str, np.ndarray]:
    """Select records by index array or boolean mask."""
    return {name: values[index] for name, values in records.items()}


def buffer_records(
    chunks: Iterable[Records], buffer_size: int = RECORDS_PER_BUFFER
) -> Iterator[dict[str, np.ndarray]]:
    """Concatenate chunks into buffers of about ``buffer_size`` records, preserving order."""
    pending, size = [], 0

    def flush() -> dict[str, np.ndarray]:
        records = {
            name: np.concatenate([chunk[name] for chunk in pending])
            for name in pending[0]
        }
        pending.clear()
        return records

    for chunk in chunks:
        pending.append(chunk)
        size += len(next(iter(chunk.values())))
        if size >= buffer_size:
            size = 0
            yield flush()
    if size:
        yield flush()


@dataclass(frozen=True)
class Exchange:
    """The layout of a shuffle: the NumPy dtype of each record field and the number of shards."""

    fields: Fields
    shards: int

    @property
    def range_size(self) -> int:
        """The number of consecutive shards that share one row produced by ``pack``."""
        return 1 if self.shards <= MAX_DIRECT_SHARDS else math.isqrt(self.shards)

    @property
    def sent_fields(self) -> Fields:
        """The record fields in a packed row, including the ``target`` shard if the row spans multiple shards."""
        return (
            self.fields if self.range_size == 1 else {**self.fields, "target": np.int32}
        )

    @property
    def schema(self) -> str:
        """The schema of the rows produced by ``pack``."""
        return _packed_schema(self.sent_fields)

    def pack(self, hashes: np.ndarray, records: Records) -> pa.RecordBatch:
        """Pack records into one row per shard range. Records with equal 64-bit ``hashes`` go to the same shard."""
        shard_ids = ((hashes >> np.uint64(32)) % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )
        return _pack(
            self.sent_fields,
            shard_ids // self.range_size,
            {**records, "target": shard_ids},
        )

    def unpack(self, packed: pa.Table) -> dict[str, np.ndarray]:
        """Deserialize packed rows into records."""
        return _unpack(self.fields, packed)

    def send(
        self,
        df: DataFrame,
        pack: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    ) -> DataFrame:
        """Sort each partition by ``key``, which must be unique, and apply ``pack`` to produce packed rows.

        Sorting keeps routing deterministic even when it depends on earlier records: a task retried after executor
        loss sends every record to the same shard as the first attempt.
        """
        return df.sortWithinPartitions("key").mapInArrow(pack, self.schema)

    def by_shard(self, packed: DataFrame) -> DataFrame:
        """Return the records as single-shard rows, shuffling and repacking rows that span a shard range."""
        if self.range_size == 1:
            return packed

        def repack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in buffer_records(
                _unpack(self.sent_fields, batch)
                for batch in slice_batches(batches, "target")
            ):
                yield _pack(self.fields, records["target"], records)

        # Salting by source partition splits a range into as many groups as it has shards and is stable across retries.
        salted = packed.withColumn(
            "sender", spark_partition_id() % self.range_size
        ).repartition("shard", "sender")
        return salted.sortWithinPartitions("shard").mapInArrow(
            repack, _packed_schema(self.fields)
        )

    def reduce(
        self,
        packed: DataFrame,
        reducer: Callable[[Records], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed rows and apply ``reducer`` to each shard's records. Record order is not guaranteed."""

        def reduce_shard(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches([reducer(self.unpack(table))])

        return self.by_shard(packed).groupBy("shard").applyInArrow(reduce_shard, schema)


def _packed_schema(fields: Fields) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in fields)])


def _pack(fields: Fields, shard_ids: np.ndarray, records: Records) -> pa.RecordBatch:
    order = np.argsort(shard_ids, kind="stable")
    starts, sizes = find_runs(shard_ids[order])
    columns = {"shard": shard_ids[order[starts]].astype(np.int32)}
    for name, dtype in fields.items():
        values = records[name].astype(dtype, copy=False)[order]
        offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(columns)


def _unpack(fields: Fields, packed: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        name: np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in fields.items()
    }

"""Stateful streaming operations that handle key skew."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence


def drop_local_duplicates(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without keeping state. Nested columns are not supported.

    Spark shuffles streaming rows before deduplicating them, so a heavily duplicated row would otherwise
    overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_stream(
    stream_df: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on ``key_columns`` (all columns by default). With no watermark, keys never expire."""
    return drop_local_duplicates(stream_df).dropDuplicates(
        list(key_columns or stream_df.columns)
    )


def join_streams(
    large_df: DataFrame, small_df: DataFrame, join_key: str, num_salt_buckets: int
) -> DataFrame:
    """Inner join two streams on a salted key, allowing either side to arrive arbitrarily late.

    Adaptive query execution does not apply to stateful joins, and a key with state cannot change partition. To
    handle skew, ``large_df`` is salted by row hash and ``small_df`` is replicated for each salt value.
    ``num_salt_buckets`` must stay the same for the lifetime of a checkpoint.
    """
    salted_df = large_df.withColumn(
        "_slice", pmod(F.hash(*large_df.columns), lit(num_salt_buckets))
    )
    replicated_df = small_df.withColumn(
        "_slice", explode(sequence(lit(0), lit(num_salt_buckets - 1)))
    )
    return salted_df.join(replicated_df, [join_key, "_slice"]).drop("_slice")

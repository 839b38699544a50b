"""Candidate generation with LSH banding: texts whose signatures match across a whole band share a bucket."""

from collections.abc import Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    explode,
    get,
    inline,
    monotonically_increasing_id,
    shiftleft,
    transform,
)

from quayside.llm.arrays import (
    combine,
    has_prior_occurrences,
    mix64,
    occurs_more_than,
    run_start_mask,
    find_runs,
)
from quayside.llm.batches import SLICE_BYTES, lists, slice_batches
from quayside.llm.corpus import join_annotations
from quayside.llm.exchange import (
    RECORDS_PER_BUFFER,
    Exchange,
    Records,
    buffer_records,
    shard_count,
    take,
)
from quayside.llm.shingles import Bags
from quayside.llm.signatures import band_hashes
from quayside.llm.words import hash_ranges, utf8_bytes
from quayside.scratch import materialize, release

# Maximum members of a bucket that one buffer sends to the bucket's shard, so hot buckets cannot cause skew. Any
# further members are already known to share the bucket, so they are flagged "settled" and partitioned by document.
MAX_WITNESSES = 6

_LOCATION_FIELDS = {"key": np.int64, "part": np.int32}
_DOCUMENT_BUCKETS_SCHEMA = "key bigint, parts array<int>, buckets array<array<bigint>>"
# Spark's monotonically_increasing_id() leaves the bits from this position upward unused.
_RANK_SHIFT = 56


class SimilarityMeasure(Protocol):
    """Defines the unit of comparison, such as lines or whole texts, and how similarity is computed."""

    threshold: float
    bands: int

    def parts(self, text: Column) -> Column:
        """Split a text column into an array of parts."""

    def split(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Split texts as ``parts`` does, returning the ``key``, ``part`` index and ``text`` of each part to compare."""

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute one signature per part. The signature length must be a multiple of ``bands``."""

    def sets(self, texts: pa.Array) -> Bags:
        """Return the sets used to verify candidates by Jaccard similarity."""


def iter_part_batches(
    batches: Iterable[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    """Split texts into parts and yield them in batches of bounded size."""
    return slice_batches(
        map(measure.split, slice_batches(batches, "text", budget=8 * SLICE_BYTES)),
        "text",
    )


def find_lsh_candidates(
    texts: DataFrame, part_count: int, measure: SimilarityMeasure
) -> DataFrame:
    """Find and materialize the parts, out of ``part_count`` in total, that share a bucket with a different part.

    ``texts`` has ``key`` and ``text`` columns. The result has each part's ``key``, ``part`` index and ``text``, its
    shared ``buckets`` and a unique ``node`` id. Parts that share more buckets get lower ids, so the lowest id in a
    bucket is its most representative member. Exact duplicates are usually reduced to their first occurrence.
    """
    annotations = materialize(_shared_buckets(texts, part_count, measure), "buckets")
    part_structs = arrays_zip(
        col("parts").alias("part"), col("texts").alias("text"), "buckets"
    )
    split_texts = join_annotations(texts, annotations).withColumn(
        "all", explode(array(measure.parts(col("text"))))
    )
    candidate_texts = split_texts.withColumn(
        "texts", transform("parts", lambda part: get("all", part))
    )
    candidate_parts = candidate_texts.select("key", inline(part_structs))
    rank = shiftleft(
        (measure.bands - array_size("buckets")).cast("bigint"), _RANK_SHIFT
    )
    candidates = materialize(
        candidate_parts.withColumn("node", rank + monotonically_increasing_id()),
        "candidates",
    )
    release(annotations)
    return candidates


def _shared_buckets(
    texts: DataFrame, part_count: int, measure: SimilarityMeasure
) -> DataFrame:
    bands = measure.bands
    shards = shard_count(texts.sparkSession, part_count * measure.bands)
    by_bucket = Exchange(
        {
            "bucket": np.uint64,
            "content": np.uint32,
            "settled": np.bool_,
            **_LOCATION_FIELDS,
        },
        shards,
    )
    by_document = Exchange({"bucket": np.uint64, **_LOCATION_FIELDS}, shards)

    def hash_parts(batch: pa.RecordBatch) -> Records:
        data, offsets = utf8_bytes(batch["text"])
        return {
            "key": batch["key"].to_numpy(),
            "part": batch["part"].to_numpy(),
            "content": hash_ranges(data, offsets[:-1], offsets[1:]),
            "bucket": band_hashes(measure.signatures(batch["text"]), bands),
        }

    def emit_bucket_members(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashed in buffer_records(
            map(hash_parts, iter_part_batches(batches, measure)),
            RECORDS_PER_BUFFER // bands,
        ):
            hashed = _earliest_per_key(hashed, "content")
            members = {
                name: np.repeat(hashed[name], bands)
                for name in ("key", "part", "content")
            }
            members["bucket"] = buckets = hashed["bucket"].ravel()
            members["settled"] = is_overflow = has_prior_occurrences(
                buckets, MAX_WITNESSES
            )
            partition_keys = buckets.copy()
            partition_keys[is_overflow] = mix64(members["key"][is_overflow])
            yield by_bucket.pack(partition_keys, members)

    def filter_shared_buckets(members: Records) -> pa.RecordBatch:
        members = take(
            members, members["settled"] | occurs_more_than(members["bucket"], 1)
        )
        members = _earliest_per_key(members, "content", "bucket")
        starts, sizes = find_runs(members["bucket"])
        in_complete_bucket = (
            np.repeat(sizes < MAX_WITNESSES, sizes) & ~members["settled"]
        )
        # Re-key small buckets by a hash of their members, so that identical buckets from different bands merge.
        membership_hashes = np.add.reduceat(
            combine(mix64(members["key"]), members["part"] + 1), starts
        )
        members["bucket"] = np.where(
            in_complete_bucket, np.repeat(membership_hashes, sizes), members["bucket"]
        )
        members = take(members, members["settled"] | np.repeat(sizes > 1, sizes))
        return by_document.pack(mix64(members["key"]), members)

    shared = by_bucket.reduce(
        by_bucket.send(texts, emit_bucket_members),
        filter_shared_buckets,
        by_document.schema,
    )
    return by_document.reduce(shared, _group_by_document, _DOCUMENT_BUCKETS_SCHEMA)


def _earliest_per_key(records: Records, *key_fields: str) -> Records:
    order = np.lexsort([records[name] for name in ("part", "key", *key_fields)])
    return take(
        records, order[run_start_mask(*(records[name][order] for name in key_fields))]
    )


def _group_by_document(members: Records) -> pa.RecordBatch:
    members = _earliest_per_key(members, "bucket", "part", "key")
    part_starts, buckets_per_part = find_runs(members["key"], members["part"])
    document_starts, parts_per_document = find_runs(members["key"][part_starts])
    columns = {
        "key": members["key"][part_starts][document_starts],
        "parts": lists(parts_per_document, members["part"][part_starts]),
        "buckets": lists(
            parts_per_document,
            lists(buckets_per_part, members["bucket"].view(np.int64)),
        ),
    }
    return pa.record_batch(columns)

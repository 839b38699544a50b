"""Cluster exact and near-duplicate texts without materializing all pairs in a group."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from quayside.llm.arrays import (
    has_prior_occurrences,
    mix64,
    occurs_more_than,
    sizes_to_row_indices,
    concat_ranges,
    find_runs,
)
from quayside.llm.banding import (
    SimilarityMeasure,
    find_lsh_candidates,
    iter_part_batches,
)
from quayside.llm.batches import slice_bounds, slice_batches, flatten_lists
from quayside.llm.exchange import Exchange, Records, buffer_records, shard_count, take
from quayside.llm.shingles import ShingleSets
from quayside.llm.union_find import LINKS, links_to_roots, union_find, union_pairs
from quayside.scratch import materialize

# A bucket member's weight is its byte size plus a fixed overhead, which bounds a block's text size and member count.
MEMBER_WEIGHT = 1 << 10
BLOCK_WEIGHT = 1 << 20
SHARD_WEIGHT = 1 << 23
PAIRS_PER_STEP = 1 << 13

# The two low bits of a tile assignment. A tile compares members within one block, or a left block with a right one.
_ALONE, _LEFT, _RIGHT = range(3)
_MEMBERS = "key bigint, part int, class binary"


def exact_copies(texts: DataFrame, count: int, measure: SimilarityMeasure) -> DataFrame:
    """Return the ``key`` and ``part`` of each exact duplicate, with the ``first_key`` where its text occurs.

    ``count`` is the total number of parts. Texts are compared by 128-bit hash.
    """
    fields = {
        "digest": np.uint64,
        "proof": np.uint64,
        "settled": np.bool_,
        "key": np.int64,
        "part": np.int32,
    }
    exchange = Exchange(fields, shard_count(texts.sparkSession, count))

    def hash_parts(parts: pa.RecordBatch) -> Records:
        digests = b"".join(
            map(xxhash.xxh3_128_digest, parts["text"].cast(pa.binary()).to_numpy(False))
        )
        prefix, suffix = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        return {
            "digest": prefix,
            "proof": suffix,
            "key": parts["key"].to_numpy(),
            "part": parts["part"].to_numpy(),
        }

    def pack_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in buffer_records(
            map(hash_parts, iter_part_batches(batches, measure))
        ):
            # A shard needs only two copies to detect a duplicate. Route the rest by document key to avoid skew.
            parts["settled"] = has_prior_occurrences(parts["digest"], 2)
            yield exchange.pack(
                np.where(parts["settled"], mix64(parts["key"]), parts["digest"]), parts
            )

    def keep_repeated(parts: Records) -> pa.RecordBatch:
        parts = take(parts, parts["settled"] | occurs_more_than(parts["digest"], 1))
        cluster_ids = (
            np.column_stack((parts["digest"], parts["proof"]))
            .view("V16")
            .ravel()
            .tolist()
        )
        return pa.record_batch(
            {
                "key": parts["key"],
                "part": parts["part"],
                "class": pa.array(cluster_ids, pa.binary()),
            }
        )

    repeated = exchange.reduce(
        exchange.send(texts, pack_hashes), keep_repeated, _MEMBERS
    )
    return _select_duplicates(materialize(repeated, "repeated-parts"))


def near_copies(texts: DataFrame, count: int, measure: SimilarityMeasure) -> DataFrame:
    """Return each ``key`` and ``part`` that is not the first in its cluster, with the cluster's ``first_key``.

    Two candidates from ``find_lsh_candidates`` are linked if they share a bucket and their exact similarity meets the
    threshold; a cluster (``class``) is a connected component of those links. Comparing each bucket member with one
    pivot merges groups of duplicates in linear time. Only buckets that still span multiple clusters are then searched
    exhaustively, in tiles of bounded size, so no link between clusters is missed.
    """
    candidates = find_lsh_candidates(texts, count, measure)
    parts = candidates.select("node", "text")
    members = candidates.select(
        "key", "part", "node", "buckets", octet_length("text").alias("bytes")
    )
    members = _merge_classes(
        members.withColumn("class", col("node")), _pivot_links(members, parts, measure)
    )
    unresolved = materialize(_unresolved_buckets(members), "open-buckets")
    if total_weight := unresolved.agg(F.sum("tiled_weight")).first()[0]:
        shards = shard_count(texts.sparkSession, total_weight, SHARD_WEIGHT)
        links = _tile_links(_assign_tiles(members, unresolved, shards), parts, measure)
        members = _merge_classes(members.select("key", "part", "class"), links)
    return _select_duplicates(members)


def _select_duplicates(members: DataFrame) -> DataFrame:
    position = struct("key", "part")
    clusters = members.groupBy("class").agg(
        F.min(position).alias("first"), F.count("*").alias("size")
    )
    # With both join sides materialized, adaptive query execution can split a cluster too large for one task.
    clusters = materialize(clusters.filter(col("size") > 1).drop("size"), "classes")
    duplicates = members.join(clusters, "class").filter(position != col("first"))
    return duplicates.select("key", "part", col("first.key").alias("first_key"))


def _merge_classes(members: DataFrame, links: DataFrame) -> DataFrame:
    merged = members.join(union_find(links).toDF("class", "merged"), "class", "left")
    return materialize(
        merged.withColumn("class", coalesce("merged", "class")).drop("merged"),
        "members",
    )


def _explode_buckets(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {"bucket": explode("buckets"), "weight": col("bytes") + MEMBER_WEIGHT}
    )


def _pivot_links(
    members: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Link each node to the pivot (lowest node) of each of its buckets, if they meet the similarity threshold."""

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in slice_batches(batches, "text", "parent_text"):
            nodes = np.concatenate((pairs["node"], pairs["parent"]))
            _, unique_indices, inverse = np.unique(
                nodes, return_index=True, return_inverse=True
            )
            sets = ShingleSets(
                pa.concat_arrays([pairs["text"], pairs["parent_text"]]).take(
                    unique_indices
                ),
                measure.sets,
            )
            yield pairs.select(["node", "parent"]).filter(
                sets.are_similar(*inverse.reshape(2, -1), measure.threshold)
            )

    memberships = _explode_buckets(members)
    pivots = materialize(
        memberships.groupBy("bucket").agg(F.min("node").alias("parent")), "pivots"
    )
    pairs = (
        memberships.join(pivots, "bucket")
        .select("node", "parent")
        .filter(col("node") != col("parent"))
    )
    pairs = (
        pairs.distinct()
        .join(texts, "node")
        .join(texts.toDF("parent", "parent_text"), "parent")
    )
    return pairs.mapInArrow(verify_pairs, LINKS)


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that may contain more links, with their ``outer`` and ``inner`` block counts.

    Inner blocks hold the highest-weight cluster of a large bucket and need not be compared with each other.
    """
    weight = col("weight")
    max_weight = col("heaviest")
    total_weight = F.sum("weight").alias("weight")
    clusters = _explode_buckets(members).groupBy("bucket", "class")
    clusters = clusters.agg(
        total_weight, F.count("*").alias("n"), F.min("node").alias("pivot")
    )
    buckets = clusters.groupBy("bucket").agg(
        total_weight,
        F.sum("n").alias("n"),
        F.min("pivot").alias("pivot"),
        F.max(weight).alias("heaviest"),
        max_by("class", weight).alias("main_class"),
    )
    inner_weight = when(weight > BLOCK_WEIGHT, max_weight).otherwise(0)
    n_outer = ceil((weight - inner_weight) / BLOCK_WEIGHT)
    n_inner = ceil(inner_weight / BLOCK_WEIGHT)
    return buckets.filter((col("n") > 2) & (weight > max_weight)).select(
        *("bucket", "pivot", "main_class"),
        n_outer.alias("outer"),
        n_inner.alias("inner"),
        (weight * n_outer + (weight - inner_weight) * n_inner).alias("tiled_weight"),
    )


def _assign_tiles(members: DataFrame, unresolved: DataFrame, shards: int) -> DataFrame:
    """Return the tile assignments (``seats``) for each ``shard`` and ``node``.

    Tiles are sharded by their bucket's pivot, so heavily overlapping buckets share one copy of each member. A node
    is the pivot of at most one bucket per band.
    """
    n_outer = col("outer")
    n_inner = col("inner")
    block = col("block")
    other_block = col("other")

    def hash_to_block(n_blocks: Column) -> Column:
        return pmod(xxhash64("node"), n_blocks)

    is_inner = (n_inner > 0) & (col("class") == col("main_class"))
    df = _explode_buckets(members).join(unresolved, "bucket")
    df = df.withColumn(
        "block",
        when(is_inner, n_outer + hash_to_block(n_inner)).otherwise(
            hash_to_block(n_outer)
        ),
    )
    n_compared_blocks = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    df = df.withColumn("other", explode(sequence(lit(0), n_compared_blocks - 1)))
    tile = least(block, other_block), greatest(block, other_block)
    side = (
        when(block == other_block, _ALONE)
        .when(block < other_block, _LEFT)
        .otherwise(_RIGHT)
    )
    shard = pmod(xxhash64("pivot", *tile), lit(shards)).alias("shard")
    assignment = shiftleft(xxhash64("bucket", *tile), 2) + side
    return df.groupBy(shard, "node", "class").agg(
        collect_list(assignment).alias("seats")
    )


def _tile_links(
    assignments: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Find links between clusters within each tile, skipping pairs whose clusters the task has already merged."""

    def find_links(table: pa.Table) -> pa.Table:
        sets = ShingleSets(table["text"].combine_chunks(), measure.sets)
        bitmaps = sets.bitmaps()
        cluster_ids, cluster_indices = np.unique(
            table["class"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(cluster_ids))
        for left, right in _tile_pairs(*flatten_lists(table["seats"].combine_chunks())):
            is_unmerged = roots[cluster_indices[left]] != roots[cluster_indices[right]]
            left = left[is_unmerged]
            right = right[is_unmerged]
            is_candidate = sets.may_be_similar(bitmaps, left, right, measure.threshold)
            left, right = np.divmod(
                np.unique(left[is_candidate] * len(table) + right[is_candidate]),
                len(table),
            )
            is_similar = sets.are_similar(left, right, measure.threshold)
            roots = union_pairs(
                roots,
                cluster_indices[left[is_similar]],
                cluster_indices[right[is_similar]],
            )
        return pa.Table.from_batches([links_to_roots(cluster_ids, roots)])

    return (
        assignments.join(texts, "node").groupBy("shard").applyInArrow(find_links, LINKS)
    )


def _tile_pairs(
    counts: np.ndarray, assignments: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare within each tile, in batches of bounded size."""
    order = np.argsort(assignments, kind="stable")
    rows = sizes_to_row_indices(counts)[order]
    assignments = assignments[order]

    def find_run_ends(values: np.ndarray) -> np.ndarray:
        starts, sizes = find_runs(values)
        return np.repeat(starts + sizes, sizes)

    right_starts = np.where(
        assignments & 3 == _ALONE,
        np.arange(len(assignments)) + 1,
        find_run_ends(assignments),
    )
    pair_counts = find_run_ends(assignments >> 2) - right_starts
    for chunk in slice_bounds(pair_counts, PAIRS_PER_STEP):
        yield np.repeat(rows[chunk], pair_counts[chunk]), rows[
            concat_ranges(right_starts[chunk], pair_counts[chunk])
        ]

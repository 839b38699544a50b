"""Approximate maximum inner product search using a k-means tree, with calibrated recall."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from quayside.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    positions_in_runs,
    concat_ranges,
    find_runs,
)
from quayside.llm.batches import flatten_lists
from quayside.llm.exchange import Exchange, Records, buffer_records, shard_count, take
from quayside.llm.kmeans_tree import KMeansTree
from quayside.scratch import materialize, release

log = logging.getLogger(__name__)

ROWS_PER_CELL = 2_048
QUERIES_PER_BLOCK = 512
MIN_SAMPLED_PER_LEAF = 16

_MATCH = {
    "query": np.int64,
    "query_id": np.int64,
    "vec_id": np.int64,
    "score": np.float64,
    "leaf": np.int32,
}
_RANKED = (
    "query bigint, query_id bigint, vec_id bigint, score double, leaf int, rank int"
)
_CELLS = "cell bigint, leaves binary, ids binary, vectors binary, seniors binary"
_PROBES = "cell bigint, queries binary, query_ids binary, query_vectors binary, visitors binary, visited binary"


class Router:
    """Routes rows and queries to index partitions (cells), given that tree node ``n`` holds ``sizes[n]`` rows.

    Oversized leaves are split into shards (``shares``). Adjacent leaves and shards are grouped into cells of about
    ``ROWS_PER_CELL`` rows, so a query is sent to a cell only once, however many of its leaves it probes.
    """

    def __init__(self, tree: KMeansTree, sizes: np.ndarray):
        self.tree = tree
        self.sizes = sizes
        self.width = tree.centres.shape[1]
        self.shares = -(-sizes // ROWS_PER_CELL)
        self.first_shares = sizes_to_offsets(self.shares)
        self.cell_of_share = (
            sizes_to_offsets(np.repeat(sizes // self.shares.clip(1), self.shares))[:-1]
            // ROWS_PER_CELL
        )

    def cells(self, leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the cell of each row, using an arbitrary hash to pick a shard within its leaf."""
        return self.cell_of_share[
            self.first_shares[leaves] + hashes % self.shares[leaves]
        ]

    def leaves(
        self, query: np.ndarray, k: int = 0, n_probes: float = np.inf
    ) -> list[int]:
        """Return the first ``n_probes`` non-empty leaves, plus any needed to cover ``k`` rows besides the query."""
        leaves, row_count = [], 0
        for leaf in self.tree.visit(query):
            if len(leaves) >= n_probes and row_count > k:
                break
            if size := self.sizes[leaf]:
                leaves.append(leaf)
                row_count += size
        return leaves

    def probes(
        self, queries: pa.RecordBatch, k: int, n_probes: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per probed cell with its queries and pairs of query index (``visitors``) and leaf (``visited``).

        If ``n_probes`` is None, every query is sent to every cell and both arrays are empty.
        """
        vectors = _to_matrix(queries["vector"], self.width)
        query_keys = queries["query"].to_numpy()
        ids = queries["id"].to_numpy()
        fields = {"queries": query_keys, "query_ids": ids, "query_vectors": vectors}

        def build_probe(
            cell: int,
            selection: np.ndarray | slice,
            probe_queries: np.ndarray,
            probe_leaves: np.ndarray,
        ) -> pa.RecordBatch:
            return _packed_row(
                cell,
                take(fields, selection)
                | {"visitors": probe_queries, "visited": probe_leaves},
            )

        if n_probes is None:
            yield from (
                build_probe(cell, slice(None), np.empty(0), np.empty(0))
                for cell in np.unique(self.cell_of_share)
            )
            return
        leaves_per_query = [self.leaves(vector, k, n_probes) for vector in vectors]
        leaves = np.concatenate(leaves_per_query).astype(np.int32)
        cells = self.cell_of_share[
            concat_ranges(self.first_shares[leaves], self.shares[leaves])
        ]
        query_indices, leaves = (
            np.repeat(values, self.shares[leaves])
            for values in (
                sizes_to_row_indices(list(map(len, leaves_per_query))),
                leaves,
            )
        )
        order = np.lexsort((leaves, cells))
        for probe_indices in np.split(order, find_runs(cells[order])[0])[1:]:
            selection, probe_queries = np.unique(
                query_indices[probe_indices], return_inverse=True
            )
            yield build_probe(
                cells[probe_indices[0]],
                selection,
                probe_queries.astype(np.int32),
                leaves[probe_indices],
            )


@dataclass(frozen=True)
class TreeIndex:
    """A vector index materialized as ``cells`` of bounded size, with rows sorted by tree leaf."""

    router: Router
    cells: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        leaf_rows: int = 128,
        max_sampled_values: int = 4_000_000,
    ) -> "TreeIndex":
        """Index every valid row of a DataFrame with ``vec_id`` and ``embedding`` columns.

        The tree is fitted on a hash-based sample of at most ``max_sampled_values`` vector components in total. Each
        leaf holds about ``leaf_rows`` rows, or more if the sample is too small to fit that many leaves.
        """
        valid_df = select_valid_vectors(vectors)
        row_count, dimensions = valid_df.agg(
            count("*"), coalesce(F.max(array_size("vector")), lit(1))
        ).first()
        sample = (
            valid_df.orderBy(xxhash64("id", "vector"))
            .limit(max(max_sampled_values // dimensions, 1))
            .toArrow()
        )
        points = (
            _to_matrix(sample["vector"].combine_chunks(), dimensions)
            if row_count
            else np.zeros((1, dimensions))
        )
        tree = KMeansTree.fit(
            points,
            max(leaf_rows * len(points) / max(row_count, 1), MIN_SAMPLED_PER_LEAF),
        )

        @arrow_udf("int")
        def assign_leaf(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.leaf_of(_to_matrix(vectors, dimensions)))

        assigned_df = materialize(
            valid_df.withColumn("leaf", assign_leaf("vector")), "leaves"
        )
        sizes = np.zeros(len(tree.centres), np.int64)
        for leaf, size in assigned_df.groupBy("leaf").count().collect():
            sizes[leaf] = size
        router = Router(tree, sizes)
        cells_df = materialize(_cells(assigned_df, router), "cells")
        release(assigned_df)
        return cls(router, cells_df)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Return the number of leaves to probe to reach the target ``recall`` on a sample of the queries.

        The ground truth comes from an exact search over all cells.
        """
        sample_df = _with_query_ids(
            select_valid_vectors(queries)
            .orderBy(xxhash64("id", "vector", lit(0)))
            .limit(sample_size)
        )
        ground_truth_df = (
            self._search(sample_df, k, None)
            .groupBy("query")
            .agg(collect_list("leaf").alias("leaves"))
        )
        ground_truth = (
            ground_truth_df.join(sample_df, "query").toArrow().combine_chunks()
        )
        release(sample_df)
        probes_needed = []
        for batch in ground_truth.to_batches():
            for vector, leaves in zip(
                _to_matrix(batch["vector"], self.router.width), batch["leaves"]
            ):
                rank_by_leaf = {
                    leaf: rank
                    for rank, leaf in enumerate(self.router.leaves(vector), 1)
                }
                probes_needed += [rank_by_leaf[leaf] for leaf in leaves.as_py()]
        recall_curve = np.cumsum(np.bincount(probes_needed or [1])) / max(
            len(probes_needed), 1
        )
        n_probes = max(int(np.searchsorted(recall_curve, recall)), 1)
        log.info(
            "visiting %d of %d leaves", n_probes, np.count_nonzero(self.router.sizes)
        )
        return n_probes

    def search(self, queries: DataFrame, k: int, n_probes: int | None) -> DataFrame:
        """Return each query's top ``k`` matches in its first ``n_probes`` leaves. Pass None for an exact search."""
        matches_df = self._search(
            _with_query_ids(select_valid_vectors(queries)), k, n_probes
        )
        return matches_df.select("query_id", "rank", "vec_id", "score")

    def _search(self, queries: DataFrame, k: int, n_probes: int | None) -> DataFrame:
        router = self.router
        cells_per_query = min(
            np.sort(router.shares)[::-1][:n_probes].sum(),
            len(np.unique(router.cell_of_share)),
        )
        query_exchange = Exchange(
            _MATCH,
            shard_count(
                queries.sparkSession, queries.count() * k * int(cells_per_query)
            ),
        )

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), QUERIES_PER_BLOCK):
                    yield from router.probes(
                        batch.slice(start, QUERIES_PER_BLOCK), k, n_probes
                    )

        def scan_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            joined_rows = (
                batch.slice(index, 1).to_pylist()[0]
                for batch in batches
                for index in range(len(batch))
            )
            for matches in buffer_records(
                _scan_cell(joined_row, router.width, k) for joined_row in joined_rows
            ):
                top_matches = _top_k_matches(matches, k)
                yield query_exchange.pack(mix64(top_matches["query"]), top_matches)

        probes_df = queries.mapInArrow(route_queries, _PROBES)
        matches_df = probes_df.join(self.cells.hint("shuffle_hash"), "cell").mapInArrow(
            scan_cells, query_exchange.schema
        )
        return query_exchange.reduce(
            matches_df,
            lambda candidates: pa.record_batch(_top_k_matches(candidates, k)),
            _RANKED,
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Find the approximate top ``k`` rows by inner product for each query, at the target ``recall``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact double-precision ``score``, with ties broken by the smaller id. Rows with the
    query's own id are excluded, and a query with fewer than ``k`` candidates returns all of them. Inputs are
    filtered by ``select_valid_vectors``, and shorter vectors are zero-padded. Duplicate rows are queried and
    matched independently. If either input is empty, the result is empty.
    """
    index = TreeIndex.build(vectors)
    return index.search(queries, k, index.calibrate(queries, k, recall))


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, nonzero embedding."""
    rows = rows.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _with_query_ids(queries: DataFrame) -> DataFrame:
    return materialize(
        queries.withColumn("query", monotonically_increasing_id()), "queries"
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimensions``. Dropped components would only be multiplied by 0."""
    sizes, values = flatten_lists(vectors)
    clipped_sizes = np.minimum(sizes, dimensions)
    matrix = np.zeros((len(sizes), dimensions))
    matrix[
        sizes_to_row_indices(clipped_sizes),
        concat_ranges(np.zeros_like(clipped_sizes), clipped_sizes),
    ] = values[concat_ranges(sizes_to_offsets(sizes)[:-1], clipped_sizes)]
    return matrix


def _packed_row(cell: int, arrays: Records) -> pa.RecordBatch:
    return pa.record_batch(
        {"cell": [cell]} | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _cells(assigned_df: DataFrame, router: Router) -> DataFrame:
    @arrow_udf("bigint")
    def assign_cell(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(router.cells(leaves.to_numpy(), hashes.to_numpy()))

    def pack_cell(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("leaf")
        vectors = _to_matrix(rows["vector"].combine_chunks(), router.width)
        arrays = {
            "leaves": rows["leaf"].to_numpy(),
            "ids": rows["id"].to_numpy(),
            "vectors": vectors,
        }
        return pa.Table.from_batches(
            [
                _packed_row(
                    rows["cell"][0].as_py(),
                    arrays | {"seniors": _count_prior_duplicates(**arrays)},
                )
            ]
        )

    routed_df = assigned_df.withColumn(
        "cell", assign_cell("leaf", xxhash64("id", monotonically_increasing_id()))
    )
    return routed_df.groupBy("cell").applyInArrow(pack_cell, _CELLS)


def _count_prior_duplicates(
    leaves: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """For each row, count the distinct smaller ids with the same leaf and vector, which always win the tie-break."""
    _, group_ids = np.unique(
        np.column_stack((leaves, vectors)), axis=0, return_inverse=True
    )
    unique_pairs, inverse_indices = np.unique(
        np.column_stack((group_ids, ids)), axis=0, return_inverse=True
    )
    return positions_in_runs(unique_pairs[:, 0])[inverse_indices.ravel()].astype(
        np.int32
    )


def _scan_cell(joined_row: dict, dimensions: int, k: int) -> Records:
    """Score a block of queries against the leaves they probe in one cell, and return their top-``k`` candidates."""
    ids, query_ids, query_keys = (
        np.frombuffer(joined_row[name], np.int64)
        for name in ("ids", "query_ids", "queries")
    )
    leaves, probe_queries, probe_leaves = (
        np.frombuffer(joined_row[name], np.int32)
        for name in ("leaves", "visitors", "visited")
    )
    vectors, queries = (
        np.frombuffer(joined_row[name]).reshape(-1, dimensions)
        for name in ("vectors", "query_vectors")
    )
    # At most one of a row's lower-id duplicates is the query itself, so a row with more than k cannot be in the top k.
    is_candidate = np.frombuffer(joined_row["seniors"], np.int32) <= k
    ids = ids[is_candidate]
    leaves = leaves[is_candidate]
    vectors = vectors[is_candidate]
    products = (
        np.full((len(queries), len(ids)), -np.inf)
        if len(probe_leaves)
        else queries @ vectors.T
    )
    for start, size in zip(*find_runs(probe_leaves)):
        query_indices = probe_queries[start : start + size]
        leaf_slice = slice(*np.searchsorted(leaves, probe_leaves[start] + np.arange(2)))
        products[query_indices, leaf_slice] = (
            queries[query_indices] @ vectors[leaf_slice].T
        )
    products[query_ids[:, None] == ids] = -np.inf

    # Matmul may round identical vectors differently, so use it only to select candidates and rescore in a fixed order.
    effective_k = min(k, len(ids))
    tolerance = (
        1e-12 * np.abs(queries).sum(axis=1, keepdims=True) * np.abs(vectors).max()
    )
    query_indices, match_indices = np.nonzero(
        (products > -np.inf)
        & (
            products
            >= np.partition(products, -effective_k)[:, [-effective_k]] - tolerance
        )
    )
    scores = np.zeros(len(match_indices))
    for query_values, vector_values in zip(queries.T, vectors.T):
        scores += query_values[query_indices] * vector_values[match_indices]
    matches = (
        query_keys[query_indices],
        query_ids[query_indices],
        ids[match_indices],
        scores,
        leaves[match_indices],
    )
    return dict(zip(_MATCH, matches))


def _top_k_matches(matches: Records, k: int) -> Records:
    matches = take(
        matches, np.lexsort((matches["vec_id"], -matches["score"], matches["query"]))
    )
    ranks = positions_in_runs(matches["query"]).astype(np.int32) + 1
    return take(matches | {"rank": ranks}, ranks <= k)

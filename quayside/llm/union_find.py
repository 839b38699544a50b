"""Local and distributed union-find over edges between integer nodes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.exchange import RECORDS_PER_BUFFER, buffer_records
from quayside.operators.graph import connected_components
from quayside.scratch import materialize, release

LINKS = "node bigint, parent bigint"


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of all given pairs and return each element's root, the smallest member of its set."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        parents = roots.copy()
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots := parents[parents], parents):
            parents = roots
    return roots


def union_find(edges_df: DataFrame) -> DataFrame:
    """Return every non-root ``node`` with the smallest node in its connected component as its ``parent``.

    Each task first reduces a buffer of edges to star graphs. These are then merged with joins, so no task has to
    hold an entire component in memory.
    """
    stored_df = materialize(edges_df, "links")
    # Fuller buffers mean fewer joins. Sorting makes the star graphs deterministic across task retries.
    sorted_df = stored_df.coalesce(
        1 + stored_df.count() // RECORDS_PER_BUFFER
    ).sortWithinPartitions("node", "parent")
    components_df = connected_components(sorted_df.mapInArrow(_reduce_to_stars, LINKS))
    release(stored_df)
    return components_df


def _reduce_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in buffer_records(
        {name: batch[name].to_numpy() for name in ("node", "parent")}
        for batch in batches
    ):
        nodes, endpoints = np.unique(
            np.concatenate((edges["node"], edges["parent"])), return_inverse=True
        )
        yield links_to_roots(
            nodes, union_pairs(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        )


def links_to_roots(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root."""
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )

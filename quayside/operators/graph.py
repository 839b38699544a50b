"""Graph algorithms as joins and aggregations. No adjacency lists are collected, so high-degree nodes are safe."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
    xxhash64,
)

from quayside.operators.joins import hot_keys, salted_join
from quayside.operators.layout import is_broadcastable
from quayside.operators.pairs import frequent_pairs
from quayside.scratch import materialize, release

ITERATIONS_PER_CHECKPOINT = 5

_HALVES = ("high", "low")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the minimum node of its component, its ``parent``. Minimum nodes get no row.

    ``edges_df`` has two columns of non-null nodes. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), alternate until every component is a star. The
    edge count never grows, and a chain of n nodes takes about log n iterations.
    """
    endpoint_cols = edges_df.columns
    parents_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    parents_df = materialize(
        parents_df.filter(col("node") != col("parent")).distinct(), "components"
    )
    changed = True
    while changed:
        previous_df = parents_df
        parents_df = materialize(
            _contract_edges(parents_df.select("node", "parent")), "components"
        )
        release(previous_df)
        changed = not parents_df.filter("moved").isEmpty()
    return parents_df.select("node", "parent")


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    skewed_keys = {
        name: () if is_broadcastable(edges_df) else hot_keys(edges_df, name)
        for name in ("node", "parent")
    }
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")

    # Large star: redirect each edge to the minimum parent of its parent.
    grandparents_df = edges_df.groupBy(node.alias("parent")).agg(
        F.min(parent).alias("lowest")
    )
    large_star_df = salted_join(
        edges_df, grandparents_df, "parent", "left", left_hot=skewed_keys["parent"]
    ).select(
        node,
        coalesce(min_parent, parent).alias("parent"),
        min_parent.isNotNull().alias("moved"),
    )

    # Small star: keep each node's minimum parent and attach its other parents to that one.
    min_parents_df = large_star_df.groupBy(node).agg(F.min(parent).alias("lowest"))
    small_star_df = salted_join(
        large_star_df, min_parents_df, "node", left_hot=skewed_keys["node"]
    ).select(
        when(parent == min_parent, node).otherwise(parent).alias("node"),
        min_parent.alias("parent"),
        (col("moved") | (parent != min_parent)).alias("moved"),
    )
    return small_star_df.groupBy("node", "parent").agg(F.max("moved").alias("moved"))


def shared_group_pagerank(
    groups: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``rank`` of each ``node``, where nodes sharing a group are neighbours.

    Each row of ``groups`` has ``items``, an array of distinct, non-null nodes. Isolated nodes are excluded.
    The edge count is quadratic in group size, so each iteration instead propagates rank from nodes to their
    groups and back, at a cost of one row per membership. Nodes that belong to exactly the same groups have
    the same rank, and are processed as one equivalence class of ``size`` nodes.
    """
    groups = (
        groups.filter(array_size("items") > 1)
        .select(sort_array("items").alias("items"))
        .distinct()
    )
    groups = materialize(
        groups.withColumn("group", monotonically_increasing_id()), "groups"
    )
    memberships_df = groups.select("group", explode("items").alias("name"))
    # The two XOR aggregates form a 128-bit fingerprint of a node's groups.
    fingerprint = [
        bit_xor(xxhash64(lit(half), "group")).alias(half) for half in _HALVES
    ]
    nodes_df = materialize(memberships_df.groupBy("name").agg(*fingerprint), "names")
    classes_df = nodes_df.groupBy(*_HALVES).agg(
        F.min("name").alias("name"), count("*").alias("size")
    )
    classes_df = materialize(
        classes_df.withColumn("node", monotonically_increasing_id()), "classes"
    )

    size = col("size")
    weight = col("weight")
    sent = col("sent")
    relay_window = Window.partitionBy("relay")
    class_groups_df = (
        memberships_df.join(classes_df, "name")
        .groupBy("group")
        .agg(collect_list("node").alias("items"))
    )
    members_df = _relays(class_groups_df).select(
        "relay", weight, explode("items").alias("node")
    )
    members_df = materialize(
        members_df.join(classes_df.select("node", size), "node"), "members"
    )
    skewed_keys = () if is_broadcastable(members_df) else hot_keys(members_df, "node")

    def aggregate_messages(senders_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Sum the ``sent`` values of each node's neighbours into ``received``, including those in its own class."""
        contribs_df = senders_df.withColumn(
            "share", weight * (F.sum(size * sent).over(relay_window) - size * sent)
        )
        return contribs_df.groupBy("node", *extra_cols).agg(
            (F.sum("share") + F.max((size - 1) * sent)).alias("received")
        )

    uniform_rank = 1 / max(nodes_df.count(), 1)
    degrees_df = aggregate_messages(members_df.withColumn("sent", lit(1))).toDF(
        "node", "degree"
    )
    ranks_df = degrees_df.withColumn("rank", lit(uniform_rank))
    for iteration in range(1, iterations + 1):
        senders_df = salted_join(
            members_df, ranks_df, "node", left_hot=skewed_keys
        ).withColumn("sent", col("rank") / col("degree"))
        rank = (1 - damping) * uniform_rank + damping * col("received")
        ranks_df = aggregate_messages(senders_df, "degree").select(
            "node", "degree", rank.alias("rank")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks_df = materialize(ranks_df, "ranks")
    node_ranks_df = nodes_df.join(
        classes_df.select("node", *_HALVES).join(ranks_df, "node"), list(_HALVES)
    )
    return node_ranks_df.select(col("name").alias("node"), "degree", "rank")


def _relays(groups: DataFrame) -> DataFrame:
    """Build weighted node sets (hyperedges) such that the weights connecting any two neighbours sum to exactly 1.

    Every group has weight 1, which counts a pair once per shared group. Each pair that shares several groups is
    therefore added with a negative weight to cancel the overcount. No set is larger than one row of ``groups``.
    """
    groups = materialize(groups, "class-groups")
    corrections_df = frequent_pairs(groups, min_support=2).select(
        array("item_a", "item_b"), 1 - col("support")
    )
    hyperedges_df = groups.select("items", lit(1).alias("weight")).union(corrections_df)
    return materialize(
        hyperedges_df.withColumn("relay", monotonically_increasing_id()), "relays"
    )

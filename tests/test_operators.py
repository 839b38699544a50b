"""Tests comparing generic operators with native Spark or brute force on small datasets with hot keys and nulls."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path

import pytest
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from quayside.operators import graph, joins, pairs
from quayside.operators.aggregates import (
    collect_distinct_values,
    latest_per_key,
    pivot_count,
)
from quayside.operators.joins import (
    HotKey,
    expanding_join,
    hot_keys,
    join_counts,
    lookup_join,
    salted_join,
)
from quayside.operators.ranking import add_row_numbers, top_k, top_k_per_group
from quayside.operators.sketches import (
    approx_distinct,
    approx_frequent_items,
    approx_quantiles,
)
from quayside.operators.vocabulary import fit_vocabulary, vectorize
from quayside.session import scoped_settings
from tests.helpers import assert_rows_equal


def get_max_partition_fraction(df) -> float:
    # Reference every column so the optimizer cannot eliminate a join whose columns are otherwise unused.
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("size"), F.max(F.hash(*df.columns))
    )
    sizes = [row.size for row in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


def create_baskets_df(spark, baskets):
    return spark.createDataFrame([(items,) for items in baskets], "items array<int>")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "salted", [("left_hot",), ("right_hot",), ("left_hot", "right_hot")]
)
def test_salted_join_matches_unsalted_join(spark, how, salted):
    left_keys = (
        ["both"] * 30
        + ["left"] * 30
        + ["only left"] * 30
        + [None] * 30
        + ["right", "cold", "alone"]
    )
    right_keys = (
        ["both"] * 25
        + ["right"] * 25
        + ["only right"] * 25
        + [None] * 25
        + ["left", "cold"]
    )
    left_df = spark.createDataFrame(enumerate(left_keys), "a int, key string")
    right_df = spark.createDataFrame(enumerate(right_keys), "b int, key string")
    hot_keys_by_side = {
        "left_hot": hot_keys(left_df, "key", 5),
        "right_hot": hot_keys(right_df, "key", 5),
    }
    assert {hot_key.value for hot_key in hot_keys_by_side["left_hot"]} == {
        "both",
        "left",
        "only left",
        None,
    }

    joined_df = salted_join(
        left_df,
        right_df,
        "key",
        how,
        **{side: hot_keys_by_side[side] for side in salted},
    )
    assert joined_df.columns == ["key", "a", "b"]
    assert_rows_equal(joined_df, left_df.join(right_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, fixed_partitions
):
    facts_df = spark.range(400_000, numPartitions=8).select(
        least("id", lit(5)).alias("key")
    )
    lookup_df = spark.range(10).groupBy(col("id").alias("key")).count()
    assert hot_keys(facts_df, "key") == [HotKey(5, 8)]
    assert get_max_partition_fraction(facts_df.join(lookup_df, "key")) > 0.99
    assert (
        get_max_partition_fraction(
            salted_join(facts_df, lookup_df, "key", left_hot=hot_keys(facts_df, "key"))
        )
        < 0.4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_lookup_join_is_salted(spark, fixed_partitions, how):
    key = when(col("id") % 2 == 0, least("id", lit(6)))
    facts_df = spark.range(400_000, numPartitions=8).select(key.alias("key"))
    lookup_df = (
        spark.range(3, 10)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    joined_df = lookup_join(facts_df, lookup_df, "key", how)
    unsalted_df = facts_df.join(lookup_df, "key", how)
    assert_rows_equal(
        joined_df.groupBy(*joined_df.columns).count(),
        unsalted_df.groupBy(*unsalted_df.columns).count(),
    )
    assert get_max_partition_fraction(joined_df) < get_max_partition_fraction(
        unsalted_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_distinct_lookup_join_deduplicates_rows_with_hot_null_and_regular_keys(
    spark, fixed_partitions, how
):
    id_col = col("id")
    key = when(id_col % 3 == 0, 5).when(id_col % 3 == 1, id_col % 100)
    facts_df = spark.range(300_000, numPartitions=8).select(
        key.alias("key"), (id_col % 7).alias("detail")
    )
    lookup_df = spark.range(50).select(id_col.alias("key"), (id_col * 2).alias("value"))
    assert_rows_equal(
        joins.distinct_lookup_join(facts_df, lookup_df, "key", how),
        facts_df.distinct().join(lookup_df, "key", how),
    )


def test_small_lookup_join_skips_hot_key_detection(spark, monkeypatch):
    monkeypatch.delattr(joins, "hot_keys")
    assert lookup_join(spark.range(100), spark.range(10), "id").count() == 10


def test_expanding_join_distributes_fan_out_across_partitions(spark, fixed_partitions):
    details_df = spark.range(400_000, numPartitions=8).select(
        lit(1).cast("bigint").alias("key"), "id"
    )
    joined_df = expanding_join(spark.range(3).toDF("key"), details_df, "key")
    assert_rows_equal(
        joined_df.groupBy("key").agg(F.count("*"), F.count("id")),
        [(0, 1, 0), (1, 400_000, 400_000), (2, 1, 0)],
    )
    assert get_max_partition_fraction(joined_df) <= 0.5


def test_anti_join_rejects_right_side_salting(spark):
    with pytest.raises(ValueError, match="left_anti"):
        salted_join(
            spark.range(1), spark.range(1), "id", "left_anti", right_hot=[HotKey(0, 2)]
        )


def test_join_counts_matches_frequent_rare_and_oversized_keys_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_COMMON_KEYS", 4)
    words = ["common"] * 6 + ["long" * 20] * 6 + ["rare", "rare", "once", None]
    df = spark.createDataFrame(enumerate(words), "place int, word string")
    counts_df = df.groupBy("word").count()
    assert_rows_equal(join_counts(df, counts_df, "word"), df.join(counts_df, "word"))


def test_row_numbers_match_window_when_group_spans_range_partitions(
    spark, fixed_partitions
):
    group = when(col("id") % 3 > 0, "hot").when(
        col("id") % 2 == 0, (col("id") % 7).cast("string")
    )
    day = when(col("id") % 11 > 0, least(col("id") % 13, lit(3)))
    df = spark.range(3_000, numPartitions=8).select(
        group.alias("group"), day.alias("day")
    )
    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy("group").orderBy(desc("day")))
    )
    assert_rows_equal(add_row_numbers(df, ["group"], [desc("day")], "n"), expected_df)


def test_row_numbering_distributes_identical_rows_across_partitions(
    spark, fixed_partitions
):
    df = spark.range(8_000, numPartitions=8).select(
        least("id", lit(1)).alias("group"), lit(0).alias("day")
    )
    assert (
        get_max_partition_fraction(add_row_numbers(df, ["group"], ["day"], "n")) < 0.4
    )


def test_top_k_breaks_ties_by_sort_order(spark):
    df = spark.createDataFrame(
        [("a", 2), ("a", 3), ("b", 3), (None, 1), ("a", None)], "key string, n int"
    )
    assert_rows_equal(
        top_k(df, [desc("n"), "key"], 2, "place"), [("a", 3, 1), ("b", 3, 2)]
    )
    assert_rows_equal(
        top_k_per_group(df, ["key"], [desc("n")], 1, "place"),
        [("a", 3, 1), ("b", 3, 1), (None, 1, 1)],
    )


def test_latest_per_key_preserves_entire_row(spark):
    versions = [("old", 1, 1), (None, 1, 2), ("undated", 1, None), ("x", None, None)]
    df = spark.createDataFrame(versions, "v string, k int, t int")
    assert_rows_equal(
        latest_per_key(df, ["k"], ["t"]), [(None, 1, 2), ("x", None, None)]
    )


def test_pivot_distinguishes_missing_from_zero_and_keeps_column_names_unique(spark):
    rows = [
        ("x", "Movie", 1),
        ("x", "movie", None),
        ("y", None, 2),
        ("y", "null", 3),
        ("y", "BY", 4),
    ]
    pivot_df = pivot_count(
        spark.createDataFrame(rows, "by string, kind string, id int"),
        "by",
        "kind",
        "id",
    )
    assert pivot_df.columns == ["by", "null", "BY_2", "Movie", "movie_2", "null_2"]
    assert_rows_equal(
        pivot_df, [("x", None, None, 1, 0, None), ("y", 1, 1, None, None, 1)]
    )


def test_collect_distinct_values_raises_above_pivot_limit(spark):
    with scoped_settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError, match="more than 3"
    ):
        collect_distinct_values(spark.range(4), "id")


@pytest.mark.parametrize(
    ("min_support", "short_basket"), [(1, 4), (2, 4), (3, 4), (3, 100)]
)
def test_frequent_pairs_match_brute_force(spark, min_support, short_basket):
    rng = random.Random(min_support)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 4, 5, 9, 25])) for _ in range(30)
    ]
    baskets += baskets[:8] + baskets[:4] + [[], None]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items or []), 2)
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_support
    ]
    assert_rows_equal(
        pairs.frequent_pairs(
            create_baskets_df(spark, baskets), min_support, short_basket
        ),
        expected,
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    baskets = [list(range(100_000)), [1, 2, 3], [3, 100_000]]
    assert_rows_equal(
        pairs.frequent_pairs(create_baskets_df(spark, baskets), 2),
        [(1, 2, 2), (1, 3, 2), (2, 3, 2)],
    )


def test_connected_components_handles_long_chains_and_hubs(
    spark, monkeypatch, fixed_partitions
):
    monkeypatch.setattr(
        graph, "hot_keys", lambda df, key: [HotKey(999, 3), HotKey(500, 2)]
    )
    shuffled = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(range(39), range(1, 40)),
        *zip(shuffled, shuffled[1:]),
        *((999, leaf) for leaf in range(500, 550)),
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(edges * 2 + [(7, 7), (2000, 2000)], "a int, b int")
    )
    expected = [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 160)]
    assert_rows_equal(
        components_df, expected + [(n, 500) for n in [*range(501, 550), 999]]
    )


def test_pagerank_matches_adjacency_list_reference(
    spark, monkeypatch, fixed_partitions
):
    monkeypatch.setattr(graph, "hot_keys", lambda df, key: hot_keys(df, key, 3))
    groups = [
        [1, 2, 3],
        [3, 2, 1],
        [1, 2],
        [1, 2, 4, 5],
        [5, 6],
        [7],
        [],
        None,
        [8, 9],
        [1, 9],
    ]
    groups += [
        [10, 11, 12],
        [6, *range(20, 30)],
        list(range(22, 33)),
        list(range(26, 36)),
    ]
    neighbours = defaultdict(set)
    for group in groups:
        for a, b in combinations(group or [], 2):
            neighbours[a].add(b)
            neighbours[b].add(a)
    num_nodes = len(neighbours)
    ranks = dict.fromkeys(neighbours, 1 / num_nodes)
    for _ in range(3):
        ranks = {
            a: 0.15 / num_nodes
            + 0.85 * sum(ranks[b] / len(neighbours[b]) for b in neighbours[a])
            for a in ranks
        }

    expected = [(node, len(neighbours[node]), ranks[node]) for node in ranks]
    assert_rows_equal(
        graph.shared_group_pagerank(create_baskets_df(spark, groups), 3), expected
    )


def test_pagerank_limits_intermediate_rows_for_large_overlapping_groups(
    spark, monkeypatch
):
    relay_dfs, original_relays = [], graph._relays
    monkeypatch.setattr(
        graph,
        "_relays",
        lambda groups: relay_dfs.append(original_relays(groups)) or relay_dfs[0],
    )
    ranks = graph.shared_group_pagerank(
        create_baskets_df(spark, [list(range(20_000)), list(range(1, 20_001))]), 2
    ).collect()
    assert Counter(row.degree for row in ranks) == {20_000: 19_999, 19_999: 2}
    assert sum(row.rank for row in ranks) == pytest.approx(1)
    assert relay_dfs[0].select(explode("items")).count() == 4


def test_connected_components_retains_at_most_two_checkpoints(spark, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_materialize = graph.materialize
    checkpoint_counts = []
    existing_checkpoints = set(checkpoint_dir.glob("components-*"))

    def materialize_spy(df, purpose):
        materialized = original_materialize(df, purpose)
        checkpoint_counts.append(
            len(set(checkpoint_dir.glob("components-*")) - existing_checkpoints)
        )
        return materialized

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    assert (
        graph.connected_components(
            spark.range(40).selectExpr("id", "id + 1 AS next")
        ).count()
        == 40
    )
    assert len(checkpoint_counts) > 4
    assert max(checkpoint_counts) == 2


def test_cross_pairs_match_brute_force_for_long_and_short_arrays(spark):
    rng = random.Random(4)
    keys_by_pair = defaultdict(set)
    rows = [
        (n // 2, *(rng.sample(range(300), rng.choice([0, 3, 40, 90])) for _ in "ab"))
        for n in range(24)
    ]
    for key, left, right in rows:
        for pair in product(left, right):
            keys_by_pair[pair].add(key)
    df = spark.createDataFrame(
        [*rows, *rows[:5], (1, None, [1])], "key int, a array<int>, b array<int>"
    )
    expected = [
        (*pair, len(keys)) for pair, keys in keys_by_pair.items() if len(keys) > 1
    ]
    assert expected
    assert_rows_equal(pairs.frequent_cross_pairs(df, "key", "a", "b", 2), expected)


def test_infrequent_items_in_large_row_are_pruned_before_pairing(spark):
    rows = [(1, list(range(3_000)), list(range(3_000))), (2, [7], [8, 9])]
    df = spark.createDataFrame(rows, "key int, a array<int>, b array<int>")
    assert (
        pairs._prune_infrequent_items(df, 2)
        .selectExpr("sum(size(a) * size(b))")
        .first()[0]
        == 4
    )
    assert_rows_equal(
        pairs.frequent_cross_pairs(df, "key", "a", "b", 2), [(7, 8, 2), (7, 9, 2)]
    )


def test_quantiles_ignore_nulls_and_all_null_groups(spark):
    values = [("a", n) for n in [1, 2, 3, 4, 5, 5, 5, 5, None]] + [("b", None)]
    quartiles_df = approx_quantiles(
        spark.createDataFrame(values, "key string, n int"), "n", 0.01, by=["key"]
    )
    assert_rows_equal(
        quartiles_df, [("a", 0.25, 8, 2.0), ("a", 0.5, 8, 4.0), ("a", 0.75, 8, 5.0)]
    )


def test_quantiles_stay_within_rank_error_across_partitions(spark):
    for row in approx_quantiles(
        spark.range(500_000, numPartitions=40), "id", 0.01
    ).collect():
        assert row.quantile == pytest.approx(row.probability * 500_000, abs=5_000)


def test_approx_distinct_counts_empty_string_but_not_null(spark):
    assert_rows_equal(
        spark.createDataFrame([("",), (None,), ("a",), ("a",)], "v string").agg(
            approx_distinct("v")
        ),
        [(2,)],
    )
    assert spark.range(300_000).agg(approx_distinct("id")).first()[0] == pytest.approx(
        300_000, rel=0.05
    )


def test_frequent_items_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    item = (
        when(col("id") % 100 == 0, "1%")
        .when(col("id") % 3 == 0, "hot")
        .when(col("id") % 300 == 1, "rare")
    )
    df = spark.range(300_000, numPartitions=8).select(
        item.otherwise(col("id").cast("string")).alias("item")
    )
    estimates = {
        row.item: row.estimate
        for row in approx_frequent_items(df, "item", 0.01, 0.005).collect()
    }
    assert estimates == pytest.approx({"1%": 3_000, "hot": 99_000}, abs=1_500)


@pytest.mark.parametrize("size", [1, 3, 4, 6, 100])
def test_vocabulary_is_truncated_by_frequency_then_code_point(spark, size):
    counts = {"z": 9, "y": 4, "": 3, "B": 3, "a": 3, "c": 1, "d": 1}
    words_df = spark.createDataFrame(
        [(word,) for word in Counter(counts).elements()], "word string"
    )
    assert_rows_equal(
        fit_vocabulary(words_df, size),
        [(word, index) for index, word in enumerate(counts)][:size],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1_000])
def test_vectorize_matches_spark_ml_count_vectorizer(spark, max_broadcast_bytes):
    terms = ["tea", "", "good"]
    vocabulary_df = spark.createDataFrame(
        [(term, n) for n, term in enumerate(terms)], "term string, term_index int"
    )
    documents = [["good", "tea", "odd", "good"], [], ["odd"], [""], ["tea"], ["tea"]]
    df = spark.createDataFrame(
        [(words,) for words in documents], "words array<string>"
    ).coalesce(1)

    vectors = vectorize(df, "words", vocabulary_df, max_broadcast_bytes).collect()
    expected_df = CountVectorizerModel.from_vocabulary(
        terms, "words", "features"
    ).transform(df)
    assert_rows_equal([(row.words, row.features) for row in vectors], expected_df)
    assert all(
        row.terms == [terms[index] for index in row.features.indices] for row in vectors
    )

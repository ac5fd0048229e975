"""Test the distributed operators against brute-force results on small random datasets."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from playmart.operators import baskets, graphs, hot_keys
from playmart.operators.serial import with_group_row_number, with_sequential_id
from playmart.operators.similar_sets import find_lsh_candidates, similar_sets
from playmart.operators.typos import join_within_one_edit
from playmart.session import session_settings
from tests.compare import NO_BROADCASTS, assert_same_rows, collect_sorted


def table(spark, rows, *columns: str):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def group_into_sets(pairs) -> dict:
    sets = defaultdict(set)
    for key, value in pairs:
        sets[key].add(value)
    return sets


def override_hot_key_threshold(spark, threshold: int):
    return session_settings(spark, {hot_keys.HOT_KEY_ROWS_CONF: str(threshold)})


def test_skew_split_processes_each_row_once_when_hot_keys_exceed_cap(
    spark, monkeypatch
):
    df = table(spark, zip("aaaabbbccd"), "key")
    monkeypatch.setattr(hot_keys, "_MAX_HOT_KEYS", 2)
    with override_hot_key_threshold(spark, 1):
        result_df = hot_keys.apply_with_skew_split(
            df,
            "key",
            ordinary=lambda split_df: split_df.groupBy(
                "key", lit(False).alias("hot")
            ).count(),
            hot=lambda split_df: split_df.groupBy(
                "key", lit(True).alias("hot")
            ).count(),
        )
    assert collect_sorted(result_df) == [
        ("a", True, 4),
        ("b", True, 3),
        ("c", False, 2),
        ("d", False, 1),
    ]


def test_sequential_ids_follow_sort_order_across_partitions(spark):
    df = spark.range(5000, numPartitions=7).selectExpr("id * 37 % 5000 AS value")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ordered_df = with_sequential_id(df, "serial", 2**40, ["value"])
        unordered_df = with_sequential_id(
            spark.range(100, numPartitions=10).filter("id % 40 > 24"), "serial"
        )
    assert collect_sorted(ordered_df) == [
        (value, 2**40 + value) for value in range(5000)
    ]
    assert collect_sorted(unordered_df, "serial") == [
        (number,) for number in range(1, 31)
    ]


def test_sequential_ids_are_stable_for_nondeterministic_input(spark):
    nondeterministic_df = spark.range(200).selectExpr(
        "reflect('java.lang.Math', 'random') AS r"
    )
    numbered_df = with_sequential_id(nondeterministic_df.repartition(3, "r"), "serial")
    assert collect_sorted(numbered_df, "serial", "r") == collect_sorted(
        numbered_df, "serial", "r"
    )


def test_group_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "least(id % 9, 2) AS key", "-id AS value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with override_hot_key_threshold(spark, 333):
            numbered_df = with_group_row_number(df, "key", ["value"])
    assert collect_sorted(numbered_df, "key", "value", "position", "group_size") == [
        (key, value, position, len(values))
        for key, values in sorted(group_into_sets(collect_sorted(df)).items())
        for position, value in enumerate(sorted(values), start=1)
    ]


def test_fuzzy_join_finds_all_pairs_within_edit_distance_one(spark):
    texts = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product("a😀", repeat=size)
    ]
    expected = set()
    for text in texts:
        for index, char, skip in itertools.product(
            range(len(text) + 1), ["", "a", "😀"], [0, 1]
        ):
            edited = text[:index] + char + text[index + skip :]
            if len(edited) < 8:
                expected.add((text, edited, int(edited != text)))
    left_df, right_df = (table(spark, zip(texts), name) for name in ("a", "b"))
    assert (
        set(collect_sorted(join_within_one_edit(left_df, "a", right_df, "b", [])))
        == expected
    )


@pytest.mark.parametrize("nulls, others", [(5, 2), (6, 2), (2, 6), (6, 6)])
def test_skew_split_preserves_null_keys_around_hot_key_threshold(spark, nulls, others):
    df = table(spark, zip([None] * nulls + ["a"] * others + ["b"]), "key")
    with override_hot_key_threshold(spark, 5):
        result_df = hot_keys.apply_with_skew_split(
            df,
            "key",
            ordinary=lambda split_df: split_df.groupBy(
                "key", lit(False).alias("hot")
            ).count(),
            hot=lambda split_df: split_df.groupBy(
                "key", lit(True).alias("hot")
            ).count(),
        )
    expected = [(None, nulls > 5, nulls), ("a", others > 5, others), ("b", False, 1)]
    assert collect_sorted(result_df) == expected


def test_community_detection_raises_if_not_converged(spark):
    edges = table(spark, [(0, 1, 1), (1, 0, 1)], "source", "target", "weight")
    with pytest.raises(RuntimeError, match="still rising"):
        graphs.detect_communities(edges, max_iterations=2)


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    shuffled_chain = random.Random(1).sample(range(2000), 2000)
    ascending_chain = range(3000, 3500)
    hub_edges = [(9999, spoke) for spoke in range(5000, 6000)]
    edges = [
        *itertools.pairwise(shuffled_chain),
        *itertools.pairwise(ascending_chain),
        *hub_edges,
        *hub_edges,
        (7000, 7000),
    ]
    assert collect_sorted(
        graphs.connected_components(table(spark, edges, "source", "target"))
    ) == [
        *((node, 0) for node in range(1, 2000)),
        *((node, 3000) for node in ascending_chain[1:]),
        *((node, 5000) for node in [*range(5001, 6000), 9999]),
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"])
def test_page_rank_matches_power_iteration(spark, settings):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 5), (2, 3, 1), (5, 0, 2)]
    adjacency = np.zeros((6, 6))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    edges_df = table(spark, edges, "source", "target", "weight")
    with session_settings(spark, settings):
        ranks_df = graphs.page_rank(spark.range(6).toDF("node"), edges_df, iterations=7)
    assert_same_rows(collect_sorted(ranks_df), list(enumerate(scores.tolist())))


def test_communities_are_not_merged_by_a_hub(spark):
    rng = random.Random(2)
    groups = [range(start, start + 25) for start in (0, 25, 50)]
    pairs = (pair for group in groups for pair in itertools.combinations(group, 2))
    intra_group_edges = [(*pair, 2) for pair in pairs if rng.random() < 0.4]
    edges = intra_group_edges + [(99, node, 1) for node in range(75)]
    symmetric_edges = edges + [(b, a, weight) for a, b, weight in edges]
    labels = graphs.detect_communities(
        table(spark, symmetric_edges, "source", "target", "weight")
    )
    communities = group_into_sets(
        collect_sorted(labels.filter("node <> 99"), "label", "node")
    )
    assert sorted(map(sorted, communities.values())) == [
        list(group) for group in groups
    ]


def random_baskets() -> list[tuple[int, str]]:
    """Generate (basket, item) rows with duplicates: 60 small baskets and four with most items."""
    rng = random.Random(5)
    items = [f"i{number:02}" for number in range(30)]
    weights = [1 / rank for rank in range(1, 31)]
    small_baskets = (
        rng.choices(items, weights, k=rng.randint(1, 7)) for _ in range(60)
    )
    rows = [(b, item) for b, basket in enumerate(small_baskets) for item in basket]
    return rows + [
        (b, item) for b in range(100, 104) for item in rng.sample(items, b - 78)
    ]


@pytest.mark.parametrize("ordinary_basket", [1, 5, 100])
def test_most_similar_items_are_exact_for_any_basket_size_threshold(
    spark, ordinary_basket
):
    rows = random_baskets()
    baskets_by_item = group_into_sets((item, basket) for basket, item in rows)
    expected = []
    for item, item_baskets in baskets_by_item.items():
        neighbours = sorted(
            (
                -len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
                other_item,
                len(item_baskets & other_baskets),
            )
            for other_item, other_baskets in baskets_by_item.items()
            if other_item != item and len(item_baskets & other_baskets) >= 2
        )
        expected += [
            (item, rank, other_item, overlap, -neg_jaccard)
            for rank, (neg_jaccard, other_item, overlap) in enumerate(
                neighbours[:3], start=1
            )
        ]
    result_df = baskets.most_similar_items(
        table(spark, rows, "basket", "item"), 3, 2, ordinary_basket
    )
    assert_same_rows(collect_sorted(result_df), expected)


@pytest.mark.parametrize("ordinary_basket", [4, 100])
def test_frequent_itemsets_are_exact_for_any_basket_size_threshold(
    spark, ordinary_basket
):
    rows = random_baskets()
    support_counts = Counter(
        itemset
        for items in group_into_sets(rows).values()
        for size in (2, 3, 4)
        for itemset in itertools.combinations(sorted(items), size)
    )
    result_df = baskets.frequent_item_sets(
        table(spark, rows, "basket", "item"), 4, 4, ordinary_basket
    )
    assert collect_sorted(result_df) == sorted(
        entry for entry in support_counts.items() if entry[1] >= 4
    )


def test_overlapping_large_baskets_give_exact_results_without_partition_skew(spark):
    rng = random.Random(8)
    sizes = [600, *range(260, 370, 10)]
    rows = [
        (b, item, n) for b, n in enumerate(sizes) for item in rng.sample(range(700), n)
    ]
    baskets_by_item = group_into_sets((item, basket) for basket, item, _ in rows)
    expected = []
    for item, item_baskets in baskets_by_item.items():
        candidates = (
            (other_item, other_baskets)
            for other_item, other_baskets in baskets_by_item.items()
            if other_item != item and len(item_baskets & other_baskets) >= 2
        )
        neighbours = sorted(
            (
                -len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
                other_item,
            )
            for other_item, other_baskets in candidates
        )[:3]
        expected += [
            (item, rank, other_item)
            for rank, (_, other_item) in enumerate(neighbours, start=1)
        ]
    basket_items = table(spark, rows, "basket", "item", "size").withColumn(
        "stem", lit(0)
    )
    result_df = baskets.most_similar_items(basket_items, 3, 2)
    assert collect_sorted(result_df, "item", "position", "partner") == sorted(expected)

    with session_settings(
        spark, {**NO_BROADCASTS, "spark.sql.shuffle.partitions": "32"}
    ):
        pairs = baskets.tiled_pair_join(basket_items, basket_items, tile=64)
        partition_sizes = [
            count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == sum(size**2 for size in sizes) and max(
        partition_sizes
    ) < 0.06 * sum(partition_sizes)


@pytest.mark.parametrize("owners", [1000, 2000, 4000])
def test_lsh_yields_few_candidates_for_fixed_member_cardinality(spark, owners):
    """A self-join on member would produce 450 rows per owner even in the smallest case."""
    df = spark.range(30 * owners).selectExpr(
        "id DIV 30 AS owner", "pmod(xxhash64(id), 1000) AS member", "30 AS size"
    )
    assert find_lsh_candidates(df, threshold=0.4, recall=0.98).count() < owners


def test_two_huge_baskets_are_not_expanded_into_pairs(spark):
    df = spark.range(200_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    result_df = (
        baskets.most_similar_items(df, 2, 2).groupBy("partner", "similarity").count()
    )
    assert collect_sorted(result_df) == [
        (0, 1.0, 99_999),
        (1, 1.0, 99_999),
        (2, 1.0, 2),
    ]


@pytest.mark.parametrize("threshold", [0.04, 0.4, 0.5])
def test_similar_sets_match_brute_force(spark, threshold):
    rng = random.Random(6)
    sets = {
        owner: set(rng.sample(range(30), rng.randint(3, 20))) for owner in range(80)
    }
    sets |= {100: set(range(12)), 101: set(range(12)), 102: set(range(12))}
    sets |= {200: set(range(3000)), 201: set(range(1000, 4000))}
    exact_pairs = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if min(len(sets[a]), len(sets[b])) >= 5
    }
    rows = [
        (owner, member) for owner, members in sets.items() for member in members
    ] * 2
    actual = collect_sorted(
        similar_sets(table(spark, rows, "owner", "member"), threshold, min_size=5)
    )
    assert actual == sorted(pair for pair in exact_pairs if pair[3] >= threshold)
    assert {(100, 102, 12, 1.0), (101, 102, 12, 1.0), (200, 201, 2000, 0.5)} <= set(
        actual
    )


def test_members_common_to_all_sets_do_not_generate_candidate_pairs(spark):
    """All 100,000 sets share half of their members, and an all-pairs comparison is infeasible."""
    df = spark.range(1_000_000).selectExpr(
        "id DIV 10 AS owner", "IF(id % 10 < 5 OR id < 16, id % 10, id) AS member"
    )
    assert collect_sorted(similar_sets(df, 0.4)) == [(0, 1, 6, 6 / 14)]

"""Tests for shuffle behavior and hot key handling when counting item pairs in baskets."""

from playmart.operators import baskets
from tests.compare import collect_sorted
from tests.test_operators import override_hot_key_threshold, random_baskets, table


def test_pairs_are_counted_without_shuffle(spark, capsys):
    baskets.most_similar_items(
        table(spark, random_baskets(), "basket", "item"), 3, 2
    ).explain()
    plan = capsys.readouterr().out
    pair_count_plan = plan[
        plan.index("functions=[count(1)]") : plan.index("Generate explode")
    ]
    assert "Exchange" not in pair_count_plan


def test_hot_key_handling_does_not_change_frequent_item_sets(spark):
    baskets_df = table(spark, random_baskets(), "basket", "item")
    expected = collect_sorted(baskets.frequent_item_sets(baskets_df, 4, 3))
    with override_hot_key_threshold(spark, 4):
        assert (
            collect_sorted(baskets.frequent_item_sets(baskets_df, 4, 3))
            == expected
            != []
        )

"""Exact co-occurrence of items in baskets of any size.

Input rows are (`basket`, `item`). Items below the minimum support are pruned first. In an ordinary
basket, with at most `LARGE_BASKET_THRESHOLD` remaining items, pairs are enumerated directly, so the
cost stays linear in the input. A larger basket is probed only for candidate pairs that can still
be in the result. When many large baskets overlap, most of their pairs can be candidates, so the
cost becomes quadratic in basket size; the join is then split into tiles distributed across all
tasks. The threshold affects only the execution plan, never the result.

Most pairs occur once, so shuffling individual pairs would cost far more than shuffling the
baskets. Instead, each item is shuffled with one array of its `partners` per basket, and the
receiving task explodes the array and counts the pairs.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from playmart.functions.columns import total
from playmart.functions.keys import set_fingerprint
from playmart.operators.hot_keys import Plan, apply_with_skew_split
from playmart.operators.joins import skew_join, with_group_aggregates
from playmart.operators.ranking import top_per_group
from playmart.operators.serial import with_ordered_codes
from playmart.operators.sizing import estimate_task_count
from playmart.scratch import checkpoint_rows, checkpoint_with_metrics, written

LARGE_BASKET_THRESHOLD = 256

# Items are paired within a basket, and only if they extend the same itemset prefix (`stem`).
_GROUP_KEY = ["basket", "stem"]
_PAIR_KEY = ["partner", "item", "stem"]
# Memory used per pair during aggregation.
_PAIR_BYTES = 80


class _BasketGroups(NamedTuple):
    """Groups split by size: ordinary ones as sorted `items` arrays, large ones (if any) as rows."""

    ordinary: DataFrame
    large: DataFrame | None
    ordinary_pairs: int


class _Cooccurrences(NamedTuple):
    """Rows of (group key, `item`, some `partners` sorted after it), and the total pair count."""

    rows: DataFrame
    pairs: int


def most_similar_items(
    df: DataFrame,
    count: int,
    min_support: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find each item's top `count` partners by the Jaccard `similarity` of their basket sets.

    Returns (`item`, `position`, `partner`, `shared`, `similarity`) for pairs that share at least
    `min_support` baskets. Ties are broken by ascending `partner`.
    """
    codes, members = _encode_items(df, min_support)
    cooccurrences = _find_cooccurrences(
        _split_by_size(members, large_basket_threshold), min_support, count
    )
    pairs = _count_pairs(cooccurrences, min_support)
    for side in ("item", "partner"):
        renames = {"code": side, "name": f"{side}_name", "support": f"{side}_support"}
        pairs = skew_join(pairs, codes.withColumnsRenamed(renames), [side])
    symmetric_pairs = pairs.selectExpr(
        "stack(2, item_name, partner_name, partner_name, item_name) AS (item, partner)",
        "shared",
        "shared / (item_support + partner_support - shared) AS similarity",
    )
    top_pairs = top_per_group(
        symmetric_pairs, ["item"], [desc("similarity"), "partner"], count
    )
    return top_pairs.select("item", "position", "partner", "shared", "similarity")


def frequent_item_sets(
    df: DataFrame,
    min_support: int,
    max_size: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find the sorted sets of 2 to `max_size` `items` `shared` by at least `min_support` baskets.

    Itemsets grow one item at a time (Zaki's Eclat, 2000). The first item of each frequent pair is
    appended to the next level's prefix, where two of its partners form an itemset one item larger.
    """
    codes, members = _encode_items(df, min_support)
    groups = _split_by_size(members, large_basket_threshold)
    levels = []
    for size in range(2, max_size + 1):
        cooccurrences = _find_cooccurrences(groups, min_support)
        if size < max_size:
            frequent = checkpoint_rows(
                _frequent_occurrences(cooccurrences, min_support)
            )
            pairs = frequent.select(*_PAIR_KEY, "shared").distinct()
            members = frequent.select(
                "basket", array_append("stem", col("item")), "partner"
            )
            # Groups only shrink, so skip the size check once no large groups remain.
            threshold = None if groups.large is None else large_basket_threshold
            groups = _split_by_size(members.toDF(*_GROUP_KEY, "item"), threshold)
        else:
            pairs = _count_pairs(cooccurrences, min_support)
        levels.append(_decode_item_sets(checkpoint_rows(pairs), codes, size))
    return reduce(DataFrame.union, levels)


def _encode_items(df: DataFrame, min_support: int) -> tuple[DataFrame, DataFrame]:
    """Encode frequent items in (`support`, `name`) order; return the lookup and encoded rows."""
    basket_items = checkpoint_rows(
        df.select("basket", col("item").alias("name")).distinct()
    )
    supports = basket_items.groupBy("name").agg(F.count("*").alias("support"))
    codes = with_ordered_codes(
        supports.filter(col("support") >= min_support), ["support", "name"]
    )
    empty_prefix = array().cast("array<bigint>")
    members = skew_join(basket_items, codes, ["name"]).select(
        "basket", empty_prefix, "code"
    )
    return codes, members.toDF(*_GROUP_KEY, "item")


def _decode_item_sets(pairs: DataFrame, codes: DataFrame, size: int) -> DataFrame:
    """Decode each pair and its prefix to a sorted `items` array of `size` names, with `shared`."""
    itemsets = pairs.select(
        concat("stem", array("item", "partner")).alias("codes"), "shared"
    )
    name_cols = [f"name_{index}" for index in range(size)]
    for index, name_col in enumerate(name_cols):
        lookup = codes.select("code", col("name").alias(name_col))
        itemsets = skew_join(
            itemsets.withColumn("code", col("codes")[index]), lookup, ["code"]
        )
    return itemsets.select(sort_array(array(*name_cols)).alias("items"), "shared")


def _split_by_size(members: DataFrame, threshold: int | None) -> _BasketGroups:
    """Split off the groups larger than `threshold`; pass None if no group can be large."""
    large = None
    if threshold is not None:
        sizes = members.groupBy(*_GROUP_KEY).agg(F.count("*").alias("size"))
        oversized, metrics = checkpoint_with_metrics(
            sizes.filter(col("size") > threshold), groups=F.count("*")
        )
        if metrics["groups"]:
            with_size = checkpoint_rows(
                skew_join(members, oversized, _GROUP_KEY, "left")
            )
            members = with_size.filter("size IS NULL")
            large = with_size.filter("size IS NOT NULL")
    arrays = members.groupBy(*_GROUP_KEY).agg(
        sort_array(collect_list("item")).alias("items")
    )
    size = F.size("items").cast("bigint")
    ordinary, metrics = checkpoint_with_metrics(
        arrays.filter(size > 1), both_ways=total(size * (size - 1))
    )
    return _BasketGroups(ordinary, large, metrics["both_ways"] // 2)


def _count_pairs(cooccurrences: _Cooccurrences, min_support: int) -> DataFrame:
    """Count each pair's `shared` baskets and keep the pairs that reach `min_support`."""

    def count_baskets(occurrences: DataFrame) -> DataFrame:
        return occurrences.groupBy(*_PAIR_KEY, "head").agg(F.count("*").alias("shared"))

    return _aggregate_by_item(cooccurrences, count_baskets, count_baskets).filter(
        col("shared") >= min_support
    )


def _frequent_occurrences(cooccurrences: _Cooccurrences, min_support: int) -> DataFrame:
    """Like `_count_pairs`, but return one row per pair and `basket`."""
    support = F.count("*").over(Window.partitionBy(*_PAIR_KEY, "head"))
    with_support = _aggregate_by_item(
        cooccurrences,
        gathered=lambda occurrences: occurrences.withColumn("shared", support),
        hot=lambda occurrences: with_group_aggregates(
            occurrences, _PAIR_KEY, F.count("*").alias("shared")
        ),
    )
    return with_support.filter(col("shared") >= min_support)


def _aggregate_by_item(
    cooccurrences: _Cooccurrences, gathered: Plan, hot: Plan
) -> DataFrame:
    """Explode to one row per `partner` and apply one of two equivalent plans.

    Rows passed to `gathered` are partitioned by `head`, a hash of `stem` and `item`. Rows of items
    that occur in too many baskets for one task stay distributed and use the `hot` plan.
    """
    num_partitions = estimate_task_count(
        cooccurrences.rows.sparkSession, cooccurrences.pairs * _PAIR_BYTES
    )
    aggregated = apply_with_skew_split(
        cooccurrences.rows.withColumn("head", xxhash64("stem", "item")),
        "head",
        ordinary=lambda df: gathered(
            _explode_partners(df.repartition(num_partitions, "head"))
        ),
        hot=lambda df: hot(_explode_partners(df)),
    )
    return aggregated.drop("head")


def _explode_partners(df: DataFrame) -> DataFrame:
    return df.withColumn("partner", explode("partners")).drop("partners")


def _as_partners(members: DataFrame) -> DataFrame:
    return members.select(*_GROUP_KEY, col("item").alias("partner"))


def _find_cooccurrences(
    groups: _BasketGroups, min_support: int, top_k: int | None = None
) -> _Cooccurrences:
    """Pair items with the partners sorted after them, listing every basket of each returned pair.

    The result includes all pairs in at least `min_support` baskets or, if `top_k` is given, the
    subset that could be among an item's `top_k` most similar partners.
    """
    all_but_last = posexplode(F.slice("items", 1, F.size("items") - 1)).alias(
        "place", "item"
    )
    later_items = F.slice("items", col("place") + 2, F.size("items")).alias("partners")
    direct = groups.ordinary.select("*", all_but_last).select(
        *_GROUP_KEY, "item", later_items
    )
    if groups.large is None:
        return _Cooccurrences(direct, groups.ordinary_pairs)
    large_basket_items = written(groups.large.select("item", "stem").distinct())
    direct_pairs = _explode_partners(
        skew_join(direct, large_basket_items, ["item", "stem"], "left_semi")
    )
    direct_pairs = skew_join(
        direct_pairs,
        large_basket_items.toDF("partner", "stem"),
        ["partner", "stem"],
        "left_semi",
    )
    candidates = direct_pairs.select(*_PAIR_KEY).union(
        _large_only_pairs(groups.large, min_support, top_k)
    )
    probes = skew_join(candidates.distinct(), groups.large, ["item", "stem"])
    matches = skew_join(probes, _as_partners(groups.large), [*_GROUP_KEY, "partner"])
    large_basket_pairs = matches.select(
        *_GROUP_KEY, "item", array("partner").alias("partners")
    )
    large_basket_pairs, metrics = checkpoint_with_metrics(
        large_basket_pairs, pairs=F.count("*")
    )
    return _Cooccurrences(
        direct.union(large_basket_pairs), groups.ordinary_pairs + metrics["pairs"]
    )


def _large_only_pairs(
    large: DataFrame, min_support: int, top_k: int | None
) -> DataFrame:
    """Generate candidates covering the pairs that co-occur only in large baskets.

    Such a pair must share `min_support` large baskets, so it still co-occurs after each item is
    removed from its `min_support` - 1 largest (prefix filtering). Among items in exactly the same
    large baskets, those with the lowest support (smallest codes) rank highest for every item.
    """
    largest = top_per_group(
        large, ["item", "stem"], [desc("size"), "basket"], min_support - 1
    )
    remaining = checkpoint_rows(large.join(largest, [*_GROUP_KEY, "item"], "left_anti"))
    partners = remaining
    if top_k is not None:
        fingerprints = large.groupBy("item").agg(
            set_fingerprint("basket").alias("baskets")
        )
        representatives = top_per_group(fingerprints, ["baskets"], ["item"], top_k + 1)
        partners = skew_join(remaining, representatives.select("item"), ["item"])
    pairs = tiled_pair_join(remaining, partners).filter("item <> partner")
    return pairs.select(greatest("item", "partner"), least("item", "partner"), "stem")


def tiled_pair_join(
    members: DataFrame, partners: DataFrame, tile: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Cross join `members` and `partners` within each group; both need the group's `size` column.

    Each tile joins about `tile` rows from either side. The partition count is fixed because Spark
    would otherwise size partitions by the small input rather than by the number of output pairs.
    """
    num_blocks = ceil(col("size") / tile)
    item_block = pmod(xxhash64("item"), num_blocks)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    join_keys = [*_GROUP_KEY, "across", "down"]
    partner_blocks = partners.select(*_GROUP_KEY, item_block.alias("down")).distinct()
    left = skew_join(
        members.select(*_GROUP_KEY, "item", item_block.alias("across")),
        partner_blocks,
        _GROUP_KEY,
    )
    right = partners.select(*_GROUP_KEY, all_blocks, item_block, "item").toDF(
        *join_keys, "partner"
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )

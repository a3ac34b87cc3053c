"""Association rules for cross-selling, mined from the items that visitors add to cart or buy.

Frequent itemsets are mined by pattern growth over projected databases (Han, Pei and Yin, 2000). An
itemset's projection takes each basket containing it and keeps only the items more frequent than its
own. Projected baskets for popular items are therefore nearly empty, and duplicates are merged. Each
small projection is mined in a single task; Spark splits larger ones by extending the prefix.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.activity import VISITOR_ITEM_KEY
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize, working_folder

MIN_BASKETS = 2
MIN_SUPPORT = Fraction(1, 20_000)
ENTRIES_PER_TASK = 200_000
_ITEMSET_SCHEMA = pa.schema({"items": pa.list_(pa.int64()), "basket_count": pa.int64()})


def mine_association_rules(
    activity: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Mine rules from ``pair_activity``, using each item of a frequent itemset as a consequent.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets and ``min_support`` of
    all baskets. ``confidence`` is the fraction of baskets with the antecedent that also contain the
    consequent, and ``lift`` is the confidence divided by the consequent's support.
    """
    in_basket = F.isnotnull("itemid") & (F.col("carts") + F.col("transactions") > 0)
    with working_folder(activity.sparkSession, "baskets") as scratch_dir:
        basket_items = materialize(
            activity.filter(in_basket).select(VISITOR_ITEM_KEY), scratch_dir
        )
        n_baskets = basket_items.select("visitorid").distinct().count()
        min_count = max(min_baskets, math.ceil(n_baskets * min_support))
        itemsets = materialize(
            mine_frequent_itemsets(basket_items, min_count, scratch_dir)
        )

    rules = itemsets.filter(F.size("items") > 1).withColumn(
        "itemid", F.explode("items")
    )
    rules = rules.withColumn("given", F.array_except("items", F.array("itemid")))
    item_counts = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0], "basket_count"
    )
    joined = skew_join(rules, itemsets.toDF("given", "given_count"), ["given"])
    joined = skew_join(
        joined, item_counts.toDF("itemid", "item_count"), ["itemid"], profile=rules
    )
    confidence = F.col("basket_count") / F.col("given_count")
    return joined.select(
        F.array_join("given", ",").alias("given_items"),
        "itemid",
        "basket_count",
        confidence.alias("confidence"),
        (confidence * n_baskets / F.col("item_count")).alias("lift"),
    )


def mine_frequent_itemsets(
    pairs: DataFrame, min_count: int, scratch_dir: str
) -> DataFrame:
    """Return sorted ``items`` and ``basket_count`` for itemsets in at least ``min_count`` baskets."""

    def mine_projection(projection: pa.Table) -> pa.Table:
        projected_baskets = map(tuple, projection["rest"].to_pylist())
        baskets = dict(zip(projected_baskets, projection["weight"].to_pylist()))
        supersets = _mine_supersets(projection["items"][0].as_py(), baskets, min_count)
        return pa.Table.from_pylist(
            [dict(zip(_ITEMSET_SCHEMA.names, row)) for row in supersets],
            _ITEMSET_SCHEMA,
        )

    entries = pairs.select(F.array().cast("array<long>"), *VISITOR_ITEM_KEY, F.lit(1))
    entries = entries.toDF("items", "basket", "itemid", "weight")
    itemset_dfs = []
    while not itemset_dfs or not entries.isEmpty():
        counts = entries.groupBy("items", "itemid").agg(
            F.sum("weight").alias("basket_count")
        )
        counts = materialize(
            counts.filter(F.col("basket_count") >= min_count), scratch_dir
        )
        projections = materialize(_project_baskets(entries, counts), scratch_dir)
        sizes = projections.groupBy("items").agg(F.sum(F.size("rest")).alias("size"))
        oversized = materialize(
            sizes.filter(F.col("size") > ENTRIES_PER_TASK).select("items"), scratch_dir
        )
        small_groups = skew_join(
            projections, oversized, ["items"], "left_anti"
        ).groupBy("items")
        itemset_dfs.append(
            counts.select(F.array_append("items", F.col("itemid")), "basket_count")
        )
        itemset_dfs.append(
            small_groups.applyInArrow(
                mine_projection, "items array<long>, basket_count long"
            )
        )
        entries = skew_join(projections, oversized, ["items"], "left_semi")
        entries = entries.select(
            "items", "basket", F.explode("rest").alias("itemid"), "weight"
        )
    itemsets = reduce(DataFrame.union, itemset_dfs).toDF(*_ITEMSET_SCHEMA.names)
    return itemsets.withColumn("items", F.sort_array("items"))


def _project_baskets(entries: DataFrame, counts: DataFrame) -> DataFrame:
    """Extend ``items`` with each frequent basket item, keeping more frequent items in ``rest``."""
    by_frequency = F.sort_array(
        F.collect_list(F.struct("basket_count", "itemid")), asc=False
    )
    return (
        skew_join(entries, counts, ["items", "itemid"])
        .groupBy("items", "basket", "weight")
        .agg(by_frequency["itemid"].alias("ordered"))
        .select(
            "items",
            "weight",
            "ordered",
            F.posexplode("ordered").alias("place", "itemid"),
        )
        .filter(F.col("place") > 0)
        .groupBy(
            F.array_append("items", F.col("itemid")).alias("items"),
            F.slice("ordered", 1, F.col("place")).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
        .withColumn("basket", F.monotonically_increasing_id())
    )


def _mine_supersets(
    prefix: list[int], baskets: dict[tuple, int], min_count: int
) -> Iterator[tuple[list[int], int]]:
    """Yield frequent supersets of ``prefix`` and their counts from its weighted projection."""
    counts: Counter[int] = Counter()
    for basket, weight in baskets.items():
        counts.update(dict.fromkeys(basket, weight))
    projections: dict[int, Counter[tuple]] = defaultdict(Counter)
    for basket, weight in baskets.items():
        frequent_items = tuple(item for item in basket if counts[item] >= min_count)
        for i, item in enumerate(frequent_items):
            projections[item][frequent_items[:i]] += weight
    for item, projection in projections.items():
        yield [*prefix, item], counts[item]
        yield from _mine_supersets([*prefix, item], projection, min_count)

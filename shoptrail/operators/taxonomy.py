"""Category hierarchy traversal and subtree rollups."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptrail.functions.events import FUNNEL_COLUMNS, funnel_sums
from shoptrail.operators.activity import VISITOR_ITEM_KEY
from shoptrail.operators.features import ITEM_FUNNEL_COLUMNS
from shoptrail.operators.skew import skew_join
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize

OK, ORPHAN, CYCLE = "ok", "orphan", "cycle"


def category_ancestry(tree: DataFrame) -> DataFrame:
    """Return each category's ``lineage`` (itself, then its ancestors) and traversal ``status``.

    If a category has multiple parents, the smallest id is used. Traversal stops at a root ('ok'),
    a missing parent ('orphan') or an already visited category ('cycle'). Each iteration appends
    the next ancestor's lineage, so a tree of depth d takes about log2(d) iterations.
    """
    paths = materialize(
        tree.filter(F.isnotnull("categoryid"))
        .groupBy("categoryid")
        .agg(F.min("parentid").alias("next"))
        .withColumns(
            {"lineage": F.array("categoryid"), "status": F.when(F.isnull("next"), OK)}
        )
    )
    while not (unresolved := paths.filter(F.isnull("status"))).isEmpty():
        ancestors = paths.select(
            F.col("categoryid").alias("next"),
            F.struct("next", "lineage", "status").alias("above"),
        )
        status = (
            F.when(F.isnull("above"), ORPHAN)
            .when(F.arrays_overlap("lineage", "above.lineage"), CYCLE)
            .otherwise(F.col("above.status"))
        )
        extended = skew_join(unresolved, ancestors, ["next"], "left").select(
            "categoryid",
            "above.next",
            F.coalesce(F.array_union("lineage", "above.lineage"), "lineage").alias(
                "lineage"
            ),
            status.alias("status"),
        )
        paths = materialize(paths.filter(F.isnotnull("status")).unionByName(extended))
    return paths.drop("next")


def category_paths(tree: DataFrame) -> DataFrame:
    """Return each category's root, depth and path from the root; null for orphans and cycles."""
    lineage = F.when(F.col("status") == OK, F.reverse("lineage"))
    return category_ancestry(tree).select(
        "categoryid",
        "status",
        lineage[0].alias("root_id"),
        (F.array_size(lineage) - 1).alias("depth"),
        F.array_join(lineage.cast("array<string>"), "/").alias("path"),
    )


def _group_by_ancestor(df: DataFrame) -> GroupedData:
    return df.withColumn("categoryid", F.explode("lineage")).groupBy("categoryid")


def category_rollup(
    activity: DataFrame, attributes: DataFrame, tree: DataFrame
) -> DataFrame:
    """Roll up item, funnel and distinct visitor counts over each category and its descendants.

    The ``pair_activity`` input is pre-aggregated to one row per category and visitor before it is
    exploded across the category's ancestors.
    """
    item_categories = attributes.select(
        "itemid", F.col("categoryid").alias("category")
    ).dropna()
    ancestry, items, pairs = run_concurrently(
        tree.sparkSession,
        [
            lambda: category_ancestry(tree),
            lambda: materialize(item_categories),
            lambda: materialize(activity.select(*VISITOR_ITEM_KEY, *FUNNEL_COLUMNS)),
        ],
    )
    lineages = ancestry.select(
        F.col("categoryid").cast("string").alias("category"), "lineage"
    )
    categorised = skew_join(pairs, items, ["itemid"])
    visitor_totals = categorised.groupBy("category", "visitorid").agg(*funnel_sums())
    activity_totals = _group_by_ancestor(
        skew_join(visitor_totals, lineages, ["category"])
    ).agg(
        *funnel_sums(ITEM_FUNNEL_COLUMNS),
        F.count_distinct("visitorid").alias("unique_visitors"),
    )
    direct_item_counts = items.groupBy("category").count().join(lineages, "category")
    item_totals = _group_by_ancestor(direct_item_counts).agg(
        F.sum("count").alias("item_count")
    )
    return (
        ancestry.select("categoryid")
        .join(item_totals, "categoryid", "left")
        .join(activity_totals, "categoryid", "left")
        .fillna(0)
    )

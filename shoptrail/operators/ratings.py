"""Implicit ratings and the sparse visitor-item rating matrix."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    EVENT_TYPES,
    EVENT_WEIGHTS,
    FUNNEL_COLUMNS,
    event_weight,
)
from shoptrail.operators.activity import VISITOR_ITEM_KEY, drop_single_event_visitors
from shoptrail.operators.ordering import with_row_index
from shoptrail.operators.skew import skew_join
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize, working_folder

_STEP = "struct<is_visitor: boolean, source: long, target: long>"


def implicit_ratings(
    events: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Return the maximum event weight per visitor-item pair, or null if no event has a weight."""
    max_weight = F.max(event_weight(weights)).alias("implicit_rating")
    valid_events = events.filter(F.isnotnull("visitorid") & F.isnotnull("itemid"))
    return valid_events.groupBy(VISITOR_ITEM_KEY).agg(max_weight)


def ratings_from_activity(activity: DataFrame) -> DataFrame:
    """Derive ``implicit_ratings`` from ``pair_activity`` without an additional shuffle."""
    weights = (
        F.when(F.col(count_col) > 0, EVENT_WEIGHTS[event_type])
        for count_col, event_type in zip(FUNNEL_COLUMNS, EVENT_TYPES, strict=True)
    )
    item_activity = activity.filter(F.isnotnull("itemid"))
    return item_activity.select(
        *VISITOR_ITEM_KEY, F.greatest(*weights).alias("implicit_rating")
    )


def ratings_from_clicks(clicks: DataFrame) -> DataFrame:
    """Compute the cleaned events' ``implicit_ratings`` directly from the raw clickstream.

    Duplicates do not affect a maximum, so the deduplication shuffle is skipped.
    """
    return drop_single_event_visitors(implicit_ratings(clicks), clicks)


def filter_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the pairs with a non-null rating, i.e. the populated cells of the matrix."""
    return ratings.filter(F.isnotnull("implicit_rating"))


def matrix_sparsity(ratings: DataFrame) -> DataFrame:
    """Return a single row with the matrix's dimensions, density and sparsity."""
    counts = filter_rated_pairs(ratings).agg(
        F.count_distinct("visitorid").alias("visitor_count"),
        F.count_distinct("itemid").alias("item_count"),
        F.count("*").alias("rating_count"),
    )
    cell_count = F.col("visitor_count").cast("double") * F.col("item_count")
    density = F.try_divide("rating_count", cell_count)
    return counts.withColumns(
        {
            "cell_count": F.try_multiply("visitor_count", "item_count"),
            "density": density,
            "sparsity": 1 - density,
        }
    )


def encode_ids(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build lookup tables that map ids to dense, zero-based ``user_idx`` and ``item_idx`` values.

    Ids are indexed in order of first appearance when the ratings are sorted by visitor, then item.
    """
    visitors = ratings.select("visitorid").distinct()
    items = ratings.groupBy("itemid").agg(F.min("visitorid").alias("first_visitor"))
    visitor_index, item_index = run_concurrently(
        ratings.sparkSession,
        [
            lambda: with_row_index(visitors, "user_idx", "visitorid"),
            lambda: with_row_index(items, "item_idx", "first_visitor", "itemid"),
        ],
    )
    return visitor_index, item_index.drop("first_visitor")


def rating_matrix(
    ratings: DataFrame, visitor_index: DataFrame, item_index: DataFrame
) -> DataFrame:
    """Return the matrix in coordinate (COO) format, with both the ids and their dense indices."""
    entries = skew_join(ratings, visitor_index, ["visitorid"])
    entries = skew_join(entries, item_index, ["itemid"], profile=ratings)
    rating = F.col("implicit_rating").cast("double").alias("rating")
    return entries.select(*VISITOR_ITEM_KEY, "user_idx", "item_idx", rating)


def rating_two_core(ratings: DataFrame) -> DataFrame:
    """Return the 2-core: the largest subset with at least two ratings per visitor and per item.

    Each iteration prunes all dangling chains in full. Creating a new leaf takes two pruned chains,
    so the number of iterations is logarithmic. Only the removed ratings are materialized.
    """
    removed = ratings.select(VISITOR_ITEM_KEY).limit(0)
    with working_folder(ratings.sparkSession, "core") as folder:
        while chains := _find_dangling_chains(
            ratings.join(removed, VISITOR_ITEM_KEY, "left_anti"), folder
        ):
            removed = reduce(DataFrame.union, chains, removed)
        removed = materialize(removed)
    return ratings.join(removed, VISITOR_ITEM_KEY, "left_anti")


def _find_dangling_chains(ratings: DataFrame, folder: str) -> list[DataFrame]:
    """Return DataFrames of the visitor-item edges reachable from a leaf through degree-2 nodes.

    Each outgoing edge points to its predecessor in ``behind``, which is null if the source is a
    leaf. Pointer jumping doubles the distance covered per iteration. Edges that trace back to a
    node of degree 3 or more are dropped.
    """
    directed_edges = F.array(
        F.struct(F.lit(True), "visitorid", "itemid").cast(_STEP),
        F.struct(F.lit(False), "itemid", "visitorid").cast(_STEP),
    )
    nodes = ratings.select(F.inline(directed_edges)).groupBy("is_visitor", "source")
    neighbors = F.min("target").alias("one"), F.max("target").alias("other")
    low_degree = nodes.agg(F.count("*").alias("degree"), *neighbors).filter(
        "degree <= 2"
    )
    low_degree = low_degree.withColumn(
        "target", F.explode(F.array_distinct(F.array("one", "other")))
    )
    previous_node = F.expr("one ^ other ^ target")
    previous_edge = F.struct(~F.col("is_visitor"), previous_node, "source").cast(_STEP)
    edges = low_degree.select(
        F.struct("is_visitor", "source", "target").alias("step"),
        F.when(F.col("degree") == 2, previous_edge).alias("behind"),
    )

    dangling: list[DataFrame] = []
    while True:
        edges = materialize(edges, folder)
        if (resolved := edges.filter(F.isnull("behind"))).isEmpty():
            break
        pointers = reduce(DataFrame.union, dangling, edges).toDF("behind", "further")
        dangling.append(resolved)
        edges = edges.join(pointers, "behind").select(
            "step", F.col("further").alias("behind")
        )
    pair = F.when(F.col("is_visitor"), F.array("source", "target"))
    pair = pair.otherwise(F.array("target", "source"))
    return [df.select("step.*").select(pair[0], pair[1]) for df in dangling]

"""Item co-occurrence based on views by the same visitors.

The co-view count of two items is the dot product of their per-visitor view counts. All functions
build on ``view_matrix``, which has one row per visitor and item.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.activity import VISITOR_ITEM_KEY
from shoptrail.operators.popularity import TOP_ITEMS


def view_matrix(activity: DataFrame) -> DataFrame:
    """Return ``views`` per visitor and viewed item from the output of ``pair_activity``."""
    return activity.filter(F.isnotnull("itemid") & (F.col("views") > 0)).select(
        *VISITOR_ITEM_KEY, "views"
    )


def _most_viewed(matrix: DataFrame, count: int) -> DataFrame:
    totals = matrix.groupBy("itemid").agg(F.sum("views").alias("total"))
    return totals.orderBy(F.desc("total"), "itemid").limit(count).select("itemid")


def top_item_views(matrix: DataFrame, top_n: int = TOP_ITEMS) -> DataFrame:
    """Filter the matrix to its ``top_n`` most viewed items, breaking ties by smaller id."""
    top_items = F.broadcast(_most_viewed(matrix, top_n))
    return matrix.join(top_items, "itemid", "left_semi").select(matrix.columns)


def item_cooccurrence(matrix: DataFrame, top_n: int = TOP_ITEMS) -> DataFrame:
    """Compute the co-view count of every pair of top items that share a visitor.

    Each visitor becomes one row of at most ``top_n`` counts. Each task reduces its rows to a
    ``top_n`` x ``top_n`` matrix of partial sums, and only those partial sums are shuffled.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for baskets in (batch["basket"] for batch in batches):
            entries = baskets.flatten()
            item_ids, item_indices = np.unique(
                entries.field("itemid"), return_inverse=True
            )
            views = np.zeros((len(item_ids), len(baskets)), dtype=np.int64)
            views[item_indices, baskets.value_parent_indices()] = entries.field("views")
            counts = np.triu(np.einsum("av,bv->ab", views, views), 1)
            a, b = np.nonzero(counts)
            yield pa.record_batch(
                {"itemid_a": item_ids[a], "itemid_b": item_ids[b], "part": counts[a, b]}
            )

    baskets = (
        top_item_views(matrix, top_n)
        .groupBy("visitorid")
        .agg(F.collect_list(F.struct("itemid", "views")).alias("basket"))
        .filter(F.size("basket") > 1)
    )
    partial_counts = baskets.mapInArrow(
        compute_partial_counts, "itemid_a long, itemid_b long, part long"
    )
    return partial_counts.groupBy("itemid_a", "itemid_b").agg(
        F.sum("part").alias("co_view_count")
    )

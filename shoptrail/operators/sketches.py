"""Approximate dashboard metrics that use mergeable sketches to avoid exact distinct shuffles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import times
from shoptrail.operators import popularity
from shoptrail.operators.cleaning import item_views

# 2^14 HyperLogLog buckets give a standard error of 0.8%; small sets stay nearly exact.
HLL_LOG_BUCKETS = 14
# A frequent-items summary of this size undercounts by less than 0.01% of the total row count.
TRACKED_ITEMS = 10_000
# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
PERCENTILES = (25, 50, 75, 90, 99)


def _visitor_sketch() -> Column:
    return F.hll_sketch_agg("visitorid", HLL_LOG_BUCKETS)


def daily_reach(events: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Return the event count and estimated daily and trailing distinct visitors per active date.

    Events are scanned once to build daily sketches, which are merged over the trailing window.
    """
    daily = (
        events.select(times.to_date(times.valid_ms()).alias("day"), "visitorid")
        .dropna()
        .groupBy("day")
        .agg(F.count("*").alias("events"), _visitor_sketch().alias("sketch"))
    )
    is_same_day = F.col("age") == 0
    return (
        daily.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("date"))
        .agg(
            F.max(F.when(is_same_day, F.col("events"))).alias("event_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "daily_visitors"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"visitors_{trailing_days}d"
            ),
        )
        .filter(F.isnotnull("event_count"))
    )


def item_reach(events: DataFrame) -> DataFrame:
    """Return the exact event count and estimated distinct visitors per item."""
    unique_visitors = F.hll_sketch_estimate(_visitor_sketch()).alias("unique_visitors")
    by_item = events.filter(F.isnotnull("itemid")).groupBy("itemid")
    return by_item.agg(F.count("*").alias("event_count"), unique_visitors)


def top_items(events: DataFrame, count: int = popularity.TOP_ITEMS) -> DataFrame:
    """Return the most viewed items with their ``rank`` and ``view_estimate``.

    Each task builds a fixed-size Misra-Gries summary, and only those summaries are shuffled.
    Unlike Spark's built-in sketch, the summary retains items that are not heavy hitters, so the
    top-N list is filled even when views are uniformly distributed.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = views = np.zeros(0, np.int64)
        for batch in batches:
            items, item_idx = np.unique(
                np.append(items, batch["itemid"]), return_inverse=True
            )
            views = np.bincount(item_idx, np.append(views, np.ones(len(batch)))).astype(
                np.int64
            )
            if len(items) > TRACKED_ITEMS:
                indices = np.argpartition(-views, TRACKED_ITEMS)
                top_idx = indices[:TRACKED_ITEMS]
                items = items[top_idx]
                views = views[top_idx] - views[indices[TRACKED_ITEMS]]
        yield pa.record_batch({"item": items, "views": views})

    summaries = (
        item_views(events)
        .select("itemid")
        .mapInArrow(summarise_partition, "item long, views long")
    )
    totals = summaries.groupBy("item").agg(
        F.greatest(F.sum("views"), F.lit(1)).alias("count")
    )
    top_n = totals.orderBy(F.desc("count"), "item").limit(count)
    collected = top_n.agg(F.collect_list(F.struct("item", "count")).alias("top"))
    sort_keys = F.transform(
        "top", lambda entry: F.array(-entry["count"], entry["item"])
    )
    return collected.select(F.posexplode(F.sort_array(sort_keys))).select(
        (F.col("pos") + 1).alias("rank"),
        F.col("col")[1].alias("itemid"),
        (-F.col("col")[0]).alias("view_estimate"),
    )


def feature_quantiles(
    activity: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate ``pair_activity`` percentiles: events and items per visitor, and views per item."""
    pairs = activity.withColumn("named", F.isnotnull("itemid"))
    totals = pairs.groupingSets([["visitorid"], ["itemid"]], "visitorid", "itemid").agg(
        F.sum("events").alias("events"),
        F.count_if("named").alias("items"),
        F.sum("views").alias("views"),
    )
    measures = totals.select(
        F.when(F.isnotnull("visitorid"), F.col("events")).alias("visitor_events"),
        F.when(F.isnotnull("visitorid"), F.col("items")).alias("visitor_items"),
        F.when(F.isnotnull("itemid"), F.col("views")).alias("item_views"),
    )
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], RANK_ACCURACY
    )
    return (
        measures.unpivot([], None, "measure", "value")
        .dropna()
        .groupBy("measure")
        .agg(F.count("*").alias("population"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("percentile", F.lit(list(percentiles))[F.col("position")])
        .select("measure", "percentile", "population", "estimate")
    )

"""Item popularity based on view counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import round_scaled
from shoptrail.operators.cleaning import item_views
from shoptrail.operators.ordering import with_row_index

# Default sizes of the most-viewed list and the published feed.
TOP_ITEMS = 50
FEED_ITEMS = 5_000


def view_counts(events: DataFrame) -> DataFrame:
    """Return the ``view_count`` of each viewed item."""
    return item_views(events).groupBy("itemid").agg(F.count("*").alias("view_count"))


def item_popularity(events: DataFrame) -> DataFrame:
    """Return view counts with a ``popularity_score`` normalized by the maximum view count."""
    counts = view_counts(events)
    max_views = counts.select(F.max("view_count")).scalar()
    return counts.withColumn(
        "popularity_score", round_scaled(F.col("view_count") / max_views)
    )


def popularity_feed(events: DataFrame, count: int = FEED_ITEMS) -> DataFrame:
    """Return popularity for the ``count`` lowest item ids, scored against the whole catalog."""
    return item_popularity(events).orderBy("itemid").limit(count)


def top_items(events: DataFrame, count: int = TOP_ITEMS) -> DataFrame:
    """Return the most viewed items, breaking ties by smaller id."""
    return view_counts(events).orderBy(F.desc("view_count"), "itemid").limit(count)


def long_tail(events: DataFrame) -> DataFrame:
    """Return all viewed items with a 0-based popularity ``rank``, breaking ties by smaller id."""
    return with_row_index(view_counts(events), "rank", F.desc("view_count"), "itemid")

"""Activity per visitor and item: the base aggregate for all feature tables.

Shuffling on the (visitor, item) key avoids skew from crawlers and popular items, and reduces exact
distinct counts of visitors and items to plain counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import funnel_counts
from shoptrail.functions.times import valid_ms
from shoptrail.operators.cleaning import deduplicate_events, find_single_event_visitors

VISITOR_ITEM_KEY = ["visitorid", "itemid"]


def pair_activity(events: DataFrame) -> DataFrame:
    """Aggregate row, event and funnel counts and the time range per visitor and item.

    A null ``itemid`` forms its own group.
    """
    return (
        events.filter(F.isnotnull("visitorid"))
        .groupBy(VISITOR_ITEM_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count("event").alias("events"),
            *funnel_counts(),
            F.min(valid_ms()).alias("first_ms"),
            F.max(valid_ms()).alias("last_ms"),
        )
    )


def drop_single_event_visitors(pairs: DataFrame, clicks: DataFrame) -> DataFrame:
    """Remove single-event visitors from a table with one row per visitor and non-null item.

    This matches the cleaning step's filter. The join reuses the upstream aggregate's partitioning.
    """
    return pairs.join(find_single_event_visitors(clicks), VISITOR_ITEM_KEY, "left_anti")


def item_activity_from_clicks(clicks: DataFrame) -> DataFrame:
    """Compute ``pair_activity`` for cleaned events with an item ID, directly from raw clicks."""
    item_events = deduplicate_events(clicks.filter(F.isnotnull("itemid")))
    return drop_single_event_visitors(pair_activity(item_events), clicks)

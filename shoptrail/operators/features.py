"""Visitor and item feature tables: current values from ``pair_activity``, and daily history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions import times
from shoptrail.functions.events import FUNNEL_COLUMNS, funnel_counts, funnel_sums
from shoptrail.functions.numbers import per_view_rate
from shoptrail.operators.activity import pair_activity
from shoptrail.operators.cleaning import deduplicate_events
from shoptrail.operators.skew import aggregate_in_bounded_tasks

VISITOR_FUNNEL_COLUMNS = ("total_views", "total_carts", "total_transactions")
ITEM_FUNNEL_COLUMNS = ("total_views", "total_carts", "total_purchases")


def with_visitor_rates(totals: DataFrame) -> DataFrame:
    """Derive a visitor's conversion rates and activity span in days from their totals."""
    span_days = times.whole_days_between(F.col("first_event"), F.col("last_event"))
    return totals.withColumns(
        {
            "cart_rate": per_view_rate("total_carts"),
            "purchase_rate": per_view_rate("total_transactions"),
            "session_days": F.coalesce(span_days, F.lit(0)),
        }
    )


def with_item_rates(totals: DataFrame) -> DataFrame:
    """Derive an item's conversion rates from its totals."""
    return totals.withColumns(
        {
            "cart_conversion": per_view_rate("total_carts"),
            "purchase_conversion": per_view_rate("total_purchases"),
        }
    )


def visitor_features(activity: DataFrame, min_rows: int = 1) -> DataFrame:
    """Compute totals, time span and conversion rates for visitors with at least ``min_rows`` rows.

    ``unique_items_viewed`` counts items across all event types, not only views.
    """
    totals = activity.groupBy("visitorid").agg(
        F.sum("rows").alias("rows"),
        F.sum("events").alias("total_events"),
        *funnel_sums(VISITOR_FUNNEL_COLUMNS),
        F.count("itemid").alias("unique_items_viewed"),
        times.to_time(F.min("first_ms")).alias("first_event"),
        times.to_time(F.max("last_ms")).alias("last_event"),
    )
    active_visitors = totals.filter(F.col("rows") >= min_rows)
    return with_visitor_rates(active_visitors).select(schemas.VISITOR_FEATURES.names)


def visitor_features_from_clicks(clicks: DataFrame) -> DataFrame:
    """Clean raw clicks and compute visitor features, filtering visitors without a join."""

    def compute_features(subset: DataFrame) -> DataFrame:
        return visitor_features(pair_activity(deduplicate_events(subset)), min_rows=2)

    return aggregate_in_bounded_tasks(clicks, "visitorid", compute_features)


def item_demand(activity: DataFrame) -> DataFrame:
    """Compute each item's funnel totals, conversion rates and distinct visitors over all events."""
    by_item = activity.filter(F.isnotnull("itemid")).groupBy("itemid")
    totals = by_item.agg(
        *funnel_sums(ITEM_FUNNEL_COLUMNS), F.count("*").alias("unique_visitors")
    )
    return with_item_rates(totals)


def enrich_items(items: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join items to ``attributes`` (one row per item); unmatched items get nulls."""
    return items.join(attributes, "itemid", "left")


def item_features(activity: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return demand metrics and current attributes for each clicked item."""
    return enrich_items(item_demand(activity), attributes)


def _daily_totals(events: DataFrame, key: str, distinct_col: str) -> DataFrame:
    """Count events and first-seen ``distinct_col`` values per key and active day.

    Grouping sets compute the daily counts and each value's first day in one pass over the events.
    """
    event_ms = F.col("at")
    dated_events = events.select(
        key, distinct_col, "event", times.valid_ms().alias("at")
    )
    dated_events = dated_events.dropna(subset=[key, "at"]).withColumn(
        "day", times.floor_ms(event_ms, times.DAY_MS)
    )
    aggregated = dated_events.groupingSets(
        [[key, "day"], [key, distinct_col]], key, "day", distinct_col
    ).agg(
        F.count("event").alias("events"),
        *funnel_counts(),
        F.min(event_ms).alias("first_ms"),
        F.max(event_ms).alias("last_ms"),
    )
    day_end = times.floor_ms(F.col("first_ms"), times.DAY_MS) + times.DAY_MS
    daily_aggs = (
        F.max(F.when(F.isnotnull("day"), F.col(name))).alias(name)
        for name in ("events", *FUNNEL_COLUMNS, "first_ms", "last_ms")
    )
    by_day = aggregated.groupBy(key, day_end.alias("day_end"))
    return by_day.agg(*daily_aggs, F.count(distinct_col).alias("new_partners"))


def _running_totals(
    daily: DataFrame, key: str, output_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative event, funnel and distinct counts at each day's end, as ``output_cols``.

    The input has one row per key and day, so window partitions are bounded by the number of days.
    """
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy("day_end")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    column_aliases = zip(
        ("events", *FUNNEL_COLUMNS, "new_partners"), output_cols, strict=True
    )
    return daily.select(
        key,
        times.to_time(F.col("day_end")).alias("event_timestamp"),
        *(
            F.sum(column).over(cumulative_window).alias(alias)
            for column, alias in column_aliases
        ),
        times.to_time(F.min("first_ms").over(cumulative_window)).alias("first_event"),
        times.to_time(F.col("last_ms")).alias("last_event"),
    )


def visitor_feature_history(events: DataFrame) -> DataFrame:
    """Compute visitor features from cleaned events as of the midnight ending each active day."""
    daily = _daily_totals(events, "visitorid", "itemid")
    output_cols = ("total_events", *VISITOR_FUNNEL_COLUMNS, "unique_items_viewed")
    totals = _running_totals(daily, "visitorid", output_cols)
    return with_visitor_rates(totals).drop("first_event", "last_event")


def item_feature_history(events: DataFrame) -> DataFrame:
    """Compute item demand from cleaned events as of the midnight ending each active day."""
    daily = _daily_totals(events, "itemid", "visitorid")
    totals = _running_totals(
        daily, "itemid", ("total_events", *ITEM_FUNNEL_COLUMNS, "unique_visitors")
    )
    return with_item_rates(totals).drop("total_events", "first_event", "last_event")

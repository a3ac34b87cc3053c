"""Aggregations of cleaned events for the shop's traffic charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import EVENT_TYPES, is_event


def _count_events_by(events: DataFrame, column: str) -> DataFrame:
    return (
        events.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("event_count"))
    )


def event_distribution(events: DataFrame) -> DataFrame:
    """Count events per type, including unknown types."""
    return _count_events_by(events, "event")


def daily_activity(events: DataFrame) -> DataFrame:
    """Count events per date, omitting dates with no events."""
    return _count_events_by(events, "date")


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count events per hour of the day, across all dates."""
    return _count_events_by(events, "hour")


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count views, carts and transactions regardless of event order. Always returns three rows."""
    stages = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.count_if(is_event(stage)).alias("event_count"),
        )
        for stage_no, stage in enumerate(EVENT_TYPES, start=1)
    )
    return events.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))

"""Sessionization of visitor events by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions import times
from shoptrail.functions.events import FUNNEL_COLUMNS, funnel_counts, funnel_sums

SESSION_GAP_MS = 30 * times.MINUTE_MS
SESSIONS = schemas.table(
    visitorid=schemas.LONG,
    session_start=schemas.TIMESTAMP,
    session_end=schemas.TIMESTAMP,
    **dict.fromkeys(("event_count", *FUNNEL_COLUMNS), schemas.LONG),
)


def build_partial_sessions(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Aggregate events into one partial session per visitor and tumbling window of ``gap_ms``.

    A visitor's events within one window always belong to the same session. The output per visitor
    is bounded by the number of windows, regardless of event volume.
    """
    valid_events = events.withColumn("at", times.valid_ms()).dropna(
        subset=["visitorid", "at"]
    )
    return (
        valid_events.groupBy("visitorid", times.floor_ms(F.col("at"), gap_ms))
        .agg(
            times.to_time(F.min("at")).alias("session_start"),
            times.to_time(F.max("at")).alias("session_end"),
            F.count("*").alias("event_count"),
            *funnel_counts(),
        )
        .select(SESSIONS.names)
    )


def filter_sessions_within_gap(
    sessions: DataFrame, partial_sessions: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return sessions within ``gap_ms`` of the time range of their visitor's partial sessions."""
    bounds = partial_sessions.groupBy("visitorid").agg(
        F.timestamp_add("MILLISECOND", F.lit(-gap_ms), F.min("session_start")).alias(
            "earliest"
        ),
        F.timestamp_add("MILLISECOND", F.lit(gap_ms), F.max("session_end")).alias(
            "latest"
        ),
    )
    candidates = sessions.join(bounds, "visitorid").filter("session_end >= earliest")
    return candidates.filter("session_start <= latest").select(sessions.columns)


def merge_sessions(sessions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge partial and existing sessions that overlap or are at most ``gap_ms`` apart."""
    window = Window.partitionBy("visitorid").orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timeout_at = F.timestamp_add("MILLISECOND", F.lit(gap_ms), previous_end)
    return (
        sessions.withColumn("after_gap", F.col("session_start") > timeout_at)
        .withColumn("visit_no", F.count_if("after_gap").over(window))
        .groupBy("visitorid", "visit_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            *funnel_sums(),
        )
        .drop("visit_no")
    )

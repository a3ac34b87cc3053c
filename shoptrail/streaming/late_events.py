"""Exactly-once hourly activity aggregates, with state bounded by the allowed lateness.

The watermark is based on collector time: the maximum ``arrived_at`` seen so far. Client clocks can
be weeks off, so event time never closes a window. As long as rows are delivered in arrival-time
order, whether a row is accepted depends only on that row and not on batch boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions import times
from shoptrail.functions.events import funnel_counts
from shoptrail.sources.incremental import AppendTable
from shoptrail.streaming.clicks import HOURLY_ACTIVITY, with_hour
from shoptrail.streaming.job import StreamJob

LATE = "late"
FUTURE = "future"
UNDATED = "undated"
ALLOWED_LATENESS = timedelta(hours=6)


class _WatermarkState(NamedTuple):
    """The watermark, and the (batch ID, max event time) of each batch with unpublished events."""

    closed_ms: int = -times.MAX_EPOCH_MS
    waiting: Sequence[tuple[int, int]] = ()


def _aggregate_hourly(events: DataFrame) -> DataFrame:
    return (
        with_hour(events)
        .groupBy("window_start")
        .agg(
            F.count("*").alias("event_count"),
            *funnel_counts(),
            F.count_distinct("visitorid").alias("unique_visitors"),
        )
    )


class FinalizedHourlyActivityJob(StreamJob):
    """Appends each hour's final aggregates once collector time is ``lateness`` past its end.

    Later arrivals, which a Spark watermark would drop, are diverted to a side table for the daily
    run. So are events without a valid timestamp, and those timestamped more than ``lateness`` after
    their arrival, which would otherwise be buffered for the full duration of their clock skew.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder)
        self._lateness_ms = lateness // timedelta(milliseconds=1)
        diverted_schema = schemas.table(*schemas.ARRIVALS, reason=schemas.STRING)
        self._diverted = AppendTable(spark, f"{folder}/diverted", diverted_schema)
        self._accepted = AppendTable(spark, f"{folder}/accepted", schemas.EVENTS)
        self._hours = AppendTable(spark, f"{folder}/hours", HOURLY_ACTIVITY)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._progress(before=batch_id)
        labelled = batch_df.withColumn("reason", self._reason(state.closed_ms))
        is_accepted = F.isnull("reason")
        self._diverted.append(labelled.filter(~is_accepted), batch_id)
        self._accepted.append(labelled.filter(is_accepted), batch_id)

        time_columns = self._closed_on_arrival(), F.when(
            is_accepted, F.col("timestamp")
        )
        cutoff_ms, max_event_ms = labelled.agg(*map(F.max, time_columns)).first()
        watermark_ms = (
            state.closed_ms if cutoff_ms is None else max(state.closed_ms, cutoff_ms)
        )
        pending = [
            *state.waiting,
            *([] if max_event_ms is None else [(batch_id, max_event_ms)]),
        ]
        pending_events = self._waiting_events(_WatermarkState(state.closed_ms, pending))
        new_state = _WatermarkState(
            watermark_ms, [(id_, ms) for id_, ms in pending if ms >= watermark_ms]
        )
        closed_hours = _aggregate_hourly(
            pending_events.filter(F.col("timestamp") < watermark_ms)
        )
        self._hours.append(closed_hours, batch_id, new_state._asdict())

    def read(self) -> DataFrame:
        return self._hours.read()

    def open_events(self) -> DataFrame:
        """Return the deduplicated events in windows that have not been published yet."""
        return self._waiting_events(self._progress())

    def diverted_events(self) -> DataFrame:
        """Return the rows diverted to the daily run, each with its ``reason``."""
        return self._diverted.read()

    def lateness_report(self) -> DataFrame:
        """Report activity, diverted counts and closed status for each hour with timestamped rows.

        Closed windows show their published aggregates; open windows show their running totals.
        """
        counts = (
            F.count_if(F.col("reason") == r).alias(f"{r}_events")
            for r in (LATE, FUTURE)
        )
        diverted_counts = (
            with_hour(self.diverted_events()).groupBy("window_start").agg(*counts)
        )
        hourly_activity = self.read().unionByName(_aggregate_hourly(self.open_events()))
        is_closed = F.col("window_start") < times.to_time(
            F.lit(self._progress().closed_ms)
        )
        report = hourly_activity.join(diverted_counts, "window_start", "full").fillna(0)
        return report.withColumn("closed", is_closed)

    def _closed_on_arrival(self) -> Column:
        """Return the watermark as of each row's arrival; all earlier windows are closed."""
        return times.floor_ms(
            times.valid_ms("arrived_at") - self._lateness_ms, times.HOUR_MS
        )

    def _reason(self, watermark_ms: int) -> Column:
        event_ms = times.valid_ms()
        arrival_ms = times.valid_ms("arrived_at")
        return (
            F.when(event_ms.isNull() | arrival_ms.isNull(), UNDATED)
            .when(
                event_ms < F.greatest(self._closed_on_arrival(), F.lit(watermark_ms)),
                LATE,
            )
            .when(event_ms > arrival_ms + self._lateness_ms, FUTURE)
        )

    def _progress(self, before: int | None = None) -> _WatermarkState:
        batch_ids = self._hours.batches(before)
        return (
            _WatermarkState(**self._hours.note(batch_ids[-1]))
            if batch_ids
            else _WatermarkState()
        )

    def _waiting_events(self, state: _WatermarkState) -> DataFrame:
        events = self._accepted.read_batches(
            [batch_id for batch_id, _ in state.waiting]
        )
        return events.filter(F.col("timestamp") >= state.closed_ms).distinct()

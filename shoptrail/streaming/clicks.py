"""Clickstream jobs whose results match their batch equivalents, regardless of late data.

Exact results without a watermark require keeping every distinct event in state, so run these jobs
with the RocksDB state store. See ``streaming.late_events`` for the bounded-state variant.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions import times
from shoptrail.functions.events import FUNNEL_COLUMNS, funnel_counts
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.operators import cleaning, features, quality, sessions
from shoptrail.plans.visitor_gate import ActiveVisitorFilter
from shoptrail.sources.incremental import DELETED, AppendTable, KeyedTable
from shoptrail.sources.tables import stream_files
from shoptrail.streaming.firsts import deduplicate_stream
from shoptrail.streaming.job import StreamJob, UpsertJob

HOURLY_ACTIVITY = schemas.table(
    window_start=schemas.TIMESTAMP,
    **dict.fromkeys(("event_count", *FUNNEL_COLUMNS, "unique_visitors"), schemas.LONG),
)
CHECK_RESULT_SCHEMA = schemas.table(
    check_name=schemas.STRING, status=schemas.STRING, observed=schemas.LONG
)


def with_hour(events: DataFrame) -> DataFrame:
    """Add an hourly ``window_start`` column and drop events without a valid timestamp."""
    hour = times.to_time(times.floor_ms(times.valid_ms(), times.HOUR_MS))
    return events.withColumn("window_start", hour).filter(times.valid_ms().isNotNull())


def _deduplicate_events(stream: DataFrame) -> DataFrame:
    return deduplicate_stream(stream.select(cleaning.EVENT_COLUMNS))


def _running_funnel(
    events: DataFrame, visits: DataFrame, key: str, funnel_columns: Sequence[str]
) -> DataFrame:
    """Compute running counts of ``events`` and exact distinct visitors in ``visits`` per key.

    Streaming does not support distinct aggregates, so (key, visitor) pairs are deduplicated first.
    """
    unique_visitors = deduplicate_stream(visits.select(key, "visitorid").dropna())
    combined = events.select(key, "event").unionByName(
        unique_visitors, allowMissingColumns=True
    )
    return combined.groupBy(key).agg(
        F.count_if(F.isnull("visitorid")).alias("event_count"),
        *funnel_counts(funnel_columns),
        F.count("visitorid").alias("unique_visitors"),
    )


class CleanEventsJob(StreamJob):
    """Appends cleaned events, buffering each visitor's first event until their second arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._gate = ActiveVisitorFilter(spark, f"{folder}/visitors")
        self._table = AppendTable(spark, f"{folder}/events", schemas.CLEAN_EVENTS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_events(stream.filter(F.isnotnull("visitorid")))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.stored(batch_df) as events:
            admitted = self._gate.admit(events, batch_id)
            active_events = cleaning.exclude_visitor_events(
                admitted.events, admitted.one_off
            )
            self._table.append(cleaning.to_clean_schema(active_events), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def follow(self) -> DataFrame:
        """Return the cleaned events as a stream for downstream jobs."""
        return stream_files(self.spark, self._table.file_pattern, schemas.CLEAN_EVENTS)


class ItemDemandJob(UpsertJob):
    """Upserts each item's demand features from the ``CleanEventsJob.follow`` stream."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, schemas.ITEM_DEMAND, "itemid")

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(F.isnotnull("itemid"))
        totals = _running_funnel(events, events, "itemid", features.ITEM_FUNNEL_COLUMNS)
        return features.with_item_rates(totals)


class HourlyActivityJob(UpsertJob):
    """Upserts distinct event, funnel and visitor counts per hourly event-time window."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, HOURLY_ACTIVITY, "window_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        deduplicated = with_hour(_deduplicate_events(stream))
        return _running_funnel(
            deduplicated, with_hour(stream), "window_start", FUNNEL_COLUMNS
        )


class QualityChecksJob(StreamJob):
    """Maintains running totals for data quality checks. A FAIL does not stop the stream."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, f"{folder}/ledger", CHECK_RESULT_SCHEMA, ["check_name"]
        )
        self._duplicates = quality.duplicate_check(cleaning.EVENT_COLUMNS)
        self._row_checks = [
            *quality.null_checks(cleaning.EVENT_COLUMNS),
            quality.future_timestamp_check(as_of),
            quality.event_type_check(),
            quality.transaction_id_check(),
        ]

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return two rows of totals: one for raw events and one for deduplicated events."""
        deduplicated = _deduplicate_events(stream).withColumn("raw", F.lit(False))
        grouped = (
            stream.withColumn("raw", F.lit(True))
            .unionByName(deduplicated)
            .groupBy("raw")
        )
        return grouped.agg(
            F.count("*").alias("rows"), *quality.observe(self._row_checks)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.stored(batch_df) as totals:
            self._table.replace(self._ledger(totals), batch_id)

    def read(self) -> DataFrame:
        if self._table.batches():
            return self._table.read()
        return self._ledger(
            self.transform(self.spark.createDataFrame([], schemas.EVENTS))
        )

    def _ledger(self, totals: DataFrame) -> DataFrame:
        is_raw = F.col("raw")
        observed = totals.agg(
            sum_or_zero(F.col("rows") * F.when(is_raw, 1).otherwise(-1)).alias(
                self._duplicates.name
            ),
            *(
                sum_or_zero(F.when(is_raw, F.col(c.name))).alias(c.name)
                for c in self._row_checks
            ),
        )
        check_results = quality.to_check_results(
            observed, [*self._row_checks, self._duplicates]
        )
        return check_results.select(CHECK_RESULT_SCHEMA.names)


class VisitorSessionsJob(StreamJob):
    """Maintains one row per session. A late event may extend a session or merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["visitorid", "session_start"]
        self._table = KeyedTable(
            spark, f"{folder}/sessions", sessions.SESSIONS, keys, keys[:1]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_valid = F.isnotnull("visitorid") & times.valid_ms().isNotNull()
        return _deduplicate_events(stream.filter(is_valid))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.stored(sessions.build_partial_sessions(batch_df)) as partials:
            existing = sessions.filter_sessions_within_gap(
                self._table.lookup(partials, batch_id), partials
            )
            self._table.upsert(self._changes(partials, existing), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def _changes(self, partials: DataFrame, existing: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for sessions merged into another."""
        keys = self._table.keys
        return (
            sessions.merge_sessions(existing.unionByName(partials))
            .join(
                existing.select(*keys, F.col("event_count").alias("earlier_count")),
                keys,
                "full",
            )
            .filter(~F.col("event_count").eqNullSafe(F.col("earlier_count")))
            .withColumn(DELETED, F.isnull("event_count"))
        )

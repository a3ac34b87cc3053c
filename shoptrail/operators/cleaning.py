"""Clickstream cleaning: deduplicate events, drop single-event visitors and add time features."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions import times
from shoptrail.functions.events import VIEW, funnel_flags, is_event
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.sources.tables import replace_table

logger = logging.getLogger(__name__)

EVENT_COLUMNS = schemas.EVENTS.names
NUMERIC_EVENT_COLUMNS = ("timestamp", "itemid", "transactionid")
NO_TRANSACTION = -1


@dataclass(frozen=True)
class CleaningReport:
    """Counts of the rows read, removed and kept while cleaning a raw clickstream."""

    raw_rows: int
    duplicate_rows: int
    filtered_rows: int
    kept_rows: int


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop duplicate events, treating nulls as equal."""
    return events.select(EVENT_COLUMNS).dropDuplicates()


def has_single_distinct_event() -> Column:
    """Return an aggregate expression that is true if a visitor has exactly one distinct event.

    Rows are identical when min equals max in every column. This allows map-side aggregation and
    needs no prior deduplication. The event name and null flags are compared as one 64-bit hash,
    because aggregating strings would make Spark use a sort-based aggregate.
    """
    null_flags = ", ".join(
        f"isnull({name})" for name in ("event", *NUMERIC_EVENT_COLUMNS)
    )
    compared_exprs = (*NUMERIC_EVENT_COLUMNS, f"xxhash64(event, {null_flags})")
    return F.expr(
        " AND ".join(f"min({expr}) <=> max({expr})" for expr in compared_exprs)
    )


def find_single_event_visitors(events: DataFrame) -> DataFrame:
    """Return visitors with exactly one distinct event, along with its timestamp and item."""
    event_aggs = F.max("timestamp").alias("timestamp"), F.max("itemid").alias("itemid")
    by_visitor = events.filter(F.isnotnull("visitorid")).groupBy("visitorid")
    return (
        by_visitor.agg(*event_aggs, has_single_distinct_event().alias("one_off"))
        .filter("one_off")
        .drop("one_off")
    )


def _with_active_flag(df: DataFrame, single_event_visitors: DataFrame) -> DataFrame:
    """Add ``active``: true if the visitor is non-null and not in ``single_event_visitors``.

    The join key includes a hash of timestamp and item to avoid skew. A single-event visitor has
    only one hash value, while a crawler's rows are distributed across all tasks.
    """
    salt = F.xxhash64("timestamp", "itemid").alias("_spot")
    single_event_visitors = single_event_visitors.select(
        "visitorid", salt, F.lit(True).alias("_one_off")
    )
    is_active = F.isnotnull("visitorid") & F.isnull("_one_off")
    joined = df.select("*", salt).join(
        single_event_visitors, ["visitorid", "_spot"], "left"
    )
    return joined.select(*df.columns, is_active.alias("active"))


def exclude_visitor_events(
    distinct_events: DataFrame, single_event_visitors: DataFrame
) -> DataFrame:
    """Drop events whose visitor is null or in ``single_event_visitors``."""
    return (
        _with_active_flag(distinct_events, single_event_visitors)
        .filter("active")
        .drop("active")
    )


def filter_active_events(events: DataFrame) -> DataFrame:
    """Return the distinct events of visitors who have at least two, with the columns unchanged."""
    return exclude_visitor_events(
        deduplicate_events(events), find_single_event_visitors(events)
    )


def fill_transaction_id(events: DataFrame) -> DataFrame:
    """Replace null transaction ids with -1."""
    return events.withColumn(
        "transactionid", F.coalesce("transactionid", F.lit(NO_TRANSACTION))
    )


def with_time_features(events: DataFrame) -> DataFrame:
    """Add UTC ``datetime``, ``date``, ``hour`` and ``day_of_week``; null for invalid timestamps."""
    millis = times.valid_ms()
    return events.withColumns(
        {
            "datetime": times.to_time(millis),
            "date": times.to_date(millis),
            "hour": times.to_hour(millis),
            "day_of_week": times.to_weekday(millis),
        }
    )


def to_clean_schema(active_events: DataFrame) -> DataFrame:
    """Convert active events to the schema of the cleaned table."""
    return with_time_features(fill_transaction_id(active_events.select(EVENT_COLUMNS)))


def clean_events(events: DataFrame) -> DataFrame:
    """Build the cleaned event table from a raw clickstream."""
    return to_clean_schema(filter_active_events(events))


def write_clean_events(
    events: DataFrame, path: str
) -> tuple[DataFrame, CleaningReport]:
    """Overwrite the cleaned event table, counting the removed rows in the same pass."""
    observation = Observation()
    event_counts = events.groupBy(EVENT_COLUMNS).count()
    flagged = _with_active_flag(
        event_counts, find_single_event_visitors(events)
    ).observe(
        observation,
        sum_or_zero("count").alias("raw"),
        F.count("*").alias("distinct"),
        F.count_if("active").alias("kept"),
    )
    cleaned = replace_table(to_clean_schema(flagged.filter("active")), path)
    raw_count, distinct_count, kept_count = (
        observation.get[name] for name in ("raw", "distinct", "kept")
    )
    report = CleaningReport(
        raw_count, raw_count - distinct_count, distinct_count - kept_count, kept_count
    )
    logger.info("Cleaned events: %s", report)
    return cleaned, report


def with_event_flags(events: DataFrame) -> DataFrame:
    """Add the 0/1 columns ``is_view``, ``is_cart`` and ``is_transaction``."""
    return events.select("*", *funnel_flags(["is_view", "is_cart", "is_transaction"]))


def filter_by_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Return events whose type exactly matches ``event_type``."""
    return events.filter(is_event(event_type))


def item_views(events: DataFrame) -> DataFrame:
    """Return view events with a non-null item id."""
    return filter_by_event_type(events, VIEW).filter(F.isnotnull("itemid"))

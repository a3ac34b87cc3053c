"""Stateful version of the cleaning step's active visitor filter, for incremental batches."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.operators.cleaning import (
    EVENT_COLUMNS,
    NUMERIC_EVENT_COLUMNS,
    has_single_distinct_event,
)
from shoptrail.sources.incremental import KeyedTable

VISITOR_STATE_SCHEMA = schemas.table(
    visitorid=schemas.LONG, active=schemas.BOOLEAN, held=schemas.EVENTS
)


class VisitorFilterResult(NamedTuple):
    """The output of the visitor filter for one batch.

    ``events`` contains the batch's events plus the buffered events of newly active visitors.
    ``one_off`` contains the events of visitors with only one distinct event so far. The caller
    removes those at the point in its own plan where the join is cheapest.
    """

    events: DataFrame
    one_off: DataFrame


def _single_event_per_visitor(events: DataFrame) -> DataFrame:
    """Return each visitor's only distinct event as ``sole``, or null if they have several.

    Grouping by event name first means only numeric columns are aggregated over the full input.
    """
    numeric_aggs = (F.max(name).alias(name) for name in NUMERIC_EVENT_COLUMNS)
    by_event_name = events.groupBy("visitorid", "event").agg(
        *numeric_aggs, has_single_distinct_event().alias("copies")
    )
    has_single_event = (F.count("*") == 1) & F.bool_and("copies")
    single_event = F.when(has_single_event, F.max(F.struct(EVENT_COLUMNS))).alias(
        "sole"
    )
    return by_event_name.groupBy("visitorid").agg(single_event)


class ActiveVisitorFilter:
    """Buffers a visitor's first event until a second distinct event arrives.

    The state table has one row per visitor, with an active flag and the buffered event.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.visitors = KeyedTable(
            spark, path, VISITOR_STATE_SCHEMA, ["visitorid"], bucket_by=["visitorid"]
        )

    def admit(self, events: DataFrame, batch_id: int) -> VisitorFilterResult:
        """Upsert visitor state for a batch. Idempotent: replaying a batch gives the same result."""
        batch_events = events.select(EVENT_COLUMNS).filter(F.isnotnull("visitorid"))
        prior_state = self.visitors.lookup(batch_events, before=batch_id)
        buffered_event = F.coalesce("held", "sole")
        state_updates = (
            _single_event_per_visitor(batch_events)
            .join(prior_state, "visitorid", "left")
            .filter(~F.col("active").eqNullSafe(True))
            .withColumns(
                {
                    "active": F.isnull("sole") | (F.col("sole") != buffered_event),
                    "held": buffered_event,
                }
            )
        )
        self.visitors.upsert(state_updates, batch_id)

        upserted_state = self.visitors.upserted(batch_id).filter(F.isnotnull("held"))
        released_events = upserted_state.filter("active").select("held.*")
        one_off_events = upserted_state.filter(~F.col("active")).select("held.*")
        return VisitorFilterResult(
            batch_events.unionByName(released_events), one_off_events
        )

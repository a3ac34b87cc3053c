"""Incremental merges of raw event batches into stored feature tables.

Batches may overlap. After each merge, the table matches a full rebuild from all batches so far,
but only the new batch is aggregated and only changed rows are upserted. Lookups against stored
tables use their existing bucketing.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.operators import features
from shoptrail.operators.activity import VISITOR_ITEM_KEY, pair_activity
from shoptrail.operators.cleaning import EVENT_COLUMNS
from shoptrail.operators.ratings import implicit_ratings
from shoptrail.plans.visitor_gate import VisitorFilterResult, ActiveVisitorFilter
from shoptrail.sources.incremental import DailyTable, KeyedTable


class IncrementalTable(ABC):
    """A keyed table built incrementally from cleaned events, one numbered batch at a time."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ):
        self.table = KeyedTable(spark, f"{folder}/table", schema, keys, bucket_by=keys)
        self._gate = ActiveVisitorFilter(spark, f"{folder}/visitors")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch. Ids must increase, and a partially merged batch must be retried first."""
        merged_ids = self.table.batches()
        if batch_id in merged_ids:
            return
        started_ids = self._gate.visitors.batches()
        if incomplete_ids := set(started_ids) - {*merged_ids, batch_id}:
            raise ValueError(
                f"Delivery {min(incomplete_ids)} did not finish and must be merged first"
            )
        if merged_ids and batch_id < merged_ids[-1]:
            raise ValueError(
                f"Delivery {batch_id} is older than the merged delivery {merged_ids[-1]}"
            )
        self.table.upsert(
            self._changed_rows(self._gate.admit(batch, batch_id), batch_id), batch_id
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the table after a batch, with ``previous`` values and ``change_type`` per row."""
        keys = self.table.keys
        values = F.struct(*(name for name in self.table.columns if name not in keys))
        before = self.table.read(before=batch_id).select(
            *keys, values.alias("previous")
        )
        change_type = (
            F.when(F.isnull("previous"), "inserted")
            .when(F.col("previous").eqNullSafe(values), "unchanged")
            .otherwise("updated")
        )
        after = self.table.read(before=batch_id + 1)
        return after.join(before, keys, "left").withColumn("change_type", change_type)

    @abstractmethod
    def _changed_rows(self, filtered: VisitorFilterResult, batch_id: int) -> DataFrame:
        """Return the rows to upsert. The events may include duplicates from earlier batches."""


class IncrementalRatings(IncrementalTable):
    """The incremental interaction table. A rating is a maximum, so duplicates do not affect it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, schemas.RATINGS, VISITOR_ITEM_KEY)

    def _changed_rows(self, filtered: VisitorFilterResult, batch_id: int) -> DataFrame:
        rating = F.coalesce("implicit_rating", F.lit(0))
        stored = self.table.lookup(filtered.events).select(
            *VISITOR_ITEM_KEY, rating.alias("stored")
        )
        incoming = implicit_ratings(filtered.events).join(
            filtered.one_off, VISITOR_ITEM_KEY, "left_anti"
        )
        joined = incoming.join(stored, VISITOR_ITEM_KEY, "left")
        return joined.filter(F.isnull("stored") | (rating > F.col("stored")))


class IncrementalVisitorFeatures(IncrementalTable):
    """The incremental visitor feature table, whose counts are additive.

    Events are deduplicated against a ledger of processed events, partitioned by day. A table of
    previously seen visitor-item pairs identifies the items that are new to each visitor.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, schemas.VISITOR_FEATURES, ["visitorid"])
        self._ledger = DailyTable(spark, f"{folder}/counted_events", schemas.EVENTS)
        pair_schema = schemas.table(**dict.fromkeys(VISITOR_ITEM_KEY, schemas.LONG))
        self._pairs = KeyedTable(
            spark,
            f"{folder}/pairs",
            pair_schema,
            VISITOR_ITEM_KEY,
            bucket_by=VISITOR_ITEM_KEY,
        )

    def _changed_rows(self, filtered: VisitorFilterResult, batch_id: int) -> DataFrame:
        processed = self._ledger.same_days(filtered.events, before=batch_id)
        excluded = processed.unionByName(filtered.one_off)
        self._ledger.append(_subtract_events(filtered.events, excluded), batch_id)
        new_events = self._ledger.read_batches([batch_id])

        pairs = new_events.select(VISITOR_ITEM_KEY).dropna().distinct()
        self._pairs.upsert(
            pairs.join(
                self._pairs.lookup(pairs, batch_id), VISITOR_ITEM_KEY, "left_anti"
            ),
            batch_id,
        )
        new_items = self._pairs.upserted(batch_id).withColumn(
            "unique_items_viewed", F.lit(1)
        )
        # Distinct item counts come from the pairs table. Nulling itemid lets Spark partially
        # aggregate each visitor's events before a single shuffle.
        activity = pair_activity(
            new_events.withColumn("itemid", F.lit(None).cast("long"))
        )
        increments = features.visitor_features(activity).drop("unique_items_viewed")
        parts = self.table.lookup(new_events), increments, new_items
        count_cols = [
            "total_events",
            *features.VISITOR_FUNNEL_COLUMNS,
            "unique_items_viewed",
        ]
        totals = (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
            .groupBy("visitorid")
            .agg(
                *(sum_or_zero(name).alias(name) for name in count_cols),
                F.min("first_event").alias("first_event"),
                F.max("last_event").alias("last_event"),
            )
        )
        return features.with_visitor_rates(totals)


def _subtract_events(events: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the distinct events not in ``excluded``, using one shuffle and null-safe equality."""
    candidates = events.withColumn("is_barred", F.lit(False))
    combined = candidates.unionByName(excluded.withColumn("is_barred", F.lit(True)))
    deduplicated = combined.groupBy(EVENT_COLUMNS).agg(
        F.bool_or("is_barred").alias("is_barred")
    )
    return deduplicated.filter(~F.col("is_barred")).drop("is_barred")

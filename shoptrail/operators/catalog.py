"""Derive current values, pivoted attributes and history from the catalog change log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.timelines import as_of_join, validity_intervals

# Maps the properties used as item attributes to their column names. '790' is a price token.
KEY_PROPERTIES = {
    "categoryid": "categoryid",
    "available": "available",
    "790": "property_790",
}


def _recency_key() -> Column:
    """Build a sort key for updates: null timestamps rank latest, and ties go to the larger value."""
    return F.struct(F.isnull("timestamp").alias("undated"), "timestamp", "value")


def _max_per_property(value: Column, attributes: Mapping[str, str]) -> list[Column]:
    return [
        F.max(F.when(F.col("property") == name, value)).alias(column)
        for name, column in attributes.items()
    ]


def key_properties(
    log: DataFrame, attributes: Mapping[str, str] = KEY_PROPERTIES
) -> DataFrame:
    """Filter the log to rows with a non-null item ID and a property listed in ``attributes``."""
    return log.filter(F.isnotnull("itemid") & F.col("property").isin(*attributes))


def latest_properties(log: DataFrame) -> DataFrame:
    """Return the latest row per item and property. A null value overrides earlier values."""
    return (
        log.filter(F.isnotnull("itemid") & F.isnotnull("property"))
        .groupBy("itemid", "property")
        .agg(F.max(_recency_key()).alias("newest"))
        .select("itemid", "property", "newest.timestamp", "newest.value")
    )


def pivot_properties(
    log: DataFrame, attributes: Mapping[str, str] = KEY_PROPERTIES
) -> DataFrame:
    """Pivot the latest attribute values into columns, for each item with an attribute update.

    A single aggregation both deduplicates and pivots, and also works on streaming DataFrames.
    """
    latest = _max_per_property(_recency_key(), attributes)
    values = (F.col(column)["value"].alias(column) for column in attributes.values())
    return (
        key_properties(log, attributes)
        .groupBy("itemid")
        .agg(*latest)
        .select("itemid", *values)
    )


def all_attributes_null(attributes: Mapping[str, str] = KEY_PROPERTIES) -> Column:
    """Return a predicate that is true when all attributes of a pivoted row are null."""
    return F.coalesce(*attributes.values()).isNull()


def item_attributes(
    log: DataFrame, attributes: Mapping[str, str] = KEY_PROPERTIES
) -> DataFrame:
    """Return the current attributes of each item with at least one non-null attribute."""
    return pivot_properties(log, attributes).filter(~all_attributes_null(attributes))


def property_history(log: DataFrame) -> DataFrame:
    """Return the validity interval of each value of each item property (SCD Type 2)."""
    return validity_intervals(log, ["itemid", "property"], "timestamp", "value")


def with_attributes_at_event_time(
    events: DataFrame,
    log: DataFrame,
    attributes: Mapping[str, str] = KEY_PROPERTIES,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join each event to its item's attributes as of the event time. Values never expire."""
    update_columns = (
        F.when(F.col("property") == name, F.struct("value")).alias(column)
        for name, column in attributes.items()
    )
    changes = key_properties(log, attributes).select(
        "itemid", "timestamp", *update_columns
    )
    joined = as_of_join(events, changes, ["itemid"], "timestamp", profile)
    return joined.withColumns(
        {column: F.col(column)["value"] for column in attributes.values()}
    )

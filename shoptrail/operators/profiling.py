"""Profiles of the raw tables: row counts, missing values, time ranges and coverage."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import times
from shoptrail.functions.events import EVENT_TYPES, funnel_counts
from shoptrail.functions.numbers import round_scaled
from shoptrail.operators import quality


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a column with each row's source table name."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the column's distinct non-null values."""
    return df.select(column).dropna().distinct()


def _row_count(df: DataFrame) -> Column:
    return df.select(F.count("*")).scalar()


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and percentage per column, with status WARN if there are any nulls."""
    null_counts = (F.count_if(F.isnull(name)).alias(name) for name in df.columns)
    counts = df.agg(F.count("*").alias("_rows"), *null_counts)
    return counts.unpivot("_rows", df.columns, "column_name", "null_count").select(
        "column_name",
        "null_count",
        round_scaled(F.try_divide("null_count", "_rows") * 100, 2).alias(
            "null_percent"
        ),
        quality.status(F.col("null_count"), quality.WARN).alias("status"),
    )


def timestamp_profile(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return a log's time range and counts of timestamps that are invalid or after ``as_of``."""
    future_check = quality.future_timestamp_check(as_of)
    return log.agg(
        times.to_date(F.min(times.valid_ms())).alias("first_date"),
        times.to_date(F.max(times.valid_ms())).alias("last_date"),
        quality.time_range().observed.alias("span_days"),
        (F.count("timestamp") - F.count(times.valid_ms())).alias("invalid_count"),
        future_check.observed.alias("future_count"),
        quality.status(future_check.observed, future_check.severity).alias("status"),
    )


def event_summary(events: DataFrame) -> DataFrame:
    """Summarize event counts, duplicates, distinct visitors and items, and date range in one row.

    Each distinct count is a subquery over only the columns it needs. In a single aggregation,
    Spark would replicate every full row once per distinct count.
    """
    first_date, last_date = (
        times.to_date(agg_fn(times.valid_ms())).cast("string")
        for agg_fn in (F.min, F.max)
    )
    totals = events.agg(
        F.count("*").alias("total_events"),
        *funnel_counts(),
        F.count_if(~F.col("event").isin(*EVENT_TYPES)).alias("other_events"),
        F.concat(first_date, F.lit(" to "), last_date).alias("date_range"),
    )
    return totals.select(
        "total_events",
        (F.col("total_events") - _row_count(events.distinct())).alias("duplicate_rows"),
        _row_count(distinct_values(events, "visitorid")).alias("unique_visitors"),
        _row_count(distinct_values(events, "itemid")).alias("unique_items"),
        *totals.columns[1:],
    )


def catalog_summary(log: DataFrame) -> DataFrame:
    """Return one row counting the change log's records, distinct items and distinct properties."""
    return log.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("itemid").alias("unique_items"),
        F.count_distinct("property").alias("unique_properties"),
    )


def category_summary(tree: DataFrame) -> DataFrame:
    """Return one row with the total and root category counts."""
    root_count = F.count_if(F.isnull("parentid")).alias("root_categories")
    return tree.agg(F.count("*").alias("total_categories"), root_count)


def property_coverage(log: DataFrame) -> DataFrame:
    """Return each property's record, item and value counts, and the fraction of items with it."""
    coverage = (
        log.filter(F.isnotnull("property"))
        .groupBy("property")
        .agg(
            F.count("*").alias("total_records"),
            F.count_distinct("itemid").alias("unique_items"),
            F.count_distinct("value").alias("unique_values"),
        )
    )
    total_items = _row_count(distinct_values(log, "itemid"))
    return coverage.withColumn("item_share", F.try_divide("unique_items", total_items))

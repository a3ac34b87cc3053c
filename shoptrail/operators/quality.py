"""Data-quality checks. Each check computes a metric and reports PASS, WARN or FAIL.

Checks are aggregate expressions, so any number of them share one pass over a table.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions import times
from shoptrail.functions.events import EVENT_TYPES, TRANSACTION, is_event
from shoptrail.functions.numbers import sum_or_zero

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"


@dataclass(frozen=True, eq=False)
class QualityCheck:
    """A check that reports ``severity`` when ``observed`` > 0. PASS severity is informational."""

    name: str
    observed: Column
    unit: str
    severity: str = PASS
    report_pass: bool = True


def status(observed: Column, severity: Column | str) -> Column:
    """Return ``severity`` if ``observed`` is positive, otherwise PASS."""
    return F.when(observed > 0, severity).otherwise(PASS)


def outside_domain(
    column: str = "event", allowed: Sequence[str] = EVENT_TYPES
) -> Column:
    """Return a predicate for values that are null or not in ``allowed``."""
    return F.isnull(column) | ~F.col(column).isin(*allowed)


def lacks_transaction_id() -> Column:
    """Return a predicate for transaction events with a null transaction id."""
    return is_event(TRANSACTION) & F.isnull("transactionid")


def null_checks(columns: Iterable[str], report_pass: bool = True) -> list[QualityCheck]:
    """Build a null-count check for each column."""
    return [
        QualityCheck(
            f"nulls_{name}",
            F.count_if(F.isnull(name)),
            "missing values",
            WARN,
            report_pass,
        )
        for name in columns
    ]


def duplicate_check(columns: Sequence[str]) -> QualityCheck:
    """Build a check that counts duplicate rows, excluding the first occurrence of each.

    Wrapping the columns in a struct makes nulls compare equal.
    """
    duplicate_count = F.count("*") - F.count_distinct(F.struct(*columns))
    return QualityCheck("duplicates", duplicate_count, "surplus copies", WARN)


def event_type_check(allowed: Sequence[str] = EVENT_TYPES) -> QualityCheck:
    """Build a check that counts events whose type is null or not in ``allowed``."""
    unknown_count = F.count_if(outside_domain("event", allowed))
    return QualityCheck("event_types", unknown_count, "unknown events", FAIL)


def transaction_id_check() -> QualityCheck:
    """Build a check that counts transaction events with a null transaction id."""
    missing_count = F.count_if(lacks_transaction_id())
    return QualityCheck(
        "transaction_ids", missing_count, "transactions without an id", FAIL
    )


def future_timestamp_check(as_of: datetime) -> QualityCheck:
    """Build a check that counts valid timestamps after ``as_of``."""
    future_count = F.count_if(times.valid_ms() > times.epoch_ms(as_of))
    return QualityCheck("future_timestamps", future_count, "future-dated rows", WARN)


def time_range() -> QualityCheck:
    """Build a check that reports the whole days between the first and last valid timestamps."""
    min_time, max_time = (
        times.to_time(agg_fn(times.valid_ms())) for agg_fn in (F.min, F.max)
    )
    return QualityCheck(
        "time_range", times.whole_days_between(min_time, max_time), "days"
    )


def standard_checks(source_type: str) -> list[QualityCheck]:
    """Return the checks that the daily run applies to a source's records, in report order."""
    if source_type == schemas.CLICKSTREAM:
        return [
            *null_checks(schemas.EVENTS.names),
            duplicate_check(schemas.EVENTS.names),
            event_type_check(),
            transaction_id_check(),
            time_range(),
        ]
    if source_type == schemas.CATALOG:
        return [
            *null_checks(schemas.PROPERTIES.names, report_pass=False),
            QualityCheck("items", F.count_distinct("itemid"), "items"),
            QualityCheck("properties", F.count_distinct("property"), "properties"),
        ]
    if source_type == schemas.TAXONOMY:
        return [
            QualityCheck("categories", F.count("*"), "categories"),
            QualityCheck("roots", F.count_if(F.isnull("parentid")), "root categories"),
        ]
    raise ValueError(f"Unknown source type {source_type!r}")


def observe(checks: Sequence[QualityCheck]) -> list[Column]:
    """Return each check's aggregate expression, aliased to the check name."""
    return [check.observed.cast("long").alias(check.name) for check in checks]


def to_check_results(
    observations: DataFrame, checks: Sequence[QualityCheck]
) -> DataFrame:
    """Unpivot one row of ``observe`` metrics into one numbered row per check."""

    def get_check_attribute(attribute: str) -> Column:
        return F.lit([getattr(check, attribute) for check in checks])[F.col("pos")]

    observed = F.col("col")
    formatted_value = F.coalesce(F.format_number(observed, 0), F.lit("no"))
    return (
        observations.select(F.posexplode(F.array(*(check.name for check in checks))))
        .filter(get_check_attribute("report_pass") | (observed > 0))
        .select(
            (F.col("pos") + 1).alias("check_no"),
            get_check_attribute("name").alias("check_name"),
            status(observed, get_check_attribute("severity")).alias("status"),
            observed.alias("observed"),
            F.concat_ws(" ", formatted_value, get_check_attribute("unit")).alias(
                "details"
            ),
        )
    )


def run_checks(df: DataFrame, checks: Sequence[QualityCheck]) -> DataFrame:
    """Run the checks on a DataFrame and return their results."""
    return to_check_results(df.agg(*observe(checks)), checks)


def unexpected_values(
    df: DataFrame, column: str = "event", allowed: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Count the rows for each value outside the allowed set, including null."""
    invalid_rows = df.filter(outside_domain(column, allowed))
    return invalid_rows.groupBy(column).agg(F.count("*").alias("row_count"))


def count_orphans(foreign_keys: DataFrame, referenced_keys: DataFrame) -> DataFrame:
    """Count non-null foreign keys missing from ``referenced_keys``. Both inputs have one column."""
    key_counts = foreign_keys.toDF("key").dropna().groupBy("key").count()
    known_keys = referenced_keys.toDF("key").distinct().withColumn("found", F.lit(True))
    counts = key_counts.join(known_keys, "key", "left").agg(
        sum_or_zero("count").alias("checked_rows"),
        sum_or_zero(F.when(F.isnull("found"), F.col("count"))).alias("orphan_rows"),
        F.count_if(F.isnull("found")).alias("orphan_keys"),
    )
    return counts.withColumn("status", status(F.col("orphan_rows"), WARN))


def split_quarantine(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into valid rows and rows that violate a FAIL-level check, with a ``reason``."""
    reason = F.when(outside_domain(), "event_type").when(
        lacks_transaction_id(), "transaction_id"
    )
    quarantined = events.filter(reason.isNotNull()).withColumn("reason", reason)
    return events.filter(reason.isNull()), quarantined

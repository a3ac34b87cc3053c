"""Distribution drift of served features between two points in time."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.feature_store.retrieval import ViewRows
from shoptrail.feature_store.views import TIMESTAMP_COLUMN, FeatureView
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.functions.times import time_literal
from shoptrail.sources.scratch import materialize

FEATURE_KEY = ["view_name", "feature"]
SNAPSHOT_LABELS = ("old", "new")
_FEATURE_VALUE_SCHEMA = schemas.table(
    feature=schemas.STRING, value=schemas.DOUBLE, integer=schemas.LONG
)


def feature_drift(
    feature_logs: ViewRows, old_as_of: datetime, new_as_of: datetime
) -> DataFrame:
    """Return each snapshot's count, missing count and mean, plus ``distance``, per view and feature.

    A snapshot contains each entity's latest unexpired row. Null and non-finite values count as
    missing. The distance is the exact Kolmogorov-Smirnov statistic, the maximum absolute
    difference between the two CDFs; it is null if either snapshot has no values.
    """
    counts_df = reduce(
        DataFrame.union,
        (
            _value_counts(view, log_df, old_as_of, new_as_of)
            for view, log_df in feature_logs
        ),
    )
    partitioned_df = materialize(counts_df).repartitionByRange(
        *FEATURE_KEY, "value", "integer"
    )
    counts_df = materialize(partitioned_df.withColumn("part", F.spark_partition_id()))

    def count_valid(snapshot: str) -> Column:
        return sum_or_zero(F.when(F.isnotnull("value"), F.col(snapshot)))

    def weighted_mean(snapshot: str) -> Column:
        return F.try_divide(
            F.sum(F.col("value") * F.col(snapshot)), count_valid(snapshot)
        )

    feature_keys = [
        (view.name, feature)
        for view, _ in feature_logs
        for feature in view.features.names
    ]
    all_features_df = counts_df.sparkSession.createDataFrame(feature_keys, FEATURE_KEY)
    stats_df = counts_df.unionByName(all_features_df, allowMissingColumns=True).groupBy(
        FEATURE_KEY
    )
    stats_df = stats_df.agg(
        *(count_valid(label).alias(f"{label}_count") for label in SNAPSHOT_LABELS),
        *(
            (sum_or_zero(label) - count_valid(label)).alias(f"{label}_missing")
            for label in SNAPSHOT_LABELS
        ),
        *(weighted_mean(label).alias(f"{label}_mean") for label in SNAPSHOT_LABELS),
    )
    stats_df = materialize(stats_df)
    return stats_df.join(
        _compute_ks_distances(counts_df.dropna(subset="value"), stats_df),
        FEATURE_KEY,
        "left",
    )


def _value_counts(
    view: FeatureView, log_df: DataFrame, old_as_of: datetime, new_as_of: datetime
) -> DataFrame:
    """Count entities per feature ``value`` in each snapshot.

    ``integer`` distinguishes large longs that round to the same double.
    """

    def is_within_ttl(as_of: datetime) -> Column:
        return F.col(TIMESTAMP_COLUMN).between(
            time_literal(as_of - view.ttl), time_literal(as_of)
        )

    def to_feature_struct(name: str) -> Column:
        raw_value = F.col("row")[name]
        value = F.when(
            F.abs(raw_value.cast("double")) < float("inf"), raw_value.cast("double")
        )
        exact_integer = (
            raw_value if log_df.schema[name].dataType == schemas.LONG else F.lit(0)
        )
        return F.struct(F.lit(name), value, exact_integer).cast(_FEATURE_VALUE_SCHEMA)

    row = F.struct(TIMESTAMP_COLUMN, *view.features.names)
    latest_rows = F.array(
        *(F.max(F.when(is_within_ttl(as_of), row)) for as_of in (old_as_of, new_as_of))
    )
    return (
        log_df.filter(is_within_ttl(old_as_of) | is_within_ttl(new_as_of))
        .groupBy(view.entity)
        .agg(latest_rows.alias("rows"))
        .select(F.posexplode("rows").alias("moment", "row"))
        .filter(F.isnotnull("row"))
        .select(
            "moment", F.inline(F.array(*map(to_feature_struct, view.features.names)))
        )
        .groupBy(F.lit(view.name).alias("view_name"), "feature", "value", "integer")
        .agg(
            *(
                F.count_if(F.col("moment") == i).alias(label)
                for i, label in enumerate(SNAPSHOT_LABELS)
            )
        )
    )


def _compute_ks_distances(counts_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic per feature with a distributed prefix sum.

    Each range partition's local min and max CDF differences are offset by the preceding
    partitions' totals. Differences use units of 1 / (old_count x new_count) to keep sums exact.
    """
    old_count, new_count = (
        F.col(f"{label}_count").cast("decimal(18,0)") for label in SNAPSHOT_LABELS
    )
    delta = F.col("old") * new_count - F.col("new") * old_count
    value_window = Window.partitionBy(*FEATURE_KEY, "part").orderBy("value", "integer")
    partition_window = Window.partitionBy(FEATURE_KEY).orderBy("part")
    max_cdf_diff = F.max(
        F.greatest(*(F.abs(F.col("shift") + F.col(bound)) for bound in ("low", "high")))
    )
    return (
        counts_df.join(F.broadcast(stats_df), FEATURE_KEY)
        .withColumns(
            {"gap": F.sum(delta).over(value_window), "unit": old_count * new_count}
        )
        .groupBy(*FEATURE_KEY, "part", "unit")
        .agg(
            F.min("gap").alias("low"),
            F.max("gap").alias("high"),
            F.sum(delta).alias("total"),
        )
        .withColumn("shift", F.sum("total").over(partition_window) - F.col("total"))
        .groupBy(FEATURE_KEY)
        .agg(
            F.try_divide(
                max_cdf_diff.cast("double"), F.max("unit").cast("double")
            ).alias("distance")
        )
    )

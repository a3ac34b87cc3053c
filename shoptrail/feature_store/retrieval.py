"""Online and point-in-time feature retrieval for a DataFrame of requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.feature_store.views import TIMESTAMP_COLUMN, FeatureView
from shoptrail.functions.times import seconds_between
from shoptrail.operators.skew import skew_join
from shoptrail.operators.timelines import as_of_join

ViewRows = Sequence[tuple[FeatureView, DataFrame]]


def _output_column_mapping(view: FeatureView) -> dict[str, str]:
    feature_aliases = {name: f"{view.prefix}_{name}" for name in view.features.names}
    return {TIMESTAMP_COLUMN: f"{view.prefix}_stamp", **feature_aliases}


def lookup_features(requests_df: DataFrame, online_tables: ViewRows) -> DataFrame:
    """Left join each view's online features and timestamp; unknown entities get nulls."""
    result_df = requests_df
    for view, online_df in online_tables:
        features_df = online_df.select(view.schema.names).withColumnsRenamed(
            _output_column_mapping(view)
        )
        result_df = skew_join(
            result_df, features_df, [view.entity], "left", profile=requests_df
        )
    return result_df


def point_in_time_join(requests_df: DataFrame, feature_logs: ViewRows) -> DataFrame:
    """Join each view's latest row as of the request time, looking back at most the view's TTL.

    Both bounds are inclusive. Rows after the request time never affect the result, which prevents
    future data from leaking into training sets.
    """
    result_df = requests_df
    for view, log_df in feature_logs:
        feature_struct = F.struct(TIMESTAMP_COLUMN, *view.features.names).alias(
            "_known"
        )
        history_df = view.project(log_df).select(
            view.entity, TIMESTAMP_COLUMN, feature_struct
        )
        joined_df = as_of_join(
            result_df, history_df, [view.entity], TIMESTAMP_COLUMN, profile=requests_df
        )
        is_fresh = F.col(TIMESTAMP_COLUMN) - F.col("_known")[TIMESTAMP_COLUMN] <= F.lit(
            view.ttl
        )
        fresh_row = F.when(is_fresh, F.col("_known"))
        feature_cols = (
            fresh_row[name].alias(alias)
            for name, alias in _output_column_mapping(view).items()
        )
        result_df = joined_df.select(*result_df.columns, *feature_cols)
    return result_df


def feature_freshness(
    requests_df: DataFrame, view: FeatureView, log_df: DataFrame
) -> DataFrame:
    """Return daily counts of fresh, expired and missing lookups, and the mean fresh feature age."""
    timestamps_df = log_df.select(
        view.entity, TIMESTAMP_COLUMN, F.col(TIMESTAMP_COLUMN).alias("stamped")
    )
    joined_df = as_of_join(
        requests_df.filter(F.isnotnull(TIMESTAMP_COLUMN)),
        timestamps_df,
        [view.entity],
        TIMESTAMP_COLUMN,
    )
    age_seconds = seconds_between(F.col("stamped"), F.col(TIMESTAMP_COLUMN)).cast(
        "double"
    )
    is_fresh = F.col(TIMESTAMP_COLUMN) - F.col("stamped") <= F.lit(view.ttl)
    return joined_df.groupBy(F.col(TIMESTAMP_COLUMN).cast("date").alias("date")).agg(
        F.count("*").alias("request_count"),
        F.count_if(is_fresh).alias("fresh_count"),
        F.count_if(~is_fresh).alias("expired_count"),
        F.count_if(F.isnull("stamped")).alias("missing_count"),
        (F.avg(F.when(is_fresh, age_seconds)) / 3600).alias("mean_age_hours"),
    )

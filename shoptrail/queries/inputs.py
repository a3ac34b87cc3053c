"""Shared inputs and settings for the queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models.factor_model import FactorModel
from shoptrail.operators import activity, cleaning, ratings, sampling
from shoptrail.plans.workspace import Workspace
from shoptrail.sources.raw_zone import filter_latest_snapshots
from shoptrail.sources.scratch import materialize, new_folder
from shoptrail.sources.tables import read_input

# The end of the last full day of traffic, and the time of the daily run that follows it.
END_OF_TRAFFIC = datetime(2025, 7, 1)
AS_OF = datetime(2025, 7, 1, 3)


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw clickstream."""
    return read_input(spark, data_dir, "click_log")


def properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog's change log."""
    return read_input(spark, data_dir, "property_log")


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the category tree."""
    return read_input(spark, data_dir, "category_tree")


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the source CSV files for the daily runs."""
    return read_input(spark, data_dir, "source_lines")


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded responses from the popularity service."""
    return read_input(spark, data_dir, "feed_responses")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature lookup and scoring requests."""
    return read_input(spark, data_dir, "lookup_requests")


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned clickstream."""
    return cleaning.clean_events(clicks(spark, data_dir))


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned events per visitor and item."""
    return activity.item_activity_from_clicks(clicks(spark, data_dir))


def rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null implicit ratings."""
    return ratings.filter_rated_pairs(
        ratings.ratings_from_clicks(clicks(spark, data_dir))
    )


def train_test_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Materialize the ratings split and return the train and test sets."""
    return sampling.split_sides(
        materialize(sampling.with_split(rated_pairs(spark, data_dir)))
    )


def serving_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the factor model supplied with the input tables."""
    names = ("visitor_factors", "item_factors", "factor_sigmas")
    return FactorModel.from_tables(
        *(read_input(spark, data_dir, name) for name in names)
    )


def new_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace in the shared scratch folder."""
    return Workspace(spark, new_folder(spark, "workspace"))


def workspace_with_latest(
    spark: SparkSession, data_dir: str, source_types: Sequence[str]
) -> Workspace:
    """Create a workspace and land the latest snapshot of each given source type."""
    workspace = new_workspace(spark)
    workspace.raw.land_lines(
        filter_latest_snapshots(source_lines(spark, data_dir), source_types)
    )
    return workspace

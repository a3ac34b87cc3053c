"""Stage 4: write the four feature tables as files and load them into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import sum_or_zero
from shoptrail.operators import coviews, features
from shoptrail.operators.activity import pair_activity
from shoptrail.operators.profiling import union_with_label
from shoptrail.operators.ratings import ratings_from_activity
from shoptrail.plans.workspace import Workspace
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize, working_folder
from shoptrail.sources.warehouse import require_valid

# The column summed as each table's control total, to verify that a load is complete.
CONTROL_COLUMNS = {
    "user_features": "total_events",
    "item_features": "unique_visitors",
    "user_item_interactions": "implicit_rating",
    "item_cooccurrence": "co_view_count",
}


def feature_tables(activity: DataFrame, attributes: DataFrame) -> dict[str, DataFrame]:
    """Return the feature tables by name, given the cleaned events' materialized ``pair_activity``."""
    return {
        "user_features": features.visitor_features(activity),
        "item_features": features.item_features(activity, attributes),
        "user_item_interactions": ratings_from_activity(activity),
        "item_cooccurrence": coviews.item_cooccurrence(coviews.view_matrix(activity)),
    }


def transform(workspace: Workspace) -> None:
    """Build and load the four feature tables from all prepared events, shuffling the events once."""
    events = workspace.read("events_cleaned")
    attributes = workspace.read("item_attributes")
    with working_folder(workspace.spark, "transform") as folder:
        workspace.write_all(
            feature_tables(materialize(pair_activity(events), folder), attributes)
        )
    load_warehouse(workspace)


def load_warehouse(workspace: Workspace) -> None:
    """Overwrite the warehouse tables with the stored feature tables, if all pass validation."""
    tables = {name: workspace.read(name) for name in CONTROL_COLUMNS}
    require_valid(tables, workspace.warehouse.rules)
    load_tasks = [
        partial(workspace.warehouse.replace, name, df) for name, df in tables.items()
    ]
    run_concurrently(workspace.spark, load_tasks)


def control_totals(workspace: Workspace) -> DataFrame:
    """Return each warehouse table's row count and the sum of its control column."""
    totals = {
        name: workspace.warehouse.read(name).agg(
            F.count("*").alias("row_count"), sum_or_zero(column).alias("control_total")
        )
        for name, column in CONTROL_COLUMNS.items()
    }
    return union_with_label("table_name", totals)

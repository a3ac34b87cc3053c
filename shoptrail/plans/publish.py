"""Stage 5: publish the daily features to the feature store, and publish the popularity feed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from shoptrail import schemas
from shoptrail.feature_store.views import VIEWS, FeatureView, with_event_timestamp
from shoptrail.functions.times import run_id
from shoptrail.operators.popularity import popularity_feed
from shoptrail.plans.ingest import is_parsed, typed_records
from shoptrail.plans.workspace import TABLES, Workspace
from shoptrail.session import run_concurrently
from shoptrail.sources.tables import read_table, replace_json_records, replace_table


def _history_folder(workspace: Workspace, view: FeatureView) -> str:
    return f"{workspace.root}/feature_store/offline/{view.name}"


def publish_features(workspace: Workspace, as_of: datetime) -> None:
    """Publish the feature tables. Fails before writing anything if a table is missing.

    Each day's timestamped tables are retained as history for point-in-time joins. They are full
    snapshots, so they overwrite the online tables instead of being merged into them.
    """
    # Use the stored schemas, since an externally supplied table may already have event timestamps.
    tables = [read_table(workspace.spark, workspace.path(view.name)) for view in VIEWS]

    def publish_view(view: FeatureView, features: DataFrame) -> None:
        path = f"{_history_folder(workspace, view)}/{run_id(as_of)}"
        workspace.online(view).reload(
            replace_table(with_event_timestamp(features, as_of), path), as_of
        )

    run_concurrently(
        workspace.spark, [partial(publish_view, *pair) for pair in zip(VIEWS, tables)]
    )


def read_published_history(workspace: Workspace, view: FeatureView) -> DataFrame:
    """Read a feature view's timestamped rows from all published runs."""
    schema = schemas.table(*TABLES[view.name][1], event_timestamp=schemas.TIMESTAMP)
    return workspace.spark.read.schema(schema).parquet(
        f"{_history_folder(workspace, view)}/*"
    )


def publish_popularity(workspace: Workspace) -> DataFrame:
    """Overwrite the item popularity JSON records using the latest raw clickstream snapshot.

    If the snapshot has not been parsed yet, only the two required columns are read from its lines.
    """
    ((source, snapshot_id),) = workspace.raw.latest_snapshots(
        [schemas.CLICKSTREAM]
    ).items()
    if is_parsed(workspace, source, snapshot_id):
        events = typed_records(workspace, source, snapshot_id)
    else:
        read_schema = schemas.table(schemas.EVENTS["event"], schemas.EVENTS["itemid"])
        events = workspace.raw.open(source, [snapshot_id]).records(read_schema)
    return replace_json_records(
        popularity_feed(events), f"{workspace.root}/popularity_feed"
    )

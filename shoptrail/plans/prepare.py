"""Stage 3: build the cleaned events, item attributes and exploration tables."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from shoptrail import schemas
from shoptrail.operators import catalog, exploration, popularity
from shoptrail.operators.cleaning import CleaningReport, write_clean_events
from shoptrail.plans.ingest import typed_records
from shoptrail.plans.workspace import Workspace
from shoptrail.session import run_concurrently
from shoptrail.sources import storage

REPORT = "cleaning_report"
EXPLORATIONS = {
    "event_distribution": exploration.event_distribution,
    "daily_activity": exploration.daily_activity,
    "hourly_activity": exploration.hourly_activity,
    "long_tail": popularity.long_tail,
    "conversion_funnel": exploration.conversion_funnel,
}


def write_prepared(
    workspace: Workspace, events: DataFrame, changes: DataFrame
) -> CleaningReport:
    """Overwrite both prepared tables from raw rows, and return a report of the removed events."""
    (_, report), _ = run_concurrently(
        workspace.spark,
        [
            lambda: write_clean_events(events, workspace.path("events_cleaned")),
            lambda: workspace.write(
                "item_attributes", catalog.item_attributes(changes)
            ),
        ],
    )
    storage.write_json(workspace.spark, workspace.report_path(REPORT), asdict(report))
    return report


def write_explorations(workspace: Workspace) -> None:
    """Overwrite the five exploration tables from the stored cleaned events."""
    events = workspace.read("events_cleaned")

    def write_exploration(name: str) -> None:
        workspace.write(name, EXPLORATIONS[name](events))

    run_concurrently(
        workspace.spark, [partial(write_exploration, name) for name in EXPLORATIONS]
    )


def prepare(workspace: Workspace) -> CleaningReport:
    """Run the stage on the latest clickstream and catalog snapshots, even from different runs."""
    snapshots = workspace.raw.latest_snapshots([schemas.CLICKSTREAM, schemas.CATALOG])
    loaders = [
        partial(typed_records, workspace, *snapshot) for snapshot in snapshots.items()
    ]
    report = write_prepared(workspace, *run_concurrently(workspace.spark, loaders))
    write_explorations(workspace)
    return report

"""Stage 1: land the source files and the feed in the raw zone, and sync them to the lake."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions.times import run_id
from shoptrail.plans.workspace import Workspace
from shoptrail.session import run_concurrently
from shoptrail.sources import feed
from shoptrail.sources.csv_records import count_malformed_lines
from shoptrail.sources.lake import sync_to_lake
from shoptrail.sources.raw_zone import RawZone
from shoptrail.sources.tables import is_complete, read_table, replace_table


class Sources(Protocol):
    """Input sources for a daily run."""

    def land_files(self, raw_zone: RawZone, snapshot_id: str) -> None:
        """Land the source files in the raw zone."""

    def feed_responses(self, raw_zone: RawZone, snapshot_id: str) -> DataFrame:
        """Return the responses from the popularity service."""


@dataclass(frozen=True)
class LiveSources:
    """Sources backed by the daily CSV export directory and the feed's page URLs."""

    export_dir: str
    feed_urls: tuple[str, ...] = ()

    def land_files(self, raw_zone: RawZone, snapshot_id: str) -> None:
        raw_zone.land_files(self.export_dir, snapshot_id)

    def feed_responses(self, raw_zone: RawZone, snapshot_id: str) -> DataFrame:
        pages = [
            {"snapshot_id": snapshot_id, "page_id": page_id, "url": url}
            for page_id, url in enumerate(self.feed_urls, start=1)
        ]
        schema = pa.schema(
            {"snapshot_id": pa.string(), "page_id": pa.int64(), "url": pa.string()}
        )
        return feed.fetch_pages(
            raw_zone.spark.createDataFrame(pa.Table.from_pylist(pages, schema))
        )


@dataclass(frozen=True)
class RecordedSources:
    """Sources that replay recorded file lines and feed responses with their own snapshot ids."""

    lines: DataFrame
    responses: DataFrame

    def land_files(self, raw_zone: RawZone, snapshot_id: str) -> None:
        raw_zone.land_lines(self.lines)

    def feed_responses(self, raw_zone: RawZone, snapshot_id: str) -> DataFrame:
        return self.responses


def ingest(workspace: Workspace, sources: Sources, as_of: datetime) -> DataFrame:
    """Run the ingest stage and return the lake sync report.

    Missing or unreadable files and feed outages do not fail the stage.
    """
    raw_zone = workspace.raw
    snapshot_id = run_id(as_of)
    run_concurrently(
        workspace.spark,
        [
            lambda: sources.land_files(raw_zone, snapshot_id),
            lambda: feed.land_feed(
                sources.feed_responses(raw_zone, snapshot_id), raw_zone.folder
            ),
        ],
    )
    return sync_to_lake(raw_zone, workspace.lake, f"{workspace.root}/reports/lake_sync")


def parsed_lines(workspace: Workspace, source_type: str, snapshot_id: str) -> DataFrame:
    """Return every line of a landed snapshot as parsed by ``CsvLines.parse``, with ``file_name``.

    Snapshots are immutable, so each is parsed once, on first access. Parsing also quarantines
    malformed lines, and raises ``OSError`` if fewer lines are read than were landed.
    """
    spark = workspace.spark
    schema = schemas.SOURCE_SCHEMAS[source_type]
    error_fields = dict.fromkeys(("bad_integers", "reason", "line"), schemas.STRING)
    output_schema = schemas.table(*schemas.with_file_name(schema), **error_fields)
    typed_path, quarantine_path = _parse_folders(workspace, source_type, snapshot_id)
    if not is_parsed(workspace, source_type, snapshot_id):
        files = workspace.raw.open(source_type, [snapshot_id])
        observation = Observation()
        parsed = (
            files.parse(schema)
            .select(output_schema.names)
            .observe(observation, F.count("*").alias("lines"))
        )
        parsed = replace_table(parsed, typed_path)
        if (missing_count := files.line_count - observation.get["lines"]) > 0:
            raise OSError(
                f"The {source_type} snapshot {snapshot_id} has lost {missing_count} lines"
            )
        replace_table(count_malformed_lines(parsed, ["file_name"]), quarantine_path)
    return read_table(spark, typed_path, output_schema)


def is_parsed(workspace: Workspace, source_type: str, snapshot_id: str) -> bool:
    """Return whether ``parsed_lines`` has finished writing the snapshot's tables."""
    folders = _parse_folders(workspace, source_type, snapshot_id)
    return all(is_complete(workspace.spark, folder) for folder in folders)


def typed_records(
    workspace: Workspace, source_type: str, snapshot_id: str
) -> DataFrame:
    """Return the well-formed records from a snapshot's ``parsed_lines``."""
    columns = schemas.with_file_name(schemas.SOURCE_SCHEMAS[source_type]).names
    return (
        parsed_lines(workspace, source_type, snapshot_id)
        .filter(F.isnull("reason"))
        .select(columns)
    )


def _parse_folders(
    workspace: Workspace, source_type: str, snapshot_id: str
) -> list[str]:
    zones = ("typed", "quarantine")
    return [f"{workspace.root}/{zone}/{source_type}/{snapshot_id}" for zone in zones]

"""Stage 2: validate the latest snapshots and write the data quality report.

The report is a JSON document of checks, summaries and findings. Bad data can produce as many
findings as records, so the report lists only the most severe. The full set is written as JSON
records to a sibling folder.
"""

import logging
from datetime import datetime
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.operators import profiling, quality
from shoptrail.operators.findings import FINDING_SCHEMA, snapshot_findings
from shoptrail.plans.ingest import parsed_lines
from shoptrail.plans.workspace import Workspace
from shoptrail.session import run_concurrently
from shoptrail.sources import storage
from shoptrail.sources.csv_records import header_drift
from shoptrail.sources.raw_zone import in_snapshots
from shoptrail.sources.tables import replace_json_records

logger = logging.getLogger(__name__)

REPORT = "data_quality_report"
MAX_REPORTED_FINDINGS = 1_000
SUMMARIES = {
    schemas.CLICKSTREAM: ("events_summary", profiling.event_summary),
    schemas.CATALOG: ("item_properties_summary", profiling.catalog_summary),
    schemas.TAXONOMY: ("category_summary", profiling.category_summary),
}
CHECK_RESULT_SCHEMA = schemas.table(
    source_type=schemas.STRING,
    check_name=schemas.STRING,
    status=schemas.STRING,
    observed=schemas.LONG,
    details=schemas.STRING,
)


class QualityError(Exception):
    """Raised when a quality check fails and ``stop_on_failure`` is set."""


class _Snapshot(NamedTuple):
    source_type: str
    records: DataFrame
    files: DataFrame


def _load_snapshot(
    workspace: Workspace, source_type: str, snapshot_id: str
) -> _Snapshot:
    records = parsed_lines(workspace, source_type, snapshot_id).filter(
        F.isnull("reason")
    )
    files = workspace.raw.manifest.read().filter(
        in_snapshots({source_type: [snapshot_id]})
    )
    return _Snapshot(source_type, records, files)


def _findings_path(workspace: Workspace) -> str:
    return workspace.report_path(f"{REPORT}.findings")


def _write_findings(
    workspace: Workspace, snapshots: list[_Snapshot], as_of: datetime
) -> list[dict]:
    """Write all findings and return the subset to include in the report."""
    findings = reduce(
        DataFrame.union, (snapshot_findings(*snapshot, as_of) for snapshot in snapshots)
    )
    timestamped_df = findings.withColumn("run_time", F.lit(as_of.isoformat()))
    stored_df = replace_json_records(timestamped_df, _findings_path(workspace)).drop(
        "run_time"
    )
    is_unknown_event = (F.col("finding") == "event") & (F.col("status") == quality.FAIL)
    severity = F.array_position(
        F.lit([quality.FAIL, quality.WARN, quality.PASS]), F.col("status")
    )
    sorted_df = stored_df.orderBy(
        is_unknown_event, severity, F.desc("observed"), *stored_df.columns
    )
    return [row.asDict() for row in sorted_df.take(MAX_REPORTED_FINDINGS)]


def _validate_snapshot(
    source_type: str, records: DataFrame, files: DataFrame
) -> tuple[list[dict], dict]:
    """Collect a snapshot's ordered check results and its summary (about a dozen rows in total)."""
    records = records.select(schemas.SOURCE_SCHEMAS[source_type].names)
    check_dfs = [quality.run_checks(records, quality.standard_checks(source_type))]
    if source_type != schemas.TAXONOMY:
        drift_count = F.count_if(F.col("status") == quality.FAIL)
        check = quality.QualityCheck(
            "schema", drift_count, "files with other columns", quality.FAIL
        )
        check_dfs.insert(0, quality.run_checks(header_drift(files), [check]))
    # The checks already count duplicates, so drop that column to avoid another full shuffle.
    dfs = [SUMMARIES[source_type][1](records).drop("duplicate_rows"), *check_dfs]
    (summary,), *results = run_concurrently(
        records.sparkSession, [df.collect for df in dfs]
    )
    check_results = [
        {
            "source_type": source_type,
            **{name: row[name] for name in CHECK_RESULT_SCHEMA.names[1:]},
        }
        for rows in results
        for row in sorted(rows, key=lambda row: row.check_no)
    ]
    return check_results, summary.asDict()


def validate(
    workspace: Workspace, as_of: datetime, stop_on_failure: bool = False
) -> dict[str, Any]:
    """Validate the latest snapshots and return the report. Fails if a source type has no snapshot.

    WARN and FAIL results are only recorded by default. With ``stop_on_failure``, a FAIL raises
    ``QualityError``.
    """
    latest = workspace.raw.latest_snapshots(list(SUMMARIES))
    load_tasks = [
        partial(_load_snapshot, workspace, *snapshot) for snapshot in latest.items()
    ]
    snapshots = run_concurrently(workspace.spark, load_tasks)
    findings, *validation_results = run_concurrently(
        workspace.spark,
        [
            partial(_write_findings, workspace, snapshots, as_of),
            *(partial(_validate_snapshot, *snapshot) for snapshot in snapshots),
        ],
    )
    report = {"run_time": as_of.isoformat(), "snapshots": latest, "checks": []}
    for source_type, (check_results, summary) in zip(latest, validation_results):
        report["checks"] += check_results
        report[SUMMARIES[source_type][0]] = summary
    report |= {"findings": findings, "all_findings": _findings_path(workspace)}
    storage.write_json(workspace.spark, workspace.report_path(REPORT), report)

    failures = [check for check in report["checks"] if check["status"] == quality.FAIL]
    if failures:
        message = "; ".join(
            f"{check['source_type']}: {check['details']}" for check in failures
        )
        if stop_on_failure:
            raise QualityError(message)
        logger.warning("Failed quality checks: %s", message)
    return report


def read_checks(workspace: Workspace) -> DataFrame:
    """Read the check results from the saved report."""
    reader = workspace.spark.read.schema(
        f"checks array<{CHECK_RESULT_SCHEMA.simpleString()}>"
    )
    return reader.json(workspace.report_path(REPORT), multiLine=True).select(
        F.inline("checks")
    )


def read_findings(workspace: Workspace) -> DataFrame:
    """Read the full set of findings for the saved report."""
    schema = schemas.table(CHECK_RESULT_SCHEMA["source_type"], *FINDING_SCHEMA)
    return workspace.spark.read.schema(schema).json(_findings_path(workspace))

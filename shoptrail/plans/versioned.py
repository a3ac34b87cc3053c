"""Versioned builds of the prepared and feature tables. Every version remains readable.

A run rebuilds only the tables whose source files changed since the previous run. The run record is
written last and lists the input snapshots and each table's version, content hash, size and folder.
"""

from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.models.factor_model import FactorModel
from shoptrail.models.svd import N_FACTORS, train_svd
from shoptrail.operators import catalog, cleaning, versions
from shoptrail.operators.activity import pair_activity
from shoptrail.plans.ingest import typed_records
from shoptrail.plans.train import TRAINING_DATA
from shoptrail.plans.transform import feature_tables
from shoptrail.plans.workspace import TABLES, Workspace
from shoptrail.schemas import CATALOG, CLICKSTREAM
from shoptrail.session import run_concurrently
from shoptrail.sources import storage
from shoptrail.sources.raw_zone import in_snapshots
from shoptrail.sources.scratch import materialize, working_folder
from shoptrail.sources.tables import read_table, replace_table

Record = dict[str, Any]

# The sources that each table depends on.
DEPENDENCIES = {
    "events_cleaned": {CLICKSTREAM},
    "item_attributes": {CATALOG},
    "user_features": {CLICKSTREAM},
    "item_features": {CLICKSTREAM, CATALOG},
    "user_item_interactions": {CLICKSTREAM},
    "item_cooccurrence": {CLICKSTREAM},
}
_PREPARATIONS = {
    CLICKSTREAM: ("events_cleaned", cleaning.clean_events),
    CATALOG: ("item_attributes", catalog.item_attributes),
}
_TABLE_ENTRY_SCHEMA = "table_name: string, action: string, version: int, rows_added: long, rows_removed: long"


class VersionedTables:
    """Manages a workspace's run records and the table versions they reference."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._spark = workspace.spark
        self._folder = f"{workspace.root}/versions"

    def run_ids(self) -> list[str]:
        """Return the IDs of completed runs, oldest first."""
        names = storage.list_names(self._spark, f"{self._folder}/runs")
        return sorted(name.removeprefix("run-").removesuffix(".json") for name in names)

    def record(self, run_id: str) -> Record:
        """Read a completed run's record, including its ``sources`` and ``tables``."""
        return storage.read_json(self._spark, self._record_path(run_id))

    def read(self, run_id: str, name: str) -> DataFrame:
        """Read a table as of the given run."""
        return self._stored(
            name, _entries_by_table(self.record(run_id))[name]["built_by"]
        )

    def catch_up(self) -> list[str]:
        """Run a build for each landed snapshot ID newer than the last run, and return those IDs.

        Each run reads the latest snapshot of each source at or before its run ID. IDs are skipped
        until both sources have a snapshot.
        """
        landed = self._workspace.raw.snapshots()
        completed_ids = self.run_ids()
        new_ids = []
        for run_id in sorted(set().union(*landed.values())):
            eligible = {
                s: [i for i in landed.get(s, ()) if i <= run_id] for s in _PREPARATIONS
            }
            if all(eligible.values()) and (
                not completed_ids or run_id > completed_ids[-1]
            ):
                self._run(run_id, {source: ids[-1] for source, ids in eligible.items()})
                new_ids.append(run_id)
        return new_ids

    def train(self, run_id: str, n_factors: int = N_FACTORS) -> FactorModel:
        """Train a model on a run's ratings and save the training data version alongside it."""
        name = "user_item_interactions"
        path = self._workspace.model_path(run_id)
        model = train_svd(self.read(run_id, name), n_factors, path)
        entry = _entries_by_table(self.record(run_id))[name]
        storage.write_json(self._spark, f"{path}/{TRAINING_DATA}", entry)
        return model

    def history(self) -> DataFrame:
        """Return one row per run and table, with ``row_count`` computed from the stored version."""
        runs = self.run_ids()
        join_keys = ["table_name", "built_by"]
        schema = f"run_id string, tables array<struct<{_TABLE_ENTRY_SCHEMA}, built_by: string>>"
        records = self._spark.read.json(
            list(map(self._record_path, runs)), schema, multiLine=True
        )
        entries = records.select("run_id", F.inline("tables"))
        builds = {
            (e["table_name"], e["built_by"])
            for i in runs
            for e in self.record(i)["tables"]
        }
        labels = (
            self._stored(*build).select(*map(F.lit, build)) for build in sorted(builds)
        )
        row_counts = (
            reduce(DataFrame.union, labels, entries.select(join_keys).limit(0))
            .groupBy(join_keys)
            .count()
        )
        return entries.join(row_counts, join_keys, "left").select(
            "run_id",
            "table_name",
            "action",
            "version",
            F.coalesce("count", F.lit(0)).alias("row_count"),
            "rows_added",
            "rows_removed",
        )

    def _run(self, run_id: str, snapshots: dict[str, str]) -> None:
        prior_runs = [self.record(prior_id) for prior_id in self.run_ids()]
        fingerprint_tasks = [
            partial(self._source, *snapshot) for snapshot in snapshots.items()
        ]
        sources = dict(zip(snapshots, run_concurrently(self._spark, fingerprint_tasks)))
        changed_sources = {
            name: source["snapshot_id"]
            for name, source in sources.items()
            if not prior_runs
            or source["fingerprint"] != prior_runs[-1]["sources"][name]["fingerprint"]
        }
        stale_tables = [
            name for name, deps in DEPENDENCIES.items() if deps & changed_sources.keys()
        ]
        if stale_tables:
            self._build(run_id, changed_sources, stale_tables)

        def build_entry(name: str) -> Record:
            prior_entries = [_entries_by_table(record)[name] for record in prior_runs]
            if name in stale_tables:
                return self._describe(run_id, name, prior_entries)
            return prior_entries[-1] | {
                "action": "reused",
                "rows_added": 0,
                "rows_removed": 0,
            }

        entries = run_concurrently(
            self._spark, [partial(build_entry, name) for name in DEPENDENCIES]
        )
        record = {"run_id": run_id, "sources": sources, "tables": entries}
        storage.write_json(self._spark, self._record_path(run_id), record)

    def _source(self, source_type: str, snapshot_id: str) -> Record:
        """Return a snapshot's ID and a fingerprint of its file names and manifest checksums."""
        manifest = self._workspace.raw.manifest.read()
        files = manifest.filter(in_snapshots({source_type: [snapshot_id]}))
        row = versions.table_fingerprint(
            files.select("file_name", "parts.sha256")
        ).first()
        return {"snapshot_id": snapshot_id, "fingerprint": row.fingerprint}

    def _build(
        self, run_id: str, changed_sources: dict[str, str], stale_tables: list[str]
    ) -> None:
        def write(name: str, df: DataFrame) -> DataFrame:
            return replace_table(df.to(TABLES[name][1]), self._table_path(name, run_id))

        def prepare_source(source: str) -> DataFrame:
            name, prepare = _PREPARATIONS[source]
            if source not in changed_sources:
                return self.read(self.run_ids()[-1], name)
            return write(
                name,
                prepare(
                    typed_records(self._workspace, source, changed_sources[source])
                ),
            )

        prepare_tasks = [partial(prepare_source, source) for source in _PREPARATIONS]
        events, attributes = run_concurrently(self._spark, prepare_tasks)
        with working_folder(self._spark, "versions") as folder:
            tables = feature_tables(
                materialize(pair_activity(events), folder), attributes
            )
            write_tasks = [
                partial(write, name, df)
                for name, df in tables.items()
                if name in stale_tables
            ]
            run_concurrently(self._spark, write_tasks)

    def _describe(self, run_id: str, name: str, prior_entries: list[Record]) -> Record:
        """Return a newly built table's entry. Previously seen content reuses its version number."""
        current_df = self._stored(name, run_id)
        prior_df = (
            self._stored(name, prior_entries[-1]["built_by"])
            if prior_entries
            else current_df.limit(0)
        )
        stats = versions.table_changes(prior_df, current_df).first().asDict()
        known_versions = {
            (e["fingerprint"], e["row_count"]): e["version"] for e in prior_entries
        }
        version = known_versions.get(
            (stats["fingerprint"], stats["row_count"]), len(known_versions) + 1
        )
        return dict(
            table_name=name, action="built", version=version, built_by=run_id, **stats
        )

    def _stored(self, name: str, built_by: str) -> DataFrame:
        return read_table(
            self._spark, self._table_path(name, built_by), TABLES[name][1]
        )

    def _table_path(self, name: str, run_id: str) -> str:
        return f"{self._folder}/{name}/run-{run_id}"

    def _record_path(self, run_id: str) -> str:
        return f"{self._folder}/runs/run-{run_id}.json"


def _entries_by_table(record: Record) -> dict[str, Record]:
    return {entry["table_name"]: entry for entry in record["tables"]}

"""Exactly-once ingestion of landed CSV files into typed tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.session import run_concurrently
from shoptrail.sources.incremental import AppendTable
from shoptrail.sources.raw_zone import FILE_KEY, RawZone, snapshot_ids
from shoptrail.sources.tables import stream_files
from shoptrail.streaming.job import StreamJob

QUARANTINE_SCHEMA = schemas.table(
    *schemas.SOURCE_FILE,
    line=schemas.STRING,
    reason=schemas.STRING,
    copies=schemas.LONG,
)


def _source_schema(source_type: str) -> StructType:
    return schemas.SOURCE_SCHEMAS.get(source_type, StructType())


class SnapshotLoad(StreamJob):
    """Appends records to one table per source type and quarantines malformed lines.

    The job streams the raw zone's manifest, so a file is picked up only after it has fully landed,
    and its header is available wherever its lines are read.
    """

    def __init__(self, raw_zone: RawZone, folder: str):
        super().__init__(raw_zone.spark, folder)
        self._raw = raw_zone
        self.quarantine = AppendTable(
            raw_zone.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )
        self._loaded = AppendTable(
            raw_zone.spark, f"{folder}/loaded_files", schemas.SOURCE_FILE
        )

    def landed_files(self) -> DataFrame:
        """Return the manifest stream to use as this job's input."""
        return stream_files(
            self.spark, self._raw.manifest.file_pattern, schemas.MANIFEST
        )

    def records(self, source_type: str) -> AppendTable:
        """Return the table of a source type's records, including snapshot and file metadata."""
        schema = schemas.table(*schemas.SOURCE_FILE, *_source_schema(source_type))
        return AppendTable(self.spark, f"{self.folder}/records/{source_type}", schema)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        def load_source(source_type: str, ids: list[str]) -> DataFrame:
            files = self._raw.open(source_type, ids, batch_df)
            self.records(source_type).append(
                files.records(_source_schema(source_type)), batch_id
            )
            return files.rejected()

        load_tasks = [
            partial(load_source, *source) for source in snapshot_ids(batch_df).items()
        ]
        if rejected := run_concurrently(self.spark, load_tasks):
            self.quarantine.append(reduce(DataFrame.unionByName, rejected), batch_id)
            self._loaded.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the number of loaded records and quarantined lines for each loaded file."""
        files = self._loaded.read()
        dfs = [files.withColumn("records", F.lit(0)), self.quarantine.read()]
        for source_type in snapshot_ids(files):
            records = self.records(source_type).read()
            dfs.append(records.select(*FILE_KEY, F.lit(1).alias("records")))
        combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        counts = F.sum("records").alias("record_count"), F.sum("copies").alias(
            "rejected_count"
        )
        return combined.groupBy(FILE_KEY).agg(*counts).fillna(0)

"""Parquet tables loaded in numbered batches with exactly-once semantics.

Each batch is written to a staging directory and committed by rename, so readers never see a
partial batch. Batch IDs that are already committed are skipped, which makes ``foreachBatch`` and
job retries idempotent. Like Spark's streaming checkpoints, this assumes a single writer and
atomic renames.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.functions import times
from shoptrail.session import estimate_partitions
from shoptrail.sources import storage
from shoptrail.sources.bucketed import bucketed_table

BatchMetadata = Mapping[str, Any]

DELETED = "_deleted"
MAX_PENDING_BATCHES = 16


class AppendTable:
    """An append-only table with one directory per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    @property
    def file_pattern(self) -> str:
        """Glob pattern matching the committed batches, for streaming reads of this table."""
        return f"{self.path}/batch-*"

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = storage.list_names(self.spark, self.path)
        ids = (
            int(name.removeprefix("batch-"))
            for name in names
            if name.startswith("batch-")
        )
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def append(
        self, df: DataFrame, batch_id: int, metadata: BatchMetadata | None = None
    ) -> None:
        """Commit a batch and its metadata atomically, unless the batch already exists."""
        if storage.exists(self.spark, self._folder(batch_id)):
            return
        staging_dir = f"{self.path}/_staged-{uuid4().hex}"
        self._write(df.to(self.schema), staging_dir)
        if metadata is not None:
            storage.write_json(self.spark, f"{staging_dir}/_note.json", metadata)
        storage.publish_folder(self.spark, staging_dir, self._folder(batch_id))

    def note(self, batch_id: int) -> BatchMetadata:
        """Return the metadata stored with a batch."""
        return storage.read_json(self.spark, f"{self._folder(batch_id)}/_note.json")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        return self.read_batches(self.batches(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches."""
        return self._read_folders(map(self._folder, batch_ids))

    def _read_folders(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        # limit(0) lets the optimizer eliminate joins against the empty table on the initial load.
        return df if paths else df.limit(0)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:010d}"


class DailyTable(AppendTable):
    """Events partitioned by batch and UTC day. Rows without a valid timestamp go to day 0."""

    def same_days(self, events: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the day partitions that could contain duplicates of ``events``.

        Valid timestamps span about 214,000 days, which bounds the collect to the driver.
        """
        batch_dirs = list(map(self._folder, self.batches(before)))
        days = events.select(self._day()).distinct().collect() if batch_dirs else []
        partitions = {f"day={day}" for (day,) in days}
        return self._read_folders(
            f"{batch_dir}/{name}"
            for batch_dir in batch_dirs
            for name in sorted(
                partitions.intersection(storage.list_names(self.spark, batch_dir))
            )
        )

    def _write(self, df: DataFrame, path: str) -> None:
        by_day = df.withColumn("day", self._day()).hint("rebalance", "day")
        by_day.write.partitionBy("day").parquet(path)

    @staticmethod
    def _day() -> Column:
        return F.coalesce(F.floor(times.valid_ms() / times.DAY_MS), F.lit(0))


class BucketedTable(AppendTable):
    """A table whose batches are bucketed by key, so lookups do not shuffle the stored rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def matching(self, batch_id: int, lookup_keys: DataFrame) -> DataFrame:
        """Semi-join a batch with distinct lookup keys, repartitioned to match its buckets."""
        path = self._folder(batch_id)
        n_buckets = storage.read_json(self.spark, f"{path}/_buckets.json")
        with bucketed_table(
            self.spark, path, self.schema, self.keys, n_buckets
        ) as name:
            df = self.spark.table(name)
        matched = df.join(
            lookup_keys.repartition(n_buckets, *self.keys), self.keys, "left_semi"
        )
        return matched.select(df.columns)

    def _write(self, df: DataFrame, path: str) -> None:
        n_buckets = estimate_partitions(df)
        with bucketed_table(
            df.sparkSession, path, self.schema, self.keys, n_buckets
        ) as name:
            df.repartition(n_buckets, *self.keys).write.insertInto(name)
        storage.write_json(self.spark, f"{path}/_buckets.json", n_buckets)


class KeyedTable:
    """A merge-on-read table with one row per non-null key, maintained by upserts.

    An upsert writes only the changed rows. Once more than ``MAX_PENDING_BATCHES`` accumulate,
    they are compacted into a full snapshot to bound read cost. Cleanup of older batches is left
    to retention policies. Set ``bucket_by`` to some or all key columns to enable ``lookup``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        self.columns = schema.names
        self.keys = list(keys)
        self._bucket_by = list(bucket_by)
        change_schema = schemas.table(
            *schema, _batch=schemas.LONG, _deleted=schemas.BOOLEAN
        )
        table_factory = (
            partial(BucketedTable, keys=bucket_by) if bucket_by else AppendTable
        )
        self._changes = table_factory(spark, f"{path}/changes", change_schema)
        self._copies = table_factory(spark, f"{path}/copies", schema)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted({*self._changes.batches(), *self._copies.batches()})

    def note(self, batch_id: int) -> BatchMetadata:
        """Return the metadata stored with a batch."""
        return (
            self._changes if batch_id in self._changes.batches() else self._copies
        ).note(batch_id)

    def replace(
        self, df: DataFrame, batch_id: int, metadata: BatchMetadata | None = None
    ) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        self._copies.append(df, batch_id, metadata)

    def upsert(
        self, changes: DataFrame, batch_id: int, metadata: BatchMetadata | None = None
    ) -> None:
        """Upsert one row per key. Rows whose ``DELETED`` column is true delete their key."""
        is_deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
        versioned = changes.withColumns(
            {"_batch": F.lit(batch_id), DELETED: is_deleted}
        )
        self._changes.append(
            versioned.select(self._changes.schema.names), batch_id, metadata
        )
        if len(self._copy_and_pending(before=batch_id + 1)[1]) > MAX_PENDING_BATCHES:
            self.replace(self.read(before=batch_id + 1), batch_id)

    def upserted(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by an upsert batch."""
        return self._kept(self._changes.read_batches([batch_id]))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to batch ``before``."""
        return self._merged(before, AppendTable.read_batches)

    def lookup(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match ``df`` on the ``bucket_by`` columns.

        Only the lookup keys, the matched rows and the upserts since the last snapshot are shuffled.
        """
        lookup_keys = df.select(self._bucket_by).distinct()

        def read_matching(table: BucketedTable, batch_ids: list[int]) -> DataFrame:
            if len(batch_ids) == 1:
                return table.matching(batch_ids[0], lookup_keys)
            return table.read_batches(batch_ids).join(
                lookup_keys, self._bucket_by, "left_semi"
            )

        return self._merged(before, read_matching)

    def _merged(
        self, before: int | None, read_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        snapshot, pending = self._copy_and_pending(before)
        if pending and not snapshot:
            base = self._kept(read_fn(self._changes, pending[:1]))
            pending = pending[1:]
        else:
            base = read_fn(self._copies, snapshot)
        if not pending:
            return base
        changes = read_fn(self._changes, pending)
        unchanged = base.join(changes, self.keys, "left_anti")
        if len(pending) > 1:
            latest_row = F.max_by(F.struct(changes.columns), "_batch").alias("row")
            changes = changes.groupBy(self.keys).agg(latest_row).select("row.*")
        return self._kept(changes).unionByName(unchanged)

    def _copy_and_pending(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot (if any) and of the upserts after it."""
        snapshot = self._copies.batches(before)[-1:]
        upserts = self._changes.batches(before)
        return snapshot, [
            batch_id for batch_id in upserts if not snapshot or batch_id > snapshot[0]
        ]

    def _kept(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col(DELETED)).select(self.columns)


def next_batch(table: AppendTable | KeyedTable) -> int:
    """Return the next batch ID, starting at 1."""
    return max(table.batches(), default=0) + 1

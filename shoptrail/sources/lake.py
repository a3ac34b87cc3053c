"""Sync the raw zone to a data lake, comparing and copying part files in parallel Spark tasks."""

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail import schemas
from shoptrail.schemas import STRING
from shoptrail.sources import storage, task_files
from shoptrail.sources.feed import FEED_SOURCE
from shoptrail.sources.incremental import AppendTable, next_batch
from shoptrail.sources.raw_zone import RawZone, file_folder
from shoptrail.sources.scratch import materialize, working_folder

logger = logging.getLogger(__name__)

KEPT = "kept"
COPIED = "copied"
REPLACED = "replaced"
FAILED = "failed"
# Stats for a part file in the lake. ``expected`` is its checksum from the manifest, if any.
_SYNC_RESULT_SCHEMA = schemas.table(
    *schemas.FILE_PART,
    file=STRING,
    expected=STRING,
    stamp=STRING,
    action=STRING,
    error=STRING,
)


def sync_to_lake(raw: RawZone, lake_root: str, log_dir: str) -> DataFrame:
    """Copy missing or changed files to ``<lake_root>/raw`` and log the results.

    Returns one row per file with the action taken and its line count and size in the lake. A file
    that cannot be copied is marked 'failed' with its error and does not block other files. Content
    is compared by checksum. The checksum is skipped only for parts that the previous sync verified
    and that are unmodified since, so a daily sync reads only the new snapshots.
    """
    spark = raw.spark
    log = AppendTable(raw.spark, log_dir, _SYNC_RESULT_SCHEMA)
    roots = raw.folder, storage.qualify_path(spark, f"{lake_root}/raw")
    n_tasks = spark.sparkContext.defaultParallelism
    batch_id = next_batch(log)
    verified = log.read_batches(log.batches()[-1:]).where(F.col("action") != FAILED)
    parts = _raw_parts(raw).join(
        verified.select(*schemas.FILE_PART.names, "stamp"), "path", "left"
    )

    with working_folder(spark, "sync") as work_dir:
        # Materialize the plan first, or a retried task would see its own copy and report 'kept'.
        plan = materialize(
            _map_parts(parts.repartition(n_tasks), roots, _compare_part), work_dir
        )
        log.append(
            _map_parts(plan.repartition(n_tasks), roots, _copy_if_needed), batch_id
        )
    results = log.read_batches([batch_id])
    if not results.where(F.col("action") == FAILED).isEmpty():
        logger.error("Some files were not mirrored to %s; see %s", lake_root, log_dir)
    return _aggregate_by_file(results)


def _raw_parts(raw: RawZone) -> DataFrame:
    """List the parts in the manifest plus the feed files, which Spark writes and names itself."""
    parts = raw.manifest.read().select(file_folder().alias("file"), F.inline("parts"))
    parts = parts.select("file", "path", F.col("sha256").alias("expected"))
    feed_dir = f"{raw.folder}/{FEED_SOURCE}"
    if not storage.exists(raw.spark, feed_dir):
        return parts
    # Selecting only the path lists the files without opening them.
    listing = raw.spark.read.load(feed_dir, "binaryFile", recursiveFileLookup=True)
    relative_path = F.substr("path", F.lit(len(raw.folder) + 2))
    return parts.union(listing.select(relative_path, relative_path, F.lit(None)))


def _map_parts(
    parts: DataFrame, roots: tuple[str, str], func: Callable[[dict, str, str], dict]
) -> DataFrame:
    """Call ``func(part, source, target)`` for each part and merge the result into its row."""
    schema = to_arrow_schema(_SYNC_RESULT_SCHEMA)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            try:
                result = func(part, *(f"{root}/{part['path']}" for root in roots))
            except OSError as error:
                result = {"action": FAILED, "error": str(error)}
            yield pa.RecordBatch.from_pylist([part | result], schema)

    return parts.mapInArrow(process_partition, _SYNC_RESULT_SCHEMA)


def _compare_part(part: dict, source: str, target: str) -> dict:
    stamp = task_files.get_modification_stamp(target)
    if stamp is None:
        return {"action": COPIED}
    if stamp == part["stamp"]:
        return {"action": KEPT}
    target_stats = task_files.measure(target)
    if target_stats["sha256"] != (
        part["expected"] or task_files.measure(source)["sha256"]
    ):
        return {"action": REPLACED}
    return {"action": KEPT, "stamp": stamp, **target_stats}


def _copy_if_needed(part: dict, source: str, target: str) -> dict:
    if part["action"] not in (COPIED, REPLACED):
        return {}
    task_files.write_chunks(target, task_files.read_chunks(source))
    target_stats = {
        "stamp": task_files.get_modification_stamp(target),
        **task_files.measure(target),
    }
    if part["expected"] not in (None, target_stats["sha256"]):
        raise OSError(f"The copy of {source} differs from what was landed")
    return target_stats


def _aggregate_by_file(parts: DataFrame) -> DataFrame:
    any_failed = F.bool_or(F.col("action") == FAILED)
    action = (
        F.when(any_failed, FAILED)
        .when(F.bool_and(F.col("action") == KEPT), KEPT)
        .when(F.bool_and(F.col("action") == COPIED), COPIED)
        .otherwise(REPLACED)
    )
    return parts.groupBy(F.concat(F.lit("raw/"), "file").alias("object_key")).agg(
        action.alias("action"),
        *(
            F.when(~any_failed, F.sum(col)).alias(col)
            for col in ("line_count", "size_bytes")
        ),
        F.max("error").alias("error"),
    )

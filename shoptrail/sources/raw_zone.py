"""The raw zone: unmodified source files under ``raw/<source type>/<snapshot>/``.

Each snapshot is a full copy of a source. It is committed once its files are in the manifest, and
is immutable afterwards. Every file, regardless of size, is stored as a directory of the same name
containing numbered parts that are split on line boundaries and concatenate to the original bytes.
Readers resolve parts through the manifest instead of listing directories, so no file name is
treated as hidden and partially landed files are never visible.
"""

import hashlib
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail import schemas
from shoptrail.session import estimate_partitions
from shoptrail.sources import storage, task_files
from shoptrail.sources.csv_records import CsvLines
from shoptrail.sources.incremental import AppendTable, next_batch

logger = logging.getLogger(__name__)

# Files expected in a daily export, by source type.
SOURCE_FILES = {
    schemas.CLICKSTREAM: ("events.csv",),
    schemas.CATALOG: ("item_properties_part1.csv", "item_properties_part2.csv"),
    schemas.TAXONOMY: ("category_tree.csv",),
}
FILE_KEY = schemas.SOURCE_FILE.names
LANDED = "landed"
MISSING = "missing"
FAILED = "failed"
LINES_PER_PART = 500_000
BYTES_PER_PART = 32 << 20
_BOM = "\N{BYTE ORDER MARK}"
_FILE_ID_DIGITS = 16
_WRITTEN_PART_SCHEMA = schemas.table(
    *schemas.FILE_PART, first_line=schemas.STRING, error=schemas.STRING
)

SourceFile = tuple[str, str]


def snapshot_ids(files: DataFrame) -> dict[str, list[str]]:
    """Return snapshot IDs by source type, oldest first. Collects one ID per source and run."""
    ids_by_source: dict[str, list[str]] = {}
    for row in sorted(files.select("source_type", "snapshot_id").distinct().collect()):
        ids_by_source.setdefault(row.source_type, []).append(row.snapshot_id)
    return ids_by_source


def in_snapshots(snapshots: Mapping[str, Sequence[str]]) -> Column:
    """Build a filter for the given snapshots per source type, using literals to allow pushdown."""
    predicate = F.lit(False)
    for source_type, ids in snapshots.items():
        predicate |= (F.col("source_type") == source_type) & F.col("snapshot_id").isin(
            list(ids)
        )
    return predicate


def filter_latest_snapshots(lines: DataFrame, source_types: Sequence[str]) -> DataFrame:
    """Keep the rows from the latest snapshot (highest ID) of each given source type."""
    ids_by_source = snapshot_ids(
        lines.where(F.col("source_type").isin(list(source_types)))
    )
    return lines.where(
        in_snapshots({name: ids[-1:] for name, ids in ids_by_source.items()})
    )


def file_folder() -> Column:
    """Return a file's directory relative to the raw zone."""
    return F.concat_ws("/", "source_type", "snapshot_id", "file_name")


def _part_path(file_dir: str, index: int) -> str:
    """Build a part's path. Its name starts with the file ID that joins lines to their header."""
    return f"{file_dir}/{hashlib.sha256(file_dir.encode()).hexdigest()[:_FILE_ID_DIGITS]}-{index:08d}"


def _file_id(part_name: Column) -> Column:
    return F.substring(part_name, 1, _FILE_ID_DIGITS).alias("file_id")


def _write_part(raw_dir: str, path: str, chunks: Iterator[bytes]) -> tuple[dict, bytes]:
    """Write a part and return its manifest entry and first line."""
    stats = task_files.TextStats()
    task_files.write_chunks(f"{raw_dir}/{path}", stats.watch(chunks))
    return {"path": path, **stats.measures()}, stats.first_line


def _text_by_path(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["part"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
        texts = pc.binary_join(lines, pa.scalar(b"", batch["text"].type))
        for part, text in zip(runs.values.to_pylist(), texts.to_pylist()):
            file_dir, _, part_index = part.rpartition("/")
            yield _part_path(file_dir, int(part_index)), text


class RawZone:
    """Landed snapshots under a root directory, with their manifest and ingestion log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = storage.qualify_path(spark, f"{root}/raw")
        self.manifest = AppendTable(spark, f"{root}/manifest", schemas.MANIFEST)
        self._log_folder = f"{root}/landings"
        self._listed_batches: list[int] = []
        self._snapshots: dict[str, list[str]] = {}

    def land_lines(self, lines: DataFrame) -> None:
        """Ingest files from a DataFrame of numbered lines, skipping snapshots already landed."""
        raw_dir = self.folder
        schema = to_arrow_schema(_WRITTEN_PART_SCHEMA)

        def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for path, texts in groupby(_text_by_path(batches), key=itemgetter(0)):
                part, first_line = _write_part(
                    raw_dir, path, (text for _, text in texts)
                )
                yield pa.RecordBatch.from_pylist(
                    [part | {"first_line": first_line.decode()}], schema
                )

        part_index = F.floor((F.col("line_no") - 1) / LINES_PER_PART)
        self._record(
            lines.where(~in_snapshots(self.snapshots()))
            .select(
                F.concat_ws("/", file_folder(), part_index).alias("part"),
                "line_no",
                "line",
            )
            .repartition(estimate_partitions(lines), "part")
            .sortWithinPartitions("part", "line_no")
            .select("part", F.concat("line", F.lit("\n")).cast("binary").alias("text"))
            .mapInArrow(write_parts, _WRITTEN_PART_SCHEMA)
        )

    def land_files(
        self,
        source_dir: str,
        snapshot_id: str,
        files: Mapping[str, Sequence[str]] = SOURCE_FILES,
    ) -> None:
        """Ingest files from a single directory using ``land_export``."""
        file_keys = (
            (source_type, name)
            for source_type, names in files.items()
            for name in names
        )
        self.land_export(
            snapshot_id, {file: f"{source_dir}/{file[1]}" for file in file_keys}
        )

    def land_export(
        self, snapshot_id: str, locations: Mapping[SourceFile, str]
    ) -> None:
        """Ingest one snapshot per source type and log the outcome per (source type, file name).

        Each location is a file, or a directory of part files read in name order. Missing, empty
        or unreadable files do not affect the others. No snapshot is created for a source type
        with no landed files.
        """
        landed = self.snapshots()
        pending = [
            file for file in locations if snapshot_id not in landed.get(file[0], ())
        ]
        outcomes = {
            file: {"outcome": MISSING, "cause": "absent or empty"} for file in pending
        }
        ranges = []
        for file in pending:
            try:
                ranges += self._byte_ranges(snapshot_id, file, locations[file])
            except Py4JJavaError as error:
                outcomes[file] = {"outcome": FAILED, "cause": str(error.java_exception)}

        valid_parts = []
        copy_results = sorted(self._copy(ranges), key=itemgetter("path"))
        for file, group in groupby(
            copy_results, lambda part: tuple(part["path"].split("/")[::2])
        ):
            parts = list(group)
            if errors := [part["error"] for part in parts if part["error"]]:
                outcomes[file] = {"outcome": FAILED, "cause": errors[0]}
            else:
                row_count = sum(part["line_count"] for part in parts) - 1
                outcomes[file] = {"outcome": LANDED, "row_count": row_count}
                valid_parts += parts
        # Write the log first: if the job fails before the manifest commit, a rerun redoes both.
        self._log(snapshot_id, outcomes, landed)
        if valid_parts:
            parts_table = pa.Table.from_pylist(
                valid_parts, to_arrow_schema(_WRITTEN_PART_SCHEMA)
            )
            self._record(self.spark.createDataFrame(parts_table))

    def snapshots(self) -> dict[str, list[str]]:
        """Return the landed snapshot IDs by source type, oldest first."""
        if (batch_ids := self.manifest.batches()) != self._listed_batches:
            self._snapshots = snapshot_ids(self.manifest.read_batches(batch_ids))
            self._listed_batches = batch_ids
        return self._snapshots

    def latest_snapshots(self, source_types: Sequence[str]) -> dict[str, str]:
        """Return the highest landed snapshot ID for each source type; raise if any has none."""
        landed = self.snapshots()
        if missing := [name for name in source_types if name not in landed]:
            raise FileNotFoundError(
                f"No snapshot of {', '.join(missing)} in {self.folder}"
            )
        return {name: landed[name][-1] for name in source_types}

    def files(self) -> DataFrame:
        """Return each landed file's row count and size, and whether its snapshot is the latest."""
        is_latest = in_snapshots(
            {name: ids[-1:] for name, ids in self.snapshots().items()}
        )
        return (
            self.manifest.read()
            .drop("header", "parts")
            .withColumn("is_latest", is_latest)
        )

    def landings(self) -> DataFrame:
        """Read the ingestion log, which has the outcome of every file expected in an export."""
        log_paths = (
            [self._log_folder] if storage.exists(self.spark, self._log_folder) else []
        )
        return self.spark.read.schema(schemas.INGESTION_LOG).json(
            log_paths, multiLine=True
        )

    def open(
        self, source_type: str, ids: Sequence[str], files: DataFrame | None = None
    ) -> CsvLines:
        """Read snapshots of a source type, optionally limited to the manifest rows in ``files``.

        Raises if a part is missing. Like any file listing, this collects the paths to the driver.
        """
        files = self.manifest.read() if files is None else files
        first_part = F.substring_index(F.col("parts")[0]["path"], "/", -1)
        files = files.where(in_snapshots({source_type: ids})).select(
            "*", _file_id(first_part)
        )
        bom_header = F.when(F.col("header").startswith(_BOM), F.col("header")).alias(
            "marked"
        )
        entries = files.select(
            "file_id", "row_count", "parts.path", bom_header
        ).collect()
        paths = (f"{self.folder}/{path}" for file in entries for path in file.path)
        text = self.spark.read.text(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        )
        lines = text.select(
            _file_id(F.col("_metadata.file_name")), F.col("value").alias("line")
        )
        if bom_headers := {
            file.file_id: file.marked for file in entries if file.marked
        }:
            lines = _restore_header_bom(lines, bom_headers)
        return CsvLines(
            lines, files, FILE_KEY, sum(file.row_count + 1 for file in entries)
        )

    def _byte_ranges(
        self, snapshot_id: str, file: SourceFile, location: str
    ) -> list[dict]:
        file_dir = f"{file[0]}/{snapshot_id}/{file[1]}"
        splits = (
            {"source": source_path, "start": start}
            for source_path, size in storage.list_file_sizes(
                self.spark, location
            ).items()
            for start in range(0, size, BYTES_PER_PART)
        )
        return [
            split | {"path": _part_path(file_dir, index)}
            for index, split in enumerate(splits)
        ]

    def _copy(self, ranges: list[dict]) -> list[dict]:
        """Copy each byte range to its part file. Read errors are returned; others are raised."""
        raw_dir = self.folder
        part_size = BYTES_PER_PART
        schema = to_arrow_schema(_WRITTEN_PART_SCHEMA)

        def copy(path: str, source: str, start: int) -> dict:
            try:
                chunks = task_files.read_chunks(source, start, start + part_size)
                part, first_line = _write_part(raw_dir, path, chunks)
            except task_files.FileReadError as error:
                return {"path": path, "error": str(error)}
            # A file's BOM and trailing carriage return are encoding artifacts, not header text.
            return part | {
                "first_line": first_line.decode("utf-8-sig", "replace").removesuffix(
                    "\r"
                )
            }

        def copy_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    [copy(**row) for row in batch.to_pylist()], schema
                )

        if not ranges:
            return []
        ranges_df = self.spark.createDataFrame(pa.Table.from_pylist(ranges))
        return (
            ranges_df.mapInArrow(copy_ranges, _WRITTEN_PART_SCHEMA)
            .toArrow()
            .to_pylist()
        )

    def _log(
        self,
        snapshot_id: str,
        outcomes: Mapping[SourceFile, dict],
        prior_ids: Mapping[str, list],
    ) -> None:
        path = f"{self._log_folder}/run-{snapshot_id}.json"
        existing = (
            storage.read_json(self.spark, path)
            if storage.exists(self.spark, path)
            else []
        )
        entries = {
            (entry["source_type"], entry["file_name"]): entry for entry in existing
        }
        landed_types = {
            file[0] for file, result in outcomes.items() if result["outcome"] == LANDED
        }
        for file, result in outcomes.items():
            ids = [
                *prior_ids.get(file[0], ()),
                *([snapshot_id] if file[0] in landed_types else []),
            ]
            key = dict(zip(FILE_KEY, (snapshot_id, *file)))
            entries[file] = key | result | {"latest_snapshot": max(ids, default=None)}
            if result["outcome"] != LANDED:
                logger.warning(
                    "%s/%s is %s: %s", *file, result["outcome"], result["cause"]
                )
        storage.write_json(self.spark, path, list(entries.values()))

    def _record(self, parts: DataFrame) -> None:
        segments = F.split("path", "/")
        key_cols = ("source_type", "snapshot_id", "file_name")
        files = parts.groupBy(
            *(segments[i].alias(name) for i, name in enumerate(key_cols))
        ).agg(
            F.min_by("first_line", "path").alias("header"),
            (F.sum("line_count") - 1).alias("row_count"),
            F.sum("size_bytes").alias("size_bytes"),
            F.sort_array(F.collect_list(F.struct(schemas.FILE_PART.names))).alias(
                "parts"
            ),
        )
        self.manifest.append(files, next_batch(self.manifest))


def _restore_header_bom(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Restore the byte-order mark that Spark's text reader strips from a file's first line."""
    header_table = pa.table({"file_id": list(headers), "line": list(headers.values())})
    bom_headers = lines.sparkSession.createDataFrame(header_table)
    stripped_headers = bom_headers.withColumn("line", F.substr("line", F.lit(2)))
    matches_header = F.col("line").isin([header[1:] for header in headers.values()])
    matching_data_lines = lines.where(matches_header).exceptAll(stripped_headers)
    return lines.where(~matches_header).union(matching_data_lines).union(bom_headers)

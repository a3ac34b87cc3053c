"""Find the positions in a corpus whose fingerprint also occurs at another position.

There is roughly one fingerprint per word, so they are shuffled as packed arrays instead of rows.
Each task first deduplicates within a batch and emits only the first occurrence for comparison, so
even a passage present in every document costs one entry per batch. The remaining entries are hash
partitioned into bounded-size buckets, and the duplicates found there are regrouped by document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from shoptrail.functions.blocks import run_starts
from shoptrail.llm.batches import slice_batches, unflatten_bytes, flatten_bytes
from shoptrail.llm.words import mix64
from shoptrail.session import estimated_bytes, shuffle_partitions

INPUT_BYTES_PER_BUCKET = 8 << 20
MAX_BUCKETS_PER_TASK = 1_024
# Each location in "spots" packs the document variant (high 32 bits) and the position (low 32 bits).
# Blocks with null keys hold duplicates that are already resolved.
_BLOCK_SCHEMA = "target int, keys binary, ids binary, spots binary"


@dataclass(frozen=True)
class Fingerprints:
    """Parallel arrays of batch row index, position within that row and two independent hashes.

    The routing hash selects the bucket and only the key is shuffled. The effective hash width thus
    grows with the bucket count, keeping the per-position false positive rate flat as a corpus grows.
    """

    rows: np.ndarray
    places: np.ndarray
    routes: np.ndarray
    keys: np.ndarray


def estimate_bucket_count(docs: DataFrame) -> int:
    """Estimate the number of hash buckets to use.

    Each bucket should fit in memory, with several buckets per core and the same number per task.
    """
    spark = docs.sparkSession
    n_partitions = shuffle_partitions(spark)
    n_buckets = min(
        estimated_bytes(docs) // INPUT_BYTES_PER_BUCKET,
        MAX_BUCKETS_PER_TASK * n_partitions,
    )
    n_buckets = max(n_buckets, 4 * spark.sparkContext.defaultParallelism)
    n_tasks = min(n_buckets, n_partitions)
    return ceil(n_buckets / n_tasks) * n_tasks


def find_candidate_positions(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Fingerprints],
    n_buckets: int,
) -> DataFrame:
    """Return, per document key, the sorted ``places`` whose fingerprint may also occur elsewhere.

    This is a prefilter on 32-bit keys: no false negatives, about one false positive in 4,000.
    """
    return _find_repeated_fingerprints(
        texts, fingerprint_fn, n_buckets, np.int32, with_earliest=True
    )


def find_duplicate_positions(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Fingerprints],
    n_buckets: int,
) -> DataFrame:
    """Return, per document key, the sorted ``places`` whose fingerprint also occurs earlier."""
    return _find_repeated_fingerprints(
        texts, fingerprint_fn, n_buckets, np.int64, with_earliest=False
    )


def _find_repeated_fingerprints(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Fingerprints],
    n_buckets: int,
    key_dtype: type,
    with_earliest: bool,
) -> DataFrame:
    def pack_by_document(ids: np.ndarray, locations: np.ndarray) -> pa.RecordBatch:
        return _pack_blocks(
            mix64(ids + (locations >> 32 << 32)) % n_buckets, None, ids, locations
        )

    def bucket_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            entries = fingerprint_fn(batch)
            ids = batch["id"].to_numpy()[entries.rows]
            locations = (batch["variant"].to_numpy().astype(np.int64) << 32)[
                entries.rows
            ] + entries.places
            is_duplicate, is_shared = _flag_duplicates(entries.routes, ids, locations)
            resolved = is_shared if with_earliest else is_duplicate
            pending = ~is_duplicate
            yield pack_by_document(ids[resolved], locations[resolved])
            buckets = mix64(entries.routes[pending]) % n_buckets
            yield _pack_blocks(
                buckets,
                entries.keys[pending].astype(key_dtype),
                ids[pending],
                locations[pending],
            )

    def find_bucket_duplicates(blocks: pa.Table) -> pa.Table:
        resolved = blocks.filter(blocks["keys"].is_null())
        pending = blocks.drop_null()
        ids = _unpack_column(pending, "ids")
        locations = _unpack_column(pending, "spots")
        is_duplicate, is_shared = _flag_duplicates(
            _unpack_column(pending, "keys", key_dtype), ids, locations
        )
        mask = is_shared if with_earliest else is_duplicate
        return pa.concat_tables(
            [resolved, pa.table(pack_by_document(ids[mask], locations[mask]))]
        )

    def collect_positions(blocks: pa.Table) -> pa.Table:
        ids = _unpack_column(blocks, "ids")
        locations = _unpack_column(blocks, "spots")
        order = np.lexsort((locations, ids))
        order = order[np.union1d(run_starts(ids[order]), run_starts(locations[order]))]
        ids = ids[order]
        variants = locations[order] >> 32
        positions = locations[order].astype(np.int32)
        doc_starts = np.union1d(run_starts(ids), run_starts(variants))
        position_lists = pa.ListArray.from_arrays(
            np.append(doc_starts, len(positions)), positions
        )
        columns = [
            ids[doc_starts],
            variants[doc_starts].astype(np.int32),
            position_lists,
        ]
        return pa.table(columns, ["id", "variant", "places"])

    def group_by_target(blocks: DataFrame) -> GroupedData:
        # Targets are few and equal in size. Hash partitioning would put several in one task and
        # leave other tasks idle, so assign them round-robin.
        n_tasks = min(n_buckets, shuffle_partitions(texts.sparkSession))
        return blocks.repartitionById(n_tasks, "target").groupBy("target")

    duplicates = group_by_target(
        texts.mapInArrow(bucket_fingerprints, _BLOCK_SCHEMA)
    ).applyInArrow(find_bucket_duplicates, _BLOCK_SCHEMA)
    return group_by_target(duplicates).applyInArrow(
        collect_positions, "id long, variant int, places array<int>"
    )


def _flag_duplicates(
    keys: np.ndarray, ids: np.ndarray, locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each key occurs at an earlier position, and at any other one."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    sizes = np.diff(starts, append=len(keys))
    order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    starts = np.cumsum(sizes) - sizes

    def reduce_over_key(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, starts), sizes)

    ids, locations = ids[order], locations[order]
    after_first = ids > reduce_over_key(np.minimum, ids)
    after_first |= locations > reduce_over_key(
        np.minimum, np.where(after_first, np.iinfo(np.int64).max, locations)
    )
    is_duplicate, is_shared = np.zeros((2, len(keys)), bool)
    is_duplicate[order], is_shared[order] = after_first, reduce_over_key(
        np.logical_or, after_first
    )
    return is_duplicate, is_shared


def _pack_blocks(targets: np.ndarray, *columns: np.ndarray | None) -> pa.RecordBatch:
    """Pack entries into one row per target, preserving their order so the ids compress well."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    starts = run_starts(targets[order])
    offsets = np.append(starts, len(order))

    def pack_column(values: np.ndarray | None) -> pa.Array:
        if values is None:
            return pa.nulls(len(starts), pa.binary())
        return unflatten_bytes(values[order], offsets * values.itemsize).cast(
            pa.binary()
        )

    arrays = [targets[order[starts]].astype(np.int32), *map(pack_column, columns)]
    return pa.record_batch(arrays, ["target", "keys", "ids", "spots"])


def _unpack_column(blocks: pa.Table, column: str, dtype: type = np.int64) -> np.ndarray:
    return flatten_bytes(blocks[column].combine_chunks())[0].view(dtype)

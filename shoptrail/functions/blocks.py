"""Executor-side helpers for vector blocks: Arrow/NumPy conversion and sparse-dense products."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Packed vectors are raw bytes, which Spark copies in bulk; arrays are copied element by element.
PACKED_VECTOR_SCHEMA = "id long, vector binary"
VECTOR_SCHEMA = "id long, vector array<double>"
# Gathering this many vectors at a time keeps the working set in the CPU cache.
_CELLS_PER_STEP = 1_024
_BYTES_PER_BATCH = 4 << 20
_ELEMENTS_PER_STEP = 1 << 17
MAX_COLLECTED_SUMS = 128

ArrowColumn = pa.Array | pa.ChunkedArray


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: ArrowColumn, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray) and vectors.num_chunks:
        # Concatenate in NumPy, since Arrow's memory pool would retain the allocation after use.
        matrices = [to_matrix(chunk, width) for chunk in vectors.chunks]
        return np.concatenate(matrices) if len(matrices) > 1 else matrices[0]
    return _combine_chunks(vectors).flatten().to_numpy().reshape(len(vectors), width)


def in_steps(
    per_row: Callable[[slice], np.ndarray], count: int, width: int
) -> np.ndarray:
    """Apply ``per_row`` to ``count`` rows in batches sized by ``width`` to limit memory use."""
    batch_size = max(1, _ELEMENTS_PER_STEP // max(1, width))
    starts = range(0, max(1, count), batch_size)
    return np.concatenate(
        [per_row(slice(start, start + batch_size)) for start in starts]
    )


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_vector_table(ids: np.ndarray, matrix: np.ndarray) -> pa.Table:
    """Convert a matrix to a ``VECTOR_SCHEMA`` table with size-limited chunks."""
    n_chunks = 1 + matrix.nbytes // _BYTES_PER_BATCH
    chunks = map(to_arrays, np.array_split(matrix, n_chunks))
    return pa.table({"id": ids, "vector": pa.chunked_array(chunks)})


def to_binaries(matrix: np.ndarray, start_rows: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over the matrix, split before each of ``start_rows``."""
    offsets = (
        np.r_[start_rows, len(matrix)].astype(np.int64)
        * matrix.itemsize
        * matrix.shape[1]
    )
    _, checked_offsets = pa.array(offsets, pa.int32()).buffers()
    buffers = [None, checked_offsets, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), len(start_rows), buffers)


def pack_vectors(ids: np.ndarray, matrix: np.ndarray) -> pa.Table:
    """Convert a matrix to a ``PACKED_VECTOR_SCHEMA`` table with size-limited chunks."""
    batches = np.array_split(matrix, 1 + matrix.nbytes // _BYTES_PER_BATCH)
    chunks = [to_binaries(batch, np.arange(len(batch))) for batch in batches]
    return pa.table({"id": ids, "vector": pa.chunked_array(chunks)})


def unpack_vectors(vectors: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of packed vectors to a matrix with one row per vector."""
    combined = _combine_chunks(vectors.cast(pa.large_binary()))
    _, offsets, data = combined.buffers()
    start = np.frombuffer(offsets, np.int64)[combined.offset]
    return np.frombuffer(data, np.float64, len(combined) * width, start).reshape(
        len(combined), width
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def random_vectors(ids: np.ndarray, width: int) -> np.ndarray:
    """Generate deterministic values in [-0.5, 0.5) from id and position using SplitMix64 mixing."""
    state = ids.astype(np.uint64)[:, None]
    state = state + np.arange(1, width + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return state / 2.0**64 - 0.5


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``batch_fn`` over all Arrow batches.

    ``df`` must be non-empty, and ``batch_fn`` should return a small array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if np.ndim(total := sum(map(batch_fn, batches))):
            yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        df.coalesce(MAX_COLLECTED_SUMS)
        .mapInArrow(sum_partition, "total binary")
        .toArrow()
    )
    return sum(np.frombuffer(total) for total in partial_sums["total"].to_pylist())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def batch_targets_by_degree(
    targets: np.ndarray, entries_per_batch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-degree targets, with a row of sparse entry indices for each target.

    ``targets`` must contain every integer from 0 to its maximum.
    """
    target_order = np.argsort(targets)
    degrees = np.bincount(targets)
    offsets = np.cumsum(degrees) - degrees
    degree_order = np.argsort(degrees, kind="stable")
    for degree_group in np.split(degree_order, run_starts(degrees[degree_order])[1:]):
        degree = degrees[degree_group[0]]
        batch_size = max(1, entries_per_batch // degree)
        for start in range(0, len(degree_group), batch_size):
            rows = degree_group[start : start + batch_size]
            yield rows, target_order[offsets[rows, None] + np.arange(degree)]


def sparse_dense_matmul(
    targets: np.ndarray, sources: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix in COO format by a dense matrix.

    Output row t sums ``weights * vectors[sources]`` where ``targets == t``. Each batch from
    ``batch_targets_by_degree`` is computed as one dense product.
    """
    result = np.empty((targets.max() + 1, vectors.shape[1]))
    for rows, entry_indices in batch_targets_by_degree(targets, _CELLS_PER_STEP):
        result[rows] = _batch_weighted_sums(
            weights[entry_indices], sources[entry_indices], vectors
        )
    return result


def add_sparse_dense_product(
    out: np.ndarray,
    targets: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
) -> None:
    """Add the ``sparse_dense_matmul`` product to ``out`` in place; ``targets`` may skip rows."""
    unique_targets, target_indices = np.unique(targets, return_inverse=True)
    for rows, entry_indices in batch_targets_by_degree(target_indices, _CELLS_PER_STEP):
        out[unique_targets[rows]] += _batch_weighted_sums(
            weights[entry_indices], sources[entry_indices], vectors
        )


def _batch_weighted_sums(
    weights: np.ndarray, sources: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute weighted sums; long rows use pairwise summation to bound memory and rounding error."""
    if sources.shape[1] <= _CELLS_PER_STEP:
        return np.einsum("rc,rcw->rw", weights, vectors.take(sources, axis=0))
    halves = zip(np.array_split(weights, 2, axis=1), np.array_split(sources, 2, axis=1))
    return sum(_batch_weighted_sums(*half, vectors) for half in halves)

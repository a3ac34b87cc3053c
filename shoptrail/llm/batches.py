"""Executor-side text helpers: size-limited Arrow batches and NumPy views of their bytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.blocks import run_starts

# Kernels need about 20x their input size in working memory. A text over this limit is not split.
BYTES_PER_SLICE = 4 << 20


def _slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    return pairwise([*run_starts(end_offsets // BYTES_PER_SLICE).tolist(), len(values)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``BYTES_PER_SLICE`` bytes in the ``text`` column."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def sliced_udf(
    fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``fn`` to size-limited slices of a text or array column."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, end in _slice_bounds(values):
                yield fn(values[start:end])

    return F.arrow_udf(apply_to_slices, return_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concatenate(
    pieces: pa.Array, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the pieces at ``indices[offsets[i]:offsets[i + 1]]`` into output value i."""
    data, piece_offsets = flatten_bytes(pieces.take(indices))
    return unflatten_bytes(data, piece_offsets[offsets])


def split_before_spaces(texts: pa.Array) -> tuple[list[str], pa.Array, np.ndarray]:
    """Split texts and return the distinct chunks, dictionary indices and per-text chunk offsets.

    A text is split before each space that follows a visible ASCII character, unless the space ends
    the text. Most tokenizers never merge across these boundaries, so each distinct chunk only
    needs to be tokenized once.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = unflatten_bytes(data, boundaries).dictionary_encode()
    distinct_chunks = chunks.dictionary.cast(pa.large_string()).to_numpy(
        zero_copy_only=False
    )
    return (
        distinct_chunks.tolist(),
        chunks.indices,
        np.searchsorted(boundaries, offsets),
    )

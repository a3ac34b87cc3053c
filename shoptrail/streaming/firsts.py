"""Stream deduplication that scales to heavily duplicated rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.column_names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit the first occurrence of each distinct row, treating nulls as equal.

    In streaming, Spark shuffles every duplicate to the single task that holds the row's state.
    Deduplicating within each Arrow batch first compensates for the missing map-side combine.
    """
    return stream.mapInArrow(
        _deduplicate_within_batches, stream.schema
    ).dropDuplicates()

"""Per-group and global ranking without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row number in the low 33 bits, the partition id above.
_ROW_BITS = 33


def top_k_per_key(
    df: DataFrame, key: str, score_col: str, tiebreak_col: str, k: int
) -> DataFrame:
    """Return the ``k`` highest-scoring rows per key with a 1-based ``rank``.

    Spark also limits each group to ``k`` rows before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(key).orderBy(F.desc(score_col), tiebreak_col)
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def with_row_index(df: DataFrame, index_col: str, *order_by: Column | str) -> DataFrame:
    """Add a consecutive 0-based row index. The ordering must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition
    sizes are collected, to offset each partition by the number of preceding rows.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    return indexed.withColumn(
        index_col, offset + F.col(index_col).bitwiseAND(2**_ROW_BITS - 1)
    )

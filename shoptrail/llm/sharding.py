"""Shuffle a table into training shards in two passes, using only built-in functions.

The first pass uses a seeded hash to assign rows to buckets that fit in memory. The second applies a
Fisher-Yates shuffle within each bucket. Concatenated, the buckets form a uniform random permutation
of the table, which is split into shards whose row counts differ by at most one.

The result depends only on the seed and the rows, not on their order or partitioning, so task
retries are deterministic. Nulls and empty or long texts are treated like any other value, duplicate
rows are bucketed independently, and an empty table produces no shards.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.documents import stored
from shoptrail.session import estimate_partitions

ROWS_PER_BUCKET = 512
COPIES_PER_TASK = 10_000


def write_shards(
    rows: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory and return the written table.

    Each shard is a ``shard=N`` partition whose files, sorted by name, hold its rows in slot order.
    """
    sharded = assign_shards(rows, n_shards, seed, rows_per_bucket)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return rows.sparkSession.read.schema(sharded.schema).parquet(path)


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    seed: int = 0,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add or replace the zero-based ``shard`` and ``slot`` (position within the shard) columns."""
    if n_shards < 1 or rows_per_bucket < 1:
        raise ValueError("There must be at least one shard, and one row per bucket")
    rows = rows.drop("shard", "slot")
    records = rows.select(
        F.struct("*").alias("record"), _fingerprint(rows).alias("fingerprint")
    )
    counts = stored(records.groupBy("fingerprint").count())
    n_rows, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    n_buckets = max(1, ceil(n_rows / rows_per_bucket))
    n_tasks = min(n_buckets, estimate_partitions(rows))

    def assign_buckets(df: DataFrame) -> DataFrame:
        row_hash = F.xxhash64(F.lit(seed), "fingerprint", "copy")
        bucket = F.pmod(row_hash, F.lit(n_buckets))
        bucketed = df.withColumns({"draw": row_hash, "bucket": bucket})
        return bucketed.withColumn(
            "task", F.expr(f"int(bucket * {n_tasks} div {n_buckets})")
        )

    # The fingerprints alone determine each task's row count, and therefore its starting offset.
    task_sizes = dict(
        assign_buckets(_expand_duplicates(counts, n_tasks))
        .groupBy("task")
        .count()
        .collect()
    )
    offsets = accumulate(
        (task_sizes.get(task, 0) for task in range(n_tasks)), initial=0
    )
    task_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col("task")
    ]

    task_window = Window.partitionBy("task").orderBy("bucket", "draw")
    bucket_window = Window.partitionBy("task", "bucket")
    if n_distinct < n_rows:
        # Duplicates would all hash to the same bucket, so deduplicate map-side and re-expand them.
        deduplicated = records.dropDuplicates(["fingerprint"]).join(
            counts, "fingerprint"
        )
        records = _expand_duplicates(deduplicated, n_tasks)
    else:
        records = records.withColumn("copy", _first_copy_index())
    ranked = assign_buckets(records).repartitionById(n_tasks, "task")
    ranked = ranked.withColumn(
        "rank", task_offset + F.row_number().over(task_window) - 1
    )
    ranked = ranked.withColumns(
        {
            "first": F.min("rank").over(bucket_window),
            "size": F.count("*").over(bucket_window),
        }
    )
    bucket_seed = F.xxhash64(F.lit(seed), "bucket")
    shuffled_index = fisher_yates_position(
        F.col("rank") - F.col("first"), F.col("size"), bucket_seed
    )
    shuffled = ranked.select(
        "record", (F.col("first") + shuffled_index).alias("position")
    )
    shuffled = shuffled.withColumn(
        "shard", F.expr(f"position * {n_shards} div {max(n_rows, 1)}")
    )
    slot = F.expr(f"position - (shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return shuffled.select("record.*", slot.alias("slot"), F.col("shard").cast("int"))


def fisher_yates_position(index: Column, size: Column, seed: Column) -> Column:
    """Return the position of element ``index`` after a Fisher-Yates shuffle of ``size`` elements.

    Step i swaps position i with a random position from 0 to i. Each row tracks only its own element
    through the swaps, so a bucket's records are never collected into a single value.
    """

    def swap(position: Column, step: Column) -> Column:
        target = F.pmod(F.xxhash64(seed, step), step + 1)
        return (
            F.when(position == step, target)
            .when(position == target, step)
            .otherwise(position)
        )

    return F.aggregate(F.sequence(index, size - 1), index, swap)


def _fingerprint(rows: DataFrame) -> Column:
    """Return a 128-bit hash of the whole row. Spark's built-in hash skips nulls and rejects maps."""
    columns = [
        (F.col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in rows.dtypes
    ]
    values = [
        F.to_json(column) if "map<" in dtype else column for column, dtype in columns
    ]
    null_flags = [value.isNull() for value in values]
    return F.struct(*(F.xxhash64(F.lit(salt), *values, *null_flags) for salt in (0, 1)))


def _first_copy_index() -> Column:
    return F.lit(0).cast("long")


def _expand_duplicates(df: DataFrame, n_tasks: int) -> DataFrame:
    """Repeat each row ``count`` times, indexed by ``copy``. Large counts are split across tasks."""
    last_index = F.col("count") - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_TASK))
    chunks = df.filter(last_index > 0).withColumn("run", F.explode(chunk_starts))
    copy_indices = F.sequence(
        "run", F.least(F.col("run") + COPIES_PER_TASK - 1, last_index)
    )
    repartitioned = chunks.repartition(n_tasks, "fingerprint", "run")
    copies = repartitioned.select(*df.columns, F.explode(copy_indices).alias("copy"))
    return (
        df.filter(last_index == 0).withColumn("copy", _first_copy_index()).union(copies)
    )

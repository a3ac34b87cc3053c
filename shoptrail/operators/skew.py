"""Salted joins for data with skewed keys.

Adaptive query execution (AQE) splits a skewed join only when both inputs are plain shuffles and
nothing downstream relies on its partitioning. Salting the hot keys works in every plan.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.session import is_broadcastable, shuffle_partitions

SHARDS = "_shards"
ESTIMATED_ROWS = "_estimated_rows"
MIN_ROWS_PER_SHARD = 100_000
SAMPLED_ROWS_PER_SHARD = 50
SHARDS_PER_PARTITION = 4
ROWS_PER_TASK = 500_000
# Rows with a null join key never match, so they can be spread across all partitions.
KEYLESS_SHARDS = 2**30
_SHARD = "_shard"


def salt_column(columns: Sequence[str], num_shards: Column | int) -> Column:
    """Return a hash-based salt in ``[0, num_shards)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_shards)).cast("int")


def explode_salts(num_shards: Column) -> Column:
    """Replicate each row once per salt value in ``[0, num_shards)``."""
    return F.explode(F.sequence(F.lit(0), num_shards.cast("int") - 1))


def has_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true if any key column is null."""
    return reduce(or_, map(F.isnull, keys))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys with too many rows for one task, with ``ESTIMATED_ROWS`` and ``SHARDS``, or None.

    Counts are estimated from a sample and collected once, so sampling error affects load balance
    but not correctness. At most ``SHARDS_PER_PARTITION`` keys per shuffle partition are returned;
    any key excluded by that limit is smaller than a partition.
    """
    spark = rows.sparkSession
    shard_budget = SHARDS_PER_PARTITION * shuffle_partitions(spark)
    fraction = min(1.0, SAMPLED_ROWS_PER_SHARD / MIN_ROWS_PER_SHARD)
    row_count = F.col(ESTIMATED_ROWS)
    sample = rows.select(*keys).sample(fraction, seed=0)
    counts = sample.groupBy(*keys).agg((F.count("*") / fraction).alias(ESTIMATED_ROWS))
    top_keys = (
        counts.filter(row_count > MIN_ROWS_PER_SHARD)
        .orderBy(row_count.desc())
        .limit(shard_budget)
        .toArrow()
    )
    if not top_keys:
        return None
    rows_per_shard = max(
        MIN_ROWS_PER_SHARD, sum(top_keys[ESTIMATED_ROWS].to_pylist()) / shard_budget
    )
    hot_keys = spark.createDataFrame(top_keys, counts.schema)
    return F.broadcast(hot_keys.withColumn(SHARDS, F.ceil(row_count / rows_per_shard)))


def aggregate_in_bounded_tasks(
    rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``aggregate``, which must group by ``key`` and ignore null keys, in bounded-size tasks.

    Spark sizes tasks by compressed bytes, but a hash table needs many times that much memory.
    Repartitioning by key, with a partition count based on the row count, takes only one shuffle.
    Hot keys bypass the repartition so they are partially aggregated before their shuffle.
    """
    num_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    if num_partitions <= 1:
        return aggregate(rows)
    num_partitions = max(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    valid_rows = rows.filter(F.isnotnull(key))
    hot_keys = find_hot_keys(valid_rows, [key])
    if hot_keys is None:
        return aggregate(valid_rows.repartition(num_partitions, key))
    non_skewed = valid_rows.join(hot_keys, key, "left_anti").repartition(
        num_partitions, key
    )
    return aggregate(non_skewed).union(
        aggregate(valid_rows.join(hot_keys, key, "left_semi"))
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join skewed facts to a lookup table with few rows per key (inner, left, semi or anti).

    A small lookup table is left to Spark's broadcast join. Otherwise, fact rows with hot keys are
    salted and the matching lookup rows are replicated for each salt. Hot keys are detected in
    ``profile``, a cheaper DataFrame with a similar key distribution, which defaults to ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the lookup rows of hot keys")
    keys, columns = list(keys), facts.columns
    hot_keys = (
        None
        if is_broadcastable(lookup)
        else find_hot_keys(facts if profile is None else profile, keys)
    )
    if hot_keys is not None:
        num_shards = F.coalesce(SHARDS, F.lit(1))
        fact_salt = salt_column(
            columns, F.when(has_null_key(keys), KEYLESS_SHARDS).otherwise(num_shards)
        )
        lookup_salts = explode_salts(num_shards)
        facts = facts.join(hot_keys, keys, "left").select(
            *columns, fact_salt.alias(_SHARD)
        )
        lookup = lookup.join(hot_keys, keys, "left").select(
            *lookup.columns, lookup_salts.alias(_SHARD)
        )
        keys.append(_SHARD)
    joined = facts.join(lookup, keys, how).drop(_SHARD)
    return joined.select(
        *columns, *(name for name in joined.columns if name not in columns)
    )

"""Bucketed Parquet tables that can be joined on the bucket key without a shuffle."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain, zip_longest
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.sources import storage

# Extra candidate keys per bucket, enough to make it unlikely that any bucket gets too few.
_SPARE_KEYS = 16


@contextmanager
def bucketed_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    n_buckets: int,
    options: Mapping[str, object] | None = None,
) -> Iterator[str]:
    """Temporarily register ``path`` as a bucketed table and yield its name for reads and appends.

    Spark stores bucketing metadata only in its catalog. The table is external, so dropping it
    preserves the files, and DataFrames created from it remain readable.
    """
    table_name = f"bucketed_{uuid4().hex}"
    options_sql = ", ".join(
        f"'{key}' = '{value}'" for key, value in (options or {}).items()
    )
    spark.sql(
        f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            {f"OPTIONS ({options_sql})" if options_sql else ""}
            CLUSTERED BY ({", ".join(keys)}) INTO {n_buckets} BUCKETS LOCATION {{location}}""",
        location=storage.qualify_path(spark, path),
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def balanced_bucket_keys(spark: SparkSession, count: int, n_buckets: int) -> Column:
    """Return an array of ``count`` distinct long keys that hash evenly across the buckets.

    Consecutive integers cause skew: 0 to 7 hash into four of eight buckets, idling half the tasks.
    """
    candidates_df = spark.range(0, 2 * count + _SPARE_KEYS * n_buckets, numPartitions=1)
    keys_by_bucket = defaultdict(list)
    for candidate, bucket in candidates_df.select(
        "id", F.pmod(F.hash("id"), n_buckets)
    ).collect():
        keys_by_bucket[bucket].append(candidate)
    round_robin_keys = chain.from_iterable(zip_longest(*keys_by_bucket.values()))
    keys = [key for key in round_robin_keys if key is not None][:count]
    return F.from_json(F.lit(str(keys)), "array<long>")

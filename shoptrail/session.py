"""Spark session configuration, size estimation and concurrent job submission."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")
Settings = Mapping[str, str]

MAX_CONCURRENT_JOBS = 8
MIN_BYTES_PER_PARTITION = 4 << 20

# Exact streaming deduplication needs more state than fits on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# These settings do not affect results; every job also runs in an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs and micro-batches repeat the same plans, so let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ROCKSDB_STATE_SETTINGS,
}
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_cleanup_lock = Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_settings: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Settings | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; ``spark-submit`` sets an omitted master."""
    builder = SparkSession.builder.appName("shoptrail")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is the useful upper bound for salting a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each action in this context finishes.

    Otherwise the files remain until garbage collection and accumulate in iterative jobs. Session
    settings are shared across threads, so the last thread to exit restores them.
    """
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _cleanup_settings[spark] = stack = ExitStack()
            stack.enter_context(session_settings(spark, _SHUFFLE_CLEANUP))
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                _cleanup_settings.pop(spark).close()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, derived from its input files."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_partitions(*dfs: DataFrame) -> int:
    """Return the partition count for a non-adaptive shuffle: the session's, or fewer for small inputs."""
    spark = dfs[0].sparkSession
    target_partitions = sum(map(estimated_bytes, dfs)) // MIN_BYTES_PER_PARTITION
    return min(
        shuffle_partitions(spark),
        max(target_partitions, spark.sparkContext.defaultParallelism),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in input order. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

"""Helpers for exercising large-scale code paths with small test tables."""

from contextlib import contextmanager

import pytest

from shoptrail.session import session_settings

TINY_LIMITS = {
    "operators.skew.MIN_ROWS_PER_SHARD": 5,
    "operators.matching.MAX_BROADCAST_BYTES": 1_000,
    "operators.matching.CANDIDATES_PER_TASK": 4,
    "operators.matching.QUERIES_PER_TASK": 10,
    "llm.decontamination.ITEMS_PER_BLOCK": 4,
    "models.basket_rules.ENTRIES_PER_TASK": 4,
    "models.neighbours.MIN_CRAWLER_ITEMS": 4,
    "models.neighbours.MAX_CRAWLERS": 3,
    "models.neighbours.PRODUCTS_PER_TILE": 10,
    "models.neighbours.MAX_TASKS": 8,
    "sources.raw_zone.LINES_PER_PART": 17,
    "sources.raw_zone.BYTES_PER_PART": 100,
    "sources.csv_records.MAX_HEADER_BYTES": 0,
    "sources.incremental.MAX_PENDING_BATCHES": 1,
}


@contextmanager
def tiny_limits(spark):
    """Temporarily lower every size limit and disable Spark's automatic broadcast joins."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, no_broadcast_conf
    ):
        for name, value in TINY_LIMITS.items():
            patch.setattr(f"shoptrail.{name}", value)
        yield

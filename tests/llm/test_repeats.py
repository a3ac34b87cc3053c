"""Tests for how fingerprints are partitioned across tasks."""

import numpy as np
import pytest

from shoptrail.llm import repeats
from shoptrail.llm.documents import assign_doc_keys
from shoptrail.session import session_settings
from tests.plan_rules import physical_plan
from tests.support import create_df


@pytest.fixture
def texts(spark):
    return assign_doc_keys(
        create_df(spark, [(1, "a"), (2, "a")], "doc_id long, text string")
    ).drop("record")


@pytest.mark.parametrize("width", [1, 3, 7, 211])
def test_buckets_divide_evenly_across_tasks(spark, texts, width):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(width)}):
        n_buckets = repeats.estimate_bucket_count(texts)
    assert n_buckets % min(n_buckets, width) == 0


def test_buckets_are_assigned_round_robin_without_rehashing(texts):
    def constant_fingerprints(batch):
        zeros = np.zeros(len(batch), np.int64)
        return repeats.Fingerprints(np.arange(len(batch)), zeros, zeros, zeros)

    duplicates_df = repeats.find_duplicate_positions(texts, constant_fingerprints, 16)
    plan = physical_plan(duplicates_df)
    assert plan.count("Exchange") == 2 and "hashpartitioning" not in plan
    assert [(row.id, row.places) for row in duplicates_df.collect()] == [(2, [0])]

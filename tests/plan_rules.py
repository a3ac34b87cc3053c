"""Assertions that reject physical plans that would not scale on a cluster."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
SINGLE_TASK_SORT = re.compile(r"Sort \[.*\n.*Exchange SinglePartition")


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no cross join, row-at-a-time Python UDF, or single-partition window or sort."""
    plan = physical_plan(df)
    assert not [name for name in FORBIDDEN_OPERATORS if name in plan], plan
    assert not SINGLE_TASK_SORT.search(plan), plan


@contextmanager
def checking_written_plans():
    """Apply ``assert_scalable_plan`` to every DataFrame written within the block."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield

"""Tests for point-in-time retrieval and idempotent, resumable online materialization."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoptrail.feature_store.online import OnlineTable
from shoptrail.feature_store.retrieval import point_in_time_join
from shoptrail.feature_store.views import ITEM_VIEW, with_event_timestamp
from tests.support import create_df, collect_sorted_rows

VIEW = ITEM_VIEW.only("total_views")
JANUARY_1 = datetime(2024, 1, 1)
JANUARY_10 = datetime(2024, 1, 10)
MARCH_1 = datetime(2024, 3, 1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def log(spark):
    rows = [
        (1, JANUARY_1, 1),
        (1, JANUARY_10, 2),
        (1, JANUARY_10, 2),
        (2, JANUARY_1, 5),
    ]
    return create_df(
        spark, [*rows, (3, JANUARY_1, 7), (3, JANUARY_10, None)], VIEW.schema
    )


def test_point_in_time_join_returns_latest_row_within_ttl(spark, log):
    cases = [
        (1, JANUARY_1 - TICK, None),
        (1, JANUARY_10 - TICK, 1),
        (1, JANUARY_10, 2),
        (1, JANUARY_10 + VIEW.ttl, 2),
        (1, JANUARY_10 + VIEW.ttl + TICK, None),
        (3, JANUARY_10, None),
        (9, JANUARY_10, None),
        (None, JANUARY_10, None),
        (1, None, None),
    ]
    requests_df = create_df(
        spark, cases, "itemid long, event_timestamp timestamp_ntz, expected long"
    )
    result_df = point_in_time_join(requests_df, [(VIEW, log)]).select(
        "expected", "item_total_views"
    )
    assert [
        expected == actual for expected, actual in collect_sorted_rows(result_df)
    ] == [True] * len(cases)


def test_event_timestamp_is_added_only_when_missing(log):
    def collect_timestamps(df):
        return {
            row.event_timestamp for row in with_event_timestamp(df, MARCH_1).collect()
        }

    assert collect_timestamps(log) == {JANUARY_1, JANUARY_10}
    assert collect_timestamps(log.drop("event_timestamp")) == {MARCH_1}


def test_materialization_resumes_from_last_successful_load(spark, log, tmp_path):
    def open_table():
        return OnlineTable(spark, str(tmp_path), VIEW)

    open_table().materialize(log, JANUARY_1)
    failing_df = log.withColumn(
        "total_views", F.raise_error("made up for the test").cast("long")
    )
    with pytest.raises(PySparkException):
        open_table().materialize(failing_df, MARCH_1)
    assert open_table().loaded_until() == datetime(2024, 1, 2)

    for _ in range(2):
        open_table().materialize(log, MARCH_1)
        assert collect_sorted_rows(open_table().read()) == [
            (1, JANUARY_10, 2, 2),
            (2, JANUARY_1, 5, 1),
            (3, JANUARY_10, None, 2),
        ]

    open_table().reload(log, JANUARY_10 + VIEW.ttl)
    assert collect_sorted_rows(open_table().read().select("itemid")) == [(1,), (3,)]

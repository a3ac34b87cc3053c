"""Tests that sketch estimates match exact results within their stated error bounds."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import sketches
from shoptrail.queries import sql_parts as sql
from shoptrail.queries import traffic
from tests.support import collect_sorted_rows, run_sql

DAILY_REACH_SQL = f"""
WITH visits AS (
    SELECT CAST({sql.TIME} AS DATE) AS date, visitorid, count(*) AS events FROM click_log
    WHERE date IS NOT NULL AND visitorid IS NOT NULL GROUP BY ALL)
SELECT day, CAST(sum(events) FILTER (date = day) AS BIGINT), count(*) FILTER (date = day),
       count(DISTINCT visitorid)
FROM (SELECT DISTINCT date AS day FROM visits) JOIN visits ON day - date BETWEEN 0 AND 29
GROUP BY day"""
ITEM_REACH_SQL = """
SELECT itemid, count(*), count(DISTINCT visitorid) FROM click_log
WHERE itemid IS NOT NULL GROUP BY itemid"""
MEASURES = {
    "visitor_events": "total_events FROM visitor_totals",
    "visitor_items": "unique_items_viewed FROM visitor_totals",
    "item_views": "total_views FROM item_totals",
}


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (traffic.approx_daily_reach, DAILY_REACH_SQL),
        (traffic.approx_item_reach, ITEM_REACH_SQL),
    ],
    ids=["daily", "item"],
)
def test_reach_is_within_five_percent(spark, data_dir, query, statement):
    exact_rows = collect_sorted_rows(run_sql(statement, data_dir))
    for actual, expected in zip(
        collect_sorted_rows(query(spark, data_dir)), exact_rows, strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_top_items(actual, view_counts):
    max_error = math.ceil(0.0002 * sum(view_counts.values()))
    assert [rank for rank, _, _ in actual] == list(
        range(1, min(50, len(view_counts)) + 1)
    )
    assert actual == sorted(actual, key=lambda row: (-row[2], row[1]))
    assert all(
        abs(estimate - view_counts[item]) <= max_error for _, item, estimate in actual
    )
    top_items = {item for _, item, _ in actual}
    max_omitted_views = max(
        (view_counts[item] for item in view_counts.keys() - top_items), default=0
    )
    assert all(
        max_omitted_views <= view_counts[item] + 2 * max_error for item in top_items
    )


def test_top_items(spark, data_dir):
    view_counts = dict(
        collect_sorted_rows(run_sql(f"WITH {sql.RAW_VIEWS} FROM raw_views", data_dir))
    )
    assert_top_items(
        collect_sorted_rows(traffic.approx_top_items(spark, data_dir)), view_counts
    )


@pytest.mark.parametrize("item", ["id", "if(id % 2 = 0, id, floor(sqrt(id % 10000)))"])
def test_top_items_when_cardinality_exceeds_sketch_capacity(spark, item):
    events_df = spark.range(150_000).select(
        F.expr(item).alias("itemid"), F.lit("view").alias("event")
    )
    view_counts = dict(
        events_df.groupBy("itemid").count().toArrow().to_pandas().to_numpy().tolist()
    )
    assert_top_items(collect_sorted_rows(sketches.top_items(events_df)), view_counts)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    quantiles = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            traffic.approx_feature_quantiles(spark, data_dir)
        )
    }
    for measure, source in MEASURES.items():
        statement = f"WITH {sql.CLEANED}, {sql.FEATURES} SELECT {source}"
        values = [
            value for (value,) in collect_sorted_rows(run_sql(statement, data_dir))
        ]
        for percentile in sketches.PERCENTILES if values else ():
            population, estimate = quantiles.pop((measure, percentile))
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect(values, estimate)
            tolerance = 0.001 * population + 1
            assert population == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= population * percentile / 100
                <= max_rank + tolerance
            )
    assert not quantiles

"""Physical plan tests for predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from shoptrail.queries.index import all_queries
from shoptrail.session import session_settings
from tests.plan_rules import physical_plan


def get_query_plan(spark, name, data_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return physical_plan(all_queries()[name](spark, data_dir))


def test_popularity_pushes_down_view_filter_and_prunes_columns(spark, small_tables):
    plan = get_query_plan(spark, "item_popularity", small_tables)
    assert "EqualNullSafe(event,view)" in plan
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<event:string,itemid:bigint>"
    }


def test_property_filter_is_pushed_down(spark, small_tables):
    plan = get_query_plan(spark, "clean_item_properties", small_tables)
    assert "In(property, [790,available,categoryid])" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_item_properties", 1),
        ("property_history", 1),
        ("implicit_ratings", 3),
        ("user_features", 3),
        ("point_in_time_join", 2),
    ],
)
def test_shuffle_count_with_auto_broadcast_disabled(
    spark, small_tables, name, shuffles
):
    assert (
        get_query_plan(spark, name, small_tables).count("Exchange hashpartitioning")
        == shuffles
    )

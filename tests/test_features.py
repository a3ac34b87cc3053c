"""Tests for cleaning, catalog and feature tables against hand-computed results."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions.times import HOUR_MS, epoch_ms, valid_ms
from shoptrail.operators import (
    catalog,
    cleaning,
    conversion,
    coviews,
    exploration,
    features,
    popularity,
    ratings,
    sessions,
    taxonomy,
)
from shoptrail.operators.activity import item_activity_from_clicks, pair_activity
from shoptrail.queries import ingestion, inputs
from tests.support import assert_same_rows, create_df, collect_sorted_rows

MONDAY = epoch_ms(datetime(2015, 6, 1))


def click(hour, visitor_id, event, item_id, transaction_id=None):
    return MONDAY + round(hour * HOUR_MS), visitor_id, event, item_id, transaction_id


CLICKS = [
    click(23, 1, "view", 10),
    click(23, 1, "view", 10),
    click(24, 1, "view", 10),
    click(24, 1, "view", 20),
    click(25, 1, "addtocart", 10),
    click(26, 1, "transaction", 10, 500),
    click(0, 2, "addtocart", 20),
    click(49, 2, "addtocart", 30),
    click(5, 3, "view", 30),
    click(5, 3, "view", 30),
    click(1, 4, "view", 10),
    click(2, 4, "view", 20),
]


@pytest.fixture(scope="module")
def clicks(spark):
    return create_df(spark, CLICKS, schemas.EVENTS)


def test_cleaning_deduplicates_before_counting_visitor_events(clicks, tmp_path):
    cleaned_df, report = cleaning.write_clean_events(clicks, str(tmp_path / "cleaned"))
    assert report == cleaning.CleaningReport(
        12, duplicate_rows=2, filtered_rows=1, kept_rows=9
    )
    assert collect_sorted_rows(cleaned_df.select("visitorid").distinct()) == [
        (1,),
        (2,),
        (4,),
    ]
    assert_same_rows(cleaning.clean_events(cleaned_df), cleaned_df)


def test_visitor_features_handle_zero_views_and_count_elapsed_days(clicks):
    features_df = features.visitor_features_from_clicks(clicks).drop(
        "first_event", "last_event"
    )
    assert collect_sorted_rows(features_df) == [
        (1, 5, 3, 1, 1, 2, 0.3333, 0.3333, 0),
        (2, 2, 0, 2, 0, 2, 2.0, 0.0, 2),
        (4, 2, 2, 0, 0, 2, 0.0, 0.0, 0),
    ]


def test_item_demand_counts_visitors_across_all_event_types(clicks):
    assert collect_sorted_rows(
        features.item_demand(item_activity_from_clicks(clicks))
    ) == [
        (10, 3, 1, 1, 2, 0.3333, 0.3333),
        (20, 2, 1, 0, 3, 0.5, 0.0),
        (30, 0, 1, 0, 1, 1.0, 0.0),
    ]


def test_rating_is_max_event_weight(clicks):
    expected = [(1, 10, 3), (1, 20, 1), (2, 20, 2), (2, 30, 2), (4, 10, 1), (4, 20, 1)]
    assert collect_sorted_rows(ratings.ratings_from_clicks(clicks)) == expected
    assert (
        collect_sorted_rows(
            ratings.ratings_from_activity(item_activity_from_clicks(clicks))
        )
        == expected
    )


def test_cooccurrence_sums_products_of_view_counts(spark, clicks):
    matrix_df = coviews.view_matrix(item_activity_from_clicks(clicks))
    assert collect_sorted_rows(coviews.item_cooccurrence(matrix_df)) == [(10, 20, 3)]
    crawler_df = create_df(
        spark, [(1, 10, 2**31 + 1), (1, 20, 2**31 - 1)], matrix_df.schema
    )
    assert collect_sorted_rows(coviews.item_cooccurrence(crawler_df)) == [
        (10, 20, 2**62 - 1)
    ]


def test_popularity_counts_raw_views_and_funnel_counts_cleaned_events(clicks):
    assert collect_sorted_rows(popularity.item_popularity(clicks)) == [
        (10, 4, 1.0),
        (20, 2, 0.5),
        (30, 2, 0.5),
    ]
    funnel_df = exploration.conversion_funnel(cleaning.clean_events(clicks))
    assert collect_sorted_rows(funnel_df) == [
        (1, "view", 5),
        (2, "addtocart", 3),
        (3, "transaction", 1),
    ]


def test_popularity_feed_limits_by_item_id_after_scoring(clicks):
    negated_ids_df = clicks.withColumn("itemid", -F.col("itemid"))
    assert collect_sorted_rows(popularity.popularity_feed(negated_ids_df, 2)) == [
        (-30, 2, 0.5),
        (-20, 2, 0.5),
    ]


def test_conversion_stops_at_first_out_of_order_step(spark):
    steps = [(1, "addtocart", 1), (2, "view", 1), (3, "transaction", 1)]
    steps += [
        (1, "view", 2),
        (2, "transaction", 2),
        (3, "addtocart", 2),
        (5, "transaction", 2),
    ]
    events_df = create_df(
        spark, [click(hour, 1, *step) for hour, *step in steps], schemas.EVENTS
    )
    assert collect_sorted_rows(conversion.conversion_velocity(events_df)) == [
        (1, 2, 1, 1, 7_200.0, 14_400.0)
    ]


def test_gap_of_exactly_30_minutes_continues_session(spark):
    hours = [0.25, 0.75, 1.25 + 1 / HOUR_MS]
    events_df = create_df(
        spark, [click(hour, 1, "view", 1) for hour in hours], schemas.EVENTS
    )
    sessions_df = sessions.merge_sessions(sessions.build_partial_sessions(events_df))
    assert [session[3] for session in collect_sorted_rows(sessions_df)] == [2, 1]


def test_latest_history_row_matches_current_visitor_features(spark, odd_tables):
    events_df = inputs.cleaned_events(spark, odd_tables).filter(valid_ms().isNotNull())
    latest_rows = {
        row[0]: row[:1] + row[2:]
        for row in collect_sorted_rows(features.visitor_feature_history(events_df))
    }
    current_df = features.visitor_features(pair_activity(events_df)).drop(
        "first_event", "last_event"
    )
    assert_same_rows(list(latest_rows.values()), current_df)


def test_item_attributes_keep_latest_null_and_break_ties_by_max_value(spark):
    property_rows = [
        (1000, 10, "categoryid", "7"),
        (2000, 10, "categoryid", "8"),
        (2000, 10, "available", "0"),
        (2000, 10, "available", "1"),
        (1000, 20, "790", "n5"),
        (2000, 20, "790", None),
        (1000, 30, "888", "y"),
        (None, 40, "790", "a"),
        (9000, 40, "790", "b"),
    ]
    attributes_df = catalog.item_attributes(
        create_df(spark, property_rows, schemas.PROPERTIES)
    )
    assert collect_sorted_rows(attributes_df) == [
        (10, "8", "1", None),
        (40, None, None, "a"),
    ]


def test_orphaned_and_cyclic_categories_have_no_path(spark):
    tree_df = create_df(
        spark, [(1, None), (2, 1), (3, 9), (4, 4), (5, 4)], schemas.CATEGORIES
    )
    assert collect_sorted_rows(taxonomy.category_paths(tree_df)) == [
        (1, "ok", 1, 0, "1"),
        (2, "ok", 1, 1, "1/2"),
        (3, "orphan", None, None, None),
        (4, "cycle", None, None, None),
        (5, "cycle", None, None, None),
    ]


def test_two_core_prunes_long_branching_chain_in_few_iterations(spark):
    core_rows = [(visitor, item, 2) for visitor in (-1, 0) for item in (-1, 0)]
    chain_rows = [
        (visitor, item, 1)
        for visitor in range(1, 501)
        for item in (visitor - 1, visitor)
    ]
    ratings_df = create_df(
        spark, [*core_rows, *chain_rows, (900, 1, 1), (999, 999, 3)], schemas.RATINGS
    )
    with patch.object(
        ratings, "materialize", wraps=ratings.materialize
    ) as mock_materialize:
        assert collect_sorted_rows(ratings.rating_two_core(ratings_df)) == core_rows
    assert mock_materialize.call_count < 20


def test_table_versions_report_full_row_counts(spark, odd_tables):
    cleaned_df = inputs.cleaned_events(spark, odd_tables)
    assert [
        row[:2]
        for row in collect_sorted_rows(ingestion.table_versions(spark, odd_tables))
    ] == [
        ("events_cleaned", cleaned_df.count()),
        ("user_features", cleaned_df.select("visitorid").distinct().count()),
    ]

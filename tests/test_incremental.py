"""Tests that incremental upserts and merges are idempotent and match a full load."""

import random
import re
from unittest.mock import patch

import pytest

from shoptrail import schemas
from shoptrail.functions.times import DAY_MS
from shoptrail.operators.features import visitor_features_from_clicks
from shoptrail.operators.ratings import ratings_from_clicks
from shoptrail.plans.merge import IncrementalRatings, IncrementalVisitorFeatures
from shoptrail.sources.incremental import KeyedTable
from tests import odd_tables
from tests.plan_rules import physical_plan
from tests.support import assert_same_rows, create_df, collect_sorted_rows

ROWS_SCHEMA = schemas.table(key=schemas.LONG, value=schemas.STRING)
CHANGES_SCHEMA = schemas.table(*ROWS_SCHEMA, _deleted=schemas.BOOLEAN)


def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shoptrail.sources.incremental.MAX_PENDING_BATCHES", 2)
    table = KeyedTable(spark, str(tmp_path), ROWS_SCHEMA, ["key"])
    rng = random.Random(1)
    versions = [{}]
    for batch_id in range(7):
        changes = [
            (key, str(batch_id), rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        table.upsert(create_df(spark, changes, CHANGES_SCHEMA), batch_id)
        table.upsert(
            create_df(spark, [(0, "replayed", False)], CHANGES_SCHEMA), batch_id
        )
        merged = versions[-1] | {
            key: None if deleted else value for key, value, deleted in changes
        }
        versions.append({key: value for key, value in merged.items() if value})
    assert len(list((tmp_path / "copies").iterdir())) == 2
    for batch_id, version in enumerate(versions):
        assert collect_sorted_rows(table.read(before=batch_id)) == sorted(
            version.items()
        )


@pytest.mark.parametrize(
    ("merged", "from_scratch"),
    [
        (IncrementalRatings, ratings_from_clicks),
        (IncrementalVisitorFeatures, visitor_features_from_clicks),
    ],
)
def test_merging_overlapping_batches_matches_full_rebuild(
    spark, tmp_path, merged, from_scratch
):
    clicks = odd_tables.generate_clicks(random.Random(3))
    batches = (clicks[:100], clicks[50:500], clicks[::2] + clicks[500:])
    first_df, second_df, third_df = (
        create_df(spark, batch, schemas.EVENTS) for batch in batches
    )
    table = merged(spark, str(tmp_path))
    table.merge(first_df, 1)

    with patch.object(table.table, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.merge(second_df, 2)
    with pytest.raises(ValueError, match="Delivery 2 did not finish"):
        table.merge(third_df, 3)

    for batch_id, batch_df in (
        (2, second_df),
        (2, second_df),
        (3, third_df),
        (4, second_df),
    ):
        table.merge(batch_df, batch_id)
    assert_same_rows(
        table.table.read(), from_scratch(create_df(spark, clicks, schemas.EVENTS))
    )
    assert collect_sorted_rows(table.changes(4).select("change_type").distinct()) == [
        ("unchanged",)
    ]


def test_merge_prunes_ledger_partitions_by_day(spark, tmp_path):
    def create_view_events(*days):
        rows = [(day * DAY_MS, 1, "view", day % 2, None) for day in days]
        return create_df(spark, rows, schemas.EVENTS)

    table = IncrementalVisitorFeatures(spark, str(tmp_path))
    table.merge(create_view_events(1, 2, 3), 1)
    for file in tmp_path.glob("counted_events/*/day=[12]/*.parquet"):
        file.write_text("damage made up for the test")
    table.merge(create_view_events(3, 4), 2)
    assert collect_sorted_rows(
        table.table.read().select("total_views", "unique_items_viewed")
    ) == [(4, 2)]


def test_merge_aggregates_without_shuffling_by_item(spark, tmp_path):
    table = IncrementalVisitorFeatures(spark, str(tmp_path))
    with patch.object(table.table, "upsert") as mock_upsert:
        table.merge(
            create_df(
                spark, [(n, 1, "view", n, None) for n in range(3)], schemas.EVENTS
            ),
            1,
        )
    totals_df = mock_upsert.call_args.args[0]
    assert not re.search(
        r"hashpartitioning\(visitorid#\w+, itemid", physical_plan(totals_df)
    )
    assert collect_sorted_rows(
        totals_df.select("total_views", "unique_items_viewed")
    ) == [(3, 3)]


def test_new_events_are_found_in_one_shuffle(spark, tmp_path, large_scale_plans):
    counted_events = [(1, 1, "view", None, None), (2, 1, None, 5, None)]
    deferred_event = (None, 2, "view", 5, None)
    singleton_event = (None, 3, None, None, None)
    new_events = [(1, 1, "view", 5, None), (3, 2, "view", 5, None)]
    table = IncrementalVisitorFeatures(spark, str(tmp_path))
    table.merge(create_df(spark, [*counted_events, deferred_event], schemas.EVENTS), 1)
    with patch.object(
        table._ledger, "append", wraps=table._ledger.append
    ) as mock_append:
        table.merge(
            create_df(
                spark,
                [*counted_events, *new_events, singleton_event] * 2,
                schemas.EVENTS,
            ),
            2,
        )
    appended_df = mock_append.call_args.args[0]
    assert physical_plan(appended_df).count("Exchange") == 1
    assert_same_rows(appended_df, [*new_events, deferred_event])


def test_lookup_does_not_shuffle_bucketed_table(spark, tmp_path, large_scale_plans):
    table = KeyedTable(spark, str(tmp_path), ROWS_SCHEMA, ["key"], bucket_by=["key"])
    table.upsert(create_df(spark, [(key, "old") for key in range(50)], ROWS_SCHEMA), 1)
    result_df = table.lookup(create_df(spark, [(3,), (3,), (77,)], "key long"))
    plan_above_scan = physical_plan(result_df).split("FileScan parquet")[0]
    assert (
        re.search("SortMergeJoin|ShuffledHashJoin", plan_above_scan)
        and "Exchange" not in plan_above_scan
    )
    assert collect_sorted_rows(result_df) == [(3, "old")]

"""Tests that each data quality check passes on valid rows and flags the violation it targets."""

from datetime import datetime

import pytest

from shoptrail import schemas
from shoptrail.operators import quality
from shoptrail.sources import warehouse
from tests.support import create_df, collect_sorted_rows

VALID_CLICKS = [(1_000, 1, "view", 1, 5), (2_000, 1, "transaction", 1, 6)]


@pytest.mark.parametrize(
    ("faulty", "findings"),
    [
        ([], []),
        ([VALID_CLICKS[0]], [("duplicates", "WARN", 1)]),
        ([(3_000, None, "view", 1, 5)], [("nulls_visitorid", "WARN", 1)]),
        ([(3_000, 1, "View", 1, 5)], [("event_types", "FAIL", 1)]),
        ([(2 * 10**12, 1, "view", 1, 5)], [("future_timestamps", "WARN", 1)]),
        (
            [(3_000, 1, "transaction", 1, None)] * 2,
            [
                ("duplicates", "WARN", 1),
                ("nulls_transactionid", "WARN", 2),
                ("transaction_ids", "FAIL", 2),
            ],
        ),
    ],
)
def test_clickstream_checks(spark, faulty, findings):
    checks = quality.standard_checks(schemas.CLICKSTREAM)
    checks.append(quality.future_timestamp_check(datetime(2025, 7, 1)))
    results = collect_sorted_rows(
        quality.run_checks(
            create_df(spark, VALID_CLICKS + faulty, schemas.EVENTS), checks
        )
    )
    assert [result[1] for result in results] == [check.name for check in checks]
    assert sorted(result[1:4] for result in results if result[2] != "PASS") == findings


def test_catalog_null_checks_report_only_columns_with_nulls(spark):
    properties_df = create_df(spark, [(1, 1, "790", None)] * 1_200, schemas.PROPERTIES)
    results_df = quality.run_checks(
        properties_df, quality.standard_checks(schemas.CATALOG)
    )
    assert [
        (name, details) for _, name, _, _, details in collect_sorted_rows(results_df)
    ] == [
        ("nulls_value", "1,200 missing values"),
        ("items", "1 items"),
        ("properties", "1 properties"),
    ]


def test_warehouse_checks_count_violations_per_rule(spark):
    def make_item(itemid, views=1, category="😀" * 100):
        return itemid, views, 0, 0, None, 0.0, 0.0, category

    rows = [
        make_item(None),
        make_item(1),
        make_item(1),
        make_item(1),
        make_item(2, 2**31),
        make_item(3, category="x" * 101),
    ]
    tables = {
        "item_features": create_df(
            spark, rows, warehouse.TABLE_CONTRACTS["item_features"].columns
        )
    }
    assert collect_sorted_rows(
        warehouse.check_tables(tables).select("rule_name", "violations", "status")
    ) == [
        ("int_range", 1, "FAIL"),
        ("null_key", 1, "FAIL"),
        ("repeated_key", 2, "FAIL"),
        ("text_length", 1, "FAIL"),
    ]
    with pytest.raises(ValueError, match="item_features has 2 x repeated_key"):
        warehouse.require_valid(tables, warehouse.KEY_RULES)
    with pytest.raises(ValueError, match="absent: categoryid"):
        warehouse.check_tables(
            {"item_features": tables["item_features"].drop("categoryid")}
        )

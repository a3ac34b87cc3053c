"""Query tests on a small synthetic dataset with hand-computed expected results."""

from datetime import datetime
from hashlib import md5

import pytest

from shoptrail.functions.times import DAY_MS, epoch_ms
from shoptrail.operators import quality
from shoptrail.queries import inputs
from tests.odd_tables import write_tables
from tests.support import assert_same_rows

JUNE_1 = epoch_ms(datetime(2025, 6, 1))
JUNE_2 = JUNE_1 + DAY_MS
JULY_3 = JUNE_1 + 32 * DAY_MS
ACCEPTED = [
    (JUNE_1, 1, "view", 10, None),
    (JUNE_1, 1, "view", 10, None),
    (JUNE_1, 1, "view", 20, None),
    (JUNE_2, 1, "transaction", 10, 7),
    (JUNE_2, 1, "addtocart", 20, None),
    (JUNE_2, 2, "addtocart", 10, None),
    (JUNE_1, 3, "view", 20, None),
    (JUNE_1, 3, "view", 30, None),
    (JULY_3, 4, "view", 30, None),
]
UNNUMBERED = (JUNE_2, 2, "transaction", 20, None)
UNKNOWN = (10**15, 5, "View", None, None)
OLD_LINES = ["visitorid,event", "1,view", "2,view"]
NEW_LINES = ["event,visitorid,shop", "view,1.0", "view,1", "view,x"]
TABLES = {
    "click_log": [*ACCEPTED, UNNUMBERED, UNKNOWN],
    "property_log": [
        (0, 10, "categoryid", "2"),
        (0, 20, "categoryid", "02"),
        (1, 20, "categoryid", "1"),
        (0, 10, "available", "1"),
    ],
    "category_tree": [(1, None), (2, 1), (3, 9)],
    "source_lines": [
        (snapshot, "clickstream", "a.csv", line_number, line)
        for snapshot, lines in (("1", OLD_LINES), ("2", NEW_LINES))
        for line_number, line in enumerate(lines, start=1)
    ],
    "feed_responses": [
        ("1", 1, 1, 200, 5, '[{"itemid": 20, "view_count": 1}]'),
        (
            "2",
            1,
            1,
            200,
            5,
            '[{"itemid": 10, "view_count":8}, {"itemid": 10, "avg_sentiment":1}]',
        ),
    ],
    "visitor_feature_log": [
        (visitor, events, 0, 0, 0, 0, rate, 0.0, 0, datetime(2025, month, 20))
        for visitor, events, rate, month in [
            (1, 1, 0.5, 5),
            (2, 3, float("nan"), 5),
            (1, 3, 0.5, 6),
            (2, 3, 0.5, 6),
            (3, 6, None, 6),
        ]
    ],
    "lookup_requests": [
        (1, 3, 10, datetime(2025, 6, 21)),
        (2, 9, 10, datetime(2025, 6, 21)),
        (3, 3, 10, datetime(2025, 7, 21)),
    ],
    "visitor_factors": [(3, [1.0, 1.0])],
    "item_factors": [(10, [1.0, 0.0]), (20, [0.0, 2.0])],
    "factor_sigmas": [(1, 4.0), (2, 2.0)],
}


def fingerprint(lines):
    return str(sum(int(md5(line.encode()).hexdigest()[:15], 16) for line in lines))


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


def test_split_quarantine_accepts_only_valid_rows(spark, shop):
    accepted_df, _ = quality.split_quarantine(inputs.clicks(spark, shop))
    assert_same_rows(accepted_df, ACCEPTED)

"""Tests for versioned table builds using synthetic snapshots."""

import json

from shoptrail import schemas
from shoptrail.plans.versioned import VersionedTables
from shoptrail.plans.workspace import Workspace
from tests.support import get_file_mtimes, create_df, collect_sorted_rows

EVENTS = [
    "visitorid,event,itemid",
    "1,view,10",
    "1,view,20",
    "2,view,10",
    "2,addtocart,20",
]
SNAPSHOTS = {
    ("1", "clickstream"): EVENTS[:3],
    ("2", "clickstream"): EVENTS,
    ("2", "catalog"): ["itemid,property,value", "10,available,1"],
    ("3", "clickstream"): EVENTS,
    ("3", "catalog"): ["itemid,property,value", "10,available,0", "30,available,1"],
    ("4", "clickstream"): [*EVENTS, EVENTS[1]],
    ("4", "catalog"): ["itemid,property,value", "10,available,1"],
    ("5", "taxonomy"): ["categoryid,parentid"],
}


def test_rebuilds_only_stale_tables_and_reuses_version_for_identical_content(
    spark, tmp_path
):
    lines = [
        (*key, "a.csv", *line)
        for key in SNAPSHOTS
        for line in enumerate(SNAPSHOTS[key], 1)
    ]
    workspace = Workspace(spark, str(tmp_path))
    workspace.raw.land_lines(create_df(spark, lines, schemas.SOURCE_LINES))
    tables = VersionedTables(workspace)
    assert tables.catch_up() == ["2", "3", "4", "5"]
    mtimes_before = get_file_mtimes(tmp_path / "versions")
    assert (
        tables.catch_up() == []
        and get_file_mtimes(tmp_path / "versions") == mtimes_before
    )

    history = collect_sorted_rows(tables.history())
    history_by_table = {
        name: [row[2:] for row in history if row[1] == name] for _, name, *_ in history
    }
    assert len(history_by_table) == 6 and history_by_table["events_cleaned"] == [
        ("built", 1, 4, 4, 0),
        ("reused", 1, 4, 0, 0),
        ("built", 1, 4, 0, 0),
        ("reused", 1, 4, 0, 0),
    ]
    assert history_by_table["item_attributes"] == [
        ("built", 1, 1, 1, 0),
        ("built", 2, 2, 2, 1),
        ("built", 1, 1, 1, 2),
        ("reused", 1, 1, 0, 0),
    ]
    assert history_by_table["item_features"][1] == ("built", 2, 2, 1, 1)
    assert not (tmp_path / "versions/user_features/run-3").exists()
    assert collect_sorted_rows(tables.read("2", "item_attributes")) == [
        (10, None, "1", None)
    ]

    tables.train("5")
    training_metadata = json.loads(
        (tmp_path / "models/5/training_data.json").read_text()
    )
    assert (training_metadata["version"], training_metadata["row_count"]) == (1, 4)

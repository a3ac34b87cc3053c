"""End-to-end tests for the daily job, from export folder to model, on synthetic data."""

import json
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock, patch

import duckdb
import pytest

from shoptrail import cli
from shoptrail.plans import daily, publish, transform
from shoptrail.plans.ingest import LiveSources
from shoptrail.plans.validate import QualityError
from shoptrail.plans.workspace import Workspace
from shoptrail.queries.index import all_queries
from tests.support import read_landed_bytes, collect_sorted_rows

MONDAY = datetime(2025, 6, 30, 3)
TUESDAY = datetime(2025, 7, 1, 3)
EVENTS = """timestamp,visitorid,event,itemid,transactionid
1000,1,view,10,
1000,1,view,10,
2000,1,view,20,
3000,1,transaction,10,500.0
4000,2,addtocart,20,
5000,2,view,30,
6000,3,view,30,
"""


@pytest.fixture
def export(tmp_path):
    """Create an export folder without the optional second item properties file."""
    files = {
        "events.csv": EVENTS,
        "item_properties_part1.csv": "timestamp,itemid,property,value\n1,10,categoryid,7\n",
        "category_tree.csv": "categoryid,parentid\n7,\n",
        "feed.json": '[{"itemid": 10, "view_count": 3}]',
    }
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for name, text in files.items():
        (export_dir / name).write_text(text)
    return export_dir


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "shop"))


@pytest.fixture
def command_line(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout with spaces removed."""

    def run_cli(*args):
        with patch("shoptrail.cli.build_session", return_value=spark):
            cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_daily_command_runs_all_stages(spark, command_line, export, tmp_path):
    root = tmp_path / "shop"
    feed_url = (export / "feed.json").as_uri()
    daily_output = command_line(
        "daily", root, export, "--feed-url", feed_url, "--as-of", MONDAY
    )
    assert "|enrichment|1|" in daily_output
    assert "|model_components|1|" in daily_output
    assert (
        read_landed_bytes(root / "lake/raw/clickstream/20250630_030000/events.csv")
        == EVENTS.encode()
    )

    def read_report(name):
        return json.loads((root / "reports" / f"{name}.json").read_text())

    quality_report = read_report("data_quality_report")
    assert quality_report["run_time"] == MONDAY.isoformat()
    assert quality_report["checks"][0]["check_name"] == "schema"
    assert quality_report["events_summary"]["unique_visitors"] == 3
    assert quality_report["category_summary"] == {
        "total_categories": 1,
        "root_categories": 1,
    }
    assert list(read_report("cleaning_report").values()) == [7, 1, 1, 5]
    assert set(read_report("model_metrics")) == {
        "precision_at_10",
        "recall_at_10",
        "ndcg_at_10",
    }

    lookup_output = command_line("lookup", root, "user_features", 1, 3)
    assert (
        "|1|2025-06-3003:00:00|3|2|0|1|2|0.0|0.5|0|" in lookup_output
        and "|3|NULL|" in lookup_output
    )
    assert "|30|2|1.0|" in command_line("feed", root)

    training_metadata = json.loads(
        (root / "models/20250630_030000/training_data.json").read_text()
    )
    assert (
        training_metadata["row_count"]
        == spark.table("shop.user_item_interactions").count()
        == 4
    )


def test_reingestion_repairs_corrupt_file_with_same_size(workspace, export, tmp_path):
    run = daily.DailyRun(workspace, LiveSources(str(export)), MONDAY)
    daily.STAGES["ingest"](run)
    (part_file,) = (
        tmp_path / "shop/lake/raw/clickstream/20250630_030000/events.csv"
    ).iterdir()
    part_file.write_text(EVENTS.upper())
    daily.STAGES["ingest"](run)
    assert part_file.read_text() == EVENTS


def test_publishes_popularity_from_unparsed_snapshot(workspace, export):
    workspace.raw.land_files(str(export), "first")
    popularity_df = publish.publish_popularity(workspace)
    assert collect_sorted_rows(popularity_df) == [
        (10, 2, 1.0),
        (20, 1, 0.5),
        (30, 2, 1.0),
    ]


def test_quality_report_lists_findings(workspace, export, tmp_path):
    (export / "events.csv").write_text(EVENTS + "4102444800000,3x,click,10,\n")
    (export / "item_properties_part2.csv").write_text(
        "timestamp,itemid,property,colour\n"
    )
    workspace.raw.land_files(str(export), "first")
    daily.STAGES["validate"](daily.DailyRun(workspace, Mock(), MONDAY))
    report = json.loads(
        (tmp_path / "shop/reports/data_quality_report.json").read_text()
    )
    assert {tuple(finding.values())[1:] for finding in report["findings"]} >= {
        ("missing_column", "item_properties_part2.csv", "value", "FAIL", 1, None),
        ("extra_column", "item_properties_part2.csv", "colour", "FAIL", 1, None),
        ("bad_integers", "", "visitorid", "FAIL", 1, None),
        ("nulls", "", "transactionid", "WARN", 7, 87.5),
        ("event", "", "click", "FAIL", 1, None),
        ("event", "", "view", "PASS", 5, None),
        ("future", "", "timestamp", "WARN", 1, None),
        ("time_range", "", "1970-01-01 to 2100-01-01", "PASS", 8, None),
        ("shape", "", "rows", "PASS", 8, None),
    }


def test_strict_run_stops_on_failed_check(workspace, export, tmp_path):
    (export / "events.csv").write_text(EVENTS + "7000,3,click,10,\n1,2,3,4,5,6\n")
    run = daily.DailyRun(
        workspace, LiveSources(str(export)), MONDAY, stop_on_failed_check=True
    )
    with pytest.raises(QualityError, match="1 unknown events"):
        daily.run_daily(run)
    assert (tmp_path / "shop/reports/data_quality_report.json").exists()
    assert not (tmp_path / "shop/prepared").exists()
    quarantine_df = workspace.spark.read.parquet(f"{workspace.root}/quarantine/*/*")
    assert collect_sorted_rows(quarantine_df) == [
        ("events.csv", "1,2,3,4,5,6", "extra_fields", 1)
    ]


def test_failed_stage_is_retried_once(workspace):
    stages = {
        "flaky": Mock(side_effect=[OSError, None]),
        "broken": Mock(side_effect=OSError),
    }
    stages["later"] = Mock()
    with patch.object(daily, "STAGES", stages), pytest.raises(OSError):
        daily.run_daily(daily.DailyRun(workspace, Mock(), MONDAY))
    assert [stage.call_count for stage in stages.values()] == [2, 2, 0]


@pytest.mark.parametrize("stage", list(daily.STAGES)[1:])
def test_stage_fails_on_missing_input(workspace, stage):
    with pytest.raises(FileNotFoundError):
        daily.STAGES[stage](daily.DailyRun(workspace, Mock(), MONDAY))


def test_cli_lists_queries_and_saves_results(
    spark, command_line, small_tables, tmp_path
):
    assert [line.split(":")[0] for line in command_line("list").splitlines()] == list(
        all_queries()
    )
    command_line(
        "query", "conversion_funnel", small_tables, "--output", tmp_path / "funnel"
    )
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 3


def test_ddl_creates_tables_with_primary_keys(capsys):
    cli.main(["ddl"])
    with duckdb.connect() as conn:
        conn.execute(capsys.readouterr().out)
        assert len(conn.sql("SHOW TABLES").fetchall()) == 4
        columns = conn.sql("DESCRIBE item_cooccurrence").fetchall()
    assert [(name, data_type, key) for name, data_type, _, key, *_ in columns] == [
        ("itemid_a", "BIGINT", "PRI"),
        ("itemid_b", "BIGINT", "PRI"),
        ("co_view_count", "INTEGER", None),
    ]

"""Tests for raw landing, lake sync, feeds and warehouse loads. Data and failures are synthetic."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from shoptrail import schemas
from shoptrail.plans.ingest import typed_records
from shoptrail.plans.workspace import Workspace
from shoptrail.sources import feed, scratch
from shoptrail.sources.csv_records import CsvLines
from shoptrail.sources.incremental import AppendTable
from shoptrail.sources.lake import sync_to_lake
from shoptrail.sources.raw_zone import RawZone
from shoptrail.sources.warehouse import CatalogWarehouse, JdbcWarehouse
from tests.support import (
    get_file_mtimes,
    create_df,
    read_landed_bytes,
    collect_sorted_rows,
)

FIRST = "20250601_020000"
SECOND = "20250602_020000"


def create_source_lines_df(spark, *files):
    rows = [
        (*key, n, line)
        for *key, lines in files
        for n, line in enumerate(lines, start=1)
    ]
    return create_df(spark, rows[::-1], schemas.SOURCE_LINES)


@pytest.fixture
def raw(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "a shop"))


def test_landed_snapshots_are_immutable(spark, raw, tmp_path):
    taxonomy_file = (FIRST, "taxonomy", "tree.csv", ["categoryid"])
    raw.land_lines(
        create_source_lines_df(
            spark, taxonomy_file, (FIRST, "catalog", "a.csv", ["value", "é", "", "é"])
        )
    )
    raw_dir = tmp_path / "a shop" / "raw"
    assert (
        read_landed_bytes(raw_dir / "catalog" / FIRST / "a.csv")
        == "value\né\n\né\n".encode()
    )

    mtimes_before = get_file_mtimes(raw_dir)
    updated_files = [
        (snapshot, "catalog", "a.csv", ["other"]) for snapshot in (FIRST, SECOND)
    ]
    raw.land_lines(create_source_lines_df(spark, *updated_files))
    assert mtimes_before.items() < get_file_mtimes(raw_dir).items()
    assert raw.latest_snapshots(["catalog", "taxonomy"]) == {
        "catalog": SECOND,
        "taxonomy": FIRST,
    }


def test_snapshot_missing_from_manifest_is_ignored(raw, tmp_path):
    uncommitted_dir = tmp_path / "a shop" / "raw" / "catalog" / FIRST
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "a.csv").write_text("value\n")
    with pytest.raises(FileNotFoundError, match="No snapshot of catalog"):
        raw.latest_snapshots(["catalog"])


def test_large_export_file_is_landed_in_parts(raw, tmp_path, large_scale_plans):
    records = "".join(f"\r\n{n},{'x' * (n % 7 * 40)}" for n in range(50))
    content = f"\N{BYTE ORDER MARK}itemid,note{records}".encode()
    (tmp_path / "events.csv").write_bytes(content)
    raw.land_files(str(tmp_path), FIRST)

    landed_dir = tmp_path / "a shop" / "raw" / "clickstream" / FIRST / "events.csv"
    assert (
        len(list(landed_dir.iterdir())) > 10
        and read_landed_bytes(landed_dir) == content
    )
    assert collect_sorted_rows(raw.files()) == [
        (FIRST, "clickstream", "events.csv", 50, len(content), True)
    ]
    csv_lines = raw.open("clickstream", [FIRST])
    assert collect_sorted_rows(csv_lines.records(schemas.EVENTS).select("itemid")) == [
        (n,) for n in range(50)
    ]
    assert csv_lines.rejected().isEmpty()


def test_hidden_and_special_file_names_are_read_and_synced(spark, raw, tmp_path):
    names = [".x.csv", "_x.csv", "{x}*.csv.gz"]
    raw.land_lines(
        create_source_lines_df(
            spark, *((FIRST, "catalog", name, ["value", name]) for name in names)
        )
    )
    records = raw.open("catalog", [FIRST]).records(schemas.PROPERTIES)
    assert collect_sorted_rows(records.select("file_name", "value")) == [
        (name, name) for name in names
    ]
    report = sync_to_lake(raw, str(tmp_path / "lake"), str(tmp_path / "log"))
    lake_contents = [
        read_landed_bytes(tmp_path / "lake" / key)
        for key, *_ in collect_sorted_rows(report)
    ]
    assert lake_contents == [f"value\n{name}\n".encode() for name in names]


def test_unreadable_file_is_logged_without_blocking_other_files(raw, tmp_path):
    (tmp_path / "item_properties_part2.csv").write_text("value\nsound\n")
    for name in ("events.csv", "item_properties_part1.csv"):
        (tmp_path / name / "second piece").mkdir(parents=True)
        (tmp_path / name / "first piece").write_text("value\nhalf\n")
    for _ in range(2):
        raw.land_files(str(tmp_path), FIRST)
    assert [
        (*entry[2:6], (entry[6] or "")[:9])
        for entry in collect_sorted_rows(raw.landings())
    ] == [
        ("item_properties_part1.csv", "failed", None, FIRST, "Could not"),
        ("item_properties_part2.csv", "landed", 1, FIRST, ""),
        ("events.csv", "failed", None, None, "Could not"),
        ("category_tree.csv", "missing", None, None, "absent or"),
    ]
    records = raw.open("catalog", [FIRST]).records(schemas.PROPERTIES)
    assert collect_sorted_rows(records.select("value")) == [("sound",)] and list(
        raw.snapshots()
    ) == ["catalog"]


def test_parsing_truncated_snapshot_raises(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    workspace.raw.land_lines(
        create_source_lines_df(spark, (FIRST, "catalog", "a.csv", ["value", "1", "2"]))
    )
    (part_file,) = (tmp_path / "raw" / "catalog" / FIRST / "a.csv").iterdir()
    part_file.write_text("value\n")
    with pytest.raises(OSError, match="lost 2 lines"):
        typed_records(workspace, "catalog", FIRST)


def test_csv_columns_resolve_by_name_and_malformed_lines_are_rejected(spark, tmp_path):
    header = "categoryid,parentid"
    (tmp_path / "a.csv").write_text(f'{header}\n1,2\n\n3\n4,5,6\n"7,8\n{header}\n')
    (tmp_path / "b.csv").write_text('why,parentid,categoryid\n"a,b",NA,9.0\n')
    csv_lines = CsvLines.from_files(spark, str(tmp_path))
    records = csv_lines.records(schemas.CATEGORIES).drop("file_path")
    assert collect_sorted_rows(records) == [(1, 2), (3, None), (9, None)]
    assert collect_sorted_rows(csv_lines.rejected().drop("file_path")) == [
        ('"7,8', "broken_quoting", 1),
        ("4,5,6", "extra_fields", 1),
        (header, "repeated_header", 1),
    ]


def test_sync_repairs_lake_and_continues_after_failure(spark, raw, tmp_path):
    names = ("blocked", "differs", "missing", "same")
    raw.land_lines(
        create_source_lines_df(
            spark, *((FIRST, "catalog", name, ["value", "1"]) for name in names)
        )
    )
    part_files = sorted(get_file_mtimes(tmp_path / "a shop" / "raw"))
    lake_paths = [
        tmp_path / "lake" / part_file.relative_to(tmp_path / "a shop")
        for part_file in part_files
    ]
    blocked_path, modified_path, _, unchanged_path = lake_paths
    (blocked_path / "by a folder").mkdir(parents=True)
    for path, text in ((modified_path, "value\n2\n"), (unchanged_path, "value\n1\n")):
        path.parent.mkdir()
        path.write_text(text)

    def sync():
        report = sync_to_lake(raw, str(tmp_path / "lake"), str(tmp_path / "report"))
        return [action for _, action, *_ in collect_sorted_rows(report)]

    mtimes_before = (
        get_file_mtimes(tmp_path / "a shop"),
        unchanged_path.stat().st_mtime_ns,
    )
    assert sync() == ["failed", "replaced", "copied", "kept"]
    assert sync() == ["failed", "kept", "kept", "kept"]
    modified_path.write_text("value\n3\n")
    assert sync() == ["failed", "replaced", "kept", "kept"]
    assert [path.read_text() for path in get_file_mtimes(tmp_path / "lake")] == [
        "value\n1\n"
    ] * 3
    assert mtimes_before == (
        get_file_mtimes(tmp_path / "a shop"),
        unchanged_path.stat().st_mtime_ns,
    )


def test_sync_reports_file_as_copied_after_task_retry(spark, raw, tmp_path):
    def append_with_simulated_retry(
        table, df, batch, original_append=AppendTable.append
    ):
        df.collect()
        original_append(table, df, batch)

    raw.land_lines(
        create_source_lines_df(spark, (FIRST, "catalog", "a.csv", ["value", "1"]))
    )
    with patch.object(AppendTable, "append", append_with_simulated_retry):
        report = sync_to_lake(raw, str(tmp_path / "lake"), str(tmp_path / "report"))
    assert collect_sorted_rows(report) == [
        (f"raw/catalog/{FIRST}/a.csv", "copied", 2, 8, None)
    ]


def test_page_fetches_retry_with_exponential_backoff(spark, tmp_path):
    mock_responses = {
        "fine": [(200, '[{"itemid": 1, "view_count": "many", "avg_sentiment": 1}]')],
        "flaky": [None, (200, '[{"itemid": 2}'), (200, '[{"itemid": 3}, {}]')],
        "down": [(503, "[]")] * 3,
    }
    backoff_log = tmp_path / "pauses"

    def fake_transport(url, timeout):
        if response := mock_responses[url].pop(0):
            return response
        raise TimeoutError(timeout)

    def fake_sleep(seconds):
        with backoff_log.open("a") as file:
            file.write(str(seconds))

    urls = [(FIRST, 1, "fine"), (FIRST, 2, "flaky"), (SECOND, 1, "down")]
    pages = create_df(spark, urls, "snapshot_id string, page_id long, url string")
    responses = feed.fetch_pages(pages, fake_transport, fake_sleep)
    assert collect_sorted_rows(feed.fetch_outcomes(responses)) == [
        (FIRST, 1, True, 1, 0, 1),
        (FIRST, 2, True, 3, 3, 2),
        (SECOND, 1, False, 3, 7, None),
    ]
    for _ in range(2):
        feed.land_feed(responses, str(tmp_path))
        assert collect_sorted_rows(feed.read_feed(spark, str(tmp_path))) == [
            (FIRST, 1, 1, 1, None, None, 1.0),
            (FIRST, 2, 1, 3, None, None, None),
            (FIRST, 2, 2, None, None, None, None),
        ]
    assert sorted(backoff_log.read_text()) == list("1122")


def test_feed_accepts_only_valid_json_arrays_of_objects(spark):
    valid_bodies = [
        "[]",
        " [ {} ]\n",
        '[{"_mark": [1], "itemid": {"a": []}}, {"other": null}]',
    ]
    invalid_bodies = [
        "",
        "null",
        "{}",
        '""',
        '"[]"',
        "[1]",
        '[""]',
        "[{}, 1, {}]",
        "[{}, null]",
        "[[{}]]",
    ]
    invalid_bodies += [
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}], []",
        '[{}], "a": 1',
        "[{},]",
        "[{'itemid': 1}]",
    ]
    invalid_bodies += [
        '[{"itemid": NaN}]',
        '[{"itemid": 01}]',
        '[{"itemid": 1,}]',
        '[{"itemid": [1,]}]',
    ]
    invalid_bodies += [
        '[{"itemid": x, "a": 1}]',
        '[{"itemid": "\\q"}]',
        '[{"a": "\n"}]',
        '[{"itemid": }]',
    ]
    rows = [
        (FIRST, page, 1, 200, 5, body)
        for page, body in enumerate(valid_bodies + invalid_bodies)
    ]
    outcomes = collect_sorted_rows(
        feed.fetch_outcomes(create_df(spark, rows, schemas.FEED_RESPONSES))
    )
    assert [rows[page][-1] for _, page, ok, *_ in outcomes if ok] == valid_bodies


def test_catalog_load_overwrites_table(spark, tmp_path):
    warehouse = CatalogWarehouse(spark, "replaced_twice", str(tmp_path))
    for rating in (1, 2):
        warehouse.replace(
            "user_item_interactions",
            create_df(spark, [(1, 1, rating)], schemas.RATINGS),
        )
        assert collect_sorted_rows(warehouse.read("user_item_interactions")) == [
            (1, 1, rating)
        ]


def test_jdbc_load_truncates_table_and_repr_hides_credentials(spark):
    # The URL and password are placeholders; no connection is opened.
    warehouse = JdbcWarehouse(spark, "jdbc:example:shop", {"password": "made-up"})
    with patch.object(DataFrameWriter, "jdbc") as mock_write:
        warehouse.replace("item_features", create_df(spark, [], schemas.ITEM_FEATURES))
    expected_properties = {
        "truncate": "true",
        "numPartitions": "8",
        "password": "made-up",
    }
    mock_write.assert_called_once_with(
        "jdbc:example:shop", "item_features", "overwrite", expected_properties
    )
    assert "made-up" not in repr(warehouse)


def test_jdbc_read_is_partitioned_by_key_range(spark):
    # The URL is a placeholder; no connection is opened.
    with patch.object(DataFrameReader, "jdbc") as mock_read:
        mock_read.return_value.first.return_value = (3, 900)
        JdbcWarehouse(spark, "jdbc:example:shop").read("item_features")
    assert mock_read.call_args.args == (
        "jdbc:example:shop",
        "item_features",
        "itemid",
        3,
        900,
        8,
    )


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with scratch.working_folder(spark, "test") as scratch_dir:
        assert scratch.materialize(spark.range(3), scratch_dir).count() == 3
        assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch_dir).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(cluster_session)

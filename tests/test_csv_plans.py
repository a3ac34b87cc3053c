"""Tests that downstream transformations do not cause CSV fields to be parsed again."""

from shoptrail import schemas
from shoptrail.sources.csv_records import CsvLines
from tests.support import create_df, collect_sorted_rows

SOURCE_LINES_SCHEMA = "snapshot_id string, source_type string, file_name string, line_no long, line string"


def count_casts(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("try_cast")


def test_filtering_records_does_not_reparse_fields(spark):
    csv_lines = ["itemid,event", "7,view", "8.0,view", "x,view", '"9",addtocart', "10"]
    lines_df = create_df(
        spark,
        [("s", "t", "f", *line) for line in enumerate(csv_lines, start=1)],
        SOURCE_LINES_SCHEMA,
    )
    records_df = CsvLines.from_numbered_lines(lines_df).records(schemas.EVENTS)
    views_df = records_df.filter("event = 'view' AND itemid IS NOT NULL").select(
        "itemid"
    )
    assert sorted(collect_sorted_rows(views_df)) == [(7,), (8,)]
    assert 0 < count_casts(views_df) <= count_casts(records_df)

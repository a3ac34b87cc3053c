"""Queries that land, read and version the source files and the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.operators import features, versions
from shoptrail.operators.profiling import union_with_label
from shoptrail.plans.ingest import typed_records
from shoptrail.queries import inputs
from shoptrail.queries import sql_parts as sql
from shoptrail.sources import feed, raw_zone
from shoptrail.sources.csv_records import CsvLines


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each source file in its raw snapshot and list its row count, size and latest flag."""
    raw = inputs.new_workspace(spark).raw
    raw.land_lines(inputs.source_lines(spark, data_dir))
    return raw.files()


SNAPSHOT_INGEST_SQL = """
SELECT snapshot_id, source_type, file_name, count(*) - 1 AS row_count,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes,
       snapshot_id = max(snapshot_id) OVER (PARTITION BY source_type) AS is_latest
FROM source_lines GROUP BY snapshot_id, source_type, file_name"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed snapshot of each source type, which downstream stages would read."""
    latest = snapshot_ingest(spark, data_dir).filter("is_latest")
    return latest.groupBy("source_type", "snapshot_id").agg(
        F.count("*").alias("file_count"), F.sum("row_count").alias("row_count")
    )


LATEST_SNAPSHOT_SQL = f"""
SELECT source_type, snapshot_id, count(*) AS file_count, CAST(sum(row_count) AS BIGINT) AS row_count
FROM ({SNAPSHOT_INGEST_SQL}) WHERE is_latest GROUP BY ALL"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest clickstream files as typed events, quarantining malformed lines."""
    workspace = inputs.workspace_with_latest(spark, data_dir, [schemas.CLICKSTREAM])
    if snapshot_ids := workspace.raw.snapshots().get(schemas.CLICKSTREAM):
        return typed_records(workspace, schemas.CLICKSTREAM, snapshot_ids[-1])
    return spark.createDataFrame([], schemas.with_file_name(schemas.EVENTS))


CSV_SCAN_SQL = f"WITH {sql.CSV} SELECT * FROM file_events"


def union_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files of the latest catalog snapshot as one table, aligned by column name."""
    lines = raw_zone.filter_latest_snapshots(
        inputs.source_lines(spark, data_dir), [schemas.CATALOG]
    )
    records = CsvLines.from_numbered_lines(lines).records(schemas.PROPERTIES)
    return records.drop("snapshot_id", "source_type")


UNION_PARTS_SQL = f"WITH {sql.CSV} SELECT * FROM file_properties"


def rest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed page's fetch outcome under the timeout and retry policy."""
    return feed.fetch_outcomes(inputs.feed_responses(spark, data_dir))


REST_SOURCE_SQL = f"""WITH {sql.FEED}
SELECT snapshot_id, page_id, attempt IS NOT NULL AS ok, coalesce(attempt, 3) AS attempts,
       [0, 1, 3, 7][coalesce(attempt, 4)] AS wait_seconds, len(elements) AS record_count
FROM (SELECT DISTINCT snapshot_id, page_id FROM feed_responses)
LEFT JOIN accepted USING (snapshot_id, page_id)"""


def enrichment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed's accepted records as one JSON snapshot per run, and read them back."""
    raw = inputs.new_workspace(spark).raw
    feed.land_feed(inputs.feed_responses(spark, data_dir), raw.folder)
    return feed.read_feed(spark, raw.folder)


ENRICHMENT_INGEST_SQL = f"WITH {sql.FEED} SELECT * FROM feed_records"


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each snapshot by size and content hash, and flag whether it changed."""
    return versions.dataset_fingerprints(inputs.source_lines(spark, data_dir))


DATASET_FINGERPRINT_SQL = """
WITH versions AS (
    SELECT source_type, snapshot_id, count(*) AS line_count,
           CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes,
           CAST(sum(CAST('0x' || md5(line)[:15] AS BIGINT)) AS VARCHAR) AS fingerprint
    FROM source_lines GROUP BY ALL)
SELECT *, row(line_count, size_bytes, fingerprint) IS DISTINCT FROM
          lag(row(line_count, size_bytes, fingerprint))
              OVER (PARTITION BY source_type ORDER BY snapshot_id) AS changed
FROM versions"""


def table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the cleaned event and visitor feature table versions by content fingerprint."""
    tables = {
        "events_cleaned": inputs.cleaned_events(spark, data_dir),
        "user_features": features.visitor_features_from_clicks(
            inputs.clicks(spark, data_dir)
        ),
    }
    fingerprints = {name: versions.table_fingerprint(df) for name, df in tables.items()}
    return union_with_label("table_name", fingerprints)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events added and removed between the last two clickstream snapshots."""
    lines = inputs.source_lines(spark, data_dir)
    snapshot_ids = raw_zone.snapshot_ids(lines).get(schemas.CLICKSTREAM, [])[-2:]
    snapshot_lines = lines.filter(
        raw_zone.in_snapshots({schemas.CLICKSTREAM: snapshot_ids})
    )
    records = CsvLines.from_numbered_lines(snapshot_lines).records(schemas.EVENTS)
    old_id, new_id = [None, None, *snapshot_ids][-2:]
    return versions.snapshot_diff(
        records.drop("source_type", "file_name"), old_id, new_id
    )


SNAPSHOT_DIFF_SQL = f"""WITH {sql.CSV}
SELECT timestamp, visitorid, event, itemid, transactionid,
       count(*) FILTER (age = 2) AS old_copies, count(*) FILTER (age = 1) AS new_copies
FROM records WHERE source_type = 'clickstream' GROUP BY ALL HAVING old_copies <> new_copies"""

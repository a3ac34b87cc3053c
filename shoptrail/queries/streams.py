"""Streaming queries that process all available input and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.feature_store.online import get_initial_load_rows
from shoptrail.feature_store.views import ITEM_VIEW, VISITOR_VIEW
from shoptrail.queries import inputs
from shoptrail.queries import sql_parts as sql
from shoptrail.session import ROCKSDB_STATE_SETTINGS, Settings, estimate_partitions
from shoptrail.sources.scratch import new_folder
from shoptrail.sources.tables import read_input, stream_input
from shoptrail.streaming import clicks, serving
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.snapshots import SnapshotLoad


def _state_settings(table: DataFrame) -> Settings:
    """Derive the state partition count from the input size, since a stream cannot adjust it."""
    return {
        "spark.sql.shuffle.partitions": str(estimate_partitions(table)),
        **ROCKSDB_STATE_SETTINGS,
    }


def _catch_up(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    settings = _state_settings(read_input(job.spark, data_dir, table))
    return job.catch_up(stream_input(job.spark, data_dir, table), settings)


def materialize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming feature rows into the online item table."""
    job = serving.OnlineFeaturesJob(spark, new_folder(spark, "stream"), ITEM_VIEW)
    return _catch_up(job, data_dir, "item_feature_log")


MATERIALIZE_STREAM_SQL = """
SELECT itemid, event_timestamp, total_views, total_purchases, unique_visitors,
       CAST(cart_conversion AS FLOAT) AS cart_conversion,
       CAST(purchase_conversion AS FLOAT) AS purchase_conversion
FROM item_feature_log
QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY event_timestamp DESC) = 1"""


def stream_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed CSV files into typed tables and count accepted and rejected rows per file."""
    workspace = inputs.new_workspace(spark)
    workspace.raw.land_lines(inputs.source_lines(spark, data_dir))
    job = SnapshotLoad(workspace.raw, f"{workspace.root}/loaded")
    return job.catch_up(job.landed_files())


STREAM_SNAPSHOT_LOAD_SQL = f"""WITH {sql.CSV}
SELECT snapshot_id, source_type, file_name, count(*) FILTER (is_record) AS record_count,
       count(*) FILTER (NOT is_record AND line_no > 1 AND line <> '') AS rejected_count
FROM csv_lines GROUP BY ALL"""


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the clickstream continuously."""
    job = clicks.CleanEventsJob(spark, new_folder(spark, "stream"))
    return _catch_up(job, data_dir, "click_log")


STREAM_CLEAN_EVENTS_SQL = f"WITH {sql.CLEANED} SELECT * FROM cleaned"


def stream_item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catalog's change stream to the current item attribute table."""
    job = serving.ItemAttributesJob(spark, new_folder(spark, "stream"))
    return _catch_up(job, data_dir, "property_log")


STREAM_ITEM_ATTRIBUTES_SQL = f"WITH {sql.ATTRIBUTES} SELECT * FROM attributes"


def stream_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update item demand features from the cleaned event stream."""
    cleaning_job = clicks.CleanEventsJob(spark, new_folder(spark, "stream"))
    _catch_up(cleaning_job, data_dir, "click_log")
    job = clicks.ItemDemandJob(spark, new_folder(spark, "stream"))
    return job.catch_up(
        cleaning_job.follow(), _state_settings(inputs.clicks(spark, data_dir))
    )


STREAM_ITEM_FEATURES_SQL = (
    f"WITH {sql.CLEANED}, {sql.FEATURES} SELECT * FROM item_totals"
)


def stream_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event, funnel and unique visitor counts over hourly event-time windows."""
    job = clicks.HourlyActivityJob(spark, new_folder(spark, "stream"))
    return _catch_up(job, data_dir, "click_log")


STREAM_ACTIVITY_WINDOWS_SQL = f"""
SELECT date_trunc('hour', {sql.TIME}) AS window_start, count(*) AS event_count,
       {sql.funnel("views", "carts", "transactions")}, count(DISTINCT visitorid) AS unique_visitors
FROM (SELECT DISTINCT * FROM click_log) WHERE window_start IS NOT NULL GROUP BY window_start"""


def stream_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the clickstream continuously and maintain running totals."""
    job = clicks.QualityChecksJob(
        spark, new_folder(spark, "stream"), inputs.END_OF_TRAFFIC
    )
    return _catch_up(job, data_dir, "click_log")


STREAM_QUALITY_LEDGER_SQL = f"""
SELECT check_name, {sql.status("observed", "severity")} AS status, observed
FROM ({sql.click_checks("click_log")}
    UNION ALL SELECT 'future_timestamps', 'WARN',
           count(*) FILTER ({sql.TIME} > TIMESTAMP '2025-07-01') FROM click_log)"""


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the clickstream by visitor and compute funnel counts per session."""
    job = clicks.VisitorSessionsJob(spark, new_folder(spark, "stream"))
    return _catch_up(job, data_dir, "click_log")


STREAM_VISITOR_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, {sql.TIME} AS moment,
           timestamp - lag(timestamp) OVER (PARTITION BY visitorid ORDER BY timestamp) AS gap
    FROM (SELECT DISTINCT * FROM click_log) WHERE visitorid IS NOT NULL AND moment IS NOT NULL),
visits AS (
    SELECT *, count(*) FILTER (gap > 1800000)
                  OVER (PARTITION BY visitorid ORDER BY timestamp) AS visit_no
    FROM gaps)
SELECT visitorid, min(moment) AS session_start, max(moment) AS session_end,
       count(*) AS event_count, {sql.funnel("views", "carts", "transactions")}
FROM visits GROUP BY visitorid, visit_no"""


def stream_request_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming requests with online visitor features and model scores."""
    view = VISITOR_VIEW.only("total_views", "cart_rate")
    online_rows = get_initial_load_rows(
        view, read_input(spark, data_dir, "visitor_feature_log"), inputs.AS_OF
    )
    model = inputs.serving_model(spark, data_dir)
    job = serving.RequestServingJob(
        spark, new_folder(spark, "stream"), view, online_rows, model
    )
    return job.catch_up(stream_input(spark, data_dir, "lookup_requests"))


STREAM_REQUEST_SERVING_SQL = f"""WITH {sql.VISITOR_EMBEDDINGS}
SELECT request_id, total_views, CAST(cart_rate AS FLOAT) AS cart_rate,
       list_inner_product(taste, factors) AS score
FROM lookup_requests LEFT JOIN {sql.online("visitor_feature_log", "visitorid")} USING (visitorid)
LEFT JOIN tastes USING (visitorid) LEFT JOIN item_factors USING (itemid)"""

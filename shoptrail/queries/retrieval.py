"""Queries for feature store materialization and retrieval."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.feature_store import drift, retrieval, views
from shoptrail.feature_store.online import OnlineTable, get_initial_load_rows
from shoptrail.feature_store.views import ITEM_VIEW, VISITOR_VIEW
from shoptrail.operators.profiling import union_with_label
from shoptrail.queries import inputs
from shoptrail.queries import sql_parts as sql
from shoptrail.queries.features import USER_FEATURES_SQL, user_features
from shoptrail.sources.scratch import new_folder
from shoptrail.sources.tables import read_input

EARLIER_LOAD = datetime(2025, 6, 1, 3)

_VISITOR_VIEW_COLUMNS = """visitorid, event_timestamp, total_events, total_views, total_carts,
       total_transactions, unique_items_viewed, CAST(cart_rate AS FLOAT) AS cart_rate,
       CAST(purchase_rate AS FLOAT) AS purchase_rate, session_days"""
_ANSWER_COLUMNS = """request_id, u.event_timestamp AS user_stamp,
       u.total_events AS user_total_events, u.total_views AS user_total_views,
       u.total_carts AS user_total_carts, u.total_transactions AS user_total_transactions,
       u.unique_items_viewed AS user_unique_items_viewed,
       CAST(u.cart_rate AS FLOAT) AS user_cart_rate,
       CAST(u.purchase_rate AS FLOAT) AS user_purchase_rate, u.session_days AS user_session_days,
       i.event_timestamp AS item_stamp, i.total_views AS item_total_views,
       i.total_purchases AS item_total_purchases, i.unique_visitors AS item_unique_visitors,
       CAST(i.cart_conversion AS FLOAT) AS item_cart_conversion,
       CAST(i.purchase_conversion AS FLOAT) AS item_purchase_conversion"""


def _feature_logs(spark: SparkSession, data_dir: str) -> retrieval.ViewRows:
    return [
        (VISITOR_VIEW, read_input(spark, data_dir, "visitor_feature_log")),
        (ITEM_VIEW, read_input(spark, data_dir, "item_feature_log")),
    ]


def stamp_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily run time to the visitor features as their event timestamp."""
    return views.with_event_timestamp(user_features(spark, data_dir), inputs.AS_OF)


STAMP_FEATURES_SQL = f"""
SELECT *, TIMESTAMP '2025-07-01 03:00:00' AS event_timestamp FROM ({USER_FEATURES_SQL})"""


def feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the visitor feature log onto its feature view's schema."""
    return VISITOR_VIEW.project(read_input(spark, data_dir, "visitor_feature_log"))


FEATURE_VIEW_SQL = f"SELECT {_VISITOR_VIEW_COLUMNS} FROM visitor_feature_log"


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally materialize the online visitor table in two runs, a month apart."""
    feature_log = read_input(spark, data_dir, "visitor_feature_log")
    table = OnlineTable(spark, new_folder(spark, "online"), VISITOR_VIEW)
    for as_of in (EARLIER_LOAD, inputs.AS_OF):
        table.materialize(feature_log, as_of)
    return table.read()


MATERIALIZE_FEATURES_SQL = f"""
SELECT {_VISITOR_VIEW_COLUMNS},
       IF(event_timestamp <= TIMESTAMP '2025-06-02 03:00:00', 1, 2) AS run_no
FROM {sql.online("visitor_feature_log", "visitorid", "2025-05-02 03:00:00")}"""


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the online visitor and item features for each request."""
    logs = _feature_logs(spark, data_dir)
    online_rows = [
        (view, get_initial_load_rows(view, log, inputs.AS_OF)) for view, log in logs
    ]
    features = retrieval.lookup_features(inputs.requests(spark, data_dir), online_rows)
    return features.drop("visitorid", "itemid", views.TIMESTAMP_COLUMN)


LOOKUP_FEATURES_SQL = f"""
SELECT {_ANSWER_COLUMNS} FROM lookup_requests
LEFT JOIN {sql.online("visitor_feature_log", "visitorid")} u USING (visitorid)
LEFT JOIN {sql.online("item_feature_log", "itemid")} i USING (itemid)"""


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the latest features as of its timestamp, within a 30-day TTL."""
    requests = inputs.requests(spark, data_dir)
    features = retrieval.point_in_time_join(requests, _feature_logs(spark, data_dir))
    return features.drop("visitorid", "itemid", views.TIMESTAMP_COLUMN)


def _point_in_time_rows_sql(log_table: str, entity: str) -> str:
    return f"""(
    SELECT request_id, f.* FROM lookup_requests r JOIN {log_table} f ON f.{entity} = r.{entity}
     AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 720 HOUR AND r.event_timestamp
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY f.event_timestamp DESC) = 1)"""


POINT_IN_TIME_JOIN_SQL = f"""
SELECT {_ANSWER_COLUMNS} FROM lookup_requests
LEFT JOIN {_point_in_time_rows_sql("visitor_feature_log", "visitorid")} u USING (request_id)
LEFT JOIN {_point_in_time_rows_sql("item_feature_log", "itemid")} i USING (request_id)"""


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with fresh, expired or missing features per feature view and day."""
    requests = inputs.requests(spark, data_dir)
    reports = {
        view.name: retrieval.feature_freshness(requests, view, log)
        for view, log in _feature_logs(spark, data_dir)
    }
    return union_with_label("view_name", reports)


FEATURE_FRESHNESS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{view_name}' AS view_name, date, count(*) AS request_count,
       count(*) FILTER (micros <= 720 * 3600000000) AS fresh_count,
       count(micros) - fresh_count AS expired_count, count(*) - count(micros) AS missing_count,
       avg(micros) FILTER (micros <= 720 * 3600000000) / 3600000000 AS mean_age_hours
FROM (SELECT CAST(r.event_timestamp AS DATE) AS date,
             epoch_us(r.event_timestamp) - epoch_us(f.event_timestamp) AS micros
      FROM lookup_requests r ASOF LEFT JOIN {log_table} f
          ON r.{entity} = f.{entity} AND r.event_timestamp >= f.event_timestamp)
WHERE date IS NOT NULL GROUP BY date"""
    for view_name, log_table, entity in [
        ("user_features", "visitor_feature_log", "visitorid"),
        ("item_features", "item_feature_log", "itemid"),
    ]
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each served feature's distribution drift over the last month."""
    return drift.feature_drift(
        _feature_logs(spark, data_dir), EARLIER_LOAD, inputs.AS_OF
    )


def _drift_sql(view: views.FeatureView, log_table: str, feature: str) -> str:
    return f"""(
WITH served AS (
    SELECT is_new, IF(isfinite(CAST({feature} AS DOUBLE)), {feature}, NULL) AS value
    FROM {log_table}, (VALUES (false, TIMESTAMP '{EARLIER_LOAD}'), (true, TIMESTAMP '{inputs.AS_OF}'))
         AS moments (is_new, moment)
    WHERE event_timestamp BETWEEN moment - INTERVAL 720 HOUR AND moment
    QUALIFY row_number() OVER (PARTITION BY is_new, {view.entity}
                               ORDER BY event_timestamp DESC) = 1),
gaps AS (
    SELECT count_if(is_new) OVER (ORDER BY value) / nullif(count_if(is_new) OVER (), 0)
           - count_if(NOT is_new) OVER (ORDER BY value) / nullif(count_if(NOT is_new) OVER (), 0)
           AS gap
    FROM served WHERE value IS NOT NULL)
SELECT '{view.name}' AS view_name, '{feature}' AS feature,
       count(value) FILTER (NOT is_new) AS old_count, count(value) FILTER (is_new) AS new_count,
       count(*) FILTER (NOT is_new) - old_count AS old_missing,
       count(*) FILTER (is_new) - new_count AS new_missing,
       avg(value) FILTER (NOT is_new) AS old_mean, avg(value) FILTER (is_new) AS new_mean,
       (SELECT max(abs(gap)) FROM gaps) AS distance
FROM served)"""


FEATURE_DRIFT_SQL = " UNION ALL ".join(
    _drift_sql(view, log_table, feature)
    for view, log_table in [
        (VISITOR_VIEW, "visitor_feature_log"),
        (ITEM_VIEW, "item_feature_log"),
    ]
    for feature in view.features.names
)

"""Queries that build the feature tables and their history."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import catalog, coviews, features, ratings
from shoptrail.queries import inputs
from shoptrail.queries import sql_parts as sql
from shoptrail.sources import feed
from shoptrail.sources.scratch import materialize


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active visitor's activity totals, time span and conversion rates."""
    return features.visitor_features_from_clicks(inputs.clicks(spark, data_dir))


USER_FEATURES_SQL = f"WITH {sql.CLEANED}, {sql.FEATURES} SELECT * FROM visitor_totals"


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's demand and conversion rates and join its current attributes."""
    attributes = catalog.item_attributes(inputs.properties(spark, data_dir))
    return features.item_features(inputs.item_activity(spark, data_dir), attributes)


ITEM_FEATURES_SQL = f"""WITH {sql.CLEANED}, {sql.FEATURES}, {sql.ATTRIBUTES}
SELECT * FROM item_totals LEFT JOIN attributes USING (itemid)"""


def item_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each item's demand totals with popularity and sentiment from the latest feed."""
    demand = features.item_demand(inputs.item_activity(spark, data_dir))
    records = materialize(feed.feed_records(inputs.feed_responses(spark, data_dir)))
    item_totals = demand.select("itemid", "total_views", "total_purchases")
    return features.enrich_items(item_totals, feed.latest_item_signals(records))


ITEM_ENRICHMENT_SQL = f"""WITH {sql.CLEANED}, {sql.FEATURES}, {sql.FEED},
signals AS (
    SELECT * FROM feed_records WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_records)
    QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY page_id DESC, record_no DESC) = 1)
SELECT itemid, total_views, total_purchases, view_count AS feed_view_count,
       popularity_score, avg_sentiment
FROM item_totals LEFT JOIN signals USING (itemid)"""


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one implicit rating per visitor and item."""
    return ratings.ratings_from_clicks(inputs.clicks(spark, data_dir))


IMPLICIT_RATINGS_SQL = f"WITH {sql.CLEANED} SELECT * FROM interactions"


def top_item_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each visitor's views of each of the 50 most viewed items."""
    matrix = coviews.view_matrix(inputs.item_activity(spark, data_dir))
    return coviews.top_item_views(matrix)


TOP_ITEM_VIEWS_SQL = f"WITH {sql.CLEANED}, {sql.FEATURES} SELECT * FROM top_views"


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often pairs of the 50 most viewed items are viewed by the same visitor."""
    matrix = coviews.view_matrix(inputs.item_activity(spark, data_dir))
    return coviews.item_cooccurrence(matrix)


ITEM_COOCCURRENCE_SQL = f"WITH {sql.CLEANED}, {sql.FEATURES} SELECT * FROM top_pairs"


def _history_sql(key: str, aggregates: str) -> str:
    return f"""WITH {sql.CLEANED},
stamps AS (
    SELECT DISTINCT {key}, CAST(date + 1 AS TIMESTAMP) AS event_timestamp FROM cleaned)
SELECT {key}, event_timestamp, {aggregates}
FROM stamps JOIN cleaned USING ({key}) WHERE datetime < event_timestamp
GROUP BY {key}, event_timestamp"""


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each visitor's features as of the end of every day they were active."""
    return features.visitor_feature_history(inputs.cleaned_events(spark, data_dir))


FEATURE_HISTORY_SQL = _history_sql(
    "visitorid",
    f"""count(event) AS total_events,
       {sql.funnel("total_views", "total_carts", "total_transactions")},
       count(DISTINCT itemid) AS unique_items_viewed, {sql.rate_per_view("total_carts")} AS cart_rate,
       {sql.rate_per_view("total_transactions")} AS purchase_rate,
       date_sub('day', min(datetime), max(datetime)) AS session_days""",
)


def item_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each item's features as of the end of every day it had events."""
    return features.item_feature_history(inputs.cleaned_events(spark, data_dir))


ITEM_FEATURE_HISTORY_SQL = _history_sql(
    "itemid",
    f"""{sql.funnel("total_views", "total_carts", "total_purchases")},
       count(DISTINCT visitorid) AS unique_visitors,
       {sql.rate_per_view("total_carts")} AS cart_conversion,
       {sql.rate_per_view("total_purchases")} AS purchase_conversion""",
)

"""Queries that clean the clickstream and transform the catalog."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.events import TRANSACTION, event_weight
from shoptrail.operators import catalog, cleaning, sampling, taxonomy
from shoptrail.queries import inputs
from shoptrail.queries import sql_parts as sql
from shoptrail.sources.scratch import new_folder


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates and single-event visitors, add calendar columns, and log what was dropped."""
    path = new_folder(spark, "events_cleaned")
    cleaned, _ = cleaning.write_clean_events(inputs.clicks(spark, data_dir), path)
    return cleaned


CLEAN_EVENTS_SQL = f"WITH {sql.CLEANED} SELECT * FROM cleaned"


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw events."""
    return cleaning.deduplicate_events(inputs.clicks(spark, data_dir))


DEDUP_EVENTS_SQL = "SELECT DISTINCT * FROM click_log"


def active_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct events of visitors who have at least two, preserving the schema."""
    return cleaning.filter_active_events(inputs.clicks(spark, data_dir))


ACTIVE_USER_EVENTS_SQL = f"WITH {sql.CLEANED} SELECT * FROM active"


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add UTC datetime, date, hour and weekday columns to the raw events."""
    return cleaning.with_time_features(inputs.clicks(spark, data_dir))


TIME_FEATURES_SQL = f"""
SELECT *, {sql.TIME} AS datetime, CAST(datetime AS DATE) AS date,
       CAST(hour(datetime) AS INTEGER) AS hour, dayname(datetime) AS day_of_week
FROM click_log"""


def fill_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null transaction IDs in the raw events with -1."""
    return cleaning.fill_transaction_id(inputs.clicks(spark, data_dir))


FILL_TRANSACTION_ID_SQL = """
SELECT * REPLACE (coalesce(transactionid, -1) AS transactionid) FROM click_log"""


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transaction events with their transaction IDs."""
    return cleaning.filter_by_event_type(
        inputs.clicks(spark, data_dir), TRANSACTION
    ).drop("event")


FILTER_EVENT_TYPE_SQL = (
    "SELECT * EXCLUDE (event) FROM click_log WHERE event = 'transaction'"
)


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 0/1 view, cart and transaction indicator columns to the raw events."""
    return cleaning.with_event_flags(inputs.clicks(spark, data_dir))


EVENT_FLAGS_SQL = """
SELECT *, IF(event = 'view', 1, 0) AS is_view, IF(event = 'addtocart', 1, 0) AS is_cart,
       IF(event = 'transaction', 1, 0) AS is_transaction
FROM click_log"""


def event_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an implicit feedback weight to each raw event based on its type."""
    return inputs.clicks(spark, data_dir).withColumn("weight", event_weight())


EVENT_WEIGHTS_SQL = f"SELECT *, {sql.WEIGHT} AS weight FROM click_log"


def cap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200,000 earliest cleaned events as a deterministic sample for trial runs."""
    active_events = cleaning.filter_active_events(inputs.clicks(spark, data_dir))
    return cleaning.fill_transaction_id(sampling.earliest_events(active_events))


CAP_EVENTS_SQL = f"""WITH {sql.CLEANED}
SELECT * REPLACE (coalesce(transactionid, -1) AS transactionid)
FROM (SELECT * FROM active ORDER BY ALL NULLS LAST LIMIT 200000)"""


def latest_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to the latest value of each item property."""
    return catalog.latest_properties(inputs.properties(spark, data_dir))


LATEST_PROPERTY_SQL = f"WITH {sql.ATTRIBUTES} SELECT * FROM newest"


def filter_key_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the change log to category, availability and price token records."""
    return catalog.key_properties(inputs.properties(spark, data_dir))


FILTER_KEY_PROPERTIES_SQL = """
SELECT * FROM property_log
WHERE itemid IS NOT NULL AND property IN ('categoryid', 'available', '790')"""


def pivot_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the key properties into columns, keeping items whose latest values are all null."""
    return catalog.pivot_properties(inputs.properties(spark, data_dir))


PIVOT_PROPERTIES_SQL = f"""WITH {sql.ATTRIBUTES}
SELECT * FROM (SELECT DISTINCT itemid FROM ({FILTER_KEY_PROPERTIES_SQL}))
LEFT JOIN attributes USING (itemid)"""


def clean_item_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item with its current category, availability and price token."""
    return catalog.item_attributes(inputs.properties(spark, data_dir))


CLEAN_ITEM_PROPERTIES_SQL = f"WITH {sql.ATTRIBUTES} SELECT * FROM attributes"


def property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the change log into SCD Type 2 validity intervals for each item property."""
    return catalog.property_history(inputs.properties(spark, data_dir))


PROPERTY_HISTORY_SQL = """
WITH states AS (
    SELECT itemid, property, timestamp, max(value) AS value FROM property_log
    WHERE itemid IS NOT NULL AND property IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT * FROM states WINDOW earlier AS (PARTITION BY itemid, property ORDER BY timestamp)
    QUALIFY row_number() OVER earlier = 1 OR value IS DISTINCT FROM lag(value) OVER earlier)
SELECT itemid, property, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY itemid, property ORDER BY timestamp) AS valid_to, value
FROM changes"""


def events_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned event to its item's attributes as of the event time."""
    clicks = inputs.clicks(spark, data_dir)
    property_log = inputs.properties(spark, data_dir)
    events = cleaning.fill_transaction_id(cleaning.filter_active_events(clicks))
    return catalog.with_attributes_at_event_time(events, property_log, profile=clicks)


EVENTS_WITH_ATTRIBUTES_SQL = f"""WITH {sql.CLEANED},
states AS (SELECT itemid, property, timestamp, max(value) AS value FROM property_log GROUP BY ALL)
SELECT e.timestamp, e.visitorid, e.event, e.itemid, e.transactionid,
       c.value AS categoryid, a.value AS available, p.value AS property_790
FROM cleaned e
ASOF LEFT JOIN (FROM states WHERE property = 'categoryid') c
    ON e.itemid = c.itemid AND e.timestamp >= c.timestamp
ASOF LEFT JOIN (FROM states WHERE property = 'available') a
    ON e.itemid = a.itemid AND e.timestamp >= a.timestamp
ASOF LEFT JOIN (FROM states WHERE property = '790') p
    ON e.itemid = p.itemid AND e.timestamp >= p.timestamp"""

_WALKS = """
parents AS (
    SELECT categoryid, min(parentid) AS parent FROM category_tree
    WHERE categoryid IS NOT NULL GROUP BY categoryid),
walks AS (
    SELECT categoryid, [categoryid] AS trail, parent FROM parents
    UNION ALL
    SELECT w.categoryid, [p.categoryid] || w.trail, p.parent
    FROM walks w JOIN parents p ON p.categoryid = w.parent
    WHERE NOT list_contains(w.trail, w.parent))"""


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each category's root, depth and path, and flag cycles and orphans."""
    return taxonomy.category_paths(inputs.categories(spark, data_dir))


CATEGORY_PATHS_SQL = f"""WITH RECURSIVE {_WALKS}
SELECT categoryid,
       CASE WHEN parent IS NULL THEN 'ok' WHEN list_contains(trail, parent) THEN 'cycle'
            ELSE 'orphan' END AS status,
       IF(parent IS NULL, trail[1], NULL) AS root_id,
       IF(parent IS NULL, CAST(len(trail) - 1 AS INTEGER), NULL) AS depth,
       IF(parent IS NULL, array_to_string(trail, '/'), NULL) AS path
FROM walks QUALIFY row_number() OVER (PARTITION BY categoryid ORDER BY len(trail) DESC) = 1"""


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item, funnel and unique visitor counts per category, including descendants."""
    activity = inputs.item_activity(spark, data_dir)
    attributes = catalog.item_attributes(inputs.properties(spark, data_dir))
    return taxonomy.category_rollup(
        activity, attributes, inputs.categories(spark, data_dir)
    )


CATEGORY_ROLLUP_SQL = f"""WITH RECURSIVE {_WALKS}, {sql.CLEANED}, {sql.ATTRIBUTES},
covered AS (
    SELECT trail[1] AS categoryid, itemid
    FROM walks JOIN attributes ON attributes.categoryid = CAST(walks.categoryid AS VARCHAR))
SELECT categoryid, count(DISTINCT itemid) AS item_count,
       {sql.funnel("total_views", "total_carts", "total_purchases")},
       count(DISTINCT visitorid) AS unique_visitors
FROM parents LEFT JOIN covered USING (categoryid) LEFT JOIN cleaned USING (itemid)
GROUP BY categoryid"""

"""Queries that compute exact and sketch-based traffic metrics."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import conversion, exploration, popularity, sketches
from shoptrail.operators.activity import pair_activity
from shoptrail.queries import inputs
from shoptrail.queries import sql_parts as sql
from shoptrail.sources.scratch import new_folder
from shoptrail.sources.tables import replace_json_records


def _events_per_sql(column: str) -> str:
    return f"""WITH {sql.CLEANED}
SELECT {column}, count(*) AS event_count FROM cleaned WHERE {column} IS NOT NULL GROUP BY ALL"""


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned events by type."""
    return exploration.event_distribution(inputs.cleaned_events(spark, data_dir))


EVENT_DISTRIBUTION_SQL = _events_per_sql("event")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned events by date."""
    return exploration.daily_activity(inputs.cleaned_events(spark, data_dir))


DAILY_ACTIVITY_SQL = _events_per_sql("date")


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned events by hour of the day."""
    return exploration.hourly_activity(inputs.cleaned_events(spark, data_dir))


HOURLY_ACTIVITY_SQL = _events_per_sql("hour")


def long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all viewed items by view count in the cleaned events."""
    return popularity.long_tail(inputs.cleaned_events(spark, data_dir))


LONG_TAIL_SQL = f"""WITH {sql.CLEANED}
SELECT itemid, count(*) AS view_count,
       row_number() OVER (ORDER BY count(*) DESC, itemid) - 1 AS rank
FROM cleaned WHERE event = 'view' AND itemid IS NOT NULL GROUP BY itemid"""


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most viewed items in the cleaned events."""
    return popularity.top_items(inputs.cleaned_events(spark, data_dir))


TOP_ITEMS_SQL = f"WITH {sql.CLEANED}, {sql.FEATURES} SELECT * FROM top_items"


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned events at each funnel stage: view, cart and transaction."""
    return exploration.conversion_funnel(inputs.cleaned_events(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""WITH {sql.CLEANED}
SELECT stage_no, stage, count(event) AS event_count
FROM (VALUES (1, 'view'), (2, 'addtocart'), (3, 'transaction')) AS stages(stage_no, stage)
LEFT JOIN cleaned ON event = stage GROUP BY ALL"""


def conversion_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's item count per funnel stage and mean time to cart and purchase."""
    return conversion.conversion_velocity(inputs.clicks(spark, data_dir))


CONVERSION_VELOCITY_SQL = f"""WITH {sql.CLEANED},
viewed AS (
    SELECT *, min(timestamp) FILTER (event = 'view') OVER (PARTITION BY visitorid, itemid) AS v
    FROM cleaned WHERE datetime IS NOT NULL AND itemid IS NOT NULL),
carted AS (
    SELECT *, min(timestamp) FILTER (event = 'addtocart' AND timestamp >= v)
                  OVER (PARTITION BY visitorid, itemid) AS c
    FROM viewed WHERE v IS NOT NULL),
chains AS (
    SELECT visitorid, itemid, v, c,
           min(timestamp) FILTER (event = 'transaction' AND timestamp >= c) AS b
    FROM carted GROUP BY ALL)
SELECT visitorid, count(*) AS items_viewed, count(c) AS items_carted, count(b) AS items_bought,
       avg(c - v) / 1000 AS mean_seconds_to_cart, avg(b - v) / 1000 AS mean_seconds_to_purchase
FROM chains GROUP BY visitorid"""


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each item by its raw view count, normalized by the maximum across items."""
    return popularity.item_popularity(inputs.clicks(spark, data_dir))


ITEM_POPULARITY_SQL = f"""WITH {sql.RAW_VIEWS}
SELECT *, {sql.rounded("view_count / max(view_count) OVER ()")} AS popularity_score
FROM raw_views"""


def popularity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write popularity scores for the 5,000 lowest item IDs as JSON records."""
    feed = popularity.popularity_feed(inputs.clicks(spark, data_dir))
    return replace_json_records(feed, new_folder(spark, "popularity_feed"))


POPULARITY_FEED_SQL = f"{ITEM_POPULARITY_SQL} ORDER BY itemid LIMIT 5000"


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per day and over the trailing 30 days."""
    return sketches.daily_reach(inputs.clicks(spark, data_dir))


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's distinct visitors from the raw clickstream."""
    return sketches.item_reach(inputs.clicks(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 most viewed items, with each count's error at most 0.02% of total views."""
    return sketches.top_items(inputs.clicks(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of visitor activity and item demand."""
    return sketches.feature_quantiles(
        pair_activity(inputs.cleaned_events(spark, data_dir))
    )

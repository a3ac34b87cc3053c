"""Funnel progression and time to conversion, from item view to cart to purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, TRANSACTION, VIEW
from shoptrail.functions.times import valid_ms
from shoptrail.operators.activity import VISITOR_ITEM_KEY, drop_single_event_visitors
from shoptrail.operators.cleaning import filter_by_event_type
from shoptrail.operators.skew import skew_join


def _get_event_times(clicks: DataFrame, event_type: str) -> DataFrame:
    event_times = filter_by_event_type(clicks, event_type).select(
        *VISITOR_ITEM_KEY, valid_ms().alias("at")
    )
    return event_times.filter(
        F.isnotnull("visitorid") & F.isnotnull("itemid") & F.isnotnull("at")
    )


def _advance_funnel_step(previous_step: DataFrame, event_times: DataFrame) -> DataFrame:
    """Return the visitor-item pairs that reach the next funnel step.

    ``reached_at`` becomes the earliest event time at or after the previous step.
    """
    return (
        skew_join(
            event_times.distinct(), previous_step, VISITOR_ITEM_KEY, profile=event_times
        )
        .filter(F.col("at") >= F.col("reached_at"))
        .groupBy(VISITOR_ITEM_KEY)
        .agg(F.min("viewed_at").alias("viewed_at"), F.min("at").alias("reached_at"))
    )


def conversion_velocity(clicks: DataFrame) -> DataFrame:
    """Compute each active visitor's item counts per funnel step and mean seconds since the view.

    An item's funnel is its first view, the first cart from then on and the first purchase from
    that cart on. Each step takes a minimum, so duplicate raw clicks do not affect the result.
    """
    viewed = (
        _get_event_times(clicks, VIEW)
        .groupBy(VISITOR_ITEM_KEY)
        .agg(F.min("at").alias("viewed_at"))
    )
    carted = _advance_funnel_step(
        viewed.withColumn("reached_at", F.col("viewed_at")),
        _get_event_times(clicks, CART),
    )
    purchased = _advance_funnel_step(carted, _get_event_times(clicks, TRANSACTION))

    def get_time_since_view(step: DataFrame, output_col: str) -> DataFrame:
        return step.select(
            "visitorid", (F.col("reached_at") - F.col("viewed_at")).alias(output_col)
        )

    return (
        drop_single_event_visitors(viewed, clicks)
        .unionByName(get_time_since_view(carted, "to_cart"), allowMissingColumns=True)
        .unionByName(
            get_time_since_view(purchased, "to_purchase"), allowMissingColumns=True
        )
        .groupBy("visitorid")
        .agg(
            F.count("viewed_at").alias("items_viewed"),
            F.count("to_cart").alias("items_carted"),
            F.count("to_purchase").alias("items_bought"),
            (F.avg("to_cart") / 1000).alias("mean_seconds_to_cart"),
            (F.avg("to_purchase") / 1000).alias("mean_seconds_to_purchase"),
        )
    )

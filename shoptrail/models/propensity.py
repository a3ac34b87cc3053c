"""Purchase propensity model based on point-in-time visitor features."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import times
from shoptrail.functions.events import TRANSACTION
from shoptrail.operators.cleaning import filter_by_event_type
from shoptrail.operators.features import (
    VISITOR_FUNNEL_COLUMNS,
    visitor_features_from_clicks,
)
from shoptrail.sources.scratch import materialize

HORIZON = timedelta(days=30)
# L2 penalty, measured in examples: it stabilizes fits on small samples and has little effect on
# large ones.
PRIOR_STRENGTH = 20.0


def build_features_as_of(clicks: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute ``total_events`` and the model ``inputs`` for visitors active before the cutoff."""
    prior_clicks = clicks.filter(times.valid_ms() < times.epoch_ms(cutoff))
    idle_seconds = times.seconds_between(
        F.col("last_event"), times.time_literal(cutoff)
    )
    feature_cols = [
        "total_events",
        *VISITOR_FUNNEL_COLUMNS,
        "unique_items_viewed",
        "session_days",
    ]
    # Log-transform the features so that crawler counts do not dominate the fit.
    inputs = F.array(
        *map(F.log1p, [*feature_cols, idle_seconds.cast("double") / 86_400])
    )
    features = visitor_features_from_clicks(prior_clicks)
    return features.select("visitorid", "total_events", inputs.alias("inputs"))


def build_labelled_examples(
    clicks: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Add a ``label`` to ``build_features_as_of``: 1 for a purchase in [cutoff, cutoff + horizon)."""
    start_ms = times.epoch_ms(cutoff)
    end_ms = times.epoch_ms(cutoff + horizon)
    in_horizon = F.col("timestamp").between(start_ms, end_ms - 1)
    purchases = filter_by_event_type(clicks, TRANSACTION).filter(in_horizon)
    buyers = purchases.select("visitorid", F.lit(1.0).alias("label")).distinct()
    return (
        build_features_as_of(clicks, cutoff)
        .join(buyers, "visitorid", "left")
        .fillna(0.0, "label")
    )


def purchase_propensity(
    clicks: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Predict each visitor's ``probability`` of purchasing within the horizon after the cutoff.

    A logistic regression is trained on the last complete horizon before the cutoff, so later
    events cannot leak in. If the labels have only one class, everyone gets the smoothed base rate.
    """
    examples = materialize(build_labelled_examples(clicks, cutoff - horizon, horizon))
    n_examples, n_buyers = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    visitors = build_features_as_of(clicks, cutoff)
    if n_buyers in (0, n_examples):
        return visitors.drop("inputs").withColumn(
            "probability", F.lit((n_buyers + 1) / (n_examples + 2))
        )

    estimator = LogisticRegression(regParam=PRIOR_STRENGTH / n_examples, tol=1e-4)
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.col("inputs")))
    )
    terms = (
        F.col("inputs")[i] * weight
        for i, weight in enumerate(model.coefficients.tolist())
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return visitors.select(
        "visitorid", "total_events", probability.alias("probability")
    )

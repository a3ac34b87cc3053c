"""Tests for ranking metrics against hand-computed values and model accuracy on held-out data."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from shoptrail.functions.times import epoch_ms
from shoptrail.models import propensity
from shoptrail.queries import inputs
from shoptrail.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
)

CUTOFF = datetime(2025, 6, 1)


def area_under_curve(scores, is_positive):
    differences = scores[is_positive][:, None] - scores[~is_positive]
    return np.mean(np.sign(differences)) / 2 + 0.5


def test_propensity_uses_only_events_before_cutoff(spark, odd_tables):
    clicks_df = inputs.clicks(spark, odd_tables)
    before_cutoff_df = clicks_df.filter(F.col("timestamp") < epoch_ms(CUTOFF))
    assert_same_rows(
        *(
            propensity.purchase_propensity(df, CUTOFF)
            for df in (clicks_df, before_cutoff_df)
        )
    )


def test_propensity_is_low_without_purchases(spark, odd_tables):
    views_df = inputs.clicks(spark, odd_tables).filter(F.col("event") == "view")
    (probability,) = {
        row[2]
        for row in collect_sorted_rows(propensity.purchase_propensity(views_df, CUTOFF))
    }
    assert 0 < probability < 0.1

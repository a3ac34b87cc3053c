"""Skew handling preserves results and spreads hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import skew
from shoptrail.operators.features import visitor_features_from_clicks
from shoptrail.operators.ordering import with_row_index
from shoptrail.operators.timelines import as_of_join, validity_intervals
from shoptrail.session import session_settings
from tests.support import assert_same_rows, create_df, collect_sorted_rows

FIXED_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def random_log(rng, count):
    keys = [1, 1, 1, 2, 3, None]
    values = ["a", "a", "a", "b", None]
    return [
        (rng.choice(keys), rng.choice([None, *range(60)]), rng.choice(values))
        for _ in range(count)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large_scale_plans, how):
    keys = [1] * 60 + [4] * 20 + [None] * 20 + [2, 3]
    facts = create_df(
        spark, [(key, n // 2) for n, key in enumerate(keys)], "key long, n long"
    )
    lookup = create_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, label string"
    )
    assert_same_rows(
        skew.skew_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        skew.skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_hot_key_count_is_bounded_by_partition_count(spark, large_scale_plans):
    df = spark.range(10_000).select((F.col("id") % 500).alias("key"))
    assert skew.find_hot_keys(df, ["key"]).count() == skew.SHARDS_PER_PARTITION * 8
    assert skew.find_hot_keys(spark.range(1_000), ["id"]) is None


@pytest.mark.parametrize("key", ["1L", "CAST(NULL AS LONG)"])
@pytest.mark.parametrize("time", ["id", "7L"])
def test_single_hot_key_is_spread_across_partitions(
    spark, large_scale_plans, key, time
):
    probes = spark.range(20_000).selectExpr(
        "id", f"if(id > 0, {key}, 0) AS key", f"{time} AS time"
    )
    log = create_df(spark, [(1, 0, "a")], "key long, time long, value string")
    with session_settings(spark, FIXED_PARTITIONS):
        assert (
            largest_partition_share(
                skew.skew_join(probes, log.drop("time"), ["key"], "left")
            )
            < 0.3
        )
        assert largest_partition_share(as_of_join(probes, log, ["key"], "time")) < 0.3


@pytest.mark.parametrize("seed", range(3))
def test_sharded_as_of_join_matches_brute_force_lookup(spark, large_scale_plans, seed):
    rng = random.Random(seed)
    log = random_log(rng, 20 * 4**seed)
    probes = [(n, key, time) for n, (key, time, _) in enumerate(random_log(rng, 200))]

    def get_value_as_of(key, time):
        updates = (row[1:] for row in log if None not in (*row, time) and row[0] == key)
        return max(
            (update for update in updates if update[0] <= time), default=(0, None)
        )[1]

    joined = as_of_join(
        create_df(spark, probes, "n long, key long, time long"),
        create_df(spark, log, "key long, time long, value string"),
        ["key"],
        "time",
    )
    assert_same_rows(
        joined, [(n, key, time, get_value_as_of(key, time)) for n, key, time in probes]
    )


def test_validity_intervals_merge_equal_values_across_shards(spark, large_scale_plans):
    log = [(1, time, None if 300 <= time < 700 else "a") for time in range(1_000)]
    changes = create_df(spark, [*log, (2, 5, "b")], "key long, time long, value string")
    assert collect_sorted_rows(
        validity_intervals(changes, ["key"], "time", "value")
    ) == [
        (1, 0, 300, "a"),
        (1, 300, 700, None),
        (1, 700, None, "a"),
        (2, 5, None, "b"),
    ]


def test_row_index_is_contiguous_across_partitions(spark):
    with session_settings(spark, FIXED_PARTITIONS):
        indexed_df = with_row_index(spark.range(5_000), "position", F.desc("id"))
    assert collect_sorted_rows(indexed_df) == [(n, 4_999 - n) for n in range(5_000)]


@pytest.mark.parametrize("crawled", [0, 2_000])
def test_visitor_feature_partitions_scale_with_click_volume(
    spark, monkeypatch, crawled
):
    clicks = spark.range(6_000).selectExpr(
        "id % 5000 AS timestamp",
        f"if(id < {crawled}, -1, nullif(id % 1000, 7)) AS visitorid",
        "'view' AS event",
        "nullif(id % 625, 3) AS itemid",
        "CAST(NULL AS LONG) AS transactionid",
    )
    unsharded_df = visitor_features_from_clicks(clicks)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SHARD", 100)
    sharded_df = visitor_features_from_clicks(clicks)
    assert_same_rows(sharded_df, unsharded_df)
    assert largest_partition_share(sharded_df) < 0.07

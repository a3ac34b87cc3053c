"""Tests for co-view neighbours on crawler-heavy data against a dense matrix product."""

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.models import neighbours
from shoptrail.sources.scratch import materialize
from tests.support import assert_same_rows, measure_peak_memory_mb


@pytest.fixture(autouse=True)
def small_crawlers(monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_CRAWLER_ITEMS", 50)


def build_views_with_crawlers(spark, n_items):
    """Return a view matrix of 100 crawlers and 200 regular visitors as (dense array, DataFrame)."""
    rng = np.random.default_rng(n_items)
    dense = rng.integers(0, 4, (300, n_items))
    dense[100:] *= rng.random((200, n_items)) < 6 / n_items
    visitors, items = np.nonzero(dense)
    entries = pa.table(
        {"visitorid": visitors, "itemid": items, "views": dense[visitors, items]}
    )
    return dense, materialize(spark.createDataFrame(entries))


def test_neighbour_counts_include_all_crawlers(spark):
    dense, matrix_df = build_views_with_crawlers(spark, 150)
    expected = []
    for item, counts in enumerate((dense.T @ dense).tolist()):
        top_k = sorted(
            (-count, neighbour)
            for neighbour, count in enumerate(counts)
            if neighbour != item
        )[:10]
        expected += [
            (item, rank, neighbour, -neg_count)
            for rank, (neg_count, neighbour) in enumerate(top_k, 1)
        ]
    assert_same_rows(neighbours.coview_neighbours(matrix_df), expected)


@pytest.mark.parametrize(("kept_dense", "growth"), [(512, 2.1), (10, 4.4)])
def test_shuffle_growth_is_bounded_when_catalog_doubles(
    spark, monkeypatch, kept_dense, growth
):
    monkeypatch.setattr(neighbours, "MAX_CRAWLERS", kept_dense)
    monkeypatch.setattr(neighbours, "PRODUCTS_PER_TILE", 20_000)

    def count_shuffled_values(n_items):
        tiles = neighbours.CoviewTiles(build_views_with_crawlers(spark, n_items)[1])
        return tiles.sent_cells().count() + tiles.sent_profiles().count() * len(
            tiles.crawlers
        )

    assert count_shuffled_values(400) <= growth * count_shuffled_values(200)


def test_count_tile_does_not_hold_all_products_in_memory():
    ones = np.ones(2_000, np.int64)
    visitor_views = {"visitorid": ones, "itemid": range(2_000), "views": ones}
    entries = pa.table({**visitor_views, "side": ones - 1, "is_shard": ones == 0})
    profiles = pa.schema(
        {"itemid": pa.int64(), "profile": pa.list_(pa.int64())}
    ).empty_table()
    batches = []
    assert (
        measure_peak_memory_mb(
            lambda: batches.extend(neighbours._count_tile(entries, profiles, 0, 1))
        )
        < 10
    )
    assert np.vstack(batches).tolist() == [
        [item, int(item == 0), 1, 0] for item in range(2_000)
    ]


def generate_neighbour_counts():
    """Yield 100 batches, each pairing 20,000 items with one neighbour whose count equals its id."""
    for neighbour in range(1, 101):
        yield np.column_stack(
            np.broadcast_arrays(-np.arange(20_000), neighbour, neighbour, 0)
        )


def test_partitioning_tile_counts_avoids_full_copy():
    results, hot_items = [], np.empty(0, np.int64)
    assert (
        measure_peak_memory_mb(
            lambda: results.append(
                neighbours._partition_tile_counts(
                    generate_neighbour_counts(), hot_items, 7
                )
            )
        )
        < 64
    )
    assert (
        sum(chunk.as_buffer().size for chunk in results[0]["counts"]) == 2_000_000 * 32
    )


def test_neighbour_lists_are_merged_in_item_batches():
    results = []
    packed_counts = neighbours._partition_tile_counts(
        generate_neighbour_counts(), np.empty(0, np.int64), 1
    )
    assert (
        measure_peak_memory_mb(
            lambda: results.append(neighbours._merged(packed_counts, 2))
        )
        < 1.5 * 64
    )
    expected = [
        (-item, neighbour, neighbour, 0)
        for item in range(20_000)
        for neighbour in (99, 100)
    ]
    assert_same_rows(results[0], expected)


def test_top_k_limit_applies_per_item_across_tiles(spark):
    counts_df = neighbours.CoviewTiles(
        build_views_with_crawlers(spark, 150)[1]
    ).best_counts(3)
    assert max(size for _, size in counts_df.groupBy("itemid").count().collect()) == 3

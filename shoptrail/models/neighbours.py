"""Item-to-item recommendations from co-views over the whole catalog, with no training step.

Co-view counts form the Gram matrix M^T M of the view matrix. Items are partitioned into slices, and
each pair of slices defines a tile. A tile receives only those two slices of each basket and keeps
only each item's top neighbours, so the full set of pairs is never materialized as rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.blocks import random_vectors, run_starts, to_arrays, to_matrix
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.operators.activity import VISITOR_ITEM_KEY
from shoptrail.operators.matching import find_top_k_matches
from shoptrail.operators.ordering import top_k_per_key
from shoptrail.operators.skew import explode_salts, salt_column, skew_join
from shoptrail.schemas import LONG, table
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize

NEIGHBOURS = 10
# A crawler is a visitor who exceeds both this item count and this fraction of the catalog. Storing
# its views densely saves work without changing counts. Crawlers beyond MAX_CRAWLERS use the tiles.
MIN_CRAWLER_ITEMS = 2_000
MIN_CRAWLER_SHARE = 1 / 32
MAX_CRAWLERS = 512
PRODUCTS_PER_TILE = 4_000_000
MAX_TASKS = 100_000
_PAIRS_PER_STEP = 4_096
_PRODUCTS_PER_STEP = 32_768
_COUNTS_PER_STEP = 131_072
_COUNTS = table(itemid=LONG, neighbour_id=LONG, from_baskets=LONG, from_crawlers=LONG)
_PARCELS = "task int, counts binary"


def coview_neighbours(matrix: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return each item's exact top ``k`` co-viewed neighbours from a materialized view matrix.

    A crawler that views the whole catalog would pair every item with every other. To avoid this,
    each item gets a ``profile`` vector of crawler views, and the crawler contribution to a count is
    the inner product of two profiles. A neighbour either shares a regular visitor with the item or
    is in the top ``k`` by that inner product alone, since otherwise those ``k`` would outrank it.
    """
    tiles = CoviewTiles(matrix)
    counts = tiles.best_counts(k)
    if tiles.crawlers:
        counts = counts.union(
            _top_crawler_neighbours(tiles.profiles, len(tiles.crawlers), k)
        )
    total = (F.sum("from_baskets") + F.max("from_crawlers")).alias("co_view_count")
    totals = counts.groupBy("itemid", "neighbour_id").agg(total)
    ranked = top_k_per_key(totals, "itemid", "co_view_count", "neighbour_id", k)
    return ranked.select("itemid", "rank", "neighbour_id", "co_view_count")


class CoviewTiles:
    """A view matrix partitioned into tiles of about ``PRODUCTS_PER_TILE`` multiplications each.

    A hot item that would overload its row of tiles is salted by visitor across several slices,
    and its partial counts are summed afterwards. There are fewer hot items than slices.
    """

    def __init__(self, matrix: DataFrame):
        sizes = matrix.groupBy("visitorid").agg(F.count("*").alias("size"))
        large_baskets = sizes.filter(F.col("size") > MIN_CRAWLER_ITEMS).orderBy(
            F.desc("size"), "visitorid"
        )
        items = materialize(
            matrix.groupBy("itemid").agg(F.count("*").alias("visitors"))
        )
        totals = sizes.agg(sum_or_zero("size"), sum_or_zero(F.pow("size", 2)))
        top_baskets, (n_cells, n_products), n_items = run_concurrently(
            matrix.sparkSession,
            [lambda: large_baskets.take(MAX_CRAWLERS), totals.first, items.count],
        )
        crawlers = {
            key: size for key, size in top_baskets if size > MIN_CRAWLER_SHARE * n_items
        }
        n_products -= sum(size**2 for size in crawlers.values())
        self.crawlers = sorted(crawlers)
        parallelism = matrix.sparkSession.sparkContext.defaultParallelism
        self._n_slices = max(
            math.ceil(math.sqrt(2 * max(parallelism, n_products / PRODUCTS_PER_TILE))),
            math.ceil(n_items * len(crawlers) / PRODUCTS_PER_TILE),
        )
        avg_fanout = max(n_products, 1) / max(n_cells - sum(crawlers.values()), 1)
        n_shards = F.ceil(
            F.col("visitors") * (avg_fanout / self._n_slices / PRODUCTS_PER_TILE)
        )
        self._hot = items.select("itemid", n_shards.alias("shards")).filter(
            "shards > 1"
        )
        is_crawler = F.col("visitorid").isin(self.crawlers)
        self._cells = matrix.filter(~is_crawler)
        self.profiles = materialize(
            _build_crawler_profiles(matrix.filter(is_crawler), self.crawlers)
        )

    def sent_cells(self) -> DataFrame:
        """Replicate each matrix cell once per slice in which its visitor has an item."""
        cells = self._sliced(self._cells, salt_column(["visitorid"], F.col("shards")))
        visitor_slices = cells.groupBy("visitorid").agg(
            F.collect_set("slice").alias("slices")
        )
        joined = skew_join(cells, visitor_slices, ["visitorid"], profile=self._cells)
        replicated = joined.withColumn("other", F.explode("slices"))
        side = F.signum(F.col("slice") - F.col("other")).cast("int").alias("side")
        is_shard = (F.col("shards") > 1).alias("is_shard")
        return replicated.select(_tile_id(), side, *VISITOR_ITEM_KEY, "views", is_shard)

    def sent_profiles(self) -> DataFrame:
        """Replicate each crawler profile to every tile that covers one of its item's slices."""
        sliced = self._sliced(self.profiles, explode_salts(F.col("shards")))
        replicated = sliced.withColumn("other", explode_salts(F.lit(self._n_slices)))
        return replicated.select(_tile_id(), "itemid", "profile")

    def best_counts(self, k: int) -> DataFrame:
        """Return the top ``k`` counts per item, or per item and task for salted items.

        Every tile in an item's slice yields a partial list. These are shuffled in packed form and
        merged in one pass.
        """
        width = len(self.crawlers)
        n_tiles = self._n_slices * (self._n_slices + 1) // 2
        n_tasks = min(n_tiles, MAX_TASKS)
        cells, profiles = (
            df.repartitionById(n_tasks, "tile").groupBy("tile")
            for df in (self.sent_cells(), self.sent_profiles())
        )

        def count_coviews(cells: pa.Table, profiles: pa.Table) -> pa.Table:
            hot_ids = cells["itemid"].filter(cells["is_shard"]).unique().to_numpy()
            return _partition_tile_counts(
                _count_tile(cells, profiles, width, k), hot_ids, n_tasks
            )

        packed_counts = cells.cogroup(profiles).applyInArrow(count_coviews, _PARCELS)
        by_task = packed_counts.repartitionById(n_tasks, "task").groupBy("task")
        return by_task.applyInArrow(lambda group: _merged(group, k), _COUNTS)

    def _sliced(self, rows: DataFrame, shard: Column) -> DataFrame:
        with_shard_counts = rows.join(F.broadcast(self._hot), "itemid", "left").fillna(
            1, ["shards"]
        )
        salted = with_shard_counts.withColumn("shard", shard)
        return salted.withColumn(
            "slice", salt_column(["itemid", "shard"], self._n_slices)
        )


def _tile_id() -> Column:
    low = F.least("slice", "other")
    high = F.greatest("slice", "other")
    return (F.shiftright(high * (high + 1), 1) + low).alias("tile")


def _build_crawler_profiles(cells: DataFrame, crawlers: list[int]) -> DataFrame:
    """Build a dense vector of per-crawler view counts for each item viewed by a crawler."""

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["entries"].flatten()
            rows = batch["entries"].value_parent_indices()
            dense = np.zeros((len(batch), len(crawlers)), np.int64)
            columns = np.searchsorted(crawlers, entries.field("visitorid"))
            dense[rows, columns] = entries.field("views")
            yield pa.record_batch(
                {"itemid": batch["itemid"], "profile": to_arrays(dense)}
            )

    entries = F.collect_list(F.struct("visitorid", "views")).alias("entries")
    sparse_profiles = cells.groupBy("itemid").agg(entries)
    return sparse_profiles.mapInArrow(densify, "itemid long, profile array<long>")


def _count_tile(
    cells: pa.Table, profiles: pa.Table, width: int, k: int
) -> Iterator[np.ndarray]:
    """Yield a tile's co-view counts as ``_COUNTS`` rows, one batch of items at a time."""
    ids = np.sort(cells["itemid"].unique())
    item_idx = pc.index_in(cells["itemid"], pa.array(ids)).to_numpy()
    is_shard = np.zeros(len(ids), bool)
    is_shard[item_idx] = cells["is_shard"].to_numpy()
    profiles = profiles.filter(np.isin(profiles["itemid"], ids))
    dense = np.zeros((len(ids), width), np.int64)
    dense[np.searchsorted(ids, profiles["itemid"])] = to_matrix(
        profiles["profile"], width
    )

    for rows, cols, sums in _compute_gram_tile(cells, item_idx):
        crawler_sums = np.zeros_like(sums)
        for start in range(0, len(rows), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            crawler_sums[chunk] = np.einsum(
                "pw,pw->p", dense[rows[chunk]], dense[cols[chunk]]
            )
        mask = (
            _top_k_mask(rows, sums + crawler_sums, k) | is_shard[rows] | is_shard[cols]
        )
        yield np.column_stack(
            [ids[rows[mask]], ids[cols[mask]], sums[mask], crawler_sums[mask]]
        )


def _compute_gram_tile(
    cells: pa.Table, item_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a tile's off-diagonal M^T M entries as (rows, cols, values), in batches of whole rows.

    Each entry is paired with the opposite side of its basket, or its own side in a diagonal tile.
    """
    if not cells:
        return
    views = cells["views"].to_numpy()
    side = cells["side"].to_numpy()
    base_key = (
        3 * pc.index_in(cells["visitorid"], cells["visitorid"].unique()).to_numpy() + 1
    )
    sizes = np.bincount(base_key + side, minlength=base_key.max() + 2)
    ends = np.cumsum(sizes)
    by_key = np.argsort(base_key + side)
    by_item = np.argsort(item_idx)
    item_starts = run_starts(item_idx[by_item])
    batch_ids = (
        np.cumsum(sizes[base_key - side][by_item])[item_starts] // _PRODUCTS_PER_STEP
    )
    for entries in np.split(by_item, item_starts[run_starts(batch_ids)[1:]]):
        join_key = base_key[entries] - side[entries]
        counts = sizes[join_key]
        left = np.repeat(entries, counts)
        right = by_key[
            np.arange(len(left)) + np.repeat(ends[join_key] - np.cumsum(counts), counts)
        ]
        left, right = left[left != right], right[left != right]
        rows, cols = item_idx[left], item_idx[right]
        pair_idx, sums = _sums_by_pair(rows, cols, views[left] * views[right])
        yield rows[pair_idx], cols[pair_idx], sums


def _sums_by_pair(
    rows: np.ndarray, cols: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an input index and the sum of values for each distinct (row, col), sorted by pair.

    Row and column indices must fit in 32 bits.
    """
    pair_keys = rows.astype(np.int64) << 32 | cols
    order = np.argsort(pair_keys)
    starts = run_starts(pair_keys[order])
    return order[starts], np.add.reduceat(values[order], starts)


def _top_k_mask(rows: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Flag the top ``k`` counts per row. ``rows`` must be ascending; ties keep input order."""
    starts = run_starts(rows)
    rank = np.arange(len(rows)) - np.repeat(starts, np.diff(starts, append=len(rows)))
    mask = np.zeros(len(rows), bool)
    mask[np.lexsort((-counts, rows))] = rank < k
    return mask


def _partition_tile_counts(
    batches: Iterator[np.ndarray], hot_ids: np.ndarray, n_tasks: int
) -> pa.Table:
    """Partition a tile's counts across tasks by item, or by neighbour for hot items."""
    packed = []
    buffer = [np.empty((0, len(_COUNTS)), np.int64)]
    n_buffered = 0
    for counts in batches:
        if n_buffered >= _COUNTS_PER_STEP:
            packed.append(_partition_count_batch(np.vstack(buffer), hot_ids, n_tasks))
            buffer, n_buffered = [], 0
        buffer.append(counts)
        n_buffered += len(counts)
    return pa.concat_tables(
        [*packed, _partition_count_batch(np.vstack(buffer), hot_ids, n_tasks)]
    )


def _partition_count_batch(
    counts: np.ndarray, hot_ids: np.ndarray, n_tasks: int
) -> pa.Table:
    """Pack counts into one payload per task. This makes several copies, so keep batches small."""
    keys = np.where(np.isin(counts[:, 0], hot_ids), counts[:, 1], counts[:, 0])
    task_ids = np.int32((random_vectors(keys, 1)[:, 0] + 0.5) * n_tasks) % n_tasks
    order = np.argsort(task_ids, kind="stable")
    starts = run_starts(task_ids[order])
    payloads = (counts[rows].T.tobytes() for rows in np.split(order, starts)[1:])
    return pa.table(
        {"task": task_ids[order[starts]], "counts": pa.array(payloads, pa.binary())}
    )


def _merged(packed_counts: pa.Table, k: int) -> pa.Table:
    """Merge packed counts into the top ``k`` per item, batching items to keep the sorts small."""
    parts = (
        np.frombuffer(payload.as_buffer(), np.int64)
        for payload in packed_counts["counts"]
    )
    counts = np.hstack([part.reshape(len(_COUNTS), -1) for part in parts])
    items = pa.array(counts[0]).dictionary_encode()
    n_batches = min(math.ceil(len(items) / _COUNTS_PER_STEP), len(items.dictionary))
    batch_ids = items.indices.to_numpy() % n_batches
    return pa.concat_tables(
        _merge_top_k(counts.compress(batch_ids == i, axis=1), k)
        for i in range(n_batches)
    )


def _merge_top_k(counts: np.ndarray, k: int) -> pa.Table:
    """Sum the partial counts of salted pairs and return the top ``k`` counts per item."""
    items, neighbours, sums, crawler_sums = counts
    rows, cols = (
        pc.index_in(ids, pc.unique(ids).sort()).to_numpy()
        for ids in map(pa.array, (items, neighbours))
    )
    pair_idx, sums = _sums_by_pair(rows, cols, sums)
    mask = _top_k_mask(rows[pair_idx], sums + crawler_sums[pair_idx], k)
    top_idx = pair_idx[mask]
    return pa.table(
        [items[top_idx], neighbours[top_idx], sums[mask], crawler_sums[top_idx]],
        _COUNTS.names,
    )


def _top_crawler_neighbours(profiles: DataFrame, width: int, k: int) -> DataFrame:
    """Find each item's top neighbours by crawler profile alone. Products are exact below 2^53."""
    vectors = profiles.select("itemid", F.col("profile").cast("array<double>"))
    # Among items with identical profiles, only the first k other than the query item can match.
    row_number = F.row_number().over(Window.partitionBy("profile").orderBy("itemid"))
    candidates = materialize(
        vectors.withColumn("place", row_number).filter(F.col("place") <= k + 1)
    )
    self_pairs = candidates.select("itemid", F.col("itemid").alias("neighbour_id"))
    matches = find_top_k_matches(
        vectors, candidates.drop("place"), self_pairs, width, k
    ).filter("score > 0")
    return matches.select("query_id", "match_id", F.lit(0), F.col("score").cast("long"))


def coview_candidates(ratings: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Score the neighbours of each visitor's rated items by sum(rating * co-view count)."""
    joined = skew_join(ratings, neighbours.drop("rank"), ["itemid"])
    score = F.sum(F.col("implicit_rating") * F.col("co_view_count")).alias("score")
    return joined.groupBy("visitorid", F.col("neighbour_id").alias("itemid")).agg(score)


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Remove candidate items that the visitor has already seen."""
    return candidates.join(seen, VISITOR_ITEM_KEY, "left_anti")


def coview_recommendations(
    ratings: DataFrame, neighbours: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the top ``k`` unrated candidates for each visitor."""
    unseen = exclude_seen(coview_candidates(ratings, neighbours), ratings)
    ranked = top_k_per_key(unseen, "visitorid", "score", "itemid", k)
    return ranked.select("visitorid", "rank", "itemid", "score")

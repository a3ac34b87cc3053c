"""Top-k maximum inner product search, without materializing the query-candidate cross join.

Candidates are bucketed into bands of similar norm, and large bands are clustered by direction. The
highest-norm candidates, up to a size limit, are broadcast and searched first. This gives each query
a score threshold, and the query is then shuffled only to groups whose upper bound reaches it. Most
groups are pruned when norms are long-tailed, as in a factor model, or the vectors form clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.blocks import run_starts, to_matrix, normalize_rows
from shoptrail.functions.directions import (
    SAMPLES_PER_CENTROID,
    fit_centroids,
    nearest_centroid,
)
from shoptrail.functions.vectors import norm, aggregate_elementwise
from shoptrail.operators.block_search import (
    BOUND_TOLERANCE,
    MATCH_SCHEMA,
    QUERIES_PER_STEP,
    CandidateBlock,
    GroupBounds,
)
from shoptrail.operators.ordering import top_k_per_key
from shoptrail.operators.skew import explode_salts, salt_column, skew_join
from shoptrail.session import estimate_partitions
from shoptrail.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
# A search stores bounds per query and slab, so memory also grows with the number of small vectors.
MAX_BROADCAST_CANDIDATES = 160_000
CANDIDATES_PER_TASK = 100_000
QUERIES_PER_TASK = 25_000
# With four bands per halving of the norm, the range of a double allows about 8,400 bands.
BANDS_PER_OCTAVE = 4
_ZERO_BAND = 10_000
# Maximum number of centroids across all bands. They are fitted on a bounded sample.
MAX_AXES = 4_096
_MATCHES = "query_id long, rank int, match_id long, score double"
_PLACED = "match_id long, vector array<double>, length double, band long, cosine double"
_ROUTES = "query_id long, vector array<double>, floor double, bands array<long>"


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame,
    width: int,
    k: int,
    recall: float = 1.0,
) -> DataFrame:
    """Return the top ``k`` candidates per query, as query_id, rank, match_id and score.

    ``queries`` and ``candidates`` are (id, vector) with unique ids; ``excluded`` holds distinct
    (query id, candidate id) pairs that are removed before ranking. Ties are broken by smaller id.
    The result is exact when ``recall`` is 1. A lower value searches less and finds roughly that
    fraction of the true top ``k``, but returns the same number of matches, all with exact scores.
    """
    queries = queries.toDF("query_id", "vector")
    candidates = candidates.toDF("match_id", "vector")
    search = _TopKSearch(excluded.toDF("query_id", "match_id"), width, k, recall)
    # A task stores five numbers per candidate in addition to its vector.
    capacity = min(MAX_BROADCAST_BYTES // (8 * (width + 5)), MAX_BROADCAST_CANDIDATES)
    if candidates.count() <= capacity:
        return search.by_broadcast(queries, candidates)

    band = F.coalesce(F.floor(F.log2("length") * -BANDS_PER_OCTAVE), F.lit(_ZERO_BAND))
    banded = materialize(
        candidates.withColumn("length", norm("vector")).withColumn("band", band)
    )
    band_sizes = dict(sorted(banded.groupBy("band").count().collect()))
    cumulative_sizes = np.cumsum(list(band_sizes.values()))
    tail_sizes = {
        band: band_sizes[band]
        for band, total in zip(band_sizes, cumulative_sizes)
        if total > capacity
    }
    cutoff_band = min(tail_sizes)
    head, tail = (
        banded.filter(condition)
        for condition in (F.col("band") < cutoff_band, F.col("band") >= cutoff_band)
    )
    # Fill the remaining broadcast capacity with a sample of the next band, which may be the only one.
    sample_size = int(capacity - cumulative_sizes[-1] + sum(tail_sizes.values()))
    sample = (
        tail.filter(F.col("band") == cutoff_band)
        .sample(sample_size / band_sizes[cutoff_band], seed=0)
        .limit(sample_size)
    )
    initial_matches = materialize(
        search.by_broadcast(queries, head.union(materialize(sample)))
    )
    thresholds = materialize(
        search.open_floors(
            queries, initial_matches, tail.agg(F.max("length")).first()[0]
        )
    )
    if thresholds.isEmpty():
        return initial_matches

    tail, bands, bounds = _split_by_direction(tail, tail_sizes, width)
    routes = materialize(
        search.routes(queries, thresholds, bands["band"].to_numpy(), bounds)
    )
    if routes.isEmpty():
        return initial_matches

    routed_ids = routes.select("query_id")
    matches = search.by_band(routes, tail, bands)
    matches = matches.unionByName(
        initial_matches.join(routed_ids, "query_id", "left_semi")
    )
    # A sampled candidate can match twice. Taking the top 2k first drops most rows before any shuffle.
    matches = (
        top_k_per_key(matches, "query_id", "score", "match_id", 2 * k)
        .drop("rank")
        .distinct()
    )
    reranked = top_k_per_key(matches, "query_id", "score", "match_id", k).select(
        initial_matches.columns
    )
    return reranked.unionByName(
        initial_matches.join(routed_ids, "query_id", "left_anti")
    )


def _split_by_direction(
    banded: DataFrame, band_sizes: dict[int, int], width: int
) -> tuple[DataFrame, pa.Table, GroupBounds]:
    """Split large bands by direction; return the reassigned candidates, band stats and bounds."""
    cluster_size = max(
        CANDIDATES_PER_TASK // 2, sum(band_sizes.values()) // MAX_AXES + 1
    )
    cluster_counts = {
        band: size // cluster_size
        for band, size in band_sizes.items()
        if size >= 2 * cluster_size
    }
    fraction = min(1.0, SAMPLES_PER_CENTROID / cluster_size)
    sample = (
        banded.filter(F.col("band").isin(list(cluster_counts)))
        .sample(fraction, seed=0)
        .toArrow()
    )
    sampled_bands = sample["band"].to_numpy()
    sampled_vectors = to_matrix(sample["vector"], width)
    # A zero centroid imposes no directional bound.
    centroids = dict.fromkeys(band_sizes, np.zeros((1, width)))
    for band in np.unique(sampled_bands).tolist():
        centroids[band] = fit_centroids(
            sampled_vectors[sampled_bands == band], cluster_counts[band]
        )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band in batch["band"].unique().to_pylist():
                rows = batch.filter(batch["band"].to_numpy() == band).drop_columns(
                    "band"
                )
                directions = normalize_rows(to_matrix(rows["vector"], width))
                cluster_ids = nearest_centroid(directions, centroids[band])
                cosines = np.einsum(
                    "vw,vw->v", directions, centroids[band][cluster_ids]
                )
                rows = rows.append_column(
                    "band", pa.array(band * MAX_AXES + cluster_ids)
                )
                yield rows.append_column("cosine", pa.array(cosines))

    clustered = materialize(banded.mapInArrow(assign_clusters, _PLACED))
    band_stats = clustered.groupBy("band").agg(
        F.count("*").alias("size"),
        F.max("length").alias("longest"),
        F.min("cosine").alias("cosine"),
        aggregate_elementwise("min(vector[{}])", width).alias("lows"),
        aggregate_elementwise("max(vector[{}])", width).alias("highs"),
    )
    bands = band_stats.toArrow().sort_by("band")
    cluster_keys = (divmod(band, MAX_AXES) for band in bands["band"].to_pylist())
    bounding_box = (to_matrix(bands[column], width) for column in ("lows", "highs"))
    bounding_cone = (
        np.array([centroids[band][cluster_id] for band, cluster_id in cluster_keys]),
        bands["cosine"].to_numpy(),
    )
    return (
        clustered,
        bands,
        GroupBounds(bands["longest"].to_numpy(), *bounding_box, *bounding_cone),
    )


def _build_task_grid(query_bands: DataFrame, bands: pa.Table) -> tuple[DataFrame, int]:
    """Return each queried band's grid (``rows``, ``cols``, ``first`` task id) and the task count."""
    sizes = (
        query_bands.groupBy("band")
        .count()
        .toArrow()
        .join(bands.select(["band", "size"]), "band")
    )
    rows = np.ceil(sizes["count"].to_numpy() / QUERIES_PER_TASK).astype(int)
    cols = np.ceil(sizes["size"].to_numpy() / CANDIDATES_PER_TASK).astype(int)
    end_offsets = np.cumsum(rows * cols)
    grid = {
        "band": sizes["band"],
        "rows": rows,
        "cols": cols,
        "first": end_offsets - rows * cols,
    }
    return F.broadcast(query_bands.sparkSession.createDataFrame(pa.table(grid))), int(
        end_offsets[-1]
    )


def _with_excluded(rows: pa.Table) -> pa.Table:
    """Join a task's queries to their ``excluded`` lists, which are the rows with a null vector."""
    exclusions = rows.filter(rows["vector"].is_null())
    queries = rows.drop_columns("excluded").filter(rows["vector"].is_valid())
    indices = pc.index_in(queries["query_id"], exclusions["query_id"].combine_chunks())
    return queries.append_column(
        "excluded", exclusions["excluded"].combine_chunks().take(indices)
    )


@dataclass(frozen=True)
class _TopKSearch:
    """Shared parameters and search stages for one ``find_top_k_matches`` call."""

    excluded: DataFrame
    width: int
    k: int
    recall: float

    def by_broadcast(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Match all queries against candidates that are known to fit the broadcast limit."""
        spark = queries.sparkSession
        width = self.width
        k = self.k
        recall = self.recall
        # Build the index before broadcasting, so each worker holds one copy and no task rebuilds it.
        block = CandidateBlock(candidates.select("match_id", "vector").toArrow(), width)
        broadcast_block = spark.sparkContext.broadcast(block)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from broadcast_block.value.search(
                    pa.Table.from_batches([batch]), k, recall
                )

        # Filtering exclusions to these candidates bounds each query's list. An explicit partition
        # count stops Spark from coalescing these small but expensive partitions. It scales with the
        # query count to bound the data each task sorts and sends to its Python worker.
        min_partitions = math.ceil(queries.count() / QUERIES_PER_TASK)
        num_partitions = max(
            estimate_partitions(queries, self.excluded), min_partitions
        )
        exclusions = (
            self.excluded.join(
                F.broadcast(candidates.select("match_id")), "match_id", "left_semi"
            )
            .repartition(num_partitions, "query_id")
            .groupBy("query_id")
            .agg(F.collect_list("match_id").alias("excluded"))
        )
        return (
            queries.repartition(num_partitions, "query_id")
            .join(exclusions.hint("merge"), "query_id", "left")
            .withColumn("floor", F.lit(-np.inf))
            .mapInArrow(search_partition, _MATCHES)
        )

    def open_floors(
        self, queries: DataFrame, initial_matches: DataFrame, max_norm: float
    ) -> DataFrame:
        """Return queries whose k-th score (``floor``) a candidate of norm ``max_norm`` could reach.

        Only a bound derived from each query's norm is shuffled, not its vector.
        """
        upper_bound = (norm("vector") * max_norm * (1 + BOUND_TOLERANCE)).alias(
            "ceiling"
        )
        kth_matches = initial_matches.filter(F.col("rank") == self.k)
        joined = queries.select("query_id", upper_bound).join(
            kth_matches, "query_id", "left"
        )
        threshold = F.coalesce("score", F.lit(-np.inf))
        return joined.filter(F.col("ceiling") >= threshold).select(
            "query_id", threshold.alias("floor")
        )

    def routes(
        self,
        queries: DataFrame,
        thresholds: DataFrame,
        bands: np.ndarray,
        bounds: GroupBounds,
    ) -> DataFrame:
        """Return one row per query with the ``bands`` whose upper bound reaches its ``floor``.

        Queries with no such band are dropped.
        """
        width = self.width

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.Table.from_batches([batch]).to_batches(
                    QUERIES_PER_STEP
                ):
                    upper_bounds = bounds.ceilings(to_matrix(chunk["vector"], width))
                    query_indices, band_indices = np.nonzero(
                        upper_bounds >= chunk["floor"].to_numpy()[:, None]
                    )
                    offsets = run_starts(query_indices)
                    target_bands = pa.ListArray.from_arrays(
                        np.r_[offsets, len(query_indices)], bands[band_indices]
                    )
                    yield chunk.take(query_indices[offsets]).append_column(
                        "bands", target_bands
                    )

        return queries.join(thresholds, "query_id").mapInArrow(route_queries, _ROUTES)

    def by_band(
        self, routes: DataFrame, candidates: DataFrame, bands: pa.Table
    ) -> DataFrame:
        """Search each band as a grid of tasks, each with a bounded number of queries and candidates.

        Query vectors are replicated per task, so the replicas are shuffled only once. Exclusion
        lists are shuffled as separate rows and joined to their queries inside the task.
        """
        width, k, recall = self.width, self.k, self.recall

        def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
            matches = CandidateBlock(block, width).search(
                _with_excluded(queries), k, recall
            )
            return pa.Table.from_batches(matches, MATCH_SCHEMA)

        query_bands = routes.withColumn("band", F.explode("bands")).drop("bands")
        grid, num_tasks = _build_task_grid(query_bands, bands)
        rows, cols = F.col("rows"), F.col("cols")
        task_id = (
            (F.col("first") + F.col("row") * cols + F.col("col"))
            .cast("int")
            .alias("task")
        )
        salted_candidates = candidates.join(grid, "band").withColumn(
            "col", salt_column(["match_id"], cols)
        )
        exclusions = (
            skew_join(
                self.excluded,
                salted_candidates.select("match_id", "band", "col"),
                ["match_id"],
            )
            .groupBy("query_id", "band", "col")
            .agg(F.collect_list("match_id").alias("excluded"))
            .join(routes.select("query_id", "bands").hint("merge"), "query_id")
            .filter(F.array_contains("bands", F.col("band")))
        )
        task_queries = (
            query_bands.join(grid, "band")
            .withColumn("col", explode_salts(cols))
            .unionByName(exclusions.join(grid, "band"), allowMissingColumns=True)
            .withColumn("row", salt_column(["query_id"], rows))
            .select(task_id, "query_id", "vector", "excluded", "floor")
        )
        task_candidates = salted_candidates.withColumn(
            "row", explode_salts(rows)
        ).select(task_id, "match_id", "vector")
        left, right = (
            df.repartitionById(num_tasks, "task").groupBy("task")
            for df in (task_queries, task_candidates)
        )
        return left.cogroup(right).applyInArrow(search_block, _MATCHES)

"""Per-task NumPy search over a bounded block of candidates, used by ``find_top_k_matches``."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoptrail.functions.blocks import in_steps, run_starts, to_matrix, normalize_rows
from shoptrail.functions.directions import fit_centroids, nearest_centroid

QUERIES_PER_STEP = 1_024
# End offsets of the buckets that hold the largest-norm vectors, regardless of direction.
HEAD_BUCKET_SIZES = (128, 256, 512, 1_024)
VECTORS_PER_CENTROID = 256
MAX_BUCKET_SIZE = 1_024
CALIBRATION_QUERIES = 256
PAIRS_PER_STEP = 8_192
COMPONENTS_PER_STEP = 8
# Relative tolerances for rounding error in a bound, and per component in a float32 score.
BOUND_TOLERANCE = 1e-12
ANGLE_TOLERANCE = 1e-6
PREFILTER_TOLERANCE = 2.0**-21
MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "match_id": pa.int64(),
        "score": pa.float64(),
    }
)


class GroupBounds(NamedTuple):
    """The maximum norm, bounding box and bounding cone of each group of vectors.

    A cone is defined by an axis and the minimum cosine similarity of any vector to that axis.
    """

    longest: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    axes: np.ndarray
    cosines: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and group.

        Uses the tighter of two bounds: the product of the norms (Teflioudi, Gemulla and Mykytiuk,
        2015) at the minimum angle to the cone (Ram and Gray, 2012), and the top-scoring box corner.
        """
        return in_steps(
            lambda rows: self._bounds(queries[rows]), len(queries), len(self.longest)
        )

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        norm_bounds = np.outer(np.linalg.norm(queries, axis=1), self.longest)
        axis_cos = normalize_rows(queries) @ self.axes.T
        sin_product = np.sqrt(np.abs((1 - axis_cos**2) * (1 - self.cosines**2)))
        max_cos = np.where(
            axis_cos < self.cosines, axis_cos * self.cosines + sin_product, 1
        )
        cone_bounds = norm_bounds * np.clip(max_cos + ANGLE_TOLERANCE, 0, 1)
        box_bounds = (
            np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T
        )
        return np.minimum(cone_bounds, box_bounds) + norm_bounds * BOUND_TOLERANCE


class _TopKBuffer:
    """The running top ``k`` candidates per query. Empty slots have a score of negative infinity."""

    def __init__(self, n_queries: int, k: int):
        self.ids = np.zeros((n_queries, k), dtype=np.int64)
        self.scores = np.full((n_queries, k), -np.inf)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows = np.unique(rows)
        k = self.ids.shape[1]
        rows = np.concatenate([np.repeat(updated_rows, k), rows])
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids])
        scores = np.concatenate([self.scores[updated_rows].ravel(), scores])
        order = np.lexsort((ids, -scores, rows))
        top_idx = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_idx],
            scores[top_idx],
        )

    def ranked(self, query_ids: pa.Array) -> pa.RecordBatch:
        filled = rows, ranks = np.nonzero(self.scores > -np.inf)
        columns = [
            query_ids.take(rows),
            ranks + 1,
            self.ids[filled],
            self.scores[filled],
        ]
        return pa.record_batch(columns, schema=MATCH_SCHEMA)


class CandidateBlock:
    """Candidate vectors grouped by norm and direction into buckets (slabs) that queries can prune.

    Each bucket is prefiltered in float32. The remaining candidates are rescored in float64 with a
    fixed summation order, so identical vectors tie exactly wherever they are searched.
    """

    def __init__(self, candidates: pa.Table, width: int):
        ids, vectors = candidates["match_id"].to_numpy(), to_matrix(
            candidates["vector"], width
        )
        vectors = np.require(vectors, requirements=["OWNDATA", "WRITEABLE"])
        map_chunks = partial(in_steps, count=len(ids), width=width)
        norms = map_chunks(lambda rows: np.linalg.norm(vectors[rows], axis=1))
        # Break norm ties by fingerprint so that duplicate vectors are adjacent.
        fingerprints = map_chunks(
            lambda rows: (vectors[rows] * np.sqrt(np.arange(2, width + 2))).sum(1)
        )
        order = np.lexsort((ids, fingerprints, -norms))
        _reorder_in_place(vectors, order)
        groups = _assign_groups(vectors, norms[order])
        by_group = np.argsort(groups, kind="stable")
        _reorder_in_place(vectors, by_group)
        order, groups = order[by_group], groups[by_group]
        self._ids, self._vectors = ids[order], vectors
        self._by_id = np.argsort(self._ids)
        self.screened_pairs = 0

        # Duplicate vectors tie for every query, and all vectors tie for a zero query.
        position = np.arange(len(ids))
        is_run_start = map_chunks(
            lambda rows: (vectors[rows] != vectors[position[rows] - 1]).any(axis=1)
        )
        is_run_start |= self._ids < np.roll(self._ids, 1)
        self._earlier_twins = position - np.maximum.accumulate(position * is_run_start)
        self._smaller_ids = np.argsort(self._by_id)

        is_bucket_start = (
            position - np.searchsorted(groups, groups)
        ) % MAX_BUCKET_SIZE == 0
        starts = position[is_bucket_start]
        self._slab_of = np.cumsum(is_bucket_start) - 1
        self._slabs = [slice(*offsets) for offsets in pairwise([*starts, len(ids)])]
        self._means = (
            np.add.reduceat(self._vectors, starts) / np.bincount(self._slab_of)[:, None]
        )
        axes = normalize_rows(self._means)
        cosines = map_chunks(
            lambda rows: np.vecdot(
                normalize_rows(vectors[rows]), axes[self._slab_of[rows]]
            )
        )
        box = (
            ufunc.reduceat(self._vectors, starts) for ufunc in (np.minimum, np.maximum)
        )
        cone = axes, np.minimum.reduceat(cosines, starts)
        self._extents = GroupBounds(norms[order][starts], *box, *cone)

    def search(
        self, queries: pa.Table, k: int, recall: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` matches for each (query_id, vector, excluded, floor) row.

        Excluded IDs must be among the candidates. Scores below ``floor`` may be omitted.
        If ``recall`` is below 1, an evenly spaced sample of queries is searched exactly to
        calibrate how much weight the bucket upper bounds need to reach that recall.
        """
        if not self._slabs or not queries:
            return
        bound_weight = 1.0
        if recall < 1:
            in_sample = (
                np.arange(len(queries)) % -(-len(queries) // CALIBRATION_QUERIES) == 0
            )
            (sample,) = queries.filter(in_sample).combine_chunks().to_batches()
            exact = self._best(sample, k, bound_weight)
            yield exact.ranked(sample["query_id"])
            queries = queries.filter(~in_sample)
            bound_weight = self._trust_for(recall, sample, exact)
        # Batch queries with similar directions together, since they scan the same buckets.
        sorted_queries = queries.take(
            np.argsort(nearest_centroid(self._matrix(queries), self._means))
        )
        for batch in sorted_queries.to_batches(QUERIES_PER_STEP):
            yield self._best(batch, k, bound_weight).ranked(batch["query_id"])

    def _matrix(self, queries: pa.Table | pa.RecordBatch) -> np.ndarray:
        return to_matrix(queries["vector"], self._vectors.shape[1])

    def _trust_for(
        self, recall: float, sample: pa.RecordBatch, exact: _TopKBuffer
    ) -> float:
        """Return the smallest bound weight that guarantees ``recall`` on the sample."""
        queries = self._matrix(sample)
        mean_scores = queries @ self._means.T
        upper_bounds = self._extents.ceilings(queries)
        filled = rows, _ = np.nonzero(exact.scores > -np.inf)
        cells = rows, self._slab_of[self._places(exact.ids[filled])]
        thresholds = np.maximum(exact.scores[:, -1], sample["floor"].to_numpy())[rows]
        gap = thresholds - mean_scores[cells]
        headroom = (upper_bounds - mean_scores)[cells]
        min_weights = np.divide(
            gap, np.maximum(headroom, gap), np.zeros(len(rows)), where=gap > 0
        )
        return np.quantile(min_weights, recall, method="higher") if len(rows) else 1.0

    def _places(self, ids: np.ndarray | pa.Array) -> np.ndarray:
        return self._by_id[np.searchsorted(self._ids, ids, sorter=self._by_id)]

    def _reach(self, queries: np.ndarray, thresholds: np.ndarray) -> int:
        """Return how many leading buckets to scan; later norms are too small for any threshold."""
        norms = np.linalg.norm(queries, axis=1) * (1 + BOUND_TOLERANCE)
        min_norm = np.divide(
            thresholds, norms, np.zeros(len(thresholds)), where=norms > 0
        ).min()
        return np.flatnonzero(self._extents.longest >= min_norm).max(initial=0) + 1

    def _best(self, batch: pa.RecordBatch, k: int, bound_weight: float) -> _TopKBuffer:
        """Find the top ``k`` matches for a batch of queries.

        A ``bound_weight`` of 1 prunes buckets by upper bound (exact); 0 prunes by mean score.
        """
        queries = self._matrix(batch)
        excluded = batch["excluded"]
        excluded_rows = excluded.value_parent_indices().to_numpy()
        excluded_cols = self._places(excluded.flatten())
        # Among candidates guaranteed to tie, only this many of the smallest IDs can be returned.
        tie_limits = k + np.bincount(excluded_rows, minlength=len(queries))
        nonzero = queries.any(axis=1)
        top_k = _TopKBuffer(len(queries), k)

        def get_thresholds() -> np.ndarray:
            return np.maximum(top_k.scores[:, -1], batch["floor"].to_numpy())

        def scan_bucket(bucket: slice, query_mask: np.ndarray) -> None:
            dup_ranks = self._earlier_twins[bucket]
            id_ranks = self._smaller_ids[bucket]
            query_mask = query_mask & (
                np.where(nonzero, dup_ranks.min(), id_ranks.min()) < tie_limits
            )
            if not query_mask.any():
                return
            active = np.flatnonzero(query_mask)
            vectors = self._vectors[bucket]
            self.screened_pairs += len(active) * len(vectors)
            in_bucket = (
                (excluded_cols >= bucket.start)
                & (excluded_cols < bucket.stop)
                & query_mask[excluded_rows]
            )
            excluded_cells = (
                np.searchsorted(active, excluded_rows[in_bucket]),
                excluded_cols[in_bucket] - bucket.start,
            )
            rows, cols = _prefilter_candidates(
                queries[active], vectors, excluded_cells, get_thresholds()[active], k
            )
            rows = active[rows]
            eligible = (
                np.where(nonzero[rows], dup_ranks[cols], id_ranks[cols])
                < tie_limits[rows]
            )
            rows, cols = rows[eligible], cols[eligible]
            top_k.offer(
                rows,
                self._ids[bucket][cols],
                _score_pairs(queries, rows, vectors, cols),
            )

        # Scan the largest norms, then each query's most promising bucket, to raise thresholds early.
        scan_bucket(self._slabs[0], np.ones(len(queries), bool))
        n_buckets = (
            self._reach(queries, get_thresholds())
            if bound_weight == 1
            else len(self._slabs)
        )
        mean_scores = queries @ self._means[:n_buckets].T
        estimates = GroupBounds(
            *(bounds[:n_buckets] for bounds in self._extents)
        ).ceilings(queries)
        estimates -= (1 - bound_weight) * (estimates - mean_scores)
        scan_passes = np.full(estimates.shape, 2, np.int8)
        scan_passes[np.arange(len(queries)), mean_scores.argmax(axis=1)] = 1
        scan_passes[:, 0] = 0
        for scan_pass in (1, 2):
            pending = (scan_passes == scan_pass) & (
                estimates >= get_thresholds()[:, None]
            )
            for i in np.flatnonzero(pending.any(axis=0)):
                scan_bucket(
                    self._slabs[i],
                    pending[:, i] & (estimates[:, i] >= get_thresholds()),
                )
        return top_k


def _reorder_in_place(vectors: np.ndarray, order: np.ndarray) -> None:
    """Reorder rows in place, a few columns at a time, to avoid copying the whole matrix."""
    for start in range(0, vectors.shape[1], COMPONENTS_PER_STEP):
        components = slice(start, start + COMPONENTS_PER_STEP)
        vectors[:, components] = vectors[order, components]


def _assign_groups(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Assign a group to each vector. The input must be sorted by descending norm.

    The head buckets come first; the rest are clustered by direction in power-of-two norm bands.
    """
    groups = np.searchsorted(HEAD_BUCKET_SIZES, np.arange(len(vectors)), side="right")
    norm_bands = np.frexp(
        norms[HEAD_BUCKET_SIZES[-1] :] / (1.01 * norms.max(initial=0) or 1)
    )[1]
    for start, end in pairwise(
        [*(run_starts(norm_bands) + HEAD_BUCKET_SIZES[-1]), len(vectors)]
    ):
        centroids = fit_centroids(
            vectors[start:end], max(1, (end - start) // VECTORS_PER_CENTROID)
        )
        groups[start:end] = start + nearest_centroid(vectors[start:end], centroids)
    return groups


def _prefilter_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    excluded_cells: tuple,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells that may reach both their row's threshold and top ``k``, within rounding."""
    norms = np.linalg.norm(queries, axis=1)
    norms[norms == 0] = 1
    max_norm = np.linalg.norm(vectors[0]) or 1
    approx_scores = (
        np.float32(queries / norms[:, None]) @ np.float32(vectors / max_norm).T
    )
    approx_scores[excluded_cells] = -np.inf
    # After normalization, scores lie between -1 and 1.
    margin = PREFILTER_TOLERANCE * queries.shape[1]
    cutoffs = np.clip(thresholds / norms / max_norm, -1, 2) - margin

    rows = np.flatnonzero(approx_scores.max(axis=1) >= cutoffs)
    approx_scores = approx_scores[rows]
    cutoffs = np.float32(cutoffs[rows])
    needs_pruning = np.count_nonzero(approx_scores >= cutoffs[:, None], axis=1) > 2 * k
    if needs_pruning.any():
        cutoffs[needs_pruning] = (
            np.partition(approx_scores[needs_pruning], -k, axis=1)[:, -k] - margin
        )
    row_idx, cols = np.divmod(
        np.flatnonzero(approx_scores >= cutoffs[:, None]), len(vectors)
    )
    return rows[row_idx], cols


def _score_pairs(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    scores = np.zeros(len(rows))
    for start in range(0, len(rows), PAIRS_PER_STEP):
        chunk = slice(start, start + PAIRS_PER_STEP)
        scores[chunk] += (queries[rows[chunk]] * vectors[cols[chunk]]).sum(axis=1)
    return scores

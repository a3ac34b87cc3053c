"""Tests for the pruned top-k search against brute-force scoring."""

import re
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.functions.blocks import to_arrays, normalize_rows
from shoptrail.operators import matching
from shoptrail.operators.block_search import MATCH_SCHEMA, CandidateBlock
from shoptrail.sources.scratch import materialize
from tests.plan_rules import physical_plan
from tests.support import assert_same_rows, measure_peak_memory_mb, collect_sorted_rows


def lists_by_key(rows):
    ranked_lists = defaultdict(list)
    for key, rank, item, score in collect_sorted_rows(rows):
        ranked_lists[key].append((item, score))
        assert rank == len(ranked_lists[key])
    return ranked_lists


@settings(deadline=None)
@given(
    st.integers(0, 2**32), st.integers(0, 2_500), st.integers(1, 3), st.integers(1, 12)
)
def test_block_search_matches_brute_force_with_ties(seed, size, dim, k):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(size) - 50
    candidates = rng.integers(-2, 3, (size, dim)) / 2.0 ** rng.integers(0, 3, (size, 1))
    queries = rng.integers(-1, 2, (6, dim)).astype(float)
    excluded = [
        ids[rng.random(size) < fraction] for fraction in (0, 0, 0.02, 0.5, 0.98, 1)
    ]

    block = CandidateBlock(
        pa.table({"match_id": ids, "vector": to_arrays(candidates)}), dim
    )
    query_table = pa.table(
        {"query_id": range(6), "vector": to_arrays(queries), "excluded": excluded}
    )
    query_table = query_table.append_column("floor", pa.repeat(-np.inf, 6))
    expected = []
    for query_id, scores in enumerate(queries @ candidates.T):
        allowed = ~np.isin(ids, excluded[query_id])
        top_k = sorted(zip(-scores[allowed], ids[allowed]))[:k]
        expected += [
            (query_id, rank, int(item), -float(neg_score))
            for rank, (neg_score, item) in enumerate(top_k, 1)
        ]
    with patch("shoptrail.operators.block_search.QUERIES_PER_STEP", 4):
        assert_same_rows(
            pa.Table.from_batches(block.search(query_table, k, 1.0), MATCH_SCHEMA),
            expected,
        )


def test_ranks_scores_indistinguishable_in_float32():
    rng = np.random.default_rng(0)
    candidates = (1 + rng.normal(scale=1e-9, size=(3_000, 50))) * 1e-60
    query = rng.random((1, 50)) * 1e60
    candidate_table = pa.table(
        {"match_id": range(3_000), "vector": to_arrays(candidates)}
    )
    query_columns = {
        "query_id": [1],
        "vector": to_arrays(query),
        "excluded": [[0]],
        "floor": [-np.inf],
    }
    (matches,) = CandidateBlock(candidate_table, 50).search(
        pa.table(query_columns), 10, 1.0
    )
    assert np.array_equal(
        matches["match_id"], np.argsort(-candidates[1:] @ query[0])[:10] + 1
    )


def test_block_indexing_peak_memory_is_near_input_size():
    vectors = np.random.default_rng(0).normal(size=(60_000, 50))
    candidate_table = pa.table(
        {"match_id": range(len(vectors)), "vector": to_arrays(vectors)}
    )
    assert (
        measure_peak_memory_mb(lambda: CandidateBlock(candidate_table, 50))
        < 1.6 * vectors.nbytes / 1e6
    )


def test_indexing_chunked_block_makes_no_extra_copy():
    vectors = np.random.default_rng(0).normal(size=(60_000, 50))
    chunked_vectors = pa.chunked_array(map(to_arrays, np.split(vectors, 6)))
    candidate_table = pa.table(
        {"match_id": range(len(vectors)), "vector": chunked_vectors}
    )
    assert (
        measure_peak_memory_mb(lambda: CandidateBlock(candidate_table, 50))
        < 1.6 * vectors.nbytes / 1e6
    )


def search_long_tail_candidates(spark):
    """Return the top 2 matches among 100 candidates of decreasing norm, excluding the first."""
    candidates_df = spark.range(1, 101).selectExpr("id", "array(1 / id)")
    query_df, excluded_df = (
        spark.range(1).selectExpr("id", expr) for expr in ("array(2D)", "1L")
    )
    return collect_sorted_rows(
        matching.find_top_k_matches(query_df, candidates_df, excluded_df, 1, 2)
    )


def test_candidates_are_indexed_before_broadcast(spark):
    sc = spark.sparkContext
    with patch.object(sc, "broadcast", wraps=sc.broadcast) as mock_broadcast:
        assert search_long_tail_candidates(spark) == [(0, 1, 2, 1.0), (0, 2, 3, 2 / 3)]
    assert isinstance(mock_broadcast.call_args.args[0], CandidateBlock)


def test_low_norm_candidates_are_pruned_before_indexing(spark, large_scale_plans):
    with patch.object(matching, "_split_by_direction", side_effect=AssertionError):
        assert search_long_tail_candidates(spark) == [(0, 1, 2, 1.0), (0, 2, 3, 2 / 3)]


def test_finds_candidates_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_BROADCAST_CANDIDATES", 2)
    sc = spark.sparkContext
    with patch.object(sc, "broadcast", wraps=sc.broadcast) as mock_broadcast:
        assert search_long_tail_candidates(spark) == [(0, 1, 2, 1.0), (0, 2, 3, 2 / 3)]
    assert len(mock_broadcast.call_args.args[0]._ids) == 2


def test_partition_size_stays_bounded_with_many_queries(spark, monkeypatch):
    monkeypatch.setattr(matching, "QUERIES_PER_TASK", 200)
    queries_df, candidates_df = (
        spark.range(n).selectExpr("id", "array(1D)") for n in (3_200, 2)
    )
    excluded_df = spark.range(1).selectExpr("id", "0L")
    matches_df = matching.find_top_k_matches(
        queries_df, candidates_df, excluded_df, 1, 1
    )
    partition_sizes = dict(
        collect_sorted_rows(
            matches_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    )
    assert (
        sum(partition_sizes.values()) == 3_200 and max(partition_sizes.values()) < 300
    )


def test_queries_are_replicated_per_band_only_in_final_shuffle(
    spark, large_scale_plans, monkeypatch
):
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(matching, "materialize", materialize_and_record)
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(24, 20)))
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(24), "vector": to_arrays(vectors)})
    )
    matches_df = matching.find_top_k_matches(
        vectors_df, vectors_df, vectors_df.selectExpr("id", "id AS own"), 20, 3
    )
    assert max(df.count() for df in materialized_dfs if "vector" in df.columns) == len(
        vectors
    )
    assert not re.search(r"Join \[query_id#\w+, band#", physical_plan(matches_df))

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = [
        (query_id, rank, match_id, float(scores[query_id, match_id]))
        for query_id, top_k in enumerate(np.argsort(-scores)[:, :3].tolist())
        for rank, match_id in enumerate(top_k, 1)
    ]
    assert_same_rows(matches_df, expected)


def evaluate_clustered_search(noise, recall):
    """Return recall@10 and the fraction of pairs screened for clustered unit vectors."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 50))
    vectors = normalize_rows(
        centroids[rng.integers(60, size=22_000)] + rng.normal(0, noise, (22_000, 50))
    )
    queries = vectors[:2_000]
    candidates = vectors[2_000:]
    candidate_table = pa.table(
        {"match_id": range(len(candidates)), "vector": to_arrays(candidates)}
    )
    query_table = pa.table(
        {"query_id": range(len(queries)), "vector": to_arrays(queries)}
    )
    query_table = query_table.append_column(
        "excluded", pa.nulls(len(queries), pa.list_(pa.int64()))
    )
    query_table = query_table.append_column("floor", pa.repeat(-np.inf, len(queries)))
    block = CandidateBlock(candidate_table, 50)
    matches = pa.Table.from_batches(block.search(query_table, 10, recall))
    kth_scores = np.partition(queries @ candidates.T, -10, axis=1)[:, -10]
    assert len(matches) == 10 * len(queries)
    is_top_k = matches["score"].to_numpy() >= kth_scores[matches["query_id"]] - 1e-12
    return is_top_k.mean(), block.screened_pairs / len(queries) / len(candidates)


def test_tight_clusters_are_pruned_with_full_recall():
    recall, screened_fraction = evaluate_clustered_search(noise=0.3, recall=1)
    assert recall == 1 and screened_fraction < 0.1


def test_loose_clusters_are_pruned_with_small_recall_loss():
    assert evaluate_clustered_search(noise=1.2, recall=1) == pytest.approx(
        (1, 1), abs=0.05
    )
    recall, screened_fraction = evaluate_clustered_search(noise=1.2, recall=0.95)
    # The bound allows for the 1/8 of queries that are sampled for exact search.
    assert recall >= 0.93 and screened_fraction < 1 / 8 + 0.2

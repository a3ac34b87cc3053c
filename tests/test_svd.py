"""Tests for the distributed SVD and the queries built on it, using NumPy's dense SVD as reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shoptrail.sources.bucketed import balanced_bucket_keys
from tests.dense_model import DenseModel
from tests.support import (
    ratings_with_split,
    collect_sorted_rows,
)


def random_ratings(n_visitors, n_items):
    """Generate a sparse ratings matrix whose first row and column are fully populated."""
    rng = np.random.default_rng(n_visitors)
    matrix = rng.integers(1, 4, (n_visitors, n_items))
    matrix[1:, 1:] *= rng.random((n_visitors - 1, n_items - 1)) < 0.05
    return [
        (int(v) * 10**12 - 5, -int(i), int(matrix[v, i]))
        for v, i in zip(*np.nonzero(matrix))
    ]


MATRICES = {
    "tall": (random_ratings(300, 170), 6),
    "wide": (random_ratings(40, 120), 50),
    "smallest": ([(1, 1, 3), (2, 2, 1)], 50),
    "rank_two": (
        [(v, i, 1 + v % 2) for v in range(12) for i in range(v % 2, 9, 2)],
        50,
    ),
    "rank_two_of_many": (
        [(v, i, 1 + v * i % 2) for v in range(200) for i in range(200)],
        4,
    ),
    "equal_sigmas": ([(n, n, 2) for n in range(90)], 50),
}


def assert_valid_svd(reference, sigmas, visitor_factors, item_factors):
    assert sigmas == pytest.approx(reference.sigmas, rel=1e-5, abs=0)
    assert (list(visitor_factors), list(item_factors)) == (
        reference.visitors,
        reference.items,
    )
    nonzero_mask = reference.sigmas > 0
    left, right = (
        np.array(list(factors.values()))[:, nonzero_mask]
        for factors in (visitor_factors, item_factors)
    )
    for matrix, vectors, paired_vectors in (
        (reference.matrix, right, left),
        (reference.matrix.T, left, right),
    ):
        assert np.allclose(vectors.T @ vectors, np.eye(nonzero_mask.sum()), atol=1e-6)
        residuals = np.linalg.norm(
            matrix @ vectors - paired_vectors * reference.sigmas[nonzero_mask], axis=0
        )
        assert np.all(residuals <= 1e-3 * reference.sigmas[nonzero_mask])


@pytest.mark.parametrize("count, n_buckets", [(1, 1), (8, 8), (21, 8), (200, 200)])
def test_bucket_keys_are_evenly_distributed(spark, count, n_buckets):
    keys = spark.range(1).select(
        F.explode(balanced_bucket_keys(spark, count, n_buckets)).alias("key")
    )
    bucket_sizes = dict(
        collect_sorted_rows(
            keys.distinct().groupBy(F.pmod(F.hash("key"), n_buckets)).count()
        )
    )
    assert (len(bucket_sizes), sum(bucket_sizes.values())) == (n_buckets, count)
    assert max(bucket_sizes.values()) - min(bucket_sizes.values()) <= 1


@pytest.fixture(scope="module")
def ratings(small_tables):
    return ratings_with_split(small_tables)


def fit_on_train_split(ratings, n_factors=50):
    return DenseModel([rating for rating in ratings if rating[3] == "train"], n_factors)


def approx_metrics(metrics):
    return pytest.approx(metrics, abs=0.003, rel=0.05)

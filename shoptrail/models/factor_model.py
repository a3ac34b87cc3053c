"""A latent factor model stored as tables of visitor factors, item factors and component weights."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions.blocks import to_arrays, unpack_vectors
from shoptrail.functions.vectors import dot, aggregate_elementwise, scale_vector
from shoptrail.operators.ratings import filter_rated_pairs
from shoptrail.operators.skew import skew_join
from shoptrail.session import run_concurrently
from shoptrail.sources.tables import read_table, replace_table


def factor_table(packed: DataFrame, id_column: str, scales: np.ndarray) -> DataFrame:
    """Unpack vectors into a ``factors`` column, multiplying each component by its scale."""

    def to_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = to_arrays(unpack_vectors(batch["vector"], len(scales)) * scales)
            yield pa.record_batch({id_column: batch["id"], "factors": factors})

    return packed.mapInArrow(to_factors, f"{id_column} long, factors array<double>")


@dataclass(frozen=True)
class FactorModel:
    """A latent factor model that scores a pair as sum(visitor factor * sigma * item factor)."""

    visitors: DataFrame
    items: DataFrame
    sigmas: tuple[float, ...]

    @classmethod
    def from_tables(
        cls, visitors: DataFrame, items: DataFrame, sigmas: DataFrame
    ) -> "FactorModel":
        """Build a model from its three tables, collecting only the sigmas (one per component)."""
        return cls(
            visitors, items, tuple(sigma for _, sigma in sorted(sigmas.collect()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load the model saved at ``path``."""
        return cls.from_tables(
            read_table(spark, f"{path}/visitor_factors", schemas.VISITOR_FACTORS),
            read_table(spark, f"{path}/item_factors", schemas.ITEM_FACTORS),
            read_table(spark, f"{path}/factor_sigmas", schemas.FACTOR_SIGMAS),
        )

    def save(self, path: str) -> "FactorModel":
        """Overwrite the three tables at ``path`` and return a model backed by the saved data."""
        visitors, items, _ = run_concurrently(
            self.visitors.sparkSession,
            [
                lambda: replace_table(self.visitors, f"{path}/visitor_factors"),
                lambda: replace_table(self.items, f"{path}/item_factors"),
                lambda: replace_table(
                    self.sigma_table().coalesce(1), f"{path}/factor_sigmas"
                ),
            ],
        )
        return FactorModel(visitors, items, self.sigmas)

    @property
    def rank(self) -> int:
        """The number of components."""
        return len(self.sigmas)

    def sigma_table(self) -> DataFrame:
        """Return the sigmas as one row per component, numbered from 1."""
        table = pa.table({"component": range(1, self.rank + 1), "sigma": self.sigmas})
        return self.visitors.sparkSession.createDataFrame(table)

    def tastes(self) -> DataFrame:
        """Return the visitor factors scaled by the sigmas."""
        return self.visitors.withColumn("factors", scale_vector("factors", self.sigmas))

    def truncated(self, n_factors: int) -> "FactorModel":
        """Keep the first ``n_factors`` components. For an SVD, this is the model of that rank."""
        leading_factors = F.slice("factors", 1, n_factors)
        return FactorModel(
            self.visitors.withColumn("factors", leading_factors),
            self.items.withColumn("factors", leading_factors),
            self.sigmas[:n_factors],
        )

    def for_visitors(self, visitors: DataFrame) -> "FactorModel":
        """Restrict the model to ``visitors``, which should have one row per visitor."""
        return replace(
            self, visitors=self.visitors.join(visitors, "visitorid", "left_semi")
        )

    def score(self, pairs: DataFrame, profile: DataFrame | None = None) -> DataFrame:
        """Add a ``score`` column, which is null if the visitor or item has no factors."""
        profile = pairs if profile is None else profile
        visitors = self.tastes().withColumnRenamed("factors", "_visitor")
        items = self.items.withColumnRenamed("factors", "_item")
        joined = skew_join(pairs, visitors, ["visitorid"], "left", profile)
        joined = skew_join(joined, items, ["itemid"], "left", profile)
        score = dot("_visitor", "_item")
        return joined.select(*pairs.columns, score.alias("score"))

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Compute factors for new visitors from their materialized ratings of known items."""
        inverse_sigmas = [1 / sigma if sigma else 0 for sigma in self.sigmas]
        items = self.items.withColumn(
            "factors", scale_vector("factors", inverse_sigmas)
        )
        known_ids = self.visitors.select("visitorid")
        new_ratings = skew_join(
            filter_rated_pairs(ratings), known_ids, ["visitorid"], "left_anti"
        )
        ratings_with_factors = skew_join(
            new_ratings, items, ["itemid"], profile=ratings
        )
        return ratings_with_factors.groupBy("visitorid").agg(
            F.count("*").alias("rated_items"),
            aggregate_elementwise(
                "sum(implicit_rating * factors[{}])", self.rank
            ).alias("factors"),
        )

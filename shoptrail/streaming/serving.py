"""Streaming jobs that maintain the serving tables and use them to serve requests."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.feature_store.views import FeatureView
from shoptrail.models.factor_model import FactorModel
from shoptrail.operators import catalog
from shoptrail.operators.skew import skew_join
from shoptrail.sources.incremental import DELETED, AppendTable
from shoptrail.streaming.job import StreamJob, UpsertJob


class OnlineFeaturesJob(UpsertJob):
    """Upserts a view's latest row per entity. Out-of-order rows never overwrite newer ones."""

    def __init__(self, spark: SparkSession, folder: str, view: FeatureView):
        super().__init__(spark, folder, view.schema, view.entity)
        self._view = view

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._view.newest(stream)


class ItemAttributesJob(UpsertJob):
    """Applies catalog changes to the attribute table, deleting items with all-null attributes.

    A deleted item's latest nulls are retained in state, so an older value cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, schemas.ITEM_ATTRIBUTES, "itemid")

    def transform(self, stream: DataFrame) -> DataFrame:
        return catalog.pivot_properties(stream).withColumn(
            DELETED, catalog.all_attributes_null()
        )


class RequestServingJob(StreamJob):
    """Appends one response per request with the entity's online features and the model score."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        view: FeatureView,
        online: DataFrame,
        model: FactorModel,
    ):
        super().__init__(spark, folder)
        self._entity, self._model = view.entity, model
        self._online = online.select(view.entity, *view.features.names)
        schema = schemas.table(
            schemas.REQUESTS["request_id"], *view.features, score=schemas.DOUBLE
        )
        self._table = AppendTable(spark, f"{folder}/answers", schema)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched = skew_join(batch_df, self._online, [self._entity], "left")
        self._table.append(self._model.score(enriched, profile=batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

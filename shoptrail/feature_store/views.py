"""Feature view definitions: entity key, feature schema and TTL."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StructType

from shoptrail import schemas
from shoptrail.functions.times import time_literal

TIMESTAMP_COLUMN = "event_timestamp"


@dataclass(frozen=True)
class FeatureView:
    """Typed features of one entity. Retrieved columns are named ``<prefix>_<feature>``."""

    name: str
    entity: str
    prefix: str
    features: StructType
    ttl: timedelta = timedelta(days=30)

    @property
    def schema(self) -> StructType:
        """Schema containing the entity key, event timestamp and feature columns."""
        key_schema = schemas.table(
            **{self.entity: schemas.LONG, TIMESTAMP_COLUMN: schemas.TIMESTAMP}
        )
        return schemas.table(*key_schema, *self.features)

    def only(self, *features: str) -> "FeatureView":
        """Return a copy of the view with only the given features."""
        return replace(
            self, features=StructType([self.features[name] for name in features])
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Select and cast the view's columns, dropping rows with a null entity key or timestamp."""
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        return typed_df.filter(F.isnotnull(self.entity) & F.isnotnull(TIMESTAMP_COLUMN))

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per entity; null features are not filled from older rows."""
        latest_row = F.max(F.struct(TIMESTAMP_COLUMN, *self.features.names)).alias(
            "row"
        )
        return (
            self.project(df)
            .groupBy(self.entity)
            .agg(latest_row)
            .select(self.entity, "row.*")
        )


# The two served views, with their features in serving order.
VISITOR_VIEW = FeatureView(
    "user_features",
    entity="visitorid",
    prefix="user",
    features=schemas.table(
        total_events=schemas.LONG,
        total_views=schemas.LONG,
        total_carts=schemas.LONG,
        total_transactions=schemas.LONG,
        unique_items_viewed=schemas.LONG,
        cart_rate=FloatType(),
        purchase_rate=FloatType(),
        session_days=schemas.LONG,
    ),
)
ITEM_VIEW = FeatureView(
    "item_features",
    entity="itemid",
    prefix="item",
    features=schemas.table(
        total_views=schemas.LONG,
        total_purchases=schemas.LONG,
        unique_visitors=schemas.LONG,
        cart_conversion=FloatType(),
        purchase_conversion=FloatType(),
    ),
)
VIEWS = (VISITOR_VIEW, ITEM_VIEW)


def with_event_timestamp(features_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add an event timestamp column set to ``as_of``, or cast the existing one to a timestamp."""
    timestamp = (
        F.col(TIMESTAMP_COLUMN)
        if TIMESTAMP_COLUMN in features_df.columns
        else time_literal(as_of)
    )
    return features_df.withColumn(TIMESTAMP_COLUMN, timestamp.cast(schemas.TIMESTAMP))

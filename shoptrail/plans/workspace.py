"""Storage layout for the pipeline. Stages communicate only through their persisted outputs."""

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.feature_store.online import OnlineTable
from shoptrail.feature_store.views import FeatureView
from shoptrail.schemas import DATE, INT, LONG, STRING, table
from shoptrail.session import run_concurrently
from shoptrail.sources.raw_zone import RawZone
from shoptrail.sources.tables import read_table, replace_table
from shoptrail.sources.warehouse import CatalogWarehouse, Warehouse

# The folder and schema of each table that a stage overwrites.
TABLES = {
    "events_cleaned": ("prepared", schemas.CLEAN_EVENTS),
    "item_attributes": ("prepared", schemas.ITEM_ATTRIBUTES),
    "event_distribution": ("exploration", table(event=STRING, event_count=LONG)),
    "daily_activity": ("exploration", table(date=DATE, event_count=LONG)),
    "hourly_activity": ("exploration", table(hour=INT, event_count=LONG)),
    "long_tail": ("exploration", table(itemid=LONG, view_count=LONG, rank=LONG)),
    "conversion_funnel": (
        "exploration",
        table(stage_no=INT, stage=STRING, event_count=LONG),
    ),
    "user_features": ("transformed", schemas.VISITOR_FEATURES),
    "item_features": ("transformed", schemas.ITEM_FEATURES),
    "user_item_interactions": ("transformed", schemas.RATINGS),
    "item_cooccurrence": ("transformed", schemas.COOCCURRENCE),
}


class Workspace:
    """A single shop's data, stored under a root folder.

    The lake defaults to a subfolder of the root. The warehouse defaults to catalog tables stored
    under the root, in a database whose name is derived from the root path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lake: str | None = None,
        warehouse: Warehouse | None = None,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self.raw = RawZone(spark, self.root)
        self.lake = lake or f"{self.root}/lake"
        database = f"shop_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        self.warehouse = warehouse or CatalogWarehouse(
            spark, database, f"{self.root}/warehouse"
        )

    def path(self, name: str) -> str:
        """Return the path to a table's folder."""
        return f"{self.root}/{TABLES[name][0]}/{name}"

    def report_path(self, name: str) -> str:
        """Return the path to a JSON report."""
        return f"{self.root}/reports/{name}.json"

    def model_path(self, run_id: str) -> str:
        """Return the path to the model folder for a training run."""
        return f"{self.root}/models/{run_id}"

    def read(self, name: str) -> DataFrame:
        """Read a table by name. Fails if no stage has finished writing it."""
        return read_table(self.spark, self.path(name), TABLES[name][1])

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table by name."""
        replace_table(df.to(TABLES[name][1]), self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *entry) for entry in tables.items()]
        )

    def online(self, view: FeatureView) -> OnlineTable:
        """Return the online table for a feature view."""
        return OnlineTable(self.spark, f"{self.root}/feature_store/online", view)

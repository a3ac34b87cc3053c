"""Online tables that store the latest feature row per entity for lookups."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.feature_store.views import TIMESTAMP_COLUMN, FeatureView
from shoptrail.functions.times import naive_utc, time_literal
from shoptrail.sources.incremental import KeyedTable, next_batch

# Each load includes rows with timestamps up to this long after its as-of time.
LOOK_AHEAD = timedelta(days=1)


def in_initial_load_range(view: FeatureView, as_of: datetime) -> Column:
    """Check whether the event timestamp is in ``[as_of - view.ttl, as_of + LOOK_AHEAD]``."""
    return F.col(TIMESTAMP_COLUMN).between(
        time_literal(as_of - view.ttl), time_literal(as_of + LOOK_AHEAD)
    )


def get_initial_load_rows(
    view: FeatureView, log_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the latest row per entity for an initial load of the online table at ``as_of``."""
    return view.newest(log_df.filter(in_initial_load_range(view, as_of)))


class OnlineTable:
    """Online table for a feature view. Each row has the ``run_no`` of the load that wrote it."""

    def __init__(self, spark: SparkSession, base_dir: str, view: FeatureView):
        self.view = view
        schema = schemas.table(*view.schema, run_no=schemas.INT)
        self._table = KeyedTable(
            spark, f"{base_dir}/{view.name}", schema, [view.entity]
        )

    def read(self) -> DataFrame:
        """Return the current row for each entity."""
        return self._table.read()

    def loaded_until(self) -> datetime | None:
        """Return the watermark (the end time of the last completed load), if any."""
        runs = self._table.batches()
        return (
            datetime.fromisoformat(self._table.note(runs[-1])["end"]) if runs else None
        )

    def materialize(self, log_df: DataFrame, as_of: datetime) -> None:
        """Upsert each entity's latest row after the watermark. Repeating a run is a no-op.

        The watermark is committed together with the rows, so a failed load is safe to retry.
        """
        start = self.loaded_until()
        end = naive_utc(as_of) + LOOK_AHEAD
        if start is None:
            self.reload(log_df, as_of)
        elif start < end:
            in_load_range = (F.col(TIMESTAMP_COLUMN) > time_literal(start)) & (
                F.col(TIMESTAMP_COLUMN) <= time_literal(end)
            )
            run_no = next_batch(self._table)
            updates_df = self.view.newest(log_df.filter(in_load_range)).withColumn(
                "run_no", F.lit(run_no)
            )
            self._table.upsert(updates_df, run_no, {"end": end.isoformat()})

    def reload(self, log_df: DataFrame, as_of: datetime) -> None:
        """Atomically overwrite the table with an initial load."""
        run_no = next_batch(self._table)
        initial_df = get_initial_load_rows(self.view, log_df, as_of).withColumn(
            "run_no", F.lit(run_no)
        )
        self._table.replace(
            initial_df, run_no, {"end": (naive_utc(as_of) + LOOK_AHEAD).isoformat()}
        )

"""Base classes for streaming jobs: checkpointing, triggers and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.session import Settings, session_settings
from shoptrail.sources.incremental import KeyedTable
from shoptrail.sources.scratch import working_folder

_START_LOCK = Lock()


class StreamJob(ABC):
    """Maintains tables under ``folder``, resuming from any existing checkpoint there.

    Spark replays an unfinished batch with the same batch ID, and the tables skip IDs they have
    already committed, so stopping at any point neither loses nor duplicates rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may use Spark's state store."""
        return stream

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        settings: Settings | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '1 minute').

        Without an interval, the query processes all available input and stops.
        ``settings`` override the session configuration for this query only.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.write)
        )
        # A streaming query copies the session configuration when it starts.
        with _START_LOCK, session_settings(self.spark, settings or {}):
            return writer.start()

    def catch_up(
        self, stream: DataFrame, settings: Settings | None = None
    ) -> DataFrame:
        """Process all new data since the last run, stop, and return the result."""
        self.start(stream, settings=settings).awaitTermination()
        return self.read()

    @contextmanager
    def stored(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialise a micro-batch so that ``write`` can read it multiple times.

        This updates streaming state exactly once, even on a replay with nothing left to write.
        The copy is read in the job's own session, which re-enables adaptive query execution.
        """
        with working_folder(self.spark, "batch") as temp_dir:
            batch_df.write.parquet(temp_dir)
            yield self.spark.read.schema(batch_df.schema).parquet(temp_dir)


class UpsertJob(StreamJob):
    """Upserts the running per-key aggregates from ``transform`` into a single table."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/table", schema, [key])

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._table.batches():
            # A replayed batch must still be executed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

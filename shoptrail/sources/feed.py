"""Fetch pages from the popularity API with retries and land their JSON records in the raw zone.

``fetch_pages`` makes the requests and returns a response log. Downstream steps operate on that
log, so a recorded fetch can be replayed without network access.
"""

import json
import time
from collections.abc import Callable, Iterator
from http.client import HTTPException
from itertools import accumulate
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField

from shoptrail import schemas
from shoptrail.sources import storage
from shoptrail.sources.scratch import materialize

# Retry policy: the timeout per attempt and the backoff after each failed attempt.
TIMEOUT_SECONDS = 20
BACKOFF_SECONDS = (1, 2, 4)
MAX_ATTEMPTS = len(BACKOFF_SECONDS)
FIRST_ERROR_STATUS = 400
# Raw zone subdirectory for the feed's snapshots.
FEED_SOURCE = "api_enrichment"
PAGE = schemas.FEED_PAGE.names

Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the response status code and body."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _attempt_fetch(url: str, transport: Transport) -> tuple[dict, bool]:
    """Make a single request and return the response and whether it succeeded."""
    start_time = time.monotonic()
    status = None
    body = None
    try:
        status, body = transport(url, TIMEOUT_SECONDS)
        records = json.loads(body, parse_constant=_reject_constant)
        is_valid_body = isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        )
    except (OSError, HTTPException, ValueError):
        is_valid_body = False
    elapsed_ms = int((time.monotonic() - start_time) * 1000)
    succeeded = (
        is_valid_body
        and status < FIRST_ERROR_STATUS
        and elapsed_ms <= TIMEOUT_SECONDS * 1000
    )
    return {"status": status, "elapsed_ms": elapsed_ms, "body": body}, succeeded


def fetch_pages(
    pages_df: DataFrame,
    transport: Transport = http_get,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch each (snapshot_id, page_id, url) on the executors and return all responses.

    The partition count of ``pages_df`` controls concurrency. The response log is materialized
    before it is returned, so reusing it does not repeat the API calls.
    """
    log_schema = to_arrow_schema(schemas.FEED_RESPONSES)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            for attempt, backoff_seconds in enumerate(BACKOFF_SECONDS, start=1):
                response, succeeded = _attempt_fetch(page["url"], transport)
                row = {**page, **response, "attempt": attempt}
                yield pa.RecordBatch.from_pylist([row], log_schema)
                if succeeded or attempt == MAX_ATTEMPTS:
                    break
                sleep(backoff_seconds)

    return materialize(
        pages_df.select(*PAGE, "url").mapInArrow(
            fetch_partition, schemas.FEED_RESPONSES
        )
    )


def _typed_json_field(record: Column, field: StructField) -> Column:
    """Cast a JSON field to its declared type, or return null if its JSON type is incompatible."""
    type_pattern = (
        "^BIGINT"
        if isinstance(field.dataType, LongType)
        else "^(BIGINT|DECIMAL|DOUBLE)"
    )
    value = record[field.name]
    typed_value = F.when(
        F.schema_of_variant(value).rlike(type_pattern), value.try_cast(field.dataType)
    )
    return typed_value.alias(field.name)


def _with_records(responses_df: DataFrame) -> DataFrame:
    """Parse each body into typed ``records``, or null if it is not a JSON array of objects."""
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the body in
    # a two-element array whose second element is a sentinel that the body cannot contain.
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(',[{"_mark":"'), "mark", F.lit('"}]]')
    )
    fields_ddl = ", ".join(f"{name}: variant" for name in schemas.FEED_FIELDS.names)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(
        wrapped_body,
        f"array<array<struct<{fields_ddl}, _mark: string>>>",
        strict_options,
    )
    raw_records = F.get("parsed", 0)
    has_sentinel = F.get(F.get("parsed", 1), 0)["_mark"] == F.col("mark")
    typed_records = F.transform(
        raw_records,
        lambda record: F.struct(
            *(_typed_json_field(record, field) for field in schemas.FEED_FIELDS)
        ),
    )
    return (
        responses_df.withColumn("mark", F.md5("body"))
        .withColumn("parsed", parsed)
        .withColumn(
            "records",
            F.when(has_sentinel & F.forall(raw_records, F.isnotnull), typed_records),
        )
    )


def _first_successes(responses_df: DataFrame) -> DataFrame:
    """Return each page's first successful attempt number and records, or nulls if all failed."""
    is_valid_response = (
        F.col("attempt").between(1, MAX_ATTEMPTS)
        & (F.col("status") < FIRST_ERROR_STATUS)
        & (F.col("elapsed_ms") <= TIMEOUT_SECONDS * 1000)
    )
    successful_attempt = F.when(F.isnotnull("records"), F.col("attempt"))
    return (
        _with_records(
            responses_df.withColumn("body", F.when(is_valid_response, F.col("body")))
        )
        .groupBy(PAGE)
        .agg(
            F.min(successful_attempt).alias("attempt"),
            F.min_by("records", successful_attempt).alias("records"),
        )
    )


def fetch_outcomes(responses_df: DataFrame) -> DataFrame:
    """Summarize each page's fetch: success, attempt count, scheduled backoff and record count."""
    failure_count = F.coalesce(F.col("attempt") - 1, F.lit(MAX_ATTEMPTS))
    return _first_successes(responses_df).select(
        *PAGE,
        F.isnotnull("attempt").alias("ok"),
        F.coalesce("attempt", F.lit(MAX_ATTEMPTS)).alias("attempts"),
        F.lit(list(accumulate(BACKOFF_SECONDS, initial=0)))[failure_count].alias(
            "wait_seconds"
        ),
        F.array_size("records").cast("long").alias("record_count"),
    )


def feed_records(responses_df: DataFrame) -> DataFrame:
    """Explode each page's first successful response into one row per record, numbered from 1."""
    records_df = _first_successes(responses_df).select(*PAGE, F.posexplode("records"))
    return records_df.select(*PAGE, (F.col("pos") + 1).alias("record_no"), "col.*")


def land_feed(responses_df: DataFrame, raw_dir: str) -> None:
    """Write one JSON snapshot per run, skipping runs that are empty or already landed."""
    path = f"{raw_dir}/{FEED_SOURCE}"
    landed_snapshot_ids = _landed_runs(responses_df.sparkSession, path)
    records_df = feed_records(
        responses_df.where(~F.col("snapshot_id").isin(landed_snapshot_ids))
    )
    # Dynamic partition overwrite commits each run's partition as a unit and preserves the others.
    writer = records_df.write.partitionBy("snapshot_id").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").json(path, ignoreNullFields=False)


def read_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the records of all landed feed snapshots."""
    path = f"{raw_dir}/{FEED_SOURCE}"
    input_paths = [path] if _landed_runs(spark, path) else []
    return (
        spark.read.schema(schemas.FEED_RECORDS)
        .json(input_paths)
        .select(schemas.FEED_RECORDS.names)
    )


def latest_item_signals(records_df: DataFrame) -> DataFrame:
    """Return each item's last record in the latest snapshot, with no fallback to older snapshots."""
    is_latest_snapshot = (
        F.col("snapshot_id") == records_df.select(F.max("snapshot_id")).scalar()
    )
    signals = F.struct(
        F.col("view_count").alias("feed_view_count"),
        "popularity_score",
        "avg_sentiment",
    )
    return (
        records_df.where(is_latest_snapshot & F.isnotnull("itemid"))
        .groupBy("itemid")
        .agg(F.max_by(signals, F.struct("page_id", "record_no")).alias("signals"))
        .select("itemid", "signals.*")
    )


def _landed_runs(spark: SparkSession, path: str) -> list[str]:
    prefix = "snapshot_id="
    names = storage.list_names(spark, path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

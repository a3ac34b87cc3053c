"""Readers for the shop's named Parquet input tables, and writers that overwrite output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.sources import storage

INPUT_TABLES = {
    "click_log": schemas.EVENTS,
    "click_arrivals": schemas.ARRIVALS,
    "property_log": schemas.PROPERTIES,
    "category_tree": schemas.CATEGORIES,
    "source_lines": schemas.SOURCE_LINES,
    "feed_responses": schemas.FEED_RESPONSES,
    "visitor_feature_log": schemas.VISITOR_FEATURE_LOG,
    "item_feature_log": schemas.ITEM_FEATURE_LOG,
    "lookup_requests": schemas.REQUESTS,
    "visitor_factors": schemas.VISITOR_FACTORS,
    "item_factors": schemas.ITEM_FACTORS,
    "factor_sigmas": schemas.FACTOR_SIGMAS,
}
FILES_PER_BATCH = 1_000


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<name>.parquet``, either a file or a directory."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table as a file stream."""
    # File streams require a directory or a glob; the braces turn a single file path into a glob.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", INPUT_TABLES[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive, processing any backlog in bounded micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips files over a week older than the newest, such as a copied backfill.
    return reader.option("maxFileAge", "36500d").parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has a ``_SUCCESS`` marker from a completed write."""
    return storage.exists(spark, f"{path}/_SUCCESS")


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by an upstream job; raise if it is missing or incomplete."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"No completely written table at {path}")
    return spark.read.load(path, "parquet", schema)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at the path and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_json_records(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the path with ``df`` in JSON Lines format and read it back."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)

"""Shared helpers for corpus-wide operators: document keys and materialized intermediate results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import session_settings
from shoptrail.sources.scratch import materialize

DOC_KEY = ["id", "variant"]
_MAX_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def assign_doc_keys(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the ``DOC_KEY`` columns, ``doc_id``, ``text`` and the original row as ``record``.

    The key identifies and orders documents. Rows with the same id and text are one document.
    Different texts with the same id are separate documents, ordered by text hash. Null ids sort
    last and null text becomes empty. Other columns stay in ``record`` to avoid name collisions.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(
        F.coalesce(docs[id_col].cast("long"), F.lit(_MAX_ID_SENTINEL)).alias("id"),
        F.hash(text).alias("variant"),
        docs[id_col].cast("long").alias("doc_id"),
        text.alias("text"),
        F.struct("*").alias("record"),
    )


def stored(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize a DataFrame and clean up its shuffle files so they do not accumulate on disk."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, scratch_dir)

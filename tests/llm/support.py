"""Small corpora for the text operators. All texts here are made up for the tests."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id variant record count size bucket draw task rank first position digest node gram words"
    " fingerprint copy score keys fragment a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "\x00",
    "two  spaces and a tail ",
    "no\u00a0break\u2003em\u0085next\x1cseparator",
    "ÄÖÜ İstanbul ǅ ß 日本語のテキスト 😀👩\u200d👩\u200d👧 e\u0301",
    "\ufeffmarked \ufffd replaced",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        )
    return words


def create_documents_df(spark, texts, n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def records(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def read_parquet_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(statement).fetchall()

"""Predefined queries over a directory of ``documents``, ``pages`` and ``benchmark`` Parquet tables.

Each query takes ``(spark, data_dir)``, applies one operator to a full table and reports sizes and
digests instead of large text values. Corpus-wide queries are paired with simple DuckDB reference
SQL, and the tests compare the two results.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (
    bpe,
    decontamination,
    main_text,
    near_duplicates,
    pii,
    quality,
    sharding,
    substrings,
)
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.tokenizer_files import tokenizer_path
from shoptrail.sources.scratch import new_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
N_SHARDS = 8


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item, score and match position."""
    return decontamination.find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a fresh cache, and flag context window overflows."""
    cache_dir = new_folder(spark, "token-cache")
    counts = count_tokens(
        read(spark, data_dir), tokenizer_path(PIECE_VOCABULARY), cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shuffled shards with equal row counts and return a manifest."""
    sharded_docs = sharding.write_shards(
        read(spark, data_dir), new_folder(spark, "shards"), N_SHARDS
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_docs.select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicates.groups(read(spark, data_dir), n=4, threshold=0.85)


JACCARD_GROUPS_SQL = f"""WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                                      '{quality.WORD_PATTERN}') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle
    FROM worded, generate_series(1, greatest(len(words) - 3, 1)) AS starts (start)
    WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id AS origin, doc_id FROM documents
    UNION SELECT origin, other FROM reached JOIN links USING (doc_id))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(origin) AS component_id
FROM reached GROUP BY doc_id"""


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest for the four base PII types."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", entries)

    return pii.detect_pii(read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    extracted = main_text.with_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(read(spark, data_dir), tokenizer_path(BYTE_VOCABULARY))
    return tokenized.select(
        "doc_id",
        (F.length("tokens.packed_ids") / bpe.TOKEN.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("tokens.packed_ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic quality metrics, pass/fail status and failed rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(read(spark, data_dir)).select(
        "doc_id",
        *(f"quality.measures.{name}" for name in metrics),
        F.arrays_overlap("quality.failed_rules", base_rules).alias("base_failed"),
        "quality.kept",
        F.concat_ws(",", "quality.failed_rules").alias("failed_rules"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and report each document's removed word count and output text digest."""
    # Skip single spaces: they are already normalized and are by far the most common whitespace.
    normalized_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    deduplicated = substrings.remove_duplicate_substrings(read(spark, data_dir))
    return deduplicated.withColumn(
        "kept_sha256", F.sha2(F.trim(normalized_text), 256)
    ).drop("text")


SUBSTRING_DEDUP_SQL = f"""WITH
words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '{quality.WORD_PATTERN}') AS list FROM documents)),
passages AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words),
starts AS (
    SELECT *, len(passage) = 20
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM passages),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

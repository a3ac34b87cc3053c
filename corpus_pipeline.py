"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. ``sf_dir``
contains ``documents.parquet`` and ``benchmark.parquet``. Every stage except the last preserves its
input columns. The quality filter drops null and empty texts; later stages keep any they receive.
The second stage also removes exact duplicate rows. All stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import bpe, decontamination, near_duplicates, pii, quality
from shoptrail.llm.documents import stored
from shoptrail.llm.queries import BYTE_VOCABULARY, read
from shoptrail.llm.tokenizer_files import tokenizer_path
from shoptrail.session import build_session
from shoptrail.sources.scratch import working_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return near_duplicates.keep_one_per_group(docs, n=5, threshold=0.8)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and adjust ``n_chars`` by the change in length."""
    if "n_chars" not in docs.columns:
        return pii.redact(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    masked_df = pii.redact(docs.withColumn("n_chars", F.col("n_chars") - text_length))
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE, adding ``token_ids`` and ``n_tokens``."""
    encoded_df = bpe.encode(docs, tokenizer_path(BYTE_VOCABULARY))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with working_folder(spark, "corpus") as scratch_dir:
        for stage in upstream_stages:
            docs = stored(stage(spark, docs, sf_dir), scratch_dir)
        return stored(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()

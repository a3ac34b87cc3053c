"""Count tokens using a digest-keyed cache, so no text is encoded twice by the same tokenizer.

The cache is a Parquet table of (normalised text digest, count), partitioned by a digest of the
tokenizer file and library version. Each run joins its digests to the cache, encodes one text per
cache miss, appends the new counts and reads its results from the cache. Only digests are shuffled
unless there are too many misses to broadcast.

Null texts count as empty, and texts are encoded without truncation. Every input row produces one
output row, including duplicates and rows with a null id; other columns are ignored. Counts appended
by two concurrent runs are identical and are deduplicated on read.
"""

import hashlib
from collections.abc import Callable
from functools import cached_property
from importlib.metadata import version

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.llm.batches import sizes_to_offsets, sliced_udf, split_before_spaces
from shoptrail.llm.documents import assign_doc_keys, stored
from shoptrail.llm.tokenizer_files import read_vocabulary
from shoptrail.operators.skew import skew_join
from shoptrail.sources import storage
from shoptrail.sources.scratch import working_folder

CACHE_SCHEMA = "digest binary, n_tokens long"
_SPACE_MARK = "▁"


class SentencePieceCounter:
    """Token counter backed by a SentencePiece model."""

    library = "sentencepiece"

    def __init__(self, content: bytes):
        self.content = content
        self.splits_at_spaces = _splits_at_spaces(
            SentencePieceProcessor(model_proto=content)
        )

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, encoding each distinct word only once if the model allows it."""
        if not self.splits_at_spaces:
            return self._lengths(texts.to_pylist())
        # The model prepends a space to its input, so strip each chunk's own leading space.
        chunks, chunk_indices, offsets = split_before_spaces(
            pc.binary_replace_slice(texts, 0, 0, " ")
        )
        lengths = self._lengths([chunk[1:] for chunk in chunks])
        return np.diff(sizes_to_offsets(lengths[chunk_indices.to_numpy()])[offsets])

    def _lengths(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(len, self._model.encode(texts, num_threads=1)), np.int64)


class HuggingFaceCounter:
    """Token counter backed by a Hugging Face ``tokenizers`` file."""

    library = "tokenizers"

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def _model(self) -> Tokenizer:
        model = Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        return model

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens one text at a time, since an encoding is far larger than its text."""
        encodings = (
            self._model.encode(t, add_special_tokens=False) for t in texts.to_pylist()
        )
        return np.fromiter(map(len, encodings), np.int64)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, without adding special tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a ``tokenizers`` JSON file. ``cache_dir`` is
    a shared directory that need not exist yet. The output of ``normalise`` is both hashed and
    tokenized; by default only nulls are normalised, since any other change could alter a count.
    """
    spark = docs.sparkSession
    counter_cls = (
        SentencePieceCounter
        if tokenizer_file.endswith(".model")
        else HuggingFaceCounter
    )
    counter = counter_cls(read_vocabulary(tokenizer_file))
    version_tag = f"{counter_cls.library} {version(counter_cls.library)}\n".encode()
    partition_path = f"{cache_dir}/tokenizer={hashlib.sha256(version_tag + counter.content).hexdigest()}"

    texts = assign_doc_keys(docs, id_col, text_col).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    if normalise:
        texts = texts.withColumn(
            "text", F.coalesce(normalise(F.col("text")), F.lit(""))
        )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = stored(texts.select("id", "doc_id", "n_bytes", "digest"))

    with working_folder(spark, "token-counts") as scratch_dir:
        # Fetch each cache miss by its lowest id, so duplicates of one text don't skew a single task.
        join_keys = ["id", "digest"]
        unique_digests = digests.groupBy("digest").agg(F.min("id").alias("id"))
        misses = stored(
            unique_digests.join(
                _read_cache(spark, partition_path), "digest", "left_anti"
            ),
            scratch_dir,
        )
        if not misses.isEmpty():
            count_udf = sliced_udf(
                lambda column: pa.array(counter.count(column)), "long"
            )
            uncached = texts.join(misses, join_keys, "left_semi").select(
                *join_keys, "text"
            )
            counts = uncached.dropDuplicates(join_keys).select(
                "digest", count_udf("text").alias("n_tokens")
            )
            counts.write.mode("append").parquet(partition_path)
        cached_counts = (
            _read_cache(spark, partition_path)
            .join(unique_digests, "digest", "left_semi")
            .distinct()
        )
    return skew_join(digests, stored(cached_counts), ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cache(spark: SparkSession, partition_path: str) -> DataFrame:
    if storage.exists(spark, partition_path):
        return spark.read.schema(CACHE_SCHEMA).parquet(partition_path)
    return spark.createDataFrame([], CACHE_SCHEMA).limit(0)


def _splits_at_spaces(model: SentencePieceProcessor) -> bool:
    """Check that the model preserves text, prepends a space and has no piece spanning words."""
    probe = "  Aﬁ é\t\n\x01 "
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    return preserves_text and not any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
    )

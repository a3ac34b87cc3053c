"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each task splits its texts into words, encodes each distinct word once (see ``merge_tree``) and
reuses the tokens for every occurrence of that word. No shuffle is required.

Null and empty texts encode to no tokens, and texts are never truncated. Added token strings, such
as ``<|endoftext|>``, map to their token ids. Decoding skips null and unknown ids and replaces
invalid UTF-8 with U+FFFD. Rows are independent, so duplicate rows get identical results. Other
columns pass through, except that an output column overwrites an input column of the same name.
"""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm import batches
from shoptrail.llm.merge_tree import TOKEN, MergeTable
from shoptrail.llm.tokenizer_files import read_vocabulary

# Pre-tokenization pattern used by byte-level vocabularies.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Outside the Latin blocks, what counts as a letter depends on the regex engine's Unicode version.
_BEYOND_LATIN = r"[^\x00-\u024F]"
# Bytes that a vocabulary file stores as is; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(read_vocabulary(tokenizer_file))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{tokenizer_file} is no plain byte-level BPE vocabulary")
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_map = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(unprintable, 0x100)
        )
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        self.merges = MergeTable(
            [
                vocab[chr(code_point)]
                for code_point in sorted(byte_map, key=byte_map.get)
            ],
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            i: t.translate(byte_map).encode("latin-1", "ignore")
            for t, i in vocab.items()
        }
        id_to_bytes |= {i: content.encode() for content, i in self.added.items()}
        # The last entry is an empty placeholder for all unknown ids.
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        added = (
            "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        self._added_pattern = regex.compile(f"({added})")
        self._unusual = regex.compile(f"{_BEYOND_LATIN}|{added}")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, packed as little-endian unsigned 32-bit integers."""
        chunks, chunk_indices, chunk_offsets = batches.split_before_spaces(texts)
        needs_fallback = self._unusual.search
        split = regex.compile(WORD_PATTERN).findall
        words = [
            self._split_unusual(c) if needs_fallback(c) else split(c) for c in chunks
        ]
        # List the added tokens first so they get the lowest dictionary indices.
        n_added = len(self.added)
        word_array = pa.array(
            list(chain(self.added, *words)), pa.large_string()
        ).dictionary_encode()
        added_ids = np.array(list(self.added.values()), TOKEN)
        packed_added = batches.unflatten_bytes(
            added_ids, np.arange(n_added + 1) * TOKEN.itemsize
        )
        word_tokens = pa.concat_arrays(
            [packed_added, self.merges.encode(word_array.dictionary[n_added:])]
        )
        word_offsets = batches.sizes_to_offsets(list(map(len, words)))
        chunk_tokens = batches.concatenate(
            word_tokens, word_array.indices[n_added:], word_offsets
        )
        return batches.concatenate(chunk_tokens, chunk_indices, chunk_offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        offsets = batches.sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        contents = batches.concatenate(self.spellings, ids, offsets).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )

    def _split_unusual(self, chunk: str) -> list[str]:
        """Split out added tokens and pre-tokenize the rest with the library's character classes."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        words = []
        for part in self._added_pattern.split(chunk):
            is_added = part in self.added
            words += (
                [part]
                if is_added
                else [part[start:end] for _, (start, end) in split(part)]
            )
        return words


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Tokenize the text column and add ``token_ids``, an array of integers."""
    tokenizer = ByteBpe(tokenizer_file)
    encode_udf = batches.sliced_udf(
        lambda texts: _unpack_token_ids(tokenizer.encode(texts)), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(docs[text_col]))


def decode(
    df: DataFrame, tokenizer_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode the token ids and add the resulting text as ``decoded``."""
    tokenizer = ByteBpe(tokenizer_file)
    decode_udf = batches.sliced_udf(
        lambda id_lists: tokenizer.decode(id_lists), "string"
    )
    return df.withColumn("decoded", decode_udf(df[token_ids_col]))


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding a ``tokens`` struct of ``packed_ids`` and ``decoded``.

    The ids are little-endian unsigned 32-bit integers, so a training job can memory-map them.
    """
    tokenizer = ByteBpe(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        packed = tokenizer.encode(texts)
        columns = [
            packed.cast(pa.binary()),
            tokenizer.decode(_unpack_token_ids(packed)),
        ]
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    round_trip_udf = batches.sliced_udf(
        encode_and_decode, "packed_ids binary, decoded string"
    )
    return docs.withColumn("tokens", round_trip_udf(docs[text_col]))


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = batches.flatten_bytes(packed)
    return pa.ListArray.from_arrays(
        offsets // TOKEN.itemsize, data.view(TOKEN).astype(np.int32)
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
        *(" " in token["content"] for token in config["added_tokens"]),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )

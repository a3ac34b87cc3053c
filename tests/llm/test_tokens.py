"""Tests for token counting, encoding and decoding against the reference tokenizer libraries."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.llm import bpe, merge_tree, queries
from shoptrail.llm.token_counts import SentencePieceCounter, count_tokens
from shoptrail.llm.tokenizer_files import read_vocabulary, tokenizer_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    records,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u0085\x1c▁aeé1.!'😀中",
    "  ",
    "the",
    "'ll",
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    )
)


@pytest.fixture(scope="module")
def byte_file():
    return tokenizer_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def piece_file():
    return tokenizer_path(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def codecs(byte_file):
    return bpe.ByteBpe(byte_file), Tokenizer.from_file(byte_file)


@pytest.fixture(scope="module")
def counters(piece_file):
    return SentencePieceCounter(read_vocabulary(piece_file)), SentencePieceProcessor(
        model_file=piece_file
    )


def encode_and_pack(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_encodings_match(codecs, texts):
    codec, reference = codecs
    encoded = codec.encode(pa.array(texts, pa.string())).to_pylist()
    assert encoded == [encode_and_pack(reference, text) for text in texts]


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_encoding_matches_reference_for_arbitrary_text(codecs, texts):
    assert_encodings_match(codecs, texts)


def test_pretokenization_matches_reference_for_latin_characters(codecs):
    assert_encodings_match(
        codecs, [f"a{c}{c}1{c} {c}!{c}  {c}'s" for c in map(chr, range(0x260))]
    )


@pytest.mark.parametrize("words_in_step", [1, 10**9])
def test_both_tree_traversals_prefer_leftmost_merge_on_ties(
    codecs, monkeypatch, words_in_step
):
    monkeypatch.setattr(merge_tree, "MIN_WORDS_IN_STEP", words_in_step)
    rng = random.Random(3)
    words = ["".join(rng.choices("aet", k=rng.randrange(1, 70))) for _ in range(300)]
    assert_encodings_match(
        codecs, [*words, *(c * n for c in "a-=0" for n in range(1, 140))]
    )


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_per_word_token_counts_match_full_text_counts(counters, texts):
    counter, reference = counters
    assert counter.splits_at_spaces
    counts = counter.count(pa.array(texts, pa.string())).tolist()
    assert counts == list(map(len, reference.encode(texts)))


def test_dataframe_encode_decode_round_trip(spark, byte_file, codecs):
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|> b", "ab" * 50_000, "so long " * 100_000]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    results_by_id = records(bpe.decode(bpe.encode(docs_df, byte_file), byte_file))
    for doc_id, text in enumerate(texts):
        assert results_by_id[doc_id]["token_ids"] == codecs[1].encode(text or "").ids
        assert results_by_id[doc_id]["decoded"] == (text or "")
    assert bpe.round_trip(docs_df.limit(0), byte_file).collect() == []


def test_decoding_matches_reference_for_invalid_and_unknown_ids(codecs):
    codec, reference = codecs
    rng = random.Random(4)
    id_sequences = [
        [rng.randrange(300) for _ in range(9)] + [60_000] for _ in range(300)
    ]
    expected = [
        reference.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    column = pa.array([*id_sequences, None, [None, -1]], pa.list_(pa.int32()))
    assert codec.decode(column).to_pylist() == [*expected, "", ""]


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError):
        bpe.ByteBpe(tokenizer_path("word_bpe_49k.json"))


def test_writes_only_distinct_misses_to_cache(
    spark, tmp_path, piece_file, byte_file, counters
):
    cache_path = str(tmp_path / "cache")

    def count_and_verify(rows):
        docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
        texts = [(doc_id, text or "") for doc_id, text in rows]
        expected = [
            (i, len(text.encode()), len(counters[1].encode(text))) for i, text in texts
        ]
        assert_same_rows(count_tokens(docs_df, piece_file, cache_path), expected)

    count_and_verify([])
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (4, "one"), (4, "another")]
    rows.append((20, "long " * 90_000))
    count_and_verify(rows)
    n_cached = len({text or "" for _, text in rows})
    assert spark.read.parquet(cache_path).count() == n_cached
    count_and_verify([*rows, (21, "new"), (22, "new")])
    assert spark.read.parquet(cache_path).count() == n_cached + 1
    lowercase_counts_df = count_tokens(
        create_documents_df(spark, ["ONE TWO", "one two"]),
        byte_file,
        cache_path,
        F.lower,
    )
    assert_same_rows(lowercase_counts_df, [(0, 7, 2), (1, 7, 2)])
    counts_by_tokenizer = (
        spark.read.parquet(cache_path).groupBy("tokenizer").count().collect()
    )
    assert sorted(size for _, size in counts_by_tokenizer) == [1, n_cached + 1]


def test_token_queries_match_reference_tokenizers(
    spark, medium_tables, codecs, counters
):
    counts_by_id = records(queries.token_counts(spark, medium_tables))
    round_trips_by_id = records(queries.bpe_round_trip(spark, medium_tables))
    for row in read_parquet_rows(medium_tables):
        doc_id, text = row["doc_id"], row["text"]
        n_tokens, packed = len(counters[1].encode(text)), encode_and_pack(
            codecs[1], text
        )
        digests = [
            hashlib.sha256(content).hexdigest() for content in (packed, text.encode())
        ]
        assert [*counts_by_id[doc_id].values()] == [
            doc_id,
            len(text.encode()),
            n_tokens,
            n_tokens > 4096,
        ]
        assert [*round_trips_by_id[doc_id].values()] == [
            doc_id,
            len(packed) // 4,
            *digests,
        ]

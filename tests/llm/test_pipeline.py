"""End-to-end corpus pipeline tests, using synthetic documents that each trigger one stage."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm.queries import BYTE_VOCABULARY
from shoptrail.llm.tokenizer_files import tokenizer_path
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_sentence(seed, n_words=120):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefgh", k=6)) if i % 4 else "the"
        for i in range(n_words)
    )
    return " ".join(words)


def run_pipeline_on_texts(spark, data_dir, texts, benchmark_items):
    rows = [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run_pipeline(spark, str(data_dir))
    assert result_df.columns == [*docs_df.columns, "token_ids", "n_tokens"]
    return result_df


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = random_sentence(0, 30)
    pii_text = random_sentence(1) + " write to ann@example.org"
    texts = [
        (1, random_sentence(2)),
        (1, random_sentence(2)),
        (2, random_sentence(2) + " indeed"),
        (3, "too short"),
        (4, None),
        (5, f"{random_sentence(3)} {benchmark_text}"),
        (6, pii_text),
        (None, random_sentence(4, 30_000)),
    ]
    expected_docs = [
        texts[0],
        (6, pii_text.replace("ann@example.org", "[EMAIL]")),
        texts[-1],
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_VOCABULARY))
    result_df = run_pipeline_on_texts(spark, tmp_path, texts, [(0, benchmark_text)])
    assert_same_rows(
        result_df.select("doc_id", "text", "n_chars", "token_ids"),
        [
            (doc_id, text, len(text), tokenizer.encode(text).ids)
            for doc_id, text in expected_docs
        ],
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert run_pipeline_on_texts(spark, tmp_path, [], []).collect() == []

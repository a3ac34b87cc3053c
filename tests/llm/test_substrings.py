"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import pytest

from shoptrail.llm import batches, queries
from shoptrail.llm.substrings import difference_cover, remove_duplicate_substrings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_words,
    fetch_sql_rows,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df


def reference_substring_dedup(texts, window):
    """Yield each text's word count, removed word count and remaining words joined by spaces."""
    seen = set()
    for text in texts:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = " ".join(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        remaining_words = (
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield len(words), len(removed_positions), " ".join(remaining_words)


def test_difference_cover_generates_every_residue():
    assert difference_cover(13) == [0, 1, 3, 9]
    for period in range(1, 40):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(("window", "period"), [(20, 13), (5, 5)])
def test_finds_minimum_length_duplicates_at_every_offset(
    spark, monkeypatch, window, period
):
    monkeypatch.setattr(batches, "BYTES_PER_SLICE", 2_000)
    rng = random.Random(6)
    base = random_words(rng, 200)
    texts = [
        ["a"] * 50,
        ["b", "c"] * 30,
        random_words(rng, 50_000, 2),
        base,
        base,
        base[5 : 4 + window],
    ]
    texts += [apply_random_edits(rng, base, n_edits) for n_edits in range(1, 12)]
    for first_offset in range(period):
        for second_offset in range(period):
            passage = random_words(rng, window)
            texts += [
                random_words(rng, offset) + passage + random_words(rng, 2)
                for offset in (first_offset, second_offset)
            ]
    texts = [
        "".join(rng.choice([" ", " ", "\n\t"]) + word for word in words)
        for words in texts
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    result_rows = (
        remove_duplicate_substrings(create_documents_df(spark, texts), window, period)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result_rows
    ]
    assert actual == list(reference_substring_dedup(texts, window))
    assert all(
        row.text == (texts[row.doc_id] or "")
        for row in result_rows
        if not row.n_removed
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = [
        (None, "a b c\nd"),
        (-1, "a b c"),
        (-1, "a b c"),
        (2, "x a b c y"),
        (2, "p q r s"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    expected = [(None, 4, 3, "d"), *[(-1, 3, 0, "a b c")] * 2]
    expected += [(2, 5, 3, "x y"), (2, 4, 0, "p q r s")]
    assert_same_rows(remove_duplicate_substrings(docs_df, window=3, period=3), expected)
    assert remove_duplicate_substrings(docs_df.limit(0)).collect() == []


def test_substring_dedup_query_matches_brute_force(spark, medium_tables):
    ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_parquet_rows(medium_tables)
        )
    )
    expected = [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(deduplicated_text.encode()).hexdigest(),
        )
        for doc_id, (n_words, n_removed, deduplicated_text) in zip(
            ids, reference_substring_dedup(texts, 20)
        )
    ]
    actual = queries.substring_dedup(spark, medium_tables).toArrow()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, fetch_sql_rows(queries.SUBSTRING_DEDUP_SQL, medium_tables))

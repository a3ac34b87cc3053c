"""Tests for benchmark contamination detection, using synthetic items and documents."""

import random
import re
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm import alignment, bloom, queries
from shoptrail.llm.decontamination import (
    DEFAULT_CRITERIA,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def reference_alignment_score(item, passage):
    """Compute the Smith-Waterman local alignment score one cell at a time."""
    best, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[-1] - 1))
        best, prev_row = max(best, *row), row
    return best


@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference(item, passage):
    arrays = np.array(item, int), np.array(passage, int)
    result = alignment.align(*arrays)
    span = passage[alignment.find_passage_start(*arrays, result) : result.passage_end]
    assert (
        result.score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, span)
    )


@given(SEQUENCES, SEQUENCES)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    bound = alignment.score_upper_bound(np.array(item, int), np.array(passage, int))
    assert bound >= reference_alignment_score(item, passage)


def test_near_duplicate_scores_match_brute_force(spark, monkeypatch, large_scale_plans):
    monkeypatch.setattr(bloom, "MAX_BITS", 256)
    rng = random.Random(9)
    items = [random_words(rng, size) for size in (6, 15, 30, 30, 60, 120)]
    texts = [random_words(rng, 150) for _ in range(40)]
    for item in items:
        copies = [
            apply_random_edits(rng, item, len(item) * tenths // 10)
            for tenths in range(7)
        ]
        copies += [item[: len(item) // 3], rng.sample(item, len(item))]
        texts += [
            random_words(rng, rng.randrange(99)) + copy + random_words(rng, 20)
            for copy in copies
        ]
    pairs = product(enumerate(texts), enumerate(items))
    scores = [
        (d, i, reference_alignment_score(item, text)) for (d, text), (i, item) in pairs
    ]
    expected = [
        row
        for row in scores
        if row[2] >= DEFAULT_CRITERIA.least_score(len(items[row[1]]))
    ]
    assert 25 < len(expected) < 45
    benchmark = create_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    matches = find_contamination(
        create_documents_df(spark, list(map(" ".join, texts))), benchmark
    )
    assert_same_rows(matches.select("doc_id", "item_id", "score"), expected)


def test_overlapping_item_scores_match_brute_force(spark, large_scale_plans):
    rng = random.Random(4)
    passage = random_words(rng, 60)
    prefix = random_words(rng, 12)
    suffix = random_words(rng, 12)
    common = random_words(rng, 16, vocabulary=3)
    items = [passage + random_words(rng, 6) for _ in range(17)]
    items += [[*prefix, str(number), *suffix] for number in range(30)]
    items += [common + random_words(rng, 10) for _ in range(2)]
    quotes = [
        passage,
        apply_random_edits(rng, passage, 9),
        items[0],
        [*prefix, "99", *suffix],
        common,
    ]
    texts = [
        random_words(rng, 30) + quote + random_words(rng, 30)
        for quote in [*quotes, passage[:6]]
    ]
    texts += [random_words(rng, 150) for _ in range(20)] + [
        [word] * 300 for word in sorted(set(common))
    ]
    pairs = product(enumerate(texts), enumerate(items))
    scores = [
        (d, i, reference_alignment_score(item, text)) for (d, text), (i, item) in pairs
    ]
    expected = [
        row
        for row in scores
        if row[2] >= DEFAULT_CRITERIA.least_score(len(items[row[1]]))
    ]
    assert len(expected) == 3 * 17 + 30 + 2
    docs = create_documents_df(spark, list(map(" ".join, texts)))
    benchmark = create_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(docs, benchmark).select("doc_id", "item_id", "score"),
        expected,
    )
    clean_ids = [(d,) for d in range(len(quotes), len(texts))]
    assert_same_rows(drop_contaminated(docs, benchmark).select("doc_id"), clean_ids)


def test_handles_repeated_leaks_formatting_and_edge_case_rows(spark):
    item = "Which planet has the longest day, Venus or Mars?"
    benchmark = create_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "one")], ITEMS_SCHEMA
    )
    leak = "Quiz: WHICH “planet” has\nthe longest day — venus or mars"
    rows = [
        *enumerate([leak] * 30 + EDGE_CASE_TEXTS),
        (0, leak),
        (0, "clean"),
        (None, leak),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    expected = [(d, i, 18, 1.0, 1, 10) for d in (None, *range(30)) for i in (None, 1)]
    assert_same_rows(find_contamination(docs, benchmark), expected)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"), [row for row in rows if row[1] != leak]
    )


def test_query_finds_documents_containing_benchmark_items(spark, medium_tables):
    def read_normalised(table, key):
        rows = read_parquet_rows(medium_tables, table)
        return [
            (row[key], " ".join(re.findall(r"\w+", row["text"].lower())))
            for row in rows
        ]

    items = read_normalised("benchmark", "item_id")
    texts = read_normalised("documents", "doc_id")
    expected = [(d, i) for d, text in texts for i, item in items if item in text]
    matches = queries.benchmark_contamination(spark, medium_tables)
    assert_same_rows(matches.select("doc_id", "item_id"), expected)

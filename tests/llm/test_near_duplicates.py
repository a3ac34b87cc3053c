"""Tests for the Jaccard similarity join and its groups against a brute-force reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

from shoptrail.llm import components, near_duplicates, queries, set_join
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


def shingles(text, n):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - n, 0) + 1) if words else ()
    return frozenset(" ".join(words[start : start + n]) for start in starts)


def all_links(shingle_sets, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2):
        if (
            a
            and b
            and denominator * min(len(a), len(b)) >= numerator * max(len(a), len(b))
        ):
            overlap = len(a & b)
            if denominator * overlap >= numerator * (len(a) + len(b) - overlap):
                yield left_id, right_id, overlap / (len(a) + len(b) - overlap)


def connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right, *_ in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def expected_groups(rows, n, threshold):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    component_ids = connected_components(
        shingle_sets, all_links(shingle_sets, threshold)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def borderline_texts():
    """Generate near-duplicate texts whose similarity is close to the threshold.

    Includes star-shaped clusters, a chain of edits, and a shared passage with short unique suffixes.
    """
    rng = random.Random(7)
    texts = [random_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)]
    for size in (30, 100, 2_000):
        base = random_words(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randrange(1, 2 + size // 30))
            for _ in range(40)
        ]
    chain_words = random_words(rng, 80)
    passage = random_words(rng, 60)
    for _ in range(40):
        chain_words = apply_random_edits(rng, chain_words, 2)
        texts += [
            chain_words,
            passage + random_words(rng, rng.randrange(4, 14)),
            random_words(rng, 50) + passage,
        ]
    texts = [" ".join(words) for words in texts]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "äöü",
        "ÄÖÜ",
        *(t.upper() for t in texts[::9]),
    ]
    rng.shuffle(texts)
    return texts


def test_groups_are_exact_with_tiling_and_multiple_leaders(
    spark, monkeypatch, large_scale_plans
):
    monkeypatch.setattr(set_join, "TILE_SIDE", 7)
    monkeypatch.setattr(set_join, "COMPARISONS_PER_ENTRY", 0)
    monkeypatch.setattr(set_join, "MIN_PROGRESS", 0.99)
    texts = borderline_texts()
    groups_df = near_duplicates.groups(
        create_documents_df(spark, texts), n=3, threshold=0.8
    )
    assert_same_rows(groups_df, expected_groups(enumerate(texts), 3, 0.8))


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = borderline_texts()
    shingle_sets = [shingles(text, 3) for text in texts]
    pairs_df, members_df = near_duplicates.find_similar_pairs(
        create_documents_df(spark, texts), n=3, threshold=0.8
    )
    assert_same_rows(
        members_df,
        [(i, shingle_sets.index(s)) for i, s in enumerate(shingle_sets) if s],
    )
    assert_same_rows(
        pairs_df, list(all_links({shingle_sets.index(s): s for s in shingle_sets}, 0.8))
    )


def test_connected_components_merge_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    rng = random.Random(8)
    path_nodes = rng.sample(range(200), 200)
    star_edges = [(300, leaf) for leaf in range(250, 350)]
    edges = [*zip(path_nodes, path_nodes[1:]), *star_edges, (400, 401), (401, 400)]
    edges_df = create_df(spark, edges, "a long, b long").repartition(4)
    component_ids = connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = components.connected_components(edges_df, str(tmp_path))
    assert_same_rows(
        components_df,
        [(node, label) for node, label in component_ids.items() if node != label],
    )


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    rows = [
        (5, "a b c d e"),
        (None, "a b c d"),
        (7, "A b c d"),
        (7, "q"),
        (7, "q"),
        (None, "z"),
    ]
    long_text = " ".join(map(str, range(300_000)))
    rows += [(8, None), (9, ""), (10, long_text), (11, long_text[1_000:])]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    deduplicated_df = near_duplicates.keep_one_per_group(docs_df, n=1, threshold=0.8)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (5, "a b c d e"),
        (7, "q"),
        (None, "z"),
        (8, None),
        (9, ""),
        (10, long_text),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_jaccard_groups_query_matches_brute_force(spark, medium_tables):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(medium_tables)]
    actual = queries.jaccard_groups(spark, medium_tables).toArrow()
    assert_same_rows(actual, expected_groups(rows, 4, 0.85))
    assert_same_rows(actual, fetch_sql_rows(queries.JACCARD_GROUPS_SQL, medium_tables))

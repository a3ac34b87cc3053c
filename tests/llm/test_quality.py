"""Tests for quality metrics against a Python reference, and for each rule. Texts are synthetic."""

import random
from collections import Counter

from shoptrail.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    records,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.plan_rules import physical_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def random_clean_words(count, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefgh", k=6)) if i % 4 else "the" for i in range(count)
    ]


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "x\n \n \nx\nx\r\n<x>"]
    texts.append(" ".join(random_words(rng, 60_000, vocabulary=4)))
    for _ in range(60):
        words = random_words(rng, rng.randrange(80), vocabulary=rng.choice([1, 2, 3]))
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", "\t\n", "* "]) for word in words)
        )
    results_by_id = records(quality.assess_quality(create_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        metrics = results_by_id[doc_id]["quality"]["measures"]
        assert tuple(metrics[name] for name in METRIC_COLUMNS) == measure(text)


def test_each_rule_rejects_only_its_violating_text(spark):
    words = random_clean_words(80)
    lines = [" ".join(words[start : start + 8]) for start in range(0, 80, 8)]
    failing_texts = {
        "length": " ".join(words[:19]),
        "repeated_passages": " ".join(words[:40] * 2),
        "word_length": " ".join(word if word == "the" else word * 4 for word in words),
        "symbols": " # ".join(lines + ["end"] + words[1:3]),
        "non_letters": " ".join(
            word if word == "the" else word[:3] + "12345678" for word in words
        ),
        "capitals": " ".join(words).upper(),
        "stop_words": " ".join(word for word in words if word != "the"),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": "\nagain\nmore\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... " for line in lines),
    }
    assert list(failing_texts) == [rule.name for rule in quality.RULES]
    results_by_id = records(
        quality.assess_quality(
            create_documents_df(spark, ["\n".join(lines), *failing_texts.values()])
        )
    )
    failed_rules = [
        results_by_id[doc_id]["quality"]["failed_rules"]
        for doc_id in sorted(results_by_id)
    ]
    assert failed_rules == [[], *([name] for name in failing_texts)]


def test_ratio_equal_to_threshold_passes(spark):
    passage = random_clean_words(15, seed=1)
    texts = [
        " ".join([*passage, *random_clean_words(n + 1)[1:], *passage]) for n in (70, 69)
    ]
    assert list(
        records(quality.filter_by_quality(create_documents_df(spark, texts)))
    ) == [0]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [" ".join(random_clean_words(30)), None])
    )
    filtered_df = quality.filter_by_quality(docs_df.union(docs_df))
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 0]
    assert quality.filter_by_quality(docs_df.limit(0)).isEmpty()


def test_quality_report_matches_python_reference_and_labels(spark, medium_tables):
    report_df = queries.quality_report(spark, medium_tables)
    assert "Exchange" not in physical_plan(report_df) and "Python" not in physical_plan(
        report_df
    )
    reports_by_id = records(report_df)
    for row in read_parquet_rows(medium_tables):
        n_words, *_, n_repeat_words = expected = measure(row["text"])
        report = reports_by_id[row["doc_id"]]
        assert tuple(report[name] for name in METRIC_COLUMNS) == expected
        assert report["base_failed"] == (
            n_words < 20 or 100 * n_repeat_words > 30 * n_words
        )
    label_rows = read_parquet_rows(medium_tables, "labels")
    labelled_reports = [
        (row["quality"], reports_by_id[row["doc_id"]]) for row in label_rows
    ]
    label_matches = [
        bool(label) == row["kept"]
        for label, row in labelled_reports
        if not row["base_failed"]
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)

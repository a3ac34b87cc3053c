"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from shoptrail.llm import pii, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    records,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.plan_rules import physical_plan


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_digits = [
        sum(divmod(d * (1 + position % 2), 10))
        for position, d in enumerate(extract_digits(match)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def detect_pii_spans(spark, texts, **options):
    results_by_id = records(
        pii.detect_pii(create_documents_df(spark, texts), **options)
    )
    return [results_by_id[doc_id]["pii"] for doc_id in range(len(texts))]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    parts = [*"@.+- ()_a1é😀\n", "a@b.c", "10.0.0.1", "256", "000"]
    parts += ["4111111111111111", "+49 30 901820"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1_500)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    texts += ["0000000000001.2.3.4", "999999999999.1.1.1"]
    for text, spans in zip(
        texts, detect_pii_spans(spark, texts, recognizers=pii.BASE_RECOGNIZERS)
    ):
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans
        ] == reference_spans(text)


def test_scans_entire_text_with_long_runs_or_many_spans(spark):
    runs = ["a" * 200_000, "1" * 200_000, "1 " * 100_000 + "x", "+1" + "(" * 200_000]
    texts = [f"{run} a@b.c" for run in runs] + [
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    spans_per_doc = detect_pii_spans(spark, texts)
    assert [len(spans) for spans in spans_per_doc] == [1, 1, 1, 1, 1, 20_000]
    assert [spans[-1]["end"] for spans in spans_per_doc] == [
        len(text.rstrip()) for text in texts
    ]


def test_detection_uses_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 today": [("iban", 90)],
        "IBAN GB82WEST12345698765432": [("iban", 100)],
        "pay GB83 WEST 1234 5698 7654 32 today": [],
        "my SSN is 078-05-1120": [("ssn", 70)],
        "my SSN is 666-05-1120": [],
        "part 078-05-1120": [],
        "call (202) 555-0143 now": [("local_phone", 60)],
        "rows 202 555 0143": [],
        "call +1 (202) 555-0143 now": [("phone", 100)],
        "visa 4111 1111 1111 1111": [("card", 100)],
        "visa 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 50)],
    }
    spans_per_doc = detect_pii_spans(spark, list(cases))
    assert [
        [(s["kind"], s["score"]) for s in spans] for spans in spans_per_doc
    ] == list(cases.values())


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "é😀 ann@example.org, 10.0.0.1.": "é😀 [EMAIL], [IP].",
        "+378282246310005@example.org wrote": "[EMAIL] wrote",
        "+1 202 555 0143x@example.org!": "[PHONE]!",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = with_conflicting_columns(create_documents_df(spark, list(cases)))
    redacted_df = pii.redact(docs_df.union(docs_df))
    assert (
        redacted_df.columns == docs_df.columns
        and pii.redact(docs_df.limit(0)).isEmpty()
    )
    actual = sorted((row.doc_id, row.text) for row in redacted_df.collect())
    assert actual == sorted([*enumerate(cases.values())] * 2)


def test_pii_report_matches_reference_regexes(spark, medium_tables):
    report_df = queries.pii_report(spark, medium_tables)
    assert "Exchange" not in physical_plan(report_df) and "Python" not in physical_plan(
        report_df
    )
    reports_by_id = records(report_df)
    for row in read_parquet_rows(medium_tables):
        spans, report = reference_spans(row["text"]), reports_by_id[row["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            report["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert set(serialized_spans.split(",")) <= set(report["spans"].split(","))
        assert all(
            report[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in REFERENCE_DETECTORS
        )

"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

import hashlib
import re
from collections import Counter

from axlehouse.llm.queries import secret_spans
from axlehouse.llm.secret_scan import Ownership, redact_secrets, scan_secrets
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, documents

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 12),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}
BY_LANGUAGE = Ownership("source", "lang", example_owners=3, example_repositories=4)

HEX = "0123456789abcdef"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_TOKEN = "madeUp_4x7Qz9madeUp_4x7Qz9"

ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"\U0001f69a é API_KEY\" :  '{HEX}00' and {FAKE_ACCESS_KEY}{HEX}"),
    (
        2,
        "token=secret: hidden-by-the-failed-match passwd=elevenchars Secret=twelve_chars",
    ),
    (
        3,
        f"{FAKE_ACCESS_KEY[:17]} {FAKE_ACCESS_KEY[:18]} {HEX[:15]} {HEX.upper()} toKen=not-an-ascii-letter",
    ),
    (4, f"{HEX} " * 3000),
    *[(5, HEX)] * 3,
    (5, f" {HEX}"),
    (None, f"apikey={FAKE_ACCESS_KEY}"),
]


def reference_spans(text: str | None) -> tuple:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def test_spans_match_reference_on_edge_cases(spark, without_broadcasts):
    actual = scan_secrets(documents(spark, ROWS), BY_LANGUAGE).collect()
    rows = [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans]) for row in actual
    ]
    base_spans = [
        (doc_id, tuple(span for span in spans if span[0] in RULES))
        for doc_id, spans in rows
    ]
    assert Counter(base_spans) == Counter(
        (doc_id, reference_spans(text)) for doc_id, text in ROWS
    )
    extra_spans = [
        (doc_id, *span)
        for doc_id, spans in rows
        for span in spans
        if span[0] not in RULES
    ]
    assert extra_spans == [(1, "opaque", 41, 77)]


def test_classifies_secrets_by_owner_and_repository_counts(spark):
    occurrences = {
        f"{HEX}00": [("r1", "ann"), ("r1", "bob"), ("r1", "cy"), ("r2", "cy")],
        f"{HEX}01": [("r1", "ann"), ("r1", "bob"), ("r1", None)] * 5,
        f"{HEX}02": [(f"r{n}", "ann") for n in range(6)],
        f"{FAKE_OPAQUE_TOKEN}a": [(None, None)] * 2,
        f"{FAKE_OPAQUE_TOKEN}b": [("r1", "ann"), ("r1", "bob")],
        f"token={FAKE_OPAQUE_TOKEN}c": [("r1", "ann")],
        "AnIdentifierThatIsLongAndHas1Digit": [("r1", "ann")],
    }
    rows = [
        (n, text, *occurrence)
        for n, text in enumerate(occurrences)
        for occurrence in occurrences[text]
    ]
    spans = scan_secrets(documents(spark, rows), BY_LANGUAGE).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert set(
        to_multiset(spans, "doc_id", "kind", "repositories", "owners", "status")
    ) == {
        (0, "hex", 4, 3, "example"),
        (1, "hex", 3, 3, "shared"),
        (2, "hex", 6, 1, "live"),
        (3, "opaque", 1, 1, "live"),
        (5, "assign", 1, 1, "live"),
    }


def test_redacts_secrets_and_preserves_example_values(spark):
    cases = {
        f'\ufeff\U0001f69a token = "{HEX}.x"\ufeff é {FAKE_ACCESS_KEY}': (
            '\ufeff\U0001f69a token = "[REDACTED]"\ufeff é [REDACTED]'
        ),
        f"{FAKE_ACCESS_KEY}{HEX}": "[REDACTED]",
        f"{HEX}{FAKE_ACCESS_KEY} end": "[REDACTED] end",
        f"{HEX} " * 500: "[REDACTED] " * 500,
    }
    examples = [(n, f"see {HEX}ff", "r", f"owner{n}") for n in range(4)]
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *examples, *((None, text) for text in [*cases] * 2)]
    )
    expected = [row[:2] for row in EDGE_CASE_ROWS + examples] + [
        (None, t) for t in [*cases.values()] * 2
    ]
    result = redact_secrets(docs, BY_LANGUAGE)
    assert result.dtypes == docs.dtypes
    assert to_multiset(result, "doc_id", "text", "n_chars", "secret") == Counter(
        (doc_id, text, len(text or ""), "extra") for doc_id, text in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(documents(spark, []), BY_LANGUAGE).count() == 0


def test_sample_corpus_matches_reference(spark, sample):
    expected = []
    for row in spark.read.parquet(f"{sample}/documents.parquet").collect():
        spans = reference_spans(row.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result = secret_spans(spark, sample)
    assert to_multiset(result, *result.columns[:6]) == Counter(expected)

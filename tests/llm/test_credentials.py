import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from rillwork.llm.credentials import (
    DEFAULT_DETECTION_RULES,
    DEFAULT_SCOPE_BREAK,
    SECRET,
    find_secrets,
    format_spans,
)
from rillwork.llm.plans import secret_report
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side

# All credentials and hosts in this file are dummy values.
ACCESS_ID = "AKIA" + "MADEUP0000000000"
MIXED_KEY = "MadeUp/" * 5 + "12345"
HEX = "0123456789abcdef" * 2


def find_high_confidence_spans(text):
    """Find high-confidence (strong) credential spans independently of the library's patterns."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, group, min_length in rules
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_credential_spans(text, max_gap):
    scope_breaks = [
        match.start() for match in re.finditer(DEFAULT_SCOPE_BREAK, text, re.ASCII)
    ]
    candidates = []
    for rule in DEFAULT_DETECTION_RULES:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            is_strong = bool(rule.strong) and len(match[rule.group]) >= rule.min_length
            candidates.append(
                (
                    rule.strong if is_strong else rule.weak,
                    *match.span(),
                    rule.role,
                    is_strong,
                )
            )

    def is_credential_pair(span, other):
        (_, start, end, role, _), (_, later_start, _, later_role, _) = sorted(
            [span, other], key=lambda candidate: candidate[1]
        )
        is_out_of_scope = later_start - end > max_gap or any(
            start <= offset < later_start for offset in scope_breaks
        )
        return (role == SECRET) != (later_role == SECRET) and not is_out_of_scope

    annotated_spans = [
        (*span, any(is_credential_pair(span, other) for other in candidates))
        for span in candidates
    ]
    return sorted(
        (span for span in annotated_spans if any(span[-2:])), key=lambda span: span[1]
    )


def test_low_confidence_spans_are_reported_only_when_paired_within_scope(spark):
    expected = {
        f"😀 {ACCESS_ID} {MIXED_KEY}": "access:2:22,key:23:63",
        MIXED_KEY: "",
        f"{ACCESS_ID}\n\n{MIXED_KEY}": "access:0:20",
        f"{ACCESS_ID}\n[other]\n{MIXED_KEY}": "access:0:20",
        f"{ACCESS_ID}{' ' * 256}{MIXED_KEY}": "access:0:20,key:276:316",
        f"{ACCESS_ID}{' ' * 257}{MIXED_KEY}": "access:0:20",
        "user=ann https://db.invalid/x": "",
        "password=abc pwd=abc": "",
        "sql://ann:abc@db.invalid": "url:0:24,url_login:6:13",
        "host=db.invalid:5432\nuser=ann\npassword=abc": "host:0:20,identifier:21:29,short_assign:30:42",
        f"TOKEN = '{HEX}'": "assign:0:41,hex:9:41",
        "token=secret: 12345678": "",
    }
    spans_df = find_secrets(corpus.frame(spark, enumerate(expected))).select(
        "doc_id", format_spans(F.col("spans"))
    )
    corpus.assert_same_rows(spans_df.collect(), enumerate(expected.values()))


@pytest.mark.parametrize("reach", [3, 40])
def test_matches_brute_force_on_random_and_edge_case_texts(spark, reach):
    rng = random.Random(reach)
    fragments = [
        ACCESS_ID,
        MIXED_KEY,
        HEX,
        HEX[1:],
        "AKIA1",
        "Token",
        "toKen",
        "api_key",
        "pwd",
        "user",
        "host",
        "x" * 9,
    ]
    fragments += ["https://a.invalid", *"==::'\"     \n\n\x00😀é", " " * 30, "\n[a]\n"]
    docs = [
        *corpus.edge_case_docs(),
        *(
            (n // 2 or None, "".join(rng.choices(fragments, k=n % 60)))
            for n in range(600)
        ),
    ]
    docs += docs[-50:]
    actual = find_secrets(
        corpus.with_clashing_columns(corpus.frame(spark, docs)), reach=reach
    ).collect()
    corpus.assert_same_rows(
        actual,
        [
            (doc_id, brute_force_credential_spans(text or "", reach))
            for doc_id, text in docs
        ],
    )
    high_confidence_spans = [
        [span[:3] for span in row.spans if span.strong] for row in actual
    ]
    corpus.assert_same_rows(
        high_confidence_spans,
        [find_high_confidence_spans(text or "") for _, text in docs],
    )


def test_handles_credential_only_text_and_empty_input(spark):
    assert (
        len(
            find_secrets(corpus.frame(spark, [(1, "user=a pwd=b " * 10_000)]))
            .first()
            .spans
        )
        == 20_000
    )
    assert find_secrets(corpus.frame(spark, [])).collect() == []


def test_secret_report_counts_and_hashes_high_confidence_spans(spark, recorded):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span[:3])) for span in spans)

    def build_expected_row(doc_id, text):
        spans = find_high_confidence_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialize_spans(spans).encode()).hexdigest(),
            serialize_spans(brute_force_credential_spans(text, 256)),
        )

    report_df = secret_report(spark, recorded)
    docs = corpus.read_rows(recorded, "documents", "doc_id", "text")
    corpus.assert_same_rows(
        report_df.collect(), [build_expected_row(*doc) for doc in docs]
    )
    corpus.assert_runs_in_the_jvm(report_df)

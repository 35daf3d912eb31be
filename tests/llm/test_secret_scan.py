"""Tests for secret detection and redaction. All credentials here are fake."""

import hashlib
import random
import re
import string

import pytest

from shoptide.llm import queries
from shoptide.llm.secret_scan import (
    PATTERN_KINDS,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

FAKE_SECRET = "q8Zr2LxV0mTb7WkJ4hYc9NfD"
HEX_STRING = "0123456789abcdef" * 2
CODE_TEMPLATE = "def connect(host, port):\n    client = Client(host=host)\n    {}\n    return client\n"


def found(text, scanner=SecretScanner()):
    return [(span.kind, text[span.start : span.end]) for span in scanner.spans(text)]


def reference_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [(assignment_pattern, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("PassWord: hunter2!", [("assign", "PassWord: hunter2")]),
        ("token=12345 apikey'='123456", [("assign", "apikey'='123456")]),
        ("token: token: abcdefgh", []),
        ("to\u212aen = abcdefgh", []),
        ("xAKIA" + "A" * 16 + " AKIA" + "A" * 15, [("access", "AKIA" + "A" * 16)]),
        (f"z{HEX_STRING[:24]}Z {HEX_STRING[:23]}", [("hex", HEX_STRING[:24])]),
    ],
)
def test_pattern_boundary_cases(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize(
    "line",
    [
        'signing_key = "{}"',
        "Authorization: Bearer {}",
        "sql://app:{}@db",
        "the passphrase is {}",
    ],
)
def test_random_strings_in_sensitive_contexts_are_flagged_as_novel(line):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    sizes = range(20, 320, 6)
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in sizes
    ]
    detected = [
        ("novel", key) in found(CODE_TEMPLATE.format(line.format(key))) for key in keys
    ]
    assert sum(detected) >= 0.97 * len(keys)


@pytest.mark.parametrize(
    "value",
    [
        "your_api_key_goes_here",
        "getDefaultCredentialProvider",
        "DATABASE_CONNECTION_STRING",
    ]
    + ["xX" * 12, "2025-03-04T00-00-00", "internationalization"],
)
def test_identifiers_and_placeholders_are_not_flagged(value):
    assert (
        found(f"auth = {value}") == found(CODE_TEMPLATE.format(f"auth = {value}")) == []
    )


def test_random_string_detection_requires_sensitive_context_or_known_prefix():
    assert found(f"video id {FAKE_SECRET}") == []
    assert found(f"video id ghp_{FAKE_SECRET}") == [("novel", f"ghp_{FAKE_SECRET}")]


def test_surrounding_code_and_known_identifiers_suppress_false_positives():
    identifier = "zq9x_jvk7_wq3z_xj8q_v2"
    line = "auth = zq9x_jvk7_wq3z_xj8q_v2"
    assert found(line) == [("novel", identifier)]
    assert found(f"import zq9x_jvk7_wq3z_xj8q\n{line}") == []
    assert found(line, SecretScanner(identifiers=["zq9x_jvk7", "wq3z_xj8q"])) == []


def test_repeated_secret_is_flagged_at_every_occurrence():
    assert (
        found(f"auth = {FAKE_SECRET}\nauth = {FAKE_SECRET}")
        == [("novel", FAKE_SECRET)] * 2
    )


def test_edge_case_and_long_texts_are_scanned_without_truncation(spark):
    long_text = f"😀{generate_text(1, 300_000)} "
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (20, f"{long_text}auth={FAKE_SECRET}")]),
        "spans",
    )
    spans = [(row.doc_id, row.spans) for row in find_secrets(docs).collect()]
    start = len(long_text) + len("auth=")
    assert spans == [
        *((row[0], []) for row in EDGE_CASE_ROWS),
        (20, [("novel", start, start + len(FAKE_SECRET), start)]),
    ]


def test_redaction_replaces_only_secrets(spark):
    rows = [
        (20, f'é token = "{HEX_STRING}" and auth: {FAKE_SECRET}.'),
        (21, HEX_STRING),
    ]
    redacted_rows = [(20, 'é token = "[SECRET]" and auth: [SECRET].'), (21, "[SECRET]")]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + rows), "redacted")
    assert_rows(
        redact_secrets(docs),
        [(*row, "extra") for row in EDGE_CASE_ROWS + redacted_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
    assert redact_secrets(documents(spark, [])).isEmpty()


def test_report_spans_and_counts_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "=",
        ": ",
        '"',
        " ",
        "é",
        "AKIA",
        "ABCD1234",
        "deadbeef0123",
        FAKE_SECRET,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(200)
    ] + [(200, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, (_, text) in zip(report, rows, strict=True):
        spans = reference_pattern_spans(text)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(kind in span for span in spans) for kind in PATTERN_KINDS
        ]
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans
    assert all(sum(row[column] for row in report) for column in (1, 2, 3, -1))

"""Tests for secret scanning and redaction. All keys and passwords are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlathe.llm import queries
from starlathe.llm.automata import compile_patterns
from starlathe.llm.recipe import read_corpus_table
from starlathe.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    compile_rules,
    find_secrets,
    redact_secrets,
)
from tests.llm.conftest import EDGE_CASE_ROWS, assert_extra_columns_preserved

SCANNER = compile_rules(DEFAULT_RULES)
KEYWORDS = ["PassWord", "token", "api_key", "apikey", "ſecret", "AKIA"]
FRAGMENTS = [*"=: \"'é🙂\nZ", *KEYWORDS, "ABCDEFG", "0123abcd", "f" * 600]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the spans matched by a regex reference implementation of the base rules."""
    rules = {
        "assign": (
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_base_spans_match_regex_reference(texts):
    for text, spans in zip(texts, SCANNER.scan(pa.array(texts))):
        assert [span[:3] for span in spans if span.base] == reference_spans(text)


def test_rejected_match_is_not_rescanned():
    assert SCANNER.scan(pa.array(["token=password: madeUpValue1234"])) == [[]]


PATTERNS = ["(ab|c)*a", "a{2,3}[^b]?", r"(?i:B+)\d", "(a*)*.c|"]
FORWARD = compile_patterns(PATTERNS)
BACKWARD = compile_patterns(PATTERNS, backward=True)


@settings(max_examples=200, deadline=None)
@given(st.text("abcB1\n", min_size=1, max_size=6))
def test_dfa_agrees_with_regex_fullmatch(text):
    expected = sum(
        bool(re.fullmatch(pattern, text)) << i for i, pattern in enumerate(PATTERNS)
    )
    data = np.frombuffer(text.encode(), np.uint8)
    assert FORWARD.accepts[FORWARD.states_after(data)[-1]] == expected
    assert BACKWARD.accepts[BACKWARD.states_after(data[::-1])[-1]] == expected


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    dfa = compile_patterns(["(a|b)*abb"])
    equivalent_dfa = compile_patterns(["(a*b*)*ab{2}|abb"])
    assert np.array_equal(dfa.transitions, equivalent_dfa.transitions)
    assert len(dfa.transitions) == 5


@pytest.mark.parametrize("value", [r"(a)\1", "(?=a)b", "^a", "a*"])
def test_rejects_unsupported_patterns(value):
    with pytest.raises(ValueError):
        compile_rules([SecretRule("odd", "", value)])


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", "ghp_" + "X" * 36),
        ("slack", "xoxb-" + "X" * 24),
        ("jwt", f"eyJ{'X' * 12}.eyJ{'Y' * 12}.{'Z' * 12}"),
        ("url", "://nobody:mädeup@"),
        (
            "pem",
            "-----BEGIN TEST PRIVATE KEY-----\nXXXX\n-----END TEST PRIVATE KEY-----",
        ),
    ],
)
def test_detects_known_secret_formats(kind, secret):
    assert SCANNER.scan(pa.array([f"ünï 🙂 {secret} end"])) == [
        [(kind, 6, 6 + len(secret), False)]
    ]


def test_redaction(documents):
    docs = documents([f'é token = "{"0f" * 20}" end', None])
    assert [row.text for row in redact_secrets(docs).collect()] == [
        'é [ASSIGN]" end',
        "",
    ]


def test_handles_edge_case_rows(awkward):
    scanned_df = find_secrets(awkward)
    assert [row.secret_spans for row in scanned_df.collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(scanned_df)
    assert find_secrets(awkward.limit(0)).collect() == []


def test_corpus_report_matches_reference(spark, data_dir):
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.secret_spans(spark, data_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        expected = reference_spans(texts[row.doc_id] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in expected)

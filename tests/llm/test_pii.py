"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlathe.llm import queries
from starlathe.llm.pii import find_pii, pii_spans, redact_pii
from starlathe.llm.recipe import read_corpus_table
from tests.llm.conftest import EDGE_CASE_ROWS, assert_extra_columns_preserved

FRAGMENTS = [
    *"ab_%+-.@ ()019é​７",
    "255",
    "256.",
    "1.2.3.4",
    "4111111111111111",
    "x@y.z",
    " dot ",
    "[at]",
    " two ",
]


def is_luhn_valid(digits: str) -> bool:
    doubled = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the spans matched by a regex reference implementation of the base rules."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_regex_reference(text):
    spans = pii_spans(text)
    assert [span[:3] for span in spans if span.base] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ada [at] example [dot] org"),
        ("email", "ada(AT)example.org"),
        ("email", "ada dot b at mail dot example dot org"),
        ("email", "seven at example dot org"),
        ("email", "аdа＠ехаmple．org"),
        ("email", "ada​@exam­ple.org"),
        ("email", "&#97;da&#x40;example&period;org"),
        ("email", "ada%40example.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "４１１１１１１１１１１１１１１１"),
        ("phone", "plus one two-zero-two, five five five zero one four three"),
        ("phone", "plus one two oh two, triple five oh one double four"),
        ("phone", "(202) five five five-zero one four three"),
        ("phone", "+١ (202) 555–0143"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    text = f"🙂 Ｓeven​ two three wörds: {disguise}; and more"
    actual = [
        (span.kind, text[span.start : span.end], span.base) for span in pii_spans(text)
    ]
    assert actual == [(kind, disguise, False)]


@pytest.mark.parametrize(
    "text",
    [
        "we met at noon. at example.org",
        "one or two dot the i",
        "plus one for 2025550143",
    ],
)
def test_common_words_are_not_flagged(text):
    assert pii_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1", " at x", "one ", "&#49;", "double "]
)
def test_long_repetitive_input_scans_in_linear_time(unit):
    assert all(span.kind == "ip" for span in pii_spans(unit * 100_000 + " dot"))


@pytest.mark.parametrize(
    "text", ["oh, a double one at 40%", "salt &amp; pepper&#0;&#9999999; 100%2"]
)
def test_benign_escapes_and_exclamations_are_not_flagged(text):
    assert pii_spans(text) == []


def test_redaction_replaces_overlapping_spans_once(documents):
    docs = documents(["write to ada dot b@example.org or 192.0.2.1.", None])
    assert [row.text for row in redact_pii(docs).collect()] == [
        "write to [EMAIL] or [IP].",
        "",
    ]


def test_handles_edge_case_rows(awkward):
    scanned_df = find_pii(awkward)
    assert [row.pii_spans for row in scanned_df.collect()] == [[]] * len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(scanned_df, "pii_spans")
    assert find_pii(awkward.limit(0)).collect() == []


def test_corpus_report_matches_reference(spark, data_dir):
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.personal_data_spans(spark, data_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        expected = reference_spans(texts[row.doc_id] or "")
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in expected)

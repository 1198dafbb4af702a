"""Detect email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Transducers normalize escapes, homoglyphs, spelled-out digits and "at" and "dot" obfuscations. Detectors run on both the
original and the normalized text, and spans found in the latter are mapped back to source offsets. Every detector runs
in linear time. The job makes a single pass over the texts, with no shuffle.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from starlathe.llm.batches import map_texts
from starlathe.llm.frames import sanitize_text, with_struct_fields
from starlathe.llm.spans import SPANS_TYPE, Finding, redact
from starlathe.llm.transducers import (
    DEOBFUSCATION_TRANSDUCERS,
    Span,
    Transducer,
    run_cascade,
)
from starlathe.schemas import quoted

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Match only from the first digit of a run. Retrying from every later digit would take quadratic time.
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN_PATTERN = re.compile(r"[0-9][0-9]*+(?:[ -][0-9]++)*")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL_PHONE_PATTERN = re.compile(r"[+(]?[0-9][ ()0-9-]+[0-9]")


def find_pii(
    docs: DataFrame,
    *,
    transducers: Sequence[Transducer] = DEOBFUSCATION_TRANSDUCERS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii_spans`` with each match's ``kind``, ``start`` and ``end``, ordered by ``KINDS``, then by start.

    ``base`` is true for spans detected without normalization. An obfuscated span covers the full obfuscated text and
    may overlap a base span that covers only part of it. Obfuscated phone numbers need no country code, since the
    obfuscation itself indicates PII. A null or empty text has no spans. Rows are scanned independently.
    """

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [(pii_spans(text, transducers),) for text in texts.to_pylist()]

    return with_struct_fields(
        docs, map_texts(sanitize_text(text_col), scan_batch, f"pii_spans {SPANS_TYPE}")
    )


def redact_pii(
    docs: DataFrame,
    *,
    transducers: Sequence[Transducer] = DEOBFUSCATION_TRANSDUCERS,
    text_col: str = "text",
) -> DataFrame:
    """Replace each :func:`find_pii` match with a placeholder such as ``[EMAIL]``. A null text becomes empty."""

    def redact_batch(texts: pa.Array) -> list[tuple]:
        return [
            (redact(text, pii_spans(text, transducers)),) for text in texts.to_pylist()
        ]

    return with_struct_fields(
        docs,
        map_texts(sanitize_text(text_col), redact_batch, f"{quoted(text_col)} string"),
    )


def pii_spans(
    text: str, transducers: Sequence[Transducer] = DEOBFUSCATION_TRANSDUCERS
) -> list[Finding]:
    """Return the PII spans in a single text."""
    normalized, to_source = run_cascade(text, transducers)
    findings = []
    for kind, detect in _DETECTORS.items():
        base_spans = set(detect(text))
        normalized_spans = (
            [
                *detect(normalized),
                *(_find_national_phones(normalized) if kind == "phone" else ()),
            ]
            if normalized != text
            else []
        )
        obfuscated_spans = {
            to_source(span)
            for span in normalized_spans
            if text[slice(*to_source(span))] != normalized[slice(*span)]
        }
        findings += (
            Finding(kind, *span, span in base_spans)
            for span in sorted(base_spans | obfuscated_spans)
        )
    return findings


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each "@", since matching from every letter is quadratic on long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, (search_start := domain.end())
        else:
            search_start = domain.start()


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _IPV4_PATTERN.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _DIGIT_RUN_PATTERN.finditer(text):
        if 13 <= len(digits := _extract_digits(match)) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_international_phones(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _INTERNATIONAL_PHONE_PATTERN.finditer(text)
        if 9 <= len(_extract_digits(match)) <= 15
    )


def _find_national_phones(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _NATIONAL_PHONE_PATTERN.finditer(text)
        if 9 <= len(_extract_digits(match)) <= 12
    )


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


_DETECTORS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_international_phones,
}
KINDS = tuple(_DETECTORS)

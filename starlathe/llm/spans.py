"""Labelled text spans reported by the PII and secret scanners."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"


class Finding(NamedTuple):
    """A matched span in code point offsets, with ``end`` exclusive. ``base`` marks matches of a base rule."""

    kind: str
    start: int
    end: int
    base: bool


def redact(text: str, findings: Iterable[Finding]) -> str:
    """Replace each span with its kind in brackets. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.start >= cursor:
            parts += text[cursor : finding.start], f"[{finding.kind.upper()}]"
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]


def format_spans(
    spans: Column, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, optionally filtered by ``predicate``."""
    selected = F.filter(spans, predicate) if predicate else spans
    return F.array_join(
        F.transform(
            selected, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_base_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.base & (span.kind == kind))).cast(
        "bigint"
    )

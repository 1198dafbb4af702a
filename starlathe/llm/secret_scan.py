"""Credential detection using a single deterministic finite automaton (DFA) for all rules.

The combined DFA scans each batch of texts once, in reverse, to mark every byte at which a match of any rule starts.
Each byte costs one table lookup regardless of the number of rules, with no backtracking. Forward scans then run only
from the marked positions to find where the longest match ends. The job makes a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starlathe.llm.automata import BOUNDARY, Automaton, compile_patterns
from starlathe.llm.batches import map_texts
from starlathe.llm.frames import sanitize_text, with_struct_fields
from starlathe.llm.spans import SPANS_TYPE, Finding, redact
from starlathe.schemas import quoted


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches the prefix regex ``lead`` followed by the regex ``value``. The span covers both.

    A match whose value is shorter than ``min_value_bytes`` is discarded, and its text is not rescanned. Checking the
    length separately avoids counted repetition in the patterns, which would multiply the number of DFA states.
    """

    kind: str
    lead: str
    value: str
    min_value_bytes: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        12,
    ),
    SecretRule("access", "AKIA", "[A-Z0-9]+", 14),
    SecretRule("hex", "", "[0-9a-f]{16,}"),
)
# Published formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("github", "gh[oprsu]_|github_pat_", "[A-Za-z0-9_]+", 36),
    SecretRule("gitlab", "glpat-", "[A-Za-z0-9_-]+", 20),
    SecretRule("google", "AIza", "[A-Za-z0-9_-]+", 35),
    SecretRule("slack", "xox[abprs]-", "[A-Za-z0-9_-]+", 20),
    SecretRule("stripe", "[rs]k_(?:live|test)_", "[A-Za-z0-9_]+", 24),
    SecretRule("jwt", "eyJ", r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule("bearer", "Bearer ", "[A-Za-z0-9+/_.=-]+", 24),
    SecretRule("url", r"://[^\s:/@]+:", r"[^\s:/@]+@", 4),
    SecretRule(
        "pem",
        "-----BEGIN [A-Z ]*PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]*KEY-----)?",
        0,
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_LEAD, _WHOLE = 1, 2


def find_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``secret_spans`` with each secret's ``kind``, ``start`` and ``end``, sorted by start and then rule order.

    Each rule's matches are leftmost-longest and non-overlapping; matches of different rules may overlap. ``base`` is
    true for ``BASE_RULES``. Null or empty text has no spans. Rows are scanned independently.
    """
    scanner = compile_rules(rules)

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [(findings,) for findings in scanner.scan(texts)]

    return with_struct_fields(
        docs,
        map_texts(sanitize_text(text_col), scan_batch, f"secret_spans {SPANS_TYPE}"),
    )


def redact_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Replace each :func:`find_secrets` match with its kind, such as ``[ACCESS]``. Null text becomes empty."""
    scanner = compile_rules(rules)

    def redact_batch(texts: pa.Array) -> list[tuple]:
        return [
            (redact(text, findings),)
            for text, findings in zip(texts.to_pylist(), scanner.scan(texts))
        ]

    return with_struct_fields(
        docs,
        map_texts(sanitize_text(text_col), redact_batch, f"{quoted(text_col)} string"),
    )


def compile_rules(rules: Sequence[SecretRule]) -> "SecretScanner":
    """Compile the rules into a scanner. The automata are built once and serialized to tasks as arrays."""
    patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
    combined = compile_patterns(patterns, anywhere=True, backward=True)
    if combined.accepts[0]:
        raise ValueError("No rule may match the empty text.")
    anchored = [
        compile_patterns([rule.lead, full_pattern])
        for rule, full_pattern in zip(rules, patterns)
    ]
    return SecretScanner(rules, combined, anchored)


@dataclass(frozen=True)
class SecretScanner:
    """A scanner that finds match starts with one combined DFA and match ends with one anchored DFA per rule."""

    rules: Sequence[SecretRule]
    combined: Automaton
    anchored: Sequence[Automaton]

    def scan(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        buffer = bytes([BOUNDARY]).join([*encoded, b""])
        states = self.combined.states_after(np.frombuffer(buffer, np.uint8)[::-1])[::-1]
        match_starts = np.flatnonzero((self.combined.accepts != 0)[states])
        rule_masks = self.combined.accepts[states[match_starts]]
        matches = sorted(
            (start, rule_index, end)
            for rule_index in range(len(self.rules))
            for start, end in self._extend(
                rule_index, buffer, match_starts[rule_masks >> rule_index & 1 == 1]
            )
        )

        findings: list[list[Finding]] = [[] for _ in encoded]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        byte_offset = char_offset = 0
        for start, rule_index, end in matches:
            text_index = np.searchsorted(text_starts, start, "right") - 1
            if byte_offset < text_starts[text_index]:
                byte_offset = text_starts[text_index]
                char_offset = 0
            byte_offset, char_offset = start, char_offset + _count_code_points(
                buffer[byte_offset:start]
            )
            rule = self.rules[rule_index]
            length = _count_code_points(buffer[start:end])
            findings[text_index].append(
                Finding(
                    rule.kind, char_offset, char_offset + length, rule in BASE_RULES
                )
            )
        return findings

    def _extend(
        self, rule_index: int, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte ranges of one rule's leftmost-longest, non-overlapping matches from the candidate starts."""
        if not len(starts):
            return
        transitions = self.anchored[rule_index].transitions.tolist()
        accepts = self.anchored[rule_index].accepts.tolist()
        dead_state, end = transitions[0][BOUNDARY], 0
        while (index := np.searchsorted(starts, end)) < len(starts):
            start = position = lead_end = value_start = int(starts[index])
            state = 0
            while (state := transitions[state][data[position]]) != dead_state:
                position += 1
                if accepts[state] & _LEAD:
                    lead_end = position
                if accepts[state] & _WHOLE:
                    value_start, end = lead_end, position
            if end - value_start >= self.rules[rule_index].min_value_bytes:
                yield start, end


def _count_code_points(encoded: bytes) -> int:
    return len(encoded.translate(None, bytes(range(0x80, 0xC0))))

"""Transducers that deobfuscate text and map character offsets back to the source."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

Span = tuple[int, int]

# Maps Cyrillic and Greek letters, dashes and dots to their ASCII look-alikes.
_HOMOGLYPHS = {
    **dict(zip("асԁеһіјорԛѕԝху", "acdehijopqswxy")),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY")),
    **dict(zip("αικορυν", "aikopuv")),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("·∙⋅", "."),
}
_DIGIT_NAMES = dict(
    zip("oh zero one two three four five six seven eight nine".split(), "00123456789")
)
_REPEAT_COUNTS = {"double": 2, "triple": 3}


def normalize_character(character: str) -> str:
    """Return the character's ASCII equivalent, an empty string if it is invisible, or else the character unchanged."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if len(normalized) == 1 and normalized.isascii() else character


@dataclass
class RewriteResult:
    """A transducer's output. Each edit is ``(output_start, output_end, source_start, source_end)``."""

    text: str
    edits: list[tuple[int, int, int, int]] = field(default_factory=list)

    def source_span(self, span: Span) -> Span:
        """Map a non-empty output span to the corresponding source span."""
        return self._source_of(span[0])[0], self._source_of(span[1] - 1)[1]

    def _source_of(self, offset: int) -> Span:
        num_prior_edits = bisect_right(self.edits, offset, key=lambda edit: edit[0])
        _, output_end, source_start, source_end = (
            self.edits[num_prior_edits - 1] if num_prior_edits else (0, 0, 0, 0)
        )
        if offset < output_end:
            return source_start, source_end
        source_offset = source_end + offset - output_end
        return source_offset, source_offset + 1


Transducer = Callable[[str], RewriteResult]


def rewrite(
    text: str, pattern: re.Pattern, replace_fn: Callable[[re.Match], str]
) -> RewriteResult:
    """Replace each match with ``replace_fn(match)`` in one left-to-right pass, recording the edited spans."""
    parts = []
    edits = []
    source_offset = 0
    output_offset = 0
    for match in pattern.finditer(text):
        if (replacement := replace_fn(match)) != match[0]:
            parts += text[source_offset : match.start()], replacement
            output_start = output_offset + match.start() - source_offset
            source_offset = match.end()
            output_offset = output_start + len(replacement)
            # Replacing one character with another does not shift any offsets.
            if not len(replacement) == len(match[0]) == 1:
                edits.append((output_start, output_offset, *match.span()))
    return RewriteResult("".join(parts) + text[source_offset:], edits)


def run_cascade(
    text: str, transducers: Sequence[Transducer]
) -> tuple[str, Callable[[Span], Span]]:
    """Apply the transducers in order. Return the final text and a function that maps its spans to source spans."""
    stages = []
    for transducer in transducers:
        stages.append(transducer(text))
        text = stages[-1].text

    def to_source_span(span: Span) -> Span:
        for stage in reversed(stages):
            span = stage.source_span(span)
        return span

    return text, to_source_span


def fold_homoglyphs(text: str) -> RewriteResult:
    """Convert homoglyphs, decimal digits, and full-width and styled characters to ASCII; drop invisible characters."""
    chars_to_replace = (
        []
        if text.isascii()
        else [
            char
            for char in set(text)
            if not char.isascii() and normalize_character(char) != char
        ]
    )
    if not chars_to_replace:
        return RewriteResult(text)
    return rewrite(
        text,
        re.compile(f"[{''.join(sorted(chars_to_replace))}]"),
        lambda match: normalize_character(match[0]),
    )


_FLAGS = re.ASCII | re.IGNORECASE
_ESCAPE_PATTERN = re.compile(
    r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|nbsp);|%(?:40|2b|2e)", _FLAGS
)


def read_escapes(text: str) -> RewriteResult:
    """Decode HTML character references such as "&#64;" and URL percent-encoding such as "%40"."""
    if "&" not in text and "%" not in text:
        return RewriteResult(text)
    return rewrite(
        text, _ESCAPE_PATTERN, lambda match: html.unescape(unquote(match[0]))
    )


_NAME, _TIMES = (f"(?:{'|'.join(words)})" for words in (_DIGIT_NAMES, _REPEAT_COUNTS))
_NEXT_DIGIT = rf"(?:{_TIMES}[ -])?{_NAME}\b"
_SPELLED_DIGIT = rf"(?:(?P<times>{_TIMES})[ -])?(?P<name>{_NAME})\b(?:[ ,-]{{1,2}}(?={_NEXT_DIGIT}))?"
_SPELLED_NUMBER_PATTERN = re.compile(
    rf"\b(?:{_SPELLED_DIGIT}|plus ?(?=\d|{_NEXT_DIGIT}))", _FLAGS
)


def read_spelled_digits(text: str) -> RewriteResult:
    """Convert spelled-out digits to numerals, e.g. "plus four-four two oh double one" to "+442011"."""
    lowered = text.lower()
    if not any(word in lowered for word in ("plus", *_DIGIT_NAMES)):
        return RewriteResult(text)
    return rewrite(
        text,
        _SPELLED_NUMBER_PATTERN,
        lambda match: _spelled_to_digits(match) if match["name"] else "+",
    )


def _spelled_to_digits(match: re.Match) -> str:
    return _DIGIT_NAMES[match["name"].lower()] * (
        _REPEAT_COUNTS[match["times"].lower()] if match["times"] else 1
    )


def _bracketed_pattern(content: str) -> str:
    return rf" ?[\[({{<] ?(?:{content}) ?[\])}}>] ?"


_DOT = "|".join([_bracketed_pattern(r"dot|\."), " dot ", "_dot_", "-dot-"])
_AT = "|".join(
    [
        _bracketed_pattern("at|@"),
        " @ ",
        rf"(?: at |_at_|-at-)(?=[a-z0-9.-]{{1,63}}?(?:{_DOT})[a-z0-9])",
    ]
)
_SEPARATOR_PATTERN = re.compile(
    rf"(?<=[a-z0-9])(?:(?P<dot>{_DOT})|{_AT})(?=[a-z0-9])", _FLAGS
)


def read_separators(text: str) -> RewriteResult:
    """Convert obfuscated separators such as "[at]", "(dot)" and " dot " to "@" and ".".

    A bare "at" is a common word, so it is only converted before a domain whose dot is also obfuscated.
    """
    lowered = text.lower()
    if not any(marker in lowered for marker in ("dot", *"@[({<")):
        return RewriteResult(text)
    return rewrite(text, _SEPARATOR_PATTERN, lambda match: "." if match["dot"] else "@")


DEOBFUSCATION_TRANSDUCERS: tuple[Transducer, ...] = (
    read_escapes,
    fold_homoglyphs,
    read_spelled_digits,
    read_separators,
)

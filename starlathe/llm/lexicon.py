"""Fuzzy-match lexicon terms in text, and weight each occurrence by its context."""

import re
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from itertools import product

from starlathe.llm.transducers import fold_homoglyphs

# Letters and digits, plus the symbols commonly inserted into a word to evade filters.
_WORD_PATTERN = re.compile(r"\w++(?:[!$*@]{1,2}\w++)*")
# Leetspeak digits and symbols, mapped to the letters they replace. These substitutions have no edit cost.
_LEET_SUBSTITUTIONS = dict(zip("013457!$@", "oieastisa"))
_LEET_TRANSLATION = str.maketrans(_LEET_SUBSTITUTIONS)
_STRAIGHT_QUOTES = r"""(?<!\w)"(?=\S)[^"\n]*"|(?<!\w)'(?=\S)[^'\n]*'(?!\w)"""
_QUOTATION_PATTERN = re.compile(
    rf"{_STRAIGHT_QUOTES}|“[^”\n]*”|„[^“\n]*“|‘[^’\n]*’|«[^»\n]*»"
)
_REPEATED_CHAR_PATTERN = re.compile(r"(\w)\1\1+")
_MAX_STATES = 100_000
_SHORT_TERM_CHARS = 4

# A state of the Levenshtein automaton over the trie: each reachable node, the number of edits used to reach it and,
# partway through a transposition, the character expected next.
Positions = frozenset[tuple[int, int, str]]


def normalize_text(text: str) -> str:
    """Fold homoglyphs, lowercase the text and collapse runs of a repeated word character to two."""
    return _REPEATED_CHAR_PATTERN.sub(r"\1\1", fold_homoglyphs(text).text.lower())


def extract_words(normalized_text: str) -> list[str]:
    return _WORD_PATTERN.findall(normalized_text)


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Terms under four letters get 0, as one edit matches too many words."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


def _generate_obfuscations(term: str) -> Iterator[str]:
    """Generate every normalized spelling in which any of the term's letters are repeated or masked by an asterisk."""
    spellings = product(*((char, char * 2, "*") for char in term))
    return (
        _REPEATED_CHAR_PATTERN.sub(r"\1\1", "".join(spelling)) for spelling in spellings
    )


class FuzzyLexicon:
    """Fuzzy matcher that intersects a trie of terms with Levenshtein automata. An adjacent transposition is one edit.

    A lookup follows every trie path within the edit budget, and stops as soon as none remain. Each set of positions
    is assigned a state id and its transitions are cached, which lazily builds a deterministic automaton (DFA). Once
    the cache is warm, a lookup costs one step per character, regardless of lexicon size. See Schulz and Mihov, "Fast
    string correction with Levenshtein automata" (IJDAR 2002).
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._term_at: dict[int, str] = {}
        for term in terms:
            self._insert(term)
        short_terms = sorted(
            (term for term in self._term_at.values() if len(term) <= _SHORT_TERM_CHARS),
            reverse=True,
        )
        self._disguised = {
            spelling: (1, term)
            for term in short_terms
            for spelling in _generate_obfuscations(term)
        }
        self._forget()

    def match(self, word: str) -> tuple[int, str] | None:
        """Try :meth:`nearest`, then fall back to counting all of a short term's masks and repeats as one edit."""
        return (
            self.nearest(word)
            or self._disguised.get(word)
            or self._disguised.get(word.translate(_LEET_TRANSLATION))
        )

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return (edit distance, term) for the closest term within its edit budget. Ties break lexicographically."""
        if len(self._states) > _MAX_STATES:
            self._forget()
        state = self._start
        for char in word:
            next_state = self._transitions[state].get(char)
            if next_state is None:
                next_state = self._transitions[state][char] = self._number(
                    self._step(self._states[state], char)
                )
            if not (state := next_state):
                return None
        return self._matches[state]

    def _insert(self, term: str) -> None:
        path = [0]
        for char in term:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._budget.append(0)
        self._term_at[path[-1]] = term
        for node in path:
            self._budget[node] = max(self._budget[node], allowed_edits(term))

    def _forget(self) -> None:
        """Reset the DFA cache to just the dead state (0) and the start state."""
        self._numbers: dict[Positions, int] = {}
        self._states: list[Positions] = []
        self._transitions: list[dict[str, int]] = []
        self._matches: list[tuple[int, str] | None] = []
        self._number(frozenset())
        self._start = self._number(self._with_omissions([(0, 0)]))

    def _number(self, positions: Positions) -> int:
        if self._numbers.setdefault(positions, len(self._states)) == len(self._states):
            candidates = (
                (edits, self._term_at[node])
                for node, edits, expected in positions
                if node in self._term_at and not expected
            )
            self._matches.append(
                min(
                    (
                        match
                        for match in candidates
                        if match[0] <= allowed_edits(match[1])
                    ),
                    default=None,
                )
            )
            self._states.append(positions)
            self._transitions.append({})
        return self._numbers[positions]

    def _step(self, positions: Positions, char: str) -> Positions:
        """Consume one character as a zero-cost match, an insertion, a substitution or part of a transposition."""
        variants = {char, _LEET_SUBSTITUTIONS.get(char, char)}
        standard_positions = [
            (node, edits) for node, edits, expected in positions if not expected
        ]
        reached = [
            (node, edits) for node, edits, expected in positions if expected in variants
        ]
        for node, edits in standard_positions:
            reached.append((node, edits + 1))
            reached += (
                (child, edits + (label not in variants))
                for label, child in self._children[node].items()
            )
        return self._with_omissions(reached) | self._begun_swaps(
            standard_positions, variants
        )

    def _begun_swaps(
        self, standard_positions: list[tuple[int, int]], variants: Set[str]
    ) -> Positions:
        """Start transpositions: match the second of two consecutive trie edges, and expect the first's label next."""
        return frozenset(
            (grandchild, edits + 1, skipped_label)
            for node, edits in standard_positions
            if edits < self._budget[node]
            for skipped_label, child in self._children[node].items()
            for label in variants
            if (grandchild := self._children[child].get(label))
            and edits < self._budget[grandchild]
        )

    def _with_omissions(self, stack: list[tuple[int, int]]) -> Positions:
        min_edits: dict[int, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                stack += ((child, edits + 1) for child in self._children[node].values())
        return frozenset((node, edits, "") for node, edits in min_edits.items())


@dataclass(frozen=True)
class ContextRules:
    """Context-based multipliers for a term's weight, so that mentioning an insult counts less than using it.

    A term is ``quoted`` if it is enclosed by quotation marks on the same line and within ``window_chars``. It is
    ``reported`` if one of the ``reporting_words`` occurs within ``window_words`` of it. Otherwise, it is ``addressed``
    if it is unquoted and one of the ``address_words`` occurs in that window.
    """

    window_chars: int = 160
    window_words: int = 5
    quoted: float = 0.25
    reported: float = 0.4
    addressed: float = 1.5
    reporting_words: Set[str] = frozenset(
        "accused alleged called calling described insult insults labelled quote quoted reported said says slur slurs "
        "term terms word words wrote".split()
    )
    address_words: Set[str] = frozenset("you your yours yourself yourselves".split())

    def weigh(self, text: str, start: int, end: int) -> float:
        """Return the weight multiplier for the term at ``text[start:end]``."""
        left = max(0, start - self.window_chars)
        right = end + self.window_chars
        is_quoted = any(
            quote.start() < start and end < quote.end()
            for quote in _QUOTATION_PATTERN.finditer(text, left, right)
        )
        before = _WORD_PATTERN.findall(text, left, start)[::-1]
        after = _WORD_PATTERN.findall(text, end, right)
        context_words = {*before[: self.window_words], *after[: self.window_words]}
        multiplier = self.quoted if is_quoted else 1.0
        if context_words & self.reporting_words:
            return multiplier * self.reported
        return (
            self.addressed
            if not is_quoted and context_words & self.address_words
            else multiplier
        )

    def uses(self, text: str, words: Set[str]) -> Iterator[tuple[str, float]]:
        """Yield (word, weight multiplier) for each occurrence of any of ``words`` in normalized text."""
        return (
            (match[0], self.weigh(text, *match.span()))
            for match in _WORD_PATTERN.finditer(text)
            if match[0] in words
        )

"""Compile regular expressions into a single minimal byte-level DFA and run it with NumPy.

Patterns are parsed with Python's built-in regex parser and combined into an NFA using Thompson's construction. The NFA
is converted to a DFA by subset construction, then minimized with Moore's algorithm.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count
from re import _parser as syntax

import numpy as np

# Separator that stops a match from spanning two texts. This byte never occurs in UTF-8, and no pattern matches it.
BOUNDARY = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 50_000

_ANY_BYTE = frozenset(range(BOUNDARY))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: string.digits,
    syntax.CATEGORY_SPACE: string.whitespace,
    syntax.CATEGORY_WORD: string.ascii_letters + string.digits + "_",
}
_LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """A byte-level DFA with start state 0.

    ``transitions[state, byte]`` is the next state. Bit n of ``accepts[state]`` is set if the state accepts pattern n.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Run the DFA over ``data`` and return the state after each byte.

        The input is split into vectorized lanes that each start speculatively in state 0. A mispredicted lane is then
        replayed from its actual start state until the two runs converge, usually within one or two bytes.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        lane_states = np.empty(lanes.shape, np.int32)
        flat_transitions = self.transitions.ravel()
        current_states = np.zeros(lanes.shape[1], np.int32)
        for step, step_bytes in enumerate(lanes):
            current_states = lane_states[step] = flat_transitions.take(
                current_states << 8 | step_bytes
            )

        states = lane_states.T.ravel()[: len(data)]
        for start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            state = states[start - 1]
            for position in range(start, min(start + _LANE_BYTES, len(data))):
                state = self.transitions[state, data[position]]
                if state == states[position]:
                    break
                states[position] = state
        return states


def compile_patterns(
    patterns: Sequence[str], *, anywhere: bool = False, backward: bool = False
) -> Automaton:
    """Compile patterns into a minimal DFA that accepts at the end of each match.

    Matches are anchored at the first byte unless ``anywhere`` is set. A ``backward`` DFA reads the text in reverse, so
    it accepts at the start of each match. Patterns must be ASCII and may use character classes, groups, alternation,
    greedy quantifiers and ``(?i:...)``.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns.")
    nfa = _NfaBuilder(backward)
    if anywhere:
        nfa.moves[0].append((frozenset(range(256)), 0))
    accept_masks = {}
    for pattern_id, pattern in enumerate(patterns):
        parsed = syntax.parse(pattern.encode("ascii"))
        accept_masks[
            nfa.add(parsed, nfa.fork(0), bool(parsed.state.flags & re.IGNORECASE))
        ] = (1 << pattern_id)
    return _minimize(_determinize(nfa, accept_masks))


class _NfaBuilder:
    """Builds an NFA using Thompson's construction. Node 0 is the start state."""

    def __init__(self, backward: bool):
        self.moves: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self._free: dict[int, list[int]] = defaultdict(list)
        self._direction = -1 if backward else 1
        self._nodes = count(1)

    def fork(self, *sources: int) -> int:
        """Create a node with an epsilon transition from each source node."""
        node = next(self._nodes)
        for source in sources:
            self._free[source].append(node)
        return node

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, frontier = set(), set(nodes)
        while frontier:
            visited |= frontier
            frontier = {
                target for node in frontier for target in self._free[node]
            } - visited
        return frozenset(visited)

    def add(self, items: Iterable[tuple], node: int, ignore_case: bool) -> int:
        """Append a parsed pattern at ``node`` and return its end node."""
        for opcode, operand in list(items)[:: self._direction]:
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = operand
                group_ignore_case = (
                    ignore_case or add_flags & re.IGNORECASE
                ) and not del_flags & re.IGNORECASE
                node = self.add(subpattern, node, bool(group_ignore_case))
            elif opcode is syntax.BRANCH:
                node = self.fork(
                    *(
                        self.add(branch, self.fork(node), ignore_case)
                        for branch in operand[1]
                    )
                )
            elif opcode is syntax.MAX_REPEAT:
                node = self._repeat(*operand, node, ignore_case)
            else:
                source, node = node, self.fork()
                self.moves[source].append(
                    (_byte_set(opcode, operand, ignore_case), node)
                )
        return node

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        items: Iterable[tuple],
        node: int,
        ignore_case: bool,
    ) -> int:
        for _ in range(min_count):
            node = self.add(items, node, ignore_case)
        if max_count is syntax.MAXREPEAT:
            loop_node = self.fork(node)
            self._free[self.add(items, self.fork(loop_node), ignore_case)].append(
                loop_node
            )
            return self.fork(loop_node)
        exit_nodes = [node]
        for _ in range(max_count - min_count):
            exit_nodes.append(self.add(items, self.fork(exit_nodes[-1]), ignore_case))
        return self.fork(*exit_nodes)


def _byte_set(opcode: object, operand: object, ignore_case: bool) -> frozenset[int]:
    members, negated = bytearray(), False
    for kind, value in operand if opcode is syntax.IN else [(opcode, operand)]:
        negated |= kind in (syntax.NEGATE, syntax.NOT_LITERAL, syntax.ANY)
        if kind in (syntax.LITERAL, syntax.NOT_LITERAL):
            members.append(value)
        elif kind is syntax.RANGE:
            members.extend(range(value[0], value[1] + 1))
        elif kind is syntax.ANY:
            members += b"\n"
        elif kind is syntax.CATEGORY and value in _CATEGORIES:
            members += _CATEGORIES[value].encode()
        elif kind is not syntax.NEGATE:
            raise ValueError(f"An automaton cannot express {kind} in a pattern.")
    charset = frozenset(members + members.swapcase() if ignore_case else members)
    return _ANY_BYTE - charset if negated else _ANY_BYTE & charset


def _determinize(nfa: _NfaBuilder, accept_masks: dict[int, int]) -> Automaton:
    """Convert an NFA to a DFA by subset construction, evaluating one representative per byte equivalence class."""
    byte_sets = [
        _ANY_BYTE,
        *{allowed for edges in nfa.moves.values() for allowed, _ in edges},
    ]
    membership = [[byte in allowed for allowed in byte_sets] for byte in range(256)]
    _, alphabet, byte_to_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure([0])]
    closure = cache(nfa.closure)
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        edges = [edge for node in subset for edge in nfa.moves[node]]
        targets = [
            closure(frozenset(node for allowed, node in edges if byte in allowed))
            for byte in alphabet.tolist()
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states. Use fewer counted repeats."
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [sum(accept_masks.get(node, 0) for node in subset) for subset in subsets]
    return Automaton(
        np.array(transitions, np.int32)[:, byte_to_class], np.array(accepts, np.int64)
    )


def _minimize(dfa: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm: group states by accept mask, then refine by transitions until stable."""
    groups = _factorize_rows(dfa.accepts[:, np.newaxis])
    while (
        refined := _factorize_rows(np.column_stack([groups, groups[dfa.transitions]]))
    ).max() > groups.max():
        groups = refined
    _, representatives = np.unique(groups, return_index=True)
    return Automaton(
        np.ascontiguousarray(groups[dfa.transitions[representatives]]),
        dfa.accepts[representatives],
    )


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign each distinct row an integer ID in order of first appearance, so state 0 remains the start state."""
    row_ids: dict[bytes, int] = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
    )

"""Weighted finite-state transducers over the word classes of a clause, for what is said of whom.

Each transducer rewrites one thing: which words are insults or threats, which of these are
denied, which are only reported, and which are aimed at someone.  Composed, they read a
clause from left to right, and the best path gives a kind for every insult and threat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

# Word classes; a number from 0 to 15 is an insult or a threat, with what is known of it.
INSULT, THREAT, TARGET, NEGATION, REPORT, WORD = "insult", "threat", "target", "negation", "report", "word"
AIMED, DENIED, REPORTED, THREATENS = 1, 2, 4, 8
KINDS = 16
SYMBOLS = (INSULT, THREAT, TARGET, NEGATION, REPORT, WORD, *range(KINDS))
REACH = 3  # words after an insult or threat in which its target may still follow

Symbol = str | int
Arc = tuple[Symbol, float, object]  # output, weight, next state


@dataclass
class Transducer:
    """States with weighted arcs for each symbol read; a path may end in a state that is ``final``."""

    start: object
    arcs: dict[tuple[object, Symbol], list[Arc]]
    final: set

    def best(self, symbols: Iterable[Symbol]) -> list[int]:
        """The kinds that the path with the largest weight gives to the insults and threats read."""
        paths = {self.start: (0.0, None)}
        for symbol in symbols:
            reached: dict = {}
            for state, (weight, kinds) in paths.items():
                for output, gain, to in self.arcs.get((state, symbol), ()):
                    if to not in reached or weight + gain > reached[to][0]:
                        reached[to] = (weight + gain, (output, kinds) if isinstance(output, int) else kinds)
            paths = reached
        _, kinds = max((path for state, path in paths.items() if state in self.final), key=lambda path: path[0])
        found = []
        while kinds:
            kind, kinds = kinds
            found.append(kind)
        return found[::-1]


def transducer(start: object, rule: Callable[[object, Symbol], list[Arc]], final: Callable[[object], bool] = lambda state: True) -> Transducer:
    """The transducer whose arcs ``rule`` gives for a state and a symbol."""
    arcs, states, left = {}, {start}, [start]
    while left:
        state = left.pop()
        for symbol in SYMBOLS:
            arcs[state, symbol] = rule(state, symbol)
            fresh = {to for _, _, to in arcs[state, symbol]} - states
            states |= fresh
            left += fresh
    return Transducer(start, arcs, {state for state in states if final(state)})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that reads what ``first`` reads and writes what ``second`` makes of its output."""

    def rule(state: tuple, symbol: Symbol) -> list[Arc]:
        return [
            (output, gain + more, (to, then))
            for between, gain, to in first.arcs[state[0], symbol]
            for output, more, then in second.arcs[state[1], between]
        ]

    return transducer((first.start, second.start), rule, lambda state: state[0] in first.final and state[1] in second.final)


def _marks(word_class: str, kind: int) -> Transducer:
    return transducer(0, lambda state, symbol: [(kind if symbol == word_class else symbol, 0.0, 0)])


def _after(word_class: str, bit: int) -> Transducer:
    """Mark with ``bit`` every insult and threat that follows a word of this class."""

    def rule(seen: bool, symbol: Symbol) -> list[Arc]:
        return [(symbol | bit if seen and isinstance(symbol, int) else symbol, 0.0, seen or symbol == word_class)]

    return transducer(False, rule)


def _aimed(state: int, symbol: Symbol) -> list[Arc]:
    """States: 0 no target yet, -1 a target was named, more: words left in which a promised target must follow."""
    if symbol == TARGET:
        return [(symbol, 0.0, -1)]
    if isinstance(symbol, int):
        if state == 0:  # aimed at no one, or at someone named right after
            return [(symbol, 0.0, 0), (symbol | AIMED, 1.0, REACH)]
        return [(symbol | AIMED, 1.0, state)]
    if state > 0:
        return [(symbol, 0.0, state - 1)] if state > 1 else []
    return [(symbol, 0.0, state)]


GRAMMAR = reduce(compose, [
    _marks(INSULT, 0),
    _marks(THREAT, THREATENS),
    _after(NEGATION, DENIED),
    _after(REPORT, REPORTED),
    transducer(0, _aimed, lambda state: state <= 0),
])

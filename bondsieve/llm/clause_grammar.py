"""A weighted finite-state grammar for scoring abusive clauses, composed from five transducers.

The input is one symbol per token. The insult and threat transducers select a token as the clause's
head. The other three weight the head by its context: whether it is targeted, negated, or in quoted
or reported speech. Weights multiply along a path, and the best path's weight is the clause's score.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce


class Symbol(IntEnum):
    WORD = auto()
    FILLER = auto()
    ABUSE = auto()
    AMBIGUOUS = auto()
    THING = auto()
    SPEAKER = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORTING = auto()
    QUOTE = auto()
    PAUSE = auto()
    INSULT_HEAD = auto()
    REMARK_HEAD = auto()
    THREAT_HEAD = auto()


HEADS = (Symbol.INSULT_HEAD, Symbol.REMARK_HEAD, Symbol.THREAT_HEAD)

# (next state, output symbol, weight)
Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Weights:
    """Score multipliers for a head in each context, and the maximum distance to its target."""

    threat_without_intent: float = 0.4
    insult_without_target: float = 0.8
    remark_without_target: float = 0.25
    threat_without_target: float = 0.05
    negated: float = 0.15
    reported: float = 0.25
    target_distance: int = 3


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer that emits one output symbol per input symbol."""

    start: Hashable
    arcs: Callable[[Hashable, Symbol], Iterable[Arc]]
    final_weight: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into `other`."""

        def arcs(state: tuple[Hashable, Hashable], symbol: Symbol) -> Iterator[Arc]:
            for left_state, intermediate, left_weight in self.arcs(state[0], symbol):
                for right_state, output, right_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield (left_state, right_state), output, left_weight * right_weight

        return Transducer(
            (self.start, other.start),
            arcs,
            lambda state: self.final_weight(state[0]) * other.final_weight(state[1]),
        )


class Grammar:
    """The composed transducers, compiled into a transition table over their reachable states."""

    def __init__(self, weights: Weights) -> None:
        builders = (
            _build_threat_transducer,
            _build_target_transducer,
            _build_negation_transducer,
            _build_reported_speech_transducer,
        )
        composed = reduce(
            Transducer.compose,
            (build(weights) for build in builders),
            _build_insult_transducer(),
        )
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._moves: list[dict[Symbol, list[tuple[int, float, bool]]]] = []
        for state in states:
            transitions = {symbol: [] for symbol in Symbol if symbol not in HEADS}
            for symbol, symbol_arcs in transitions.items():
                for next_state, output, weight in composed.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    symbol_arcs.append((state_ids[next_state], weight, output in HEADS))
            self._moves.append(transitions)
        self._final_weights = [composed.final_weight(state) for state in states]

    def score(self, tokens: Iterable[tuple[Symbol, float]]) -> float:
        """Return the best-path (Viterbi) weight for a sequence of `(symbol, severity)` tokens.

        A token's severity applies only on paths where it is the head.
        """
        scores = {0: 1.0}
        for symbol, severity in tokens:
            next_scores: dict[int, float] = {}
            for state, path_weight in scores.items():
                for next_state, weight, is_head in self._moves[state][symbol]:
                    total = path_weight * weight * (severity if is_head else 1.0)
                    if total > next_scores.get(next_state, 0.0):
                        next_scores[next_state] = total
            scores = next_scores
        return max(
            weight * self._final_weights[state] for state, weight in scores.items()
        )


def _build_insult_transducer() -> Transducer:
    """Allow any abusive word to be an insult head, treating the others as intensifiers (fillers).

    An ambiguous word after "the" or "is" becomes a remark head, which scores lower unless a target
    is nearby.
    """

    def arcs(after_thing: bool, symbol: Symbol) -> Iterator[Arc]:
        if symbol in (Symbol.ABUSE, Symbol.AMBIGUOUS):
            is_remark = after_thing and symbol is Symbol.AMBIGUOUS
            yield False, Symbol.REMARK_HEAD if is_remark else Symbol.INSULT_HEAD, 1.0
            yield after_thing, Symbol.FILLER, 1.0
        elif symbol is Symbol.THING:
            yield True, Symbol.FILLER, 1.0
        else:
            yield after_thing and symbol is Symbol.FILLER, symbol, 1.0

    return Transducer(False, arcs)


def _build_threat_transducer(weights: Weights) -> Transducer:
    """Allow a violent verb to be a threat head, at full weight only after an intent word."""

    def arcs(has_intent: bool, symbol: Symbol) -> Iterator[Arc]:
        if symbol is Symbol.VIOLENCE:
            yield False, Symbol.THREAT_HEAD, (
                1.0 if has_intent else weights.threat_without_intent
            )
            yield False, Symbol.WORD, 1.0
        elif symbol is Symbol.INTENT:
            yield True, Symbol.FILLER, 1.0
        else:
            yield has_intent and symbol in (Symbol.FILLER, Symbol.NEGATION), symbol, 1.0

    return Transducer(False, arcs)


def _build_target_transducer(weights: Weights) -> Transducer:
    """Accept exactly one head, at full weight if a target is within range on either side.

    The state holds the head still awaiting a target, if any, and the remaining distance in words.
    """
    targeted = (Symbol.TARGET, 0)
    final_weights = {
        None: 0.0,
        Symbol.TARGET: 1.0,
        Symbol.INSULT_HEAD: weights.insult_without_target,
        Symbol.REMARK_HEAD: weights.remark_without_target,
        Symbol.THREAT_HEAD: weights.threat_without_target,
    }

    def arcs(state: tuple[Symbol | None, int], symbol: Symbol) -> Iterator[Arc]:
        head, remaining = state
        if symbol in HEADS:
            if head is None:
                yield (
                    targeted if remaining else (symbol, weights.target_distance)
                ), symbol, 1.0
        elif symbol is not Symbol.TARGET:
            yield (
                head,
                max(0, remaining - (symbol in (Symbol.WORD, Symbol.SPEAKER))),
            ), symbol, 1.0
        elif head is None:
            yield (None, weights.target_distance), symbol, 1.0
        else:
            yield targeted if remaining else state, symbol, 1.0

    return Transducer((None, 0), arcs, lambda state: final_weights[state[0]])


def _build_negation_transducer(weights: Weights) -> Transducer:
    """Down-weight a head that follows a negation with only fillers and targets in between."""

    def arcs(negated: bool, symbol: Symbol) -> Iterator[Arc]:
        still_negated = negated and symbol in (Symbol.FILLER, Symbol.TARGET)
        weight = weights.negated if negated and symbol in HEADS else 1.0
        yield still_negated or symbol is Symbol.NEGATION, symbol, weight

    return Transducer(False, arcs)


def _build_reported_speech_transducer(weights: Weights) -> Transducer:
    """Down-weight a head in quotes, or after a reporting verb whose subject is not the speaker."""

    def arcs(state: tuple[bool, bool, bool], symbol: Symbol) -> Iterator[Arc]:
        reported, quoted, first_person = state
        weight = weights.reported if (reported or quoted) and symbol in HEADS else 1.0
        if symbol is Symbol.QUOTE:
            yield (False, not quoted, False), symbol, weight
        else:
            reported = reported or (symbol is Symbol.REPORTING and not first_person)
            first_person = symbol is Symbol.SPEAKER or (
                first_person and symbol in (Symbol.FILLER, Symbol.TARGET)
            )
            yield (reported, quoted, first_person), symbol, weight

    return Transducer((False, False, False), arcs)

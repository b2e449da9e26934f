"""Weighted grammar for scoring abusive clauses, composed of five small finite-state transducers.

Insults and threats emit an ``OFFENCE`` symbol. A target increases its weight, while negation and
reported speech sharply reduce it. Most states track the number of words left in a cue's scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntEnum, auto
from functools import reduce

from shelfcast.llm.transducers import Arc, WeightedTransducer


class Symbol(IntEnum):
    WORD = auto()
    INSULT = auto()
    INTENSIFIER = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATOR = auto()
    REPORTING = auto()
    QUOTE = auto()
    COMMA = auto()
    CONTRAST = auto()
    SENTENCE_END = auto()
    OFFENCE = auto()


# English words and punctuation, grouped by grammar symbol.
ENGLISH_LEXICON = {
    Symbol.INSULT: """
        asshole bastard bitch clown clowns coward cretin disgusting dumb fool fools idiot idiotic
        idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash
        vermin worthless""",
    Symbol.INTENSIFIER: "absolute complete completely damn filthy fucking such total totally utter",
    Symbol.VIOLENCE: "beat burn destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "gonna going i'll shall should wanna want we'll will",
    Symbol.TARGET: "u ur ya you you're your yours yourself yourselves",
    Symbol.NEGATOR: "ain't aren't don't hardly isn't never no nobody not wasn't won't wouldn't",
    Symbol.REPORTING: "alleged called claimed claims quoted reported said says shouted told wrote",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.COMMA: ", ;",
    Symbol.CONTRAST: "although but however yet",
    Symbol.SENTENCE_END: ". ! ? …",
}

_CUE_SCOPE_WORDS = 4
_CLAUSE_DELIMITERS = (Symbol.COMMA, Symbol.CONTRAST)


def _update_cue_scope(
    scope: int, symbol: Symbol, cue: Symbol, max_scope: int = _CUE_SCOPE_WORDS
) -> int:
    """Return the number of words left in the cue's scope after consuming ``symbol``.

    The scope ends after ``max_scope`` plain words or at a clause boundary, whichever comes first.
    """
    if symbol == cue:
        return max_scope
    return (
        0 if symbol in _CLAUSE_DELIMITERS else max(scope - (symbol == Symbol.WORD), 0)
    )


def _insult_transition(stressed: int, symbol: Symbol) -> Arc:
    next_state = _update_cue_scope(stressed, symbol, Symbol.INTENSIFIER, 2)
    if symbol == Symbol.INSULT:
        return Arc(next_state, Symbol.OFFENCE, 1.5 if stressed else 1.0)
    return Arc(next_state, symbol)


def _threat_transition(intended: int, symbol: Symbol) -> Arc:
    is_threat = intended and symbol == Symbol.VIOLENCE
    next_state = _update_cue_scope(intended, symbol, Symbol.INTENT)
    return Arc(next_state, Symbol.OFFENCE if is_threat else symbol)


def _target_transition(state: tuple[int, Symbol], symbol: Symbol) -> Arc:
    """Match a target shortly before an offence, or directly after an offence or violent verb."""
    target_scope, prev_symbol = state
    hostile_symbols = (Symbol.OFFENCE, Symbol.VIOLENCE)
    tracked_symbol = symbol if symbol in hostile_symbols else Symbol.WORD
    next_state = _update_cue_scope(target_scope, symbol, Symbol.TARGET), tracked_symbol
    if symbol == Symbol.TARGET and prev_symbol in hostile_symbols:
        return Arc(
            next_state, Symbol.OFFENCE, 2.0 if prev_symbol == Symbol.OFFENCE else 1.0
        )
    return Arc(
        next_state, symbol, 2.5 if target_scope and symbol == Symbol.OFFENCE else 1.0
    )


def _negation_transition(denied: int, symbol: Symbol) -> Arc:
    weight = 0.1 if denied and symbol == Symbol.OFFENCE else 1.0
    return Arc(_update_cue_scope(denied, symbol, Symbol.NEGATOR), symbol, weight)


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    reported, quoted = state
    weight = 0.15 if (reported or quoted) and symbol == Symbol.OFFENCE else 1.0
    ends_scope = symbol == Symbol.CONTRAST or (quoted and symbol == Symbol.QUOTE)
    reported = symbol == Symbol.REPORTING or (reported and not ends_scope)
    return Arc((reported, quoted != (symbol == Symbol.QUOTE)), symbol, weight)


GRAMMAR = reduce(
    WeightedTransducer.compose,
    (
        WeightedTransducer.from_rule(Symbol, 0, _insult_transition),
        WeightedTransducer.from_rule(Symbol, 0, _threat_transition),
        WeightedTransducer.from_rule(Symbol, (0, Symbol.WORD), _target_transition),
        WeightedTransducer.from_rule(Symbol, 0, _negation_transition),
        WeightedTransducer.from_rule(
            Symbol, (False, False), _reported_speech_transition
        ),
    ),
)


def score_clauses(
    symbols: Sequence[int], token_weights: Sequence[float], *, quoted: bool = False
) -> list[float]:
    """Return a score for each abusive clause in a sentence, given its symbols and token weights.

    Set ``quoted`` if the sentence starts inside a quotation opened by an earlier sentence.
    """
    if quoted:
        symbols = [Symbol.QUOTE, *symbols]
        token_weights = [0.0, *token_weights]
    scores = [0.0]
    for arc, token_weight in zip(GRAMMAR.path(symbols), token_weights):
        if arc.output == Symbol.OFFENCE:
            scores[-1] += arc.weight * token_weight
        elif arc.output in _CLAUSE_DELIMITERS:
            scores.append(0.0)
    return [score for score in scores if score]

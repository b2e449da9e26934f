"""Weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    following: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class WeightedTransducer:
    """Deterministic transducer: each state reachable from ``start`` has one arc per symbol."""

    alphabet: tuple[int, ...]
    start: Hashable
    arcs: Mapping[tuple[Hashable, int], Arc]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[int],
        start: Hashable,
        transition: Callable[[Hashable, int], Arc],
    ) -> WeightedTransducer:
        """Build a transducer by evaluating ``transition`` for every reachable state and symbol."""
        alphabet = tuple(alphabet)
        arcs = {}
        seen = {start}
        stack = [start]
        while stack:
            state = stack.pop()
            for symbol in alphabet:
                arcs[state, symbol] = arc = transition(state, symbol)
                if arc.following not in seen:
                    seen.add(arc.following)
                    stack.append(arc.following)
        return cls(alphabet, start, arcs)

    def compose(self, other: WeightedTransducer) -> WeightedTransducer:
        """Return a transducer that applies ``other`` to this one's output, multiplying weights."""

        def transition(states: tuple[Hashable, Hashable], symbol: int) -> Arc:
            inner = self.arcs[states[0], symbol]
            outer = other.arcs[states[1], inner.output]
            next_state = inner.following, outer.following
            return Arc(next_state, outer.output, inner.weight * outer.weight)

        return self.from_rule(self.alphabet, (self.start, other.start), transition)

    def path(self, symbols: Iterable[int]) -> Iterator[Arc]:
        state = self.start
        for symbol in symbols:
            yield (arc := self.arcs[state, symbol])
            state = arc.following

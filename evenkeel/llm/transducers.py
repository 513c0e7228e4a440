"""Deterministic weighted finite-state transducers. Weights are multiplied under composition."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np


class Arc(NamedTuple):
    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """Emits one symbol per input symbol. ``arc(state, symbol)`` is the transition function."""

    start: Hashable
    arc: Callable[[Any, Any], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def composed_arc(states: tuple, symbol: Hashable) -> Arc:
            first = self.arc(states[0], symbol)
            second = other.arc(states[1], first.output)
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer((self.start, other.start), composed_arc)

    def compiled(self, alphabet: Sequence[Hashable]) -> TransitionTables:
        """Build transition tables for all reachable states, with integer state and symbol ids."""
        states = [self.start]
        state_ids = {self.start: 0}
        output_ids = {}
        transitions = []
        for state in states:
            transitions.append([self.arc(state, symbol) for symbol in alphabet])
            for arc in transitions[-1]:
                output_ids.setdefault(arc.output, len(output_ids))
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
        return TransitionTables(
            next_state=[[state_ids[arc.state] for arc in arcs] for arcs in transitions],
            output=np.array(
                [[output_ids[arc.output] for arc in arcs] for arcs in transitions]
            ),
            weight=np.array([[arc.weight for arc in arcs] for arcs in transitions]),
            output_symbols=tuple(output_ids),
        )


@dataclass(frozen=True, eq=False)
class TransitionTables:
    """A transducer's arcs, indexed by state and input symbol. The initial state is 0."""

    next_state: list[list[int]]
    output: np.ndarray
    weight: np.ndarray
    output_symbols: tuple

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol id and the arc weight for each input symbol."""
        transitions = self.next_state
        inputs = symbols.tolist()
        visited_states = accumulate(
            inputs, lambda state, symbol: transitions[state][symbol], initial=0
        )
        states = np.fromiter(visited_states, np.int64, len(symbols))
        return self.output[states, symbols], self.weight[states, symbols]

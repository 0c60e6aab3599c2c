"""Online Viterbi decoding that emits the minimum-cost path incrementally, as soon as the survivor paths merge.

See Šrámek, Brejová and Vinař, "On-Line Viterbi Algorithm for Analysis of Long Biological Sequences" (2007).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple


class Transition(NamedTuple):
    """A transition to ``state``. The labels leaving one state in one step must be prefix-free."""

    state: int
    cost: int
    label: bytes


class _BackpointerNode:
    """An unbranched segment of the backpointer tree. ``references`` counts its children and its survivor."""

    __slots__ = ("labels", "parent", "references")

    def __init__(self, parent: _BackpointerNode | None, labels: bytes):
        self.parent = parent
        self.labels = bytearray(labels)
        self.references = 1
        if parent:
            parent.references += 1

    def release(self) -> None:
        self.references -= 1
        if not self.references and self.parent:
            self.parent.release()

    def absorb_ancestors(self) -> _BackpointerNode:
        """Compress the path to the root by merging single-child parents into their child, and return the root."""
        while self.parent and self.parent.references == 1:
            self.parent.labels += self.labels
            self.labels, self.parent = self.parent.labels, self.parent.parent
        return self.parent.absorb_ancestors() if self.parent else self

    def unresolved(self) -> list[bytearray]:
        """Return the labels from the root to this node. Branches diverge immediately, so these lists compare fast."""
        return (
            [*self.parent.unresolved(), self.labels] if self.parent else [self.labels]
        )


class ViterbiDecoder:
    """Tracks the minimum-cost path to every state, breaking ties by lexicographic label order.

    The tree has fewer than two nodes per state and stores only the labels since the survivor paths last merged.
    A survivor whose cost exceeds the best by more than ``slack`` is pruned, so that it cannot delay the
    merge. Decoding remains exact if no state can ever make up more than ``slack`` in cost on another.
    """

    def __init__(self, state: int, slack: int):
        self.slack = slack
        self._survivors = {state: (0, _BackpointerNode(None, b""))}

    def advance(self, transitions: Mapping[int, Iterable[Transition]]) -> bytes:
        """Apply one step of transitions from each state and emit the labels now shared by all survivors."""
        best = {}
        for state, (cost, node) in self._survivors.items():
            path = node.unresolved()
            for target, transition_cost, label in transitions[state]:
                candidate = (cost + transition_cost, path, label, node)
                if target not in best or candidate[:3] < best[target][:3]:
                    best[target] = candidate

        max_cost = min(candidate[0] for candidate in best.values()) + self.slack
        previous_survivors = self._survivors
        self._survivors = {
            state: (cost, _BackpointerNode(node, label))
            for state, (cost, _, label, node) in best.items()
            if cost <= max_cost
        }
        for _, node in previous_survivors.values():
            node.release()
        for _, node in self._survivors.values():
            root = node.absorb_ancestors()
        common_prefix, root.labels = bytes(root.labels), bytearray()
        return common_prefix

    def endings(self) -> list[Transition]:
        """Return each survivor's state, total cost and labels not yet emitted."""
        return [
            Transition(state, cost, b"".join(node.unresolved()))
            for state, (cost, node) in self._survivors.items()
        ]

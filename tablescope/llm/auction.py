"""Shortest paths using the auction algorithm (Bertsekas 1991).

Each node has a price that never exceeds the cost of an outgoing arc plus the price of that arc's head. An arc is tight
if the two are equal. The algorithm extends a path along tight arcs where possible; otherwise it raises the price of the
last node and contracts the path. Once the path reaches the target, the prices are optimal duals, so the shortest paths
are exactly those made of tight arcs.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import Any, NamedTuple


class Arc(NamedTuple):
    """A directed edge to the node `head` with a non-negative integer `cost`."""

    label: Any
    head: int
    cost: int


class Auction:
    """Shortest-path solver for a single `target`.

    `arcs` lists each node's outgoing arcs, sorted by label. The graph must not contain zero-cost cycles.
    Prices are shared across searches, so earlier searches warm-start later ones.
    """

    def __init__(self, arcs: Sequence[Sequence[Arc]], target: int):
        self._arcs, self._target = arcs, target
        predecessors = defaultdict(list)
        for tail, outgoing in enumerate(arcs):
            for arc in outgoing:
                predecessors[arc.head].append(tail)
        # Nodes that cannot reach the target keep an infinite price; otherwise bidding on them would never terminate.
        self.prices = [math.inf] * len(arcs)
        stack = [target]
        while stack:
            if self.prices[node := stack.pop()]:
                self.prices[node] = 0
                stack += predecessors[node]

    def cheapest_path(self, origin: int) -> list[Arc] | None:
        """Return the minimum-cost path, breaking ties by label order, or None if the target is unreachable."""
        if self.prices[origin] == math.inf:
            return None
        self._bid(origin)
        return self._trace(origin)

    def _bid(self, origin: int) -> None:
        prices, path = self.prices, [origin]
        while (node := path[-1]) != self._target:
            bid, head = min(
                (cost + prices[head], head) for _, head, cost in self._arcs[node]
            )
            if prices[node] == bid or node == origin:
                path.append(head)
            else:
                path.pop()
            prices[node] = bid

    def _trace(self, origin: int) -> list[Arc]:
        """Run a depth-first search over tight arcs in label order, backtracking from dead ends."""
        prices, path, dead_ends = self.prices, [], set()
        while (node := path[-1].head if path else origin) != self._target:
            tight_arcs = (
                arc
                for arc in self._arcs[node]
                if prices[node] == arc.cost + prices[arc.head]
            )
            if arc := next(
                (arc for arc in tight_arcs if arc.head not in dead_ends), None
            ):
                path.append(arc)
            else:
                dead_ends.add(path.pop().head)
        return path

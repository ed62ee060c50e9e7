"""Per-shard search graph: a batched implementation of Vamana (Subramanya et al. 2019).

A greedy search generates each point's candidate neighbours. Robust pruning then drops candidates that are already
covered by a closer neighbour, so the remaining edges vary in both direction and length.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_N_ENTRY_POINTS = 16
_POINTS_PER_BATCH = 256
# Small enough for a batch's vectors to fit in the CPU cache.
_PAIRS_PER_BATCH = 512
_OPEN = 1
_EMPTY_SLOT = np.float64(np.inf).view(np.int64)


@dataclass(frozen=True)
class GraphSettings:
    """Build settings: maximum out-degree (`degree`) and beam width (`build_beam`). `alpha` above 1 relaxes pruning."""

    degree: int = 32
    build_beam: int = 48
    alpha: float = 1.2

    def __post_init__(self):
        if min(self.degree, self.build_beam) < 2 or self.alpha < 1:
            raise ValueError(
                "The degree and the beam must be at least 2, and alpha at least 1"
            )


class PrunedGraph:
    """A graph of distinct `points`, with `NO_NODE`-padded adjacency lists (`edges`) and entry points (`entries`)."""

    def __init__(self, points: np.ndarray, edges: np.ndarray, entries: np.ndarray):
        self._points = points
        self.edges = edges
        self.entries = entries

    @classmethod
    def build(cls, points: np.ndarray, settings: GraphSettings) -> "PrunedGraph":
        """Build the graph by inserting points in random order, in batches of increasing size.

        The first few points are the entry points. Any nodes left unreachable are added to them, so all can be found.
        """
        order = np.random.default_rng(0).permutation(len(points))
        graph = cls(
            points, np.full((len(points), settings.degree * 3 // 2), NO_NODE), order[:1]
        )
        n_inserted = 1
        while n_inserted < len(points):
            batch = order[
                n_inserted : n_inserted + min(n_inserted // 4 + 1, _POINTS_PER_BATCH)
            ]
            graph.entries = order[: min(n_inserted, _N_ENTRY_POINTS)]
            _, visited = graph._walk(points[batch], settings.build_beam)
            graph._prune(batch, visited, settings)
            graph._link_back(batch, settings)
            n_inserted += len(batch)
        overfull_nodes = np.flatnonzero(graph.edges[:, settings.degree] != NO_NODE)
        graph._prune(overfull_nodes, graph.edges[overfull_nodes], settings)
        graph.edges = graph.edges[:, : settings.degree]
        graph.entries = np.union1d(graph.entries, graph._unreachable())
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found by beam search for each query, nearest first."""
        starts = range(0, len(queries), _POINTS_PER_BATCH)
        return np.vstack(
            [
                self._walk(queries[start : start + _POINTS_PER_BATCH], beam)[0]
                for start in starts
            ]
        )

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand each query's nearest open node until none remain in its beam. Return the beams and expanded nodes.

        Each beam slot is bit-packed into one integer so that a plain sort orders the beam: the high bits of the
        squared distance, then the 1-based node id, then a flag that is set while the node is open (unexpanded).
        """
        tag_mask = (2 << len(self._points).bit_length()) - 1

        def decode_nodes(slots: np.ndarray) -> np.ndarray:
            return ((slots & tag_mask) >> 1) - 1

        # Column 0 is reserved for `NO_NODE`.
        seen = np.zeros((len(queries), len(self._points) + 1), bool)
        seen[:, 0] = True
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        active = np.arange(len(queries))
        candidates = np.tile(self.entries, (len(queries), 1))
        path = []
        while len(active):
            flat_indices = candidates + (active * seen.shape[1] + 1)[:, None]
            unseen = np.flatnonzero(~seen.take(flat_indices))
            seen.put(flat_indices.take(unseen), True)
            new_nodes = candidates.take(unseen)
            distances = self._squared_distances(
                new_nodes, queries, active.take(unseen // candidates.shape[1])
            )
            new_slots = np.full(candidates.shape, _EMPTY_SLOT)
            new_slots.put(
                unseen,
                distances.view(np.int64) & ~tag_mask | (new_nodes + 1) << 1 | _OPEN,
            )
            slots = np.sort(np.hstack([beams[active], new_slots]))[:, :beam]
            beams[active] = slots

            first_open = (slots & _OPEN).argmax(axis=1)
            still_active = np.flatnonzero(beams[active, first_open] & _OPEN)
            active = active[still_active]
            first_open = first_open[still_active]
            beams[active, first_open] ^= _OPEN
            path.append(np.full(len(queries), NO_NODE))
            path[-1][active] = current = decode_nodes(beams[active, first_open])
            candidates = self.edges[current]
        return decode_nodes(beams), np.column_stack(path)

    def _squared_distances(
        self, nodes: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each node to its corresponding query."""
        distances = np.empty(len(nodes))
        for start in range(0, len(nodes), _PAIRS_PER_BATCH):
            pairs = slice(start, start + _PAIRS_PER_BATCH)
            diffs = self._points.take(nodes[pairs], axis=0)
            diffs -= queries.take(query_indices[pairs], axis=0)
            distances[pairs] = np.vecdot(diffs, diffs)
        return distances

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Replace each node's edges with a diverse subset of its candidates, which must be distinct."""
        for start in range(0, len(nodes), _POINTS_PER_BATCH):
            rows = slice(start, start + _POINTS_PER_BATCH)
            self.edges[nodes[rows]] = self._choose(
                nodes[rows], candidates[rows], settings
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> np.ndarray:
        """Select candidates nearest first, skipping those much closer to a selected neighbour than to the node.

        A strict pass runs before the relaxed one, so a cluster of nearby points cannot displace long-range edges.
        """
        products = self._gap_products(nodes, candidates)
        rows = np.arange(len(nodes))
        sq_norms = products.diagonal(axis1=1, axis2=2).copy()
        dist_to_node = np.where(candidates == NO_NODE, np.inf, sq_norms)
        dist_to_neighbours = np.full(dist_to_node.shape, np.inf)
        edges = np.full((len(nodes), self.edges.shape[1]), NO_NODE)
        n_edges = np.zeros(len(nodes), int)
        for relaxation in (1, settings.alpha**2):
            while True:
                eligible_dist = np.where(
                    relaxation * dist_to_neighbours > dist_to_node, dist_to_node, np.inf
                )
                nearest = eligible_dist.argmin(axis=1)
                active = np.flatnonzero(
                    (eligible_dist[rows, nearest] < np.inf)
                    & (n_edges < settings.degree)
                )
                if not len(active):
                    break
                selected = nearest[active]
                edges[active, n_edges[active]] = candidates[active, selected]
                n_edges[active] += 1
                dist_to_node[active, selected] = np.inf
                dist_to_selected = (
                    sq_norms[active]
                    + sq_norms[active, selected, None]
                    - 2 * products[active, selected]
                )
                dist_to_neighbours[active] = np.minimum(
                    dist_to_neighbours[active], dist_to_selected
                )
        return edges

    def _gap_products(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each node's Gram matrix of node-to-candidate vectors, which stays precise far from the origin."""
        products = np.empty((*candidates.shape, candidates.shape[1]))
        batch_size = _PAIRS_PER_BATCH // candidates.shape[1] + 1
        for start in range(0, len(nodes), batch_size):
            rows = slice(start, start + batch_size)
            diffs = self._points.take(candidates[rows], axis=0)
            diffs -= self._points[nodes[rows], None]
            np.matmul(diffs, diffs.mT.copy(), out=products[rows])
        return products

    def _link_back(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges for newly inserted nodes, pruning any target whose adjacency list would overflow."""
        rows, cols = np.nonzero(self.edges[nodes] != NO_NODE)
        targets = self.edges[nodes[rows], cols]
        order = np.argsort(targets, stable=True)
        sources = nodes[rows][order]
        targets = targets[order]
        while len(targets):
            rank = np.arange(len(targets)) - targets.searchsorted(targets)
            slots = (self.edges[targets] != NO_NODE).sum(axis=1) + rank
            fits = slots < self.edges.shape[1]
            self.edges[targets[fits], slots[fits]] = sources[fits]
            sources, targets = sources[~fits], targets[~fits]
            full_nodes = np.unique(targets)
            self._prune(full_nodes, self.edges[full_nodes], settings)

    def _unreachable(self) -> np.ndarray:
        reached = np.zeros(len(self._points) + 1, bool)
        frontier = np.append(self.entries, NO_NODE)
        while len(frontier):
            reached[frontier] = True
            targets = np.unique(self.edges[frontier[frontier != NO_NODE]])
            frontier = targets[~reached[targets]]
        return np.flatnonzero(~reached)

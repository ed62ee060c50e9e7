"""Edit lattices for repairing conversation roles to match `(system? (user assistant)+)?`, solved by an auction algorithm.

A node encodes the number of turns consumed and the current role of the repaired conversation. A segment of turns is
described by a signature with one symbol per turn: the initial of its role (`o` for any other role), in upper case if
the turn is truncated, or `UNUSABLE` if it must be deleted. `END` follows the conversation's last turn. The path of a
complete conversation starts and ends in the `START` state.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from tablescope.llm.auction import Arc, Auction

UNUSABLE, END = "-", "$"
START, SYSTEM, USER, ASSISTANT = STATES = range(4)

_EXPECTED_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

Lattice = list[list[Arc]]
# The `entry` state, `exit` state and `cost` of one path through a segment.
Crossing = dict[str, int]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; retaining a truncated turn adds the `truncated` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if (
            not all(isinstance(cost, int) and cost >= 0 for cost in astuple(self))
            or self.insert == 0
        ):
            raise ValueError(
                "Costs are whole numbers; none may be negative, and an insertion cannot be free"
            )


def build_turn_lattice(signature: str, costs: EditCosts) -> Lattice:
    """Build the outgoing arcs of each node, labelled D (delete), I (insert), K (keep) or R (rerole)."""
    lattice = []
    for symbol in signature:
        layer_start, next_layer_start = len(lattice), len(lattice) + len(STATES)
        penalty = costs.truncated * symbol.isupper()
        for state, expected_role in _EXPECTED_NEXT_ROLE.items():
            arcs = [Arc("I", layer_start + expected_role, costs.insert)]
            if symbol != END:
                arcs.append(Arc("D", next_layer_start + state, costs.delete))
            elif state in (START, ASSISTANT):
                arcs.append(Arc("", next_layer_start + START, 0))
            if symbol.isalpha():
                allowed = (
                    (expected_role, SYSTEM) if state == START else (expected_role,)
                )
                arcs += [
                    Arc("K", next_layer_start + role, penalty)
                    for role in allowed
                    if _ROLES[role][0] == symbol.lower()
                ]
                arcs.append(
                    Arc("R", next_layer_start + expected_role, costs.rerole + penalty)
                )
            lattice.append(sorted(arcs))
    return lattice + [[] for _ in STATES]


def build_segment_lattice(segments: Sequence[Sequence[Crossing]]) -> Lattice:
    """Build a lattice from the `find_best_crossings` results of consecutive segments, labelling each arc by rank."""
    lattice = [[] for _ in range(len(STATES) * (len(segments) + 1))]
    for segment_index, crossings in enumerate(segments):
        layer_start = len(STATES) * segment_index
        next_layer_start = len(STATES) * (segment_index + 1)
        for rank, crossing in enumerate(crossings):
            lattice[layer_start + crossing["entry"]].append(
                Arc(rank, next_layer_start + crossing["exit"], crossing["cost"])
            )
    return lattice


def find_best_crossings(lattice: Lattice) -> list[Crossing]:
    """Return the cheapest crossing per entry/exit state pair, sorted by arc labels, with costs relative to the minimum."""
    paths = []
    for exit_state in STATES:
        auction = _build_auction(lattice, exit_state)
        for entry in STATES:
            if path := auction.cheapest_path(entry):
                paths.append(
                    (
                        [arc.label for arc in path],
                        entry,
                        exit_state,
                        sum(arc.cost for arc in path),
                    )
                )
    min_cost = min(cost for *_, cost in paths)
    return [
        {"entry": entry, "exit": exit_state, "cost": cost - min_cost}
        for _, entry, exit_state, cost in sorted(paths)
    ]


def find_best_states(
    lattice: Lattice, entry: int, exit_state: int
) -> list[tuple[int, int]]:
    """Return each segment's entry and exit states along the cheapest path through a segment lattice."""
    exits = [
        arc.head % len(STATES)
        for arc in _build_auction(lattice, exit_state).cheapest_path(entry)
    ]
    return list(zip([entry, *exits[:-1]], exits, strict=True))


def find_best_edits(
    lattice: Lattice, entry: int, exit_state: int
) -> list[tuple[str, int, int | None, str | None]]:
    """Return (label, cost, turn index, assigned role) for each edit on the cheapest path through a turn lattice."""
    edits = []
    for label, head, cost in _build_auction(lattice, exit_state).cheapest_path(entry):
        n_consumed, state = divmod(head, len(STATES))
        if label:
            edits.append(
                (
                    label,
                    cost,
                    None if label == "I" else n_consumed - 1,
                    _ROLES[state] if label in "IR" else None,
                )
            )
    return edits


def _build_auction(lattice: Lattice, exit_state: int) -> Auction:
    return Auction(lattice, len(lattice) - len(STATES) + exit_state)

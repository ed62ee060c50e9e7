"""Pure-Python reference for conversation repair, using exhaustive search or dynamic programming."""

import hashlib
import re
from itertools import pairwise

from tests.support import group_by_first_column

WELL_FORMED = re.compile("(s?(ua)+)?")
_VALID_PREFIX = re.compile("s?(ua)*u?")


def annotate_faults(turns: list[tuple[str, str]]) -> list[tuple[str, str, str | None]]:
    """Return each turn's role, text and first fault (None if it has no faults)."""
    seen, annotated = set(), []
    for role, text in turns:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        annotated.append(
            (
                role,
                text,
                next((name for name, detected in faults.items() if detected), None),
            )
        )
        seen.add((role, text))
    return annotated


def min_cost_edit_script(
    annotated_turns: list[tuple], exhaustive: bool = False
) -> tuple[int, str, tuple]:
    """Return the optimal (cost, edit codes, repaired turns). Unless `exhaustive`, prune to the best per last role."""

    def encode_roles(turns: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in turns)

    def extend_scripts(scripts: list[tuple], edits: list[tuple]) -> list[tuple]:
        candidates = [
            tuple(map(lambda acc, x: acc + x, script, edit))
            for script in scripts
            for edit in edits
        ]
        candidates = sorted(
            (
                script
                for script in candidates
                if _VALID_PREFIX.fullmatch(encode_roles(script[2]))
            ),
            reverse=True,
        )
        return (
            candidates
            if exhaustive
            else list(
                {encode_roles(script[2][-1:]): script for script in candidates}.values()
            )
        )

    def add_insertions(scripts: list[tuple]) -> list[tuple]:
        edits = [(0, "", ()), (5, "I", (("user", ""),)), (5, "I", (("assistant", ""),))]
        return list(set(extend_scripts(extend_scripts(scripts, edits), edits)))

    scripts = [(0, "", ())]
    for role, text, fault in annotated_turns:
        penalty = 5 * (fault == "truncated")
        keep_or_relabel = [
            (penalty, "K", ((role, text),)),
            *(
                (penalty + 1, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ),
        ]
        scripts = extend_scripts(
            add_insertions(scripts),
            [(2, "D", ()), *(keep_or_relabel if fault in (None, "truncated") else [])],
        )
    return min(
        script
        for script in add_insertions(scripts)
        if WELL_FORMED.fullmatch(encode_roles(script[2]))
    )


def reference_summaries(messages: list[tuple], exhaustive: bool = False) -> list[tuple]:
    """Compute the expected repair summary for each conversation from (id, turn, role, text) rows."""
    summaries = []
    filled = [
        (conv_id, turn, *(" " if value is None else value for value in fields))
        for conv_id, turn, *fields in messages
    ]
    for conv_id, rows in group_by_first_column(filled).items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        annotated, turn_numbers = annotate_faults([row[1:] for row in rows]), {
            row[0] for row in rows
        } - {None}
        n_missing = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(fault == name for *_, fault in annotated)
            for name in ("blank", "duplicate", "truncated")
        ]
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in pairwise(annotated)
        )
        cost, edit_codes, repaired_turns = min_cost_edit_script(annotated, exhaustive)
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        summaries.append(
            (
                conv_id,
                n_missing,
                *fault_counts,
                n_invalid_transitions,
                cost,
                edit_codes,
                digest,
            )
        )
    return summaries

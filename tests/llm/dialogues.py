"""Reference implementations of conversation repair and the prefix trie, plus a synthetic chat turn generator."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, product

TURNS_DDL = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}
WHITESPACE = " \t\n\x0b\x0c\r"

Turn = tuple[str, str]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_turns(rng: random.Random, count: int) -> list[Turn]:
    """Generate synthetic turns drawn from all roles and fault types."""
    roles = ["user"] * 4 + ["assistant"] * 3 + ["system", "tool"]
    texts = [
        f"Line {rng.randrange(4 * count)}{rng.choice(['.', '.', '?', '! ', ''])}"
        for _ in range(count)
    ]
    return [
        (rng.choice(roles), text if rng.random() < 0.9 else "\t ") for text in texts
    ]


def group_by_conversation(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Return the sorted (turn, role, text) tuples for each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in conversations.items()
    }


def detect_faults(turns: Sequence[Turn]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        last_char = text.strip(WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
            None: True,
        }
        faults.append(next(fault for fault, applies in checks.items() if applies))
        seen.add((role, text))
    return faults


def _candidate_edits(
    turn: Turn, fault: str | None
) -> Iterator[tuple[int, str, list[Turn]]]:
    yield 4, "D", []
    if fault not in ("blank", "duplicate"):
        penalty = 3 if fault else 0
        yield penalty, "K", [turn]
        yield from ((penalty + 3, "R", [(role, turn[1])]) for role in ROLES.values())


_INSERTIONS = [
    (3 * len(initials), "I" * len(initials), [(ROLES[c], "") for c in initials])
    for initials in ("", "u", "a", "ua", "au")
]


def _edit_choices(turns: Sequence[Turn]) -> list[list[tuple]]:
    edits = [
        list(_candidate_edits(turn, fault))
        for turn, fault in zip(turns, detect_faults(turns))
    ]
    return [_INSERTIONS, *[choice for edit in edits for choice in (edit, _INSERTIONS)]]


def _role_initials(turns: Iterable[Turn]) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def brute_force_repair(turns: Sequence[Turn]) -> tuple[int, str, list[Turn]]:
    """Return the minimum (cost, audit, result) over all edit scripts. Only feasible for very short conversations."""
    candidates = (
        (sum(costs), "".join(audit), [turn for part in parts for turn in part])
        for costs, audit, parts in (
            zip(*script) for script in product(*_edit_choices(turns))
        )
    )
    return min(
        candidate
        for candidate in candidates
        if re.fullmatch("(s?(ua)+)?", _role_initials(candidate[2]))
    )


def reference_repair(turns: Sequence[Turn]) -> tuple[int, str, list[Turn]]:
    """Return the minimum (cost, audit, result) by dynamic programming, keeping the best candidate per last role."""
    best = {"": (0, "", [])}
    for choices in _edit_choices(turns):
        candidates_by_role = defaultdict(list)
        for (last_role, (cost, audit, result)), (edit_cost, edits, added) in product(
            best.items(), choices
        ):
            initials = (last_role or "^") + _role_initials(added)
            if all(
                prev + curr in ("^s", "^u", "su", "ua", "au")
                for prev, curr in pairwise(initials)
            ):
                candidates_by_role[initials[-1].strip("^")].append(
                    (cost + edit_cost, audit + edits, result + added)
                )
        best = {
            last_role: min(candidates)
            for last_role, candidates in candidates_by_role.items()
        }
    return min(best[""], best["a"])


def reference_repair_report(rows: Iterable[tuple], ids: Iterable[int]) -> list[tuple]:
    report = []
    conversations = group_by_conversation(rows)
    for conv_id in set(ids):
        conv_rows = conversations.get(conv_id, [])
        turns, turn_numbers = [row[1:] for row in conv_rows], {
            row[0] for row in conv_rows
        } - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            detect_faults(turns).count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            prev + curr not in ("su", "ua", "au")
            for prev, curr in pairwise(_role_initials(turns))
        )
        cost, audit, result = reference_repair(turns)
        report.append(
            (
                conv_id,
                gaps,
                *fault_counts,
                invalid_transitions,
                cost,
                audit,
                sha256("\n".join(map(":".join, result))),
            )
        )
    return sorted(report, key=repr)


def reference_trie_report(conversations: dict[int, Sequence[Turn]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_chars = defaultdict(int)
    for node in filter(None, members):
        child_counts[node[:-1]] += 1
    for node, conv_ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
            )
    report = []
    for node, conv_ids in members.items():
        endings_hash = sha256(
            ",".join(
                str(conv_id)
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(node)
            )
        )
        parent = members[node[:-1]][0] if node else None
        report.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                child_counts[node],
                leaf_counts[node],
                saved_chars[node],
                endings_hash,
            )
        )
    return sorted(report, key=repr)

"""Minimum-cost conversation repair, so that user and assistant turns alternate after an optional system turn.

Each turn is encoded as a symbol for its role and fault, and a Viterbi decoder processes the symbols in blocks
of bounded length. Every block after a conversation's first is decoded from all entry states. A second Viterbi
pass over whole blocks then selects among these paths, so a conversation of any length is distributed across
tasks and still gets the exact optimum. Texts are shuffled only if the repaired turns are requested.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.execution import map_text_batches, materialize
from lotledger.llm.survivors import ViterbiDecoder, Transition
from lotledger.llm.turns import (
    COLUMNS,
    to_record_batches,
    order_turns,
    read_turns,
    group_sorted_rows,
    with_content,
)
from lotledger.operators.keyed import aggregate

BLOCK_TURNS = 4096
FAULTS = ("blank", "duplicate", "truncated")

START, PROMPTED, ASKED, ANSWERED = STATES = range(4)
# Maps state -> allowed role initial -> next state. Inserts and reroles use the first role listed.
_STATE_TRANSITIONS = {
    START: {"u": ASKED, "s": PROMPTED},
    PROMPTED: {"u": ASKED},
    ASKED: {"a": ANSWERED},
    ANSWERED: {"u": ASKED},
}
_ACCEPTING_STATES = (START, ANSWERED)

# A symbol is a role initial ('?' if unknown) followed by a fault initial ('-' if none).
_OPENING, _CLOSING = "<<", ">>"
_TURN_SYMBOL_SQL = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') || nvl(left(fault, 1), '-')"
_TRIMMED_TEXT_SQL = r"btrim(text, ' \t\n\u000B\u000C\r')"
_PATH_TYPE = pa.struct(
    {"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64(), "script": pa.string()}
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a turn is free, but a truncated turn that is not deleted adds ``truncated``."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits need positive costs, and the cost of a truncated turn cannot be negative"
            )

    @property
    def slack(self) -> int:
        """Pruning margin: any state can follow another's path after two insertions and deleting a system turn."""
        return 2 * self.insert + self.delete

    @cached_property
    def moves(self) -> dict[str, dict[int, list[Transition]]]:
        """Transition table by symbol and state. Labels pair each edit's initial with the resulting role's initial."""
        symbols = [role_initial + fault for role_initial in "sua?" for fault in "bdt-"]
        transitions = {
            symbol: {state: self._past_turn(state, *symbol) for state in STATES}
            for symbol in symbols
        }
        return transitions | {
            _CLOSING: {state: [self._completion(state)] for state in STATES}
        }

    def _insertion(self, previous: Transition) -> Transition:
        role_initial, state = next(iter(_STATE_TRANSITIONS[previous.state].items()))
        return Transition(
            state,
            previous.cost + self.insert,
            previous.label + f"I{role_initial}".encode(),
        )

    def _completion(self, state: int) -> Transition:
        transition = Transition(state, 0, b"")
        while transition.state not in _ACCEPTING_STATES:
            transition = self._insertion(transition)
        return transition._replace(state=START)

    def _past_turn(self, state: int, role_initial: str, fault: str) -> list[Transition]:
        """Return the best transition to each next state. Two consecutive insertions would only form a cycle."""
        candidates = []
        penalty = self.truncated if fault == "t" else 0
        for from_state, cost, label in (
            Transition(state, 0, b""),
            self._insertion(Transition(state, 0, b"")),
        ):
            candidates.append(Transition(from_state, cost + self.delete, label + b"D-"))
            if fault not in "bd":
                expected_role, next_state = next(
                    iter(_STATE_TRANSITIONS[from_state].items())
                )
                candidates.append(
                    Transition(
                        next_state,
                        cost + penalty + self.rerole,
                        label + f"R{expected_role}".encode(),
                    )
                )
                if role_initial in _STATE_TRANSITIONS[from_state]:
                    candidates.append(
                        Transition(
                            _STATE_TRANSITIONS[from_state][role_initial],
                            cost + penalty,
                            label + f"K{role_initial}".encode(),
                        )
                    )
        return list(
            {
                transition.state: transition
                for transition in sorted(candidates, reverse=True)
            }.values()
        )


class Repair(NamedTuple):
    """Result of a repair, as three lazily evaluated DataFrames.

    ``report`` has one row per conversation: conv_id, ``gaps`` (turn numbers missing between the first and last),
    a count for each of FAULTS, ``illegal`` (adjacent role pairs other than system-user, user-assistant and
    assistant-user), ``cost``, and ``audit`` (the sequence of edit initials).
    ``edits`` has one row per edit: conv_id, ``place`` (increasing), ``edit``, and the source ``turn`` and ``fault``.
    ``turns`` has the repaired conversations: all edits except deletions, with ``role`` and ``text``.
    """

    report: DataFrame
    edits: DataFrame
    turns: DataFrame


def repair_conversations(
    conversations: DataFrame,
    *,
    costs: EditCosts | None = None,
    columns: Sequence[str] = COLUMNS,
) -> Repair:
    """Keep, Rerole, Delete and Insert turns so that each conversation's role initials match ``(s?(ua)+)?``.

    Each turn gets the first fault that applies: blank if it has only ASCII whitespace, duplicate if its role and
    text appeared earlier, or truncated if its last non-whitespace character is not one of ``.!?``. Blank and
    duplicate turns are always deleted. New roles are 'user' or 'assistant', and inserted turns are empty. Ties
    between minimum-cost repairs go to the audit that sorts first.

    Null roles and texts are treated as empty, and null turn numbers sort first. Rows with the same turn number are
    ordered by role and text, and repeated rows count as duplicates. Rows with a null conversation id are dropped.
    Texts are compared in full by digest. Other columns are ignored. Gap counts that overflow 64 bits are null.
    """
    costs, turns = costs or EditCosts(), read_turns(conversations, columns)

    def decode_blocks(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [block_paths(symbols, costs) for symbols in blocks.to_pylist()],
            pa.list_(_PATH_TYPE),
        )

    paths = map_text_batches(
        F.col("symbols"),
        decode_blocks,
        "array<struct<entry: int, exit: int, cost: bigint, script: string>>",
    )
    blocks = materialize(
        _blocks(_with_faults(turns)).withColumn("paths", paths).drop("symbols")
    )
    resolved = blocks.join(
        materialize(_select_block_paths(blocks.filter("shared"), costs.slack)),
        ["conv_id", "block"],
        "left",
    )
    resolved = resolved.withColumn("path", F.expr("paths[nvl(choice, 0)]"))

    edits = _extract_edits(resolved)
    output_columns = ["conv_id", "place", "edit", "turn", "fault"]
    role_sql = "CASE WHEN edit = 'K' THEN role WHEN initial = 'u' THEN 'user' ELSE 'assistant' END AS role"
    inserted = edits.filter("edit = 'I'").withColumns(
        {"role": F.lit(""), "text": F.lit("")}
    )
    repaired = with_content(edits.filter("edit IN ('K', 'R')"), turns).unionByName(
        inserted
    )
    return Repair(
        _summarize_repairs(resolved),
        edits.select(*output_columns),
        repaired.selectExpr(*output_columns, role_sql, "text"),
    )


def block_paths(symbols: str, costs: EditCosts) -> list[tuple[int, int, int, str]]:
    """Return the best (entry, exit, cost, script) paths between a block's entry and exit states, sorted by script."""
    paths, body = [], symbols.removeprefix(_OPENING)
    for entry_state in STATES if body == symbols else [START]:
        decoder = ViterbiDecoder(entry_state, costs.slack)
        prefix = b"".join(
            decoder.advance(costs.moves[body[offset : offset + 2]])
            for offset in range(0, len(body), 2)
        )
        paths += [
            (entry_state, state, cost, (prefix + suffix).decode())
            for state, cost, suffix in decoder.endings()
        ]
    return sorted(paths, key=lambda path: path[3])


def _with_faults(turns: DataFrame) -> DataFrame:
    numbered = materialize(
        order_turns(turns, f"right({_TRIMMED_TEXT_SQL}, 1) AS ending").selectExpr(
            "* EXCEPT (previous)",
            "greatest(CAST(turn AS decimal(20)) - previous.turn - 1, 0) AS gaps",
            "left(previous.role, 1) || left(role, 1) NOT IN ('su', 'ua', 'au') AS illegal",
        )
    )
    occurrences = aggregate(
        numbered,
        ["conv_id", "digest"],
        "min(position) AS first_said",
        "count(*) AS times",
    )
    fault_sql = """CASE WHEN ending = '' THEN 'blank'
                    WHEN position > first_said THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    return numbered.join(
        materialize(occurrences.filter("times > 1")), ["conv_id", "digest"], "left"
    ).selectExpr("*", fault_sql)


def _blocks(turns: DataFrame) -> DataFrame:
    """Group turns into blocks with counts, ``rows`` and ``symbols``. ``shared`` flags multi-block conversations."""
    blocks = aggregate(
        turns.selectExpr(
            "*",
            f"(position - 1) DIV {BLOCK_TURNS} AS block",
            f"{_TURN_SYMBOL_SQL} AS symbol",
        ),
        ["conv_id", "block"],
        "sort_array(collect_list(struct(position, symbol, turn, fault, digest))) AS rows",
        "any(position = n_turns) AS closes",
        "sum(gaps) AS gaps",
        *[f"count_if(fault = '{fault}') AS {fault}" for fault in FAULTS],
        "count_if(illegal) AS illegal",
    )
    symbols = f"IF(block = 0, '{_OPENING}', '') || array_join(rows.symbol, '') || IF(closes, '{_CLOSING}', '')"
    return blocks.selectExpr(
        "*", f"{symbols} AS symbols", "block > 0 OR NOT closes AS shared"
    )


def _select_block_paths(blocks: DataFrame, slack: int) -> DataFrame:
    """Select the optimal path for each block. Paths are labelled by index, which preserves script sort order."""

    def select_paths(
        conv_id: int, rows: Iterable[tuple]
    ) -> Iterator[tuple[int, int, int]]:
        decoder = ViterbiDecoder(START, slack)
        pending_blocks = deque()
        for _, block, entry_states, exit_states, path_costs in rows:
            transitions = defaultdict(list)
            for path_index, (entry_state, exit_state, cost) in enumerate(
                zip(entry_states, exit_states, path_costs)
            ):
                transitions[entry_state].append(
                    Transition(exit_state, cost, bytes([path_index]))
                )
            pending_blocks.append(block)
            yield from (
                (conv_id, pending_blocks.popleft(), path_index)
                for path_index in decoder.advance(transitions)
            )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        choices = (
            choice
            for conversation in group_sorted_rows(batches)
            for choice in select_paths(*conversation)
        )
        return to_record_batches(choices, ["conv_id", "block", "choice"])

    path_summaries = blocks.select(
        "conv_id", "block", "paths.entry", "paths.exit", "paths.cost"
    )
    sorted_summaries = path_summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block"
    )
    return sorted_summaries.mapInArrow(
        process_partition, "conv_id bigint, block bigint, choice bigint"
    )


def _summarize_repairs(blocks: DataFrame) -> DataFrame:
    audit_sql = "struct(block, translate(path.script, 'sua-', '') AS edits)"
    return aggregate(
        blocks,
        ["conv_id"],
        "try_cast(sum(gaps) AS bigint) AS gaps",
        *[f"sum({metric}) AS {metric}" for metric in (*FAULTS, "illegal")],
        "sum(path.cost) AS cost",
        f"array_join(sort_array(collect_list({audit_sql})).edits, '') AS audit",
    )


def _extract_edits(blocks: DataFrame) -> DataFrame:
    """Explode each edit script into one row per edit.

    A script has one step per turn, plus one for any insertions that end the conversation. A step has at most two edits.
    """
    with_steps = blocks.withColumn(
        "steps", F.expr("regexp_extract_all(path.script, '(?:I.)?[DKR].|(?:I.)+', 0)")
    )
    steps = with_steps.selectExpr(
        "conv_id", "block", "posexplode(arrays_zip(rows, steps)) AS (at, step)"
    )
    edits = steps.selectExpr(
        "*", "posexplode(regexp_extract_all(step.steps, '..', 0)) AS (part, label)"
    )
    return edits.selectExpr(
        "conv_id",
        f"2 * (block * {BLOCK_TURNS} + at) + part AS place",
        "left(label, 1) AS edit",
        "right(label, 1) AS initial",
        *[
            f"IF(label LIKE 'I_', NULL, step.rows.{name}) AS {name}"
            for name in ("turn", "fault", "digest")
        ],
    )

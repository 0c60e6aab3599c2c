"""Test conversation repair against a brute-force search over all edits. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from lotledger.llm import queries, repair
from lotledger.llm.repair import EditCosts, block_paths, repair_conversations
from lotledger.llm.survivors import ViterbiDecoder
from tests.helpers import make_df
from tests.llm import dialogues
from tests.llm.corpus import collect_sorted, with_conflicting_columns
from tests.llm.dialogues import TURNS_DDL, random_turns


def symbols(turns):
    initials = [role[0] if role[0] in "sua" else "?" for role, _ in turns]
    return [
        initial + (fault or "-")[0]
        for initial, fault in zip(initials, dialogues.detect_faults(turns))
    ]


def decoded(turns):
    ((_, _, cost, edit_script),) = block_paths(
        f"<<{''.join(symbols(turns))}>>", EditCosts()
    )
    return cost, edit_script[::2]


def test_short_conversations_get_minimum_cost_repair():
    turn_variants = list(
        product(["system", "user", "assistant", "tool"], ["Done.", "Cut", ""])
    )
    short_conversations = [
        turns for length in range(3) for turns in product(turn_variants, repeat=length)
    ]
    for turns in short_conversations + random.Random(0).sample(
        list(product(turn_variants, repeat=3)), 40
    ):
        expected = dialogues.brute_force_repair(turns)
        assert (
            decoded(turns) == expected[:2]
            and dialogues.reference_repair(turns) == expected
        )


def test_tie_breaking_uses_entire_unresolved_suffix():
    rng = random.Random(1)
    monologues = [
        [(role, f"{n}.") for n in range(count)]
        for role in ("user", "assistant")
        for count in (300, 301)
    ]
    for turns in monologues + [
        random_turns(rng, rng.randrange(1, 40)) for _ in range(400)
    ]:
        assert decoded(turns) == dialogues.reference_repair(turns)[:2]


def test_decoder_emits_edits_incrementally_with_small_buffer():
    costs = EditCosts()
    max_buffered = 0
    emitted_count = 0
    decoder = ViterbiDecoder(repair.START, costs.slack)
    for symbol in symbols(random_turns(random.Random(2), 20_000)):
        emitted_count += len(decoder.advance(costs.moves[symbol])) // 2
        max_buffered = max(
            max_buffered, *[len(ending.label) // 2 for ending in decoder.endings()]
        )
    assert emitted_count > 20_000 and max_buffered < 60


@pytest.mark.parametrize("block_turns", [3, 4096])
def test_report_matches_reference_implementation(
    spark, monkeypatch, tiny_blocks, block_turns
):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block_turns)
    rng = random.Random(3)
    chats = [random_turns(rng, rng.randrange(1, 14)) for _ in range(60)] + [
        random_turns(rng, 250)
    ]
    chats += [[("user", f"{n}.") for n in range(count)] for count in (30, 31)]
    rows = [
        (conv_id, n + n // 5, *turn)
        for conv_id, turns in enumerate(chats)
        for n, turn in enumerate(turns)
    ]
    long_text = "é😀 " * 100_000
    rows += [
        (-1, None, None, None),
        (-1, None, "user", "First?"),
        (-1, 0, None, "No role."),
    ]
    rows += [(None, 0, "user", "Lost."), (-4, None, "", "")]
    rows += [(-2, 0, "user", "Twice.")] * 2 + [
        (-2, 0, "assistant", "Tied."),
        (-2, 7, "agent", "No break.\xa0"),
    ]
    rows += [
        (-3, 0, "user", long_text + "."),
        (-3, 1, "user", long_text + "!\x0b"),
        (-3, 2, "user", long_text + "."),
    ]
    rng.shuffle(rows)
    ids = [row[0] for row in rows if row[0] is not None] + [1000]
    turns_df = with_conflicting_columns(make_df(spark, TURNS_DDL, rows)).selectExpr(
        "*", "0 AS digest", "0 AS position", "0 AS fault"
    )
    report = queries.build_repair_report(
        turns_df, make_df(spark, "conv_id bigint", zip(ids))
    )
    assert collect_sorted(report) == dialogues.reference_repair_report(rows, ids)


def test_repair_supports_custom_costs_and_column_names(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", " "),
        ("tool", "Why?"),
        ("agent", "Because"),
    ]
    columns = ["chat", "number", "speaker", "said"]
    turns_df = make_df(
        spark, TURNS_DDL, [(1, n, *turn) for n, turn in enumerate(turns)]
    ).toDF(*columns)
    result = repair_conversations(turns_df, costs=EditCosts(delete=9), columns=columns)
    assert [tuple(row)[2:] for row in result.turns.orderBy("place").collect()] == [
        ("K", 0, None, "system", "Be brief."),
        ("I", None, None, "user", ""),
        ("K", 1, None, "assistant", "Hello."),
        ("R", 3, None, "user", "Why?"),
        ("K", 4, "truncated", "agent", "Because"),
    ]
    assert collect_sorted(result.edits.filter("edit = 'D'"), "turn", "fault") == [
        (2, "blank")
    ]
    assert collect_sorted(result.report, "cost", "audit") == [(18, "KIKDRK")]


def test_handles_min_and_max_turn_numbers(spark):
    turns_df = make_df(
        spark,
        TURNS_DDL,
        [(1, -(2**63), "user", "Low."), (1, 2**63 - 1, "assistant", "High.")],
    )
    assert collect_sorted(repair_conversations(turns_df).report, "gaps", "audit") == [
        (None, "KK")
    ]


def test_empty_input_returns_empty_results(spark):
    assert all(
        df.collect() == [] for df in repair_conversations(make_df(spark, TURNS_DDL, []))
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="positive costs"):
        EditCosts(insert=0)

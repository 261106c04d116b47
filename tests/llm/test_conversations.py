"""Test conversation repair against hand-written cases and brute force. All turns are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from citylake.llm.conversations import (
    build_conversation_reports,
    repair_conversations,
    explode_repaired_turns,
)
from citylake.llm.edit_paths import EDIT_CODES, RoleGrammar, EditLattice
from citylake.sources.paths import stored
from tests.helpers import create_df, values
from tests.llm import brute_force

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "usr", "User", "", None]
TEXTS = [
    "Yes.",
    "Why? \n",
    "cut of",
    "é\u00a0",
    "",
    " \t\x0b",
    None,
    "Long " * 30_000 + "!",
]

# A turn after an assistant turn can be reassigned to either user or tool, so the same edit
# sequence can reach different states.
TOOL_GRAMMAR = RoleGrammar(
    moves=(
        (0, "user", 1),
        (1, "assistant", 2),
        (2, "user", 1),
        (2, "tool", 3),
        (3, "tool", 1),
    ),
    final=(0, 2),
    assignable=("user", "assistant", "tool"),
)


def test_repairs_each_fault_type_with_min_cost_edit(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello!"),
        (1, 5, "user", " "),
        (1, 6, "user", "And th"),
        (2, 0, "system", "Be kind."),
        *[(2, n, ["user", "assistant"][n % 2], f"{n}.") for n in range(1, 6)],
        *[(3, n, ["user", "assistant"][n % 2], f"{n}.") for n in range(2)],
    ]
    chunks_df = stored(repair_conversations(create_df(spark, TURNS_SCHEMA, rows)))
    assert [row[1:-1] for row in values(build_conversation_reports(chunks_df))] == [
        (2, 1, 1, 1, 4, 7, "KKDRDD"),
        (0, 0, 0, 0, 1, 1, "RKKKKK"),
        (0, 0, 0, 0, 0, 0, "KK"),
    ]
    assert values(explode_repaired_turns(chunks_df))[:3] == [
        (1, 0, "system", "Be brief.", "K"),
        (1, 1, "user", "Hello?", "K"),
        (1, 2, "assistant", "Hello!", "R"),
    ]


@pytest.mark.parametrize("piece_turns", [512, 1])
def test_inserts_turns_when_insertion_is_cheapest(spark, piece_turns):
    rows = [(1, 0, "assistant", "One."), (1, 1, "user", "Two?")]
    grammar = RoleGrammar(insert_cost=1, rerole_cost=9, delete_cost=9)
    chunks_df = repair_conversations(
        create_df(spark, TURNS_SCHEMA, rows), grammar, piece_turns
    )
    assert [row[1:] for row in values(explode_repaired_turns(chunks_df))] == [
        (0, "user", "", "I"),
        (1, "assistant", "One.", "K"),
        (2, "user", "Two?", "K"),
        (3, "assistant", "", "I"),
    ]


@pytest.mark.parametrize(
    "grammar, pattern",
    [(RoleGrammar(), "(s?(ua)+)?"), (TOOL_GRAMMAR, "(ua(ua|tta)*)?")],
)
def test_lattice_breaks_cost_ties_lexicographically(grammar, pattern):
    rng = random.Random(1)
    roles = ["x", *grammar.roles]
    faults = [None, "truncated", "blank"]
    sequences = [
        bytes(codes)
        for length in range(3)
        for codes in product(range(12), repeat=length)
    ]
    sequences += [
        bytes(rng.choices(range(12), [9, 1, 1] * 4, k=3 + n % 18)) for n in range(120)
    ]
    lattice = EditLattice(grammar, sequences, [grammar.states] * len(sequences))
    sequence_ids, edits, *_ = lattice.least_paths(np.zeros(len(sequences), int))
    for i, sequence in enumerate(sequences):
        turns = [(roles[code // 3], "", faults[code % 3]) for code in sequence]
        actual = lattice.costs[i, 0], "".join(
            EDIT_CODES[edit] for edit in edits[sequence_ids == i]
        )
        assert (
            actual
            == brute_force.min_cost_repair(turns, pattern, grammar.assignable)[:2]
        )


@pytest.mark.parametrize("piece_turns", [512, 3])
def test_malformed_conversations_match_brute_force_for_any_chunk_size(
    spark, piece_turns
):
    rng = random.Random(2)

    def random_turn(length: int) -> tuple:
        turn_no = rng.choice([None, *range(-2, 2 * length)])
        text = rng.choice(TEXTS) if rng.random() < 0.3 else f"{rng.random()}."
        return turn_no, rng.choice(ROLES), text

    lengths = {None: 7, **{conv_id: 1 + conv_id % 12 for conv_id in range(80)}, 80: 250}
    convs = {
        conv_id: [random_turn(length) for _ in range(length)]
        for conv_id, length in lengths.items()
    }
    convs |= {81: [(0, "user", "Again.")] * 9, 82: [(None, None, None)] * 4}
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [(conv_id, *row) for conv_id in convs for row in convs[conv_id]],
    )
    colliding_cols = dict.fromkeys(
        ["piece", "place", "turns", "cost", "key", "is_long", "a.b"], F.lit(1)
    )

    chunks_df = stored(
        repair_conversations(
            turns_df.withColumns(colliding_cols), piece_turns=piece_turns
        )
    )
    assert values(build_conversation_reports(chunks_df)) == [
        (conv_id, *brute_force.conversation_report(turns))
        for conv_id, turns in convs.items()
    ]
    longest_conv = values(
        explode_repaired_turns(chunks_df).filter("conv_id = 80"), "turn", "role", "text"
    )
    expected_lines = brute_force.min_cost_repair(
        brute_force.find_turn_faults(convs[80])
    )[2]
    assert [
        (turn_no, f"{role}:{text}") for turn_no, role, text in longest_conv
    ] == list(enumerate(expected_lines))
    assert all(
        len(audit.replace("I", "")) <= piece_turns
        for audit in values(chunks_df, "audit")
    )


def test_empty_input_returns_no_rows(spark):
    chunks_df = repair_conversations(create_df(spark, TURNS_SCHEMA, []))
    assert (
        values(build_conversation_reports(chunks_df))
        == values(explode_repaired_turns(chunks_df))
        == []
    )

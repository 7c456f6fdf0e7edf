"""Test conversation repair against exhaustive search, using synthetic and often malformed turns."""

import random
import re
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.conversations import repair_conversations
from barloom.llm.role_edits import RoleOrder
from tests.llm import by_hand
from tests.llm.support import table, with_conflicting_columns

ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
]
TEXTS = ["Hi.", "Why? \n", "and then", "", " \t", None, " "]


def generate_turns(seed: int, length: int) -> list[tuple]:
    rng, turns = random.Random(seed), []
    for i in range(length):
        turn = rng.choice([i, i, i, i + 1, 2 * i, None])
        text = (
            rng.choice(TEXTS) if rng.random() < 0.3 else f"Line {i}{rng.choice('.! ')}"
        )
        turns += [(turn, rng.choice(ROLES), text)] * rng.choice([1, 1, 1, 1, 2, 3])
    return turns


def make_conversations_df(spark, conversations: dict):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return table(spark, "conversations", random.Random(0).sample(rows, len(rows)))


def test_reference_repair_matches_brute_force_search():
    def compute_cost(audit: str, turns: list[tuple]) -> float:
        rows = list(zip(turns, by_hand.find_turn_violations(turns)))
        roles = ""
        total = 0
        for edit in audit:
            (_, source_role, _), violation = (
                ((None, "", ""), None) if edit == "I" else rows.pop(0)
            )
            total += {"K": 0, "R": 2, "I": 2, "D": 3}[edit]
            if edit != "D":
                total += {None: 0, "truncated": 1}.get(violation, 99)
                roles += (
                    (source_role[:1] or "?")
                    if edit == "K"
                    else "ua"[roles.endswith("u")]
                )
        return total if re.fullmatch("(s?(ua)+)?", roles) else 99

    audits = [
        "".join(edits) for size in range(7) for edits in product("DIKR", repeat=size)
    ]
    for seed in range(60):
        turns = by_hand.sort_turns(generate_turns(seed, 3))[:3]
        candidates = (
            audit for audit in audits if len(audit) - audit.count("I") == len(turns)
        )
        assert by_hand.find_min_cost_edits(turns)[:2] == min(
            (compute_cost(audit, turns), audit) for audit in candidates
        )


def test_repair_matches_reference_on_edge_cases_of_varying_length(any_spark):
    conversations = {i: generate_turns(i, 1 + i % 17) for i in range(300)}
    conversations[None] = generate_turns(1, 400)
    conversations[-1] = [(0, "user", "Again.")] * 500 + [
        (None, "assistant", "x" * 10**6)
    ]
    conversations[-2] = [(None, "user", f"Line {i}.") for i in range(90)]
    conversations[-3] = [(i, "user", " ") for i in range(40)]
    repair = repair_conversations(
        with_conflicting_columns(make_conversations_df(any_spark, conversations))
    )

    reports = {conv_id: tuple(report) for conv_id, *report in repair.report().collect()}
    assert reports == {
        key: by_hand.build_repair_report(turns) for key, turns in conversations.items()
    }
    repaired = defaultdict(list)
    for row in repair.turns().orderBy("turn").collect():
        assert row.turn == len(repaired[row.conv_id])
        repaired[row.conv_id].append((row.role, row.text))
    for conv_id, turns in conversations.items():
        assert repaired[conv_id] == list(
            by_hand.find_min_cost_edits(by_hand.sort_turns(turns))[2]
        )
    if repair.cut is not None:
        assert repair.cut.agg(F.max(F.size("repaired"))).first()[0] <= 2 * 16


def test_ranks_break_ties_between_edits_leading_to_different_roles(any_spark):
    next_roles = {
        "user": ["assistant"],
        "assistant": ["tool", "user"],
        "tool": ["tool", "critic"],
    }
    next_roles["critic"] = ["assistant", "user"]
    order = RoleOrder(
        ["user", "tool"], next_roles, ["assistant"], assignable=list(next_roles)
    )
    transitions = {
        role[0]: [r[0] for r in roles] for role, roles in next_roles.items()
    } | {"": "ut"}
    conversations = {i: generate_turns(i, 1 + i % 40) for i in range(120)}

    report = repair_conversations(
        make_conversations_df(any_spark, conversations), order
    ).report()
    assert {row.conv_id: (row.cost, row.audit) for row in report.collect()} == {
        key: by_hand.find_min_cost_edits(
            by_hand.sort_turns(turns), transitions, tuple(next_roles)
        )[:2]
        for key, turns in conversations.items()
    }


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(table(spark, "conversations", []))
    assert repair.report().collect() == repair.turns().collect() == []


def test_query_returns_valid_role_order_for_every_conversation(spark, medium_dir):
    turns = queries.repaired_conversations(spark, medium_dir).orderBy("turn").toPandas()
    assert turns.role.str[0].groupby(turns.conv_id).sum().str.fullmatch("s?(ua)+").all()
    assert (
        turns.source_turn.isna().equals(turns.edit == "I")
        and (turns.edit == "K").mean() > 0.8
    )

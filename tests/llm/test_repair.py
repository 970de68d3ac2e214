"""Test conversation repair against brute-force search and a reference dynamic program over full strings."""

import random
import re
from functools import cache
from itertools import count, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curvematch.llm import repair
from curvematch.llm.kernels import audits
from curvematch.llm.queries import audit_repairs
from curvematch.llm.repair import ConversationRepair
from tests.llm.chats import (
    make_ids_df,
    group_sorted_turns,
    random_turns,
    sha256,
    make_turns_df,
)
from tests.llm.corpus import words
from tests.support import assert_rows, collect_rows

ROLE_NAMES = {"u": "user", "a": "assistant"}
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")


def list_possible_edits(role_code, fault):
    """Yield the cost, edit code and resulting role code of each possible edit to a row."""
    yield 3, "D", ""
    if fault not in ("blank", "duplicate"):
        yield (fault == "truncated"), "K", role_code or "?"
        yield from ((2 + (fault == "truncated"), "R", role) for role in ROLE_NAMES)


def brute_force_min_cost_repair(rows):
    insertions = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [
        insertions,
        *(
            options
            for row in rows
            for options in (list(list_possible_edits(*row)), insertions)
        ),
    ]
    candidates = (zip(*edits, strict=True) for edits in product(*choices))
    return min(
        (sum(costs), "".join(audit))
        for costs, audit, roles in candidates
        if VALID_ROLE_SEQUENCE.fullmatch("".join(roles))
    )


def dp_min_cost_repair(rows):
    """Return the minimum cost, audit and role codes. Uses no structural sharing and breaks ties on full strings."""

    @cache
    def solve_suffix(index, prev_role, n_inserted):
        candidates = (
            [(0, "", "")] if index == len(rows) and prev_role in ("", "a") else []
        )
        transitions = (
            [(edit, index + 1, 0) for edit in list_possible_edits(*rows[index])]
            if index < len(rows)
            else []
        )
        transitions += [
            ((2, "I", role), index, n_inserted + 1)
            for role in ROLE_NAMES
            if n_inserted < 2
        ]
        for (cost, edit_code, role), next_index, next_n_inserted in transitions:
            is_valid = not role or prev_role + role in ("s", "u", "su", "ua", "au")
            if is_valid and (
                suffix := solve_suffix(next_index, role or prev_role, next_n_inserted)
            ):
                candidates.append(
                    (cost + suffix[0], edit_code + suffix[1], role + suffix[2])
                )
        return min(candidates, default=None)

    for index, prev_role in product(reversed(range(len(rows))), "ua"):
        solve_suffix(index, prev_role, 0)
    return solve_suffix(0, "", 0)


def detect_fault(role, text, previous_messages):
    if not words(text):
        return "blank"
    if (role, text) in previous_messages:
        return "duplicate"
    return None if words(text)[-1][-1] in ".!?" else "truncated"


def reference_audit(conv_id, rows):
    turn_numbers = {row[0] for row in rows} - {None}
    messages = [row[1:] for row in rows]
    faults = [
        detect_fault(*message, messages[:index])
        for index, message in enumerate(messages)
    ]
    role_codes = [role[:1] for role, _ in messages]
    cost, audit, roles = dp_min_cost_repair(list(zip(role_codes, faults, strict=True)))
    lines = []
    message_iter = iter(messages)
    roles = iter(roles)
    for edit_code in audit:
        role, text = ("", "") if edit_code == "I" else next(message_iter)
        if edit_code != "D":
            new_role = ROLE_NAMES.get(next(roles))
            lines.append(f"{role if edit_code == 'K' else new_role}:{text}")
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev_role + next_role not in ("su", "ua", "au")
            for prev_role, next_role in pairwise(role_codes)
        ),
        cost,
        audit,
        sha256("\n".join(lines)),
    )


def parse_row_codes(row_codes):
    return [
        (
            code.lower(),
            "blank" if code == "x" else "truncated" if code.isupper() else None,
        )
        for code in row_codes
    ]


def solve(row_codes):
    (transition,) = audits.best_segment_transitions(f"^{row_codes}$")
    return transition.cost, transition.audit


def test_short_conversation_repairs_match_brute_force():
    for row_codes in [
        *"suaoSUAOx",
        *map("".join, product("suaoSUAOx", repeat=2)),
        "aua",
        "sso",
        "uuu",
        "sxA",
        "OOO",
    ]:
        assert solve(row_codes) == brute_force_min_cost_repair(
            parse_row_codes(row_codes)
        )


@pytest.mark.parametrize("modulus", [audits.HASH_MODULUS, 3, 1])
@settings(max_examples=150, deadline=None)
@given(
    st.text("suaoSUAOx", min_size=1, max_size=40)
    | st.text("uO", min_size=20, max_size=70)
)
def test_tie_breaking_is_correct_under_hash_collisions(modulus, row_codes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(audits, "HASH_MODULUS", modulus)
        assert solve(row_codes) == dp_min_cost_repair(parse_row_codes(row_codes))[:2]


def test_comparing_paths_that_diverge_early_needs_few_equality_checks(monkeypatch):
    root = audits.Trail()
    calls = []
    original_are_equal = audits.are_equal
    prefix = audits.Trail(audits.Trail(root, 5), 5)
    lower = audits.Trail(prefix, 1)
    higher = audits.Trail(prefix, 2)
    for _ in range(50_000):
        lower = audits.Trail(lower, 9)
        higher = audits.Trail(higher, 0)
    monkeypatch.setattr(
        audits,
        "are_equal",
        lambda *pair: calls.append(pair) or original_are_equal(*pair),
    )
    assert (
        audits.path_precedes(lower, higher)
        and not audits.path_precedes(higher, lower)
        and len(calls) < 200
    )


def test_edge_case_rows_and_empty_conversations_match_reference(spark):
    rng = random.Random(1)
    rows = random_turns(
        rng,
        {conv_id: rng.randint(1, 9) for conv_id in [None, *range(-20, 300)]},
        n_texts=25,
    )
    rows += [
        *rows[:40],
        (400, None, "user", "word " * 600_000),
        (400, None, "assistant", "Noted."),
    ]
    result = audit_repairs(
        make_turns_df(spark, rows), make_ids_df(spark, [1, 1, 999, 999])
    )
    assert_rows(
        result,
        [
            reference_audit(*conversation)
            for conversation in group_sorted_turns(rows, [999]).items()
        ],
    )


def test_segmented_repair_of_long_conversations_matches_reference(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(repair, "ROWS_PER_STRETCH", 4)
    rows = random_turns(
        random.Random(2), {None: 70, 1: 150, 2: 4, 3: 8, 4: 9, 5: 1}, n_texts=90
    )
    rows += [(6, turn, "user", f"Point {turn}") for turn in range(61)]
    expected = [
        reference_audit(*conversation)
        for conversation in group_sorted_turns(rows).items()
    ]
    assert_rows(audit_repairs(make_turns_df(spark, rows)), expected)


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("tool", "because"),
    ]
    repaired = ConversationRepair(
        make_turns_df(spark, [(7, 2 * turn, *row) for turn, row in enumerate(messages)])
    )
    assert_rows(repaired.report(), [(7, 4, 0, 1, 1, 3, 8, "KIKKDR")])
    assert collect_rows(repaired.turns().orderBy("turn")) == [
        (7, 0, "system", "Be brief.", "K"),
        (7, 1, "user", "", "I"),
        (7, 2, "assistant", "Hello.", "K"),
        (7, 3, "user", "Why?", "K"),
        (7, 4, "assistant", "because", "R"),
    ]
    assert collect_rows(repaired.edits().orderBy("position")) == [
        (7, None, None, None, "I", 1),
        (7, 1, 0, None, "K", 0),
        (7, 2, 2, None, "K", 2),
        (7, 3, 4, None, "K", 3),
        (7, 4, 6, "duplicate", "D", None),
        (7, 5, 8, "truncated", "R", 4),
    ]


def test_edits_table_matches_audit_across_segments(spark, monkeypatch):
    monkeypatch.setattr(repair, "ROWS_PER_STRETCH", 3)
    rows = random_turns(random.Random(3), {None: 20, 1: 70, 2: 3, 3: 1}, n_texts=20)
    expected = []
    for conv_id, turns in group_sorted_turns(rows).items():
        messages = [row[1:] for row in turns]
        turn_iter = enumerate(turns)
        new_turn_numbers = count()
        for edit_code in reference_audit(conv_id, turns)[-2]:
            source_fields = (None, None, None)
            if edit_code != "I":
                index, (turn, role, text) = next(turn_iter)
                source_fields = (
                    index + 1,
                    turn,
                    detect_fault(role, text, messages[:index]),
                )
            expected.append(
                (
                    conv_id,
                    *source_fields,
                    edit_code,
                    None if edit_code == "D" else next(new_turn_numbers),
                )
            )
    assert_rows(ConversationRepair(make_turns_df(spark, rows)).edits(), expected)


def test_edits_are_not_broadcast_despite_small_audit_size_estimate(spark):
    repaired = ConversationRepair(
        make_turns_df(
            spark, [(1, turn, "user", f"Point {turn}.") for turn in range(3_000)]
        )
    )
    for result in (repaired.turns(), repaired.edits()):
        plan = result._jdf.queryExecution().sparkPlan().toString()
        assert "BuildRight" in plan and "BuildLeft" not in plan


def test_empty_input_returns_no_rows(spark):
    assert_rows(audit_repairs(make_turns_df(spark, [])), [])

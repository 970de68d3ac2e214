"""Test turn ordering on skewed data, where one conversation has most rows and few distinct turn numbers."""

import random

import pytest
from pyspark.sql.functions import col

from curvematch.llm.turns import (
    ROLE_BYTES,
    TEXT_BYTES,
    conversation_rows,
    with_turn_positions,
)
from tests.llm.chats import group_sorted_turns, random_turns, make_turns_df
from tests.support import assert_rows, max_partition_fraction

# All turns are synthetic test data.
SKEWED_CASES = {
    "few turn numbers": [(7, i % 2, "user", f"Point {i}.") for i in range(200)],
    "no ids or turn numbers": [(None, None, "user", f"Point {i}.") for i in range(200)],
    "one long row repeated": [(7, 0, "system", "Be brief. " * TEXT_BYTES)] * 200,
}


def make_ordered_turns(spark, rows):
    return with_turn_positions(
        conversation_rows(make_turns_df(spark, rows)),
        role=col("role"),
        text=col("text"),
    )


def assert_matches_reference_order(result, rows):
    expected = [
        (conv_id, *turn, position, len(turns))
        for conv_id, turns in group_sorted_turns(rows).items()
        for position, turn in enumerate(turns, 1)
    ]
    assert_rows(
        result.select("conv.conv_id", "turn", "role", "text", "position", "n_turns"),
        expected,
    )


@pytest.mark.parametrize("crowd", SKEWED_CASES)
def test_tied_rows_of_skewed_conversation_are_distributed_across_partitions(
    spark, many_tasks, crowd
):
    rows = [*SKEWED_CASES[crowd], *random_turns(random.Random(1), {1: 5, 2: 9})]
    result = make_ordered_turns(spark, rows)
    assert max_partition_fraction(result) < 0.4
    assert_matches_reference_order(result, rows)


def test_ties_are_broken_by_full_role_and_text(spark, many_tasks):
    roles = [
        "r" * (ROLE_BYTES + delta) + suffix
        for delta in (-2, -1, 0, 1)
        for suffix in ("", "a", "é")
    ]
    texts = [
        "",
        "a",
        "z",
        *(
            "t" * (TEXT_BYTES + delta) + suffix
            for delta in (-1, 0)
            for suffix in ("", "z", "é", "😀")
        ),
    ]
    rows = [(1, 0, role, text) for role in roles for text in texts]
    random.Random(2).shuffle(rows)
    assert_matches_reference_order(make_ordered_turns(spark, rows), rows)

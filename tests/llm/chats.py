"""Conversations made up for the tests, drawn from so few turns that they share openings and repeat themselves."""

import hashlib
import random
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.frames import make_df
from tests.llm.corpus import with_clashing_columns

ROLES = ["user", "assistant"] * 4 + ["system", "supervisor", "User", "tool", "", None]
TEXTS = [
    "Hi.",
    "Hi.",
    "Why?\n",
    "so it was",
    "Yes! ",
    "two\x0bwords.",
    "é漢😀",
    " ",
    " \t",
    "",
    None,
]


def random_turns(
    rng: random.Random, turn_counts: dict[int | None, int], n_texts: int = len(TEXTS)
) -> list[tuple]:
    """Generate random rows whose turn numbers include gaps, duplicates and nulls."""
    texts = [*TEXTS, *(f"Point {i}{'.' * (i % 3)}" for i in range(n_texts))][:n_texts]
    return [
        (
            conv_id,
            rng.choice([None, *range(2 * n_turns)]),
            rng.choice(ROLES),
            rng.choice(texts),
        )
        for conv_id, n_turns in turn_counts.items()
        for _ in range(n_turns)
    ]


def make_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    turns_df = make_df(
        spark, list(rows), "conv_id long, turn long, role string, text string"
    ).coalesce(3)
    return with_clashing_columns(
        turns_df, "conv", "position", "place", "depth", "node_id", "audit", "fault"
    )


def make_ids_df(spark: SparkSession, conv_ids: Iterable[int | None]) -> DataFrame:
    return make_df(spark, [(conv_id,) for conv_id in conv_ids], "conv_id long")


def group_sorted_turns(
    rows: Iterable[tuple], extra_ids: Iterable[int] = ()
) -> dict[int | None, list[tuple]]:
    """Group rows by conversation ID into sorted lists of (turn, role, text)."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in extra_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return dict(conversations)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

"""Test the prefix trie against a reference that enumerates every prefix of every conversation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size

from curvematch.llm import prefix_trie
from curvematch.llm.prefix_trie import PrefixTrie
from curvematch.llm.queries import summarize_prefixes
from tests.llm.chats import (
    make_ids_df,
    group_sorted_turns,
    random_turns,
    sha256,
    make_turns_df,
)
from tests.llm.corpus import collect_records, words
from tests.support import assert_rows


def reference_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, rows in conversations.items():
        sequence = tuple(row[1:] for row in rows)
        terminal_ids[sequence] += [] if conv_id is None else [conv_id]
        for depth in range(len(sequence) + 1):
            ids_by_prefix[sequence[:depth]].append(conv_id)
    min_ids = {
        node: min(set(ids) - {None}, default=None)
        for node, ids in ids_by_prefix.items()
    }
    n_children = defaultdict(int)
    subtrees = defaultdict(list)
    for node in ids_by_prefix:
        n_children[node[:-1]] += bool(node)
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    return [
        (
            min_ids[node],
            len(node),
            min_ids[node[:-1]] if node else None,
            len(ids),
            n_children[node],
            sum(not n_children[subnode] for subnode in subtrees[node]),
            sum(
                (len(ids_by_prefix[subnode]) - 1) * len(words(subnode[-1][1]))
                for subnode in subtrees[node]
                if subnode
            ),
            sha256(",".join(map(str, sorted(terminal_ids[node])))),
        )
        for node, ids in ids_by_prefix.items()
    ]


def generate_branching_turns(rng, n_conversations, max_turns):
    """Generate conversations that each extend a prefix of an earlier one, so the trie branches at all depths."""
    sequences = [[]]
    for _ in range(n_conversations):
        base = rng.choice(sequences)
        prefix = base[: rng.randint(len(base) // 2, len(base))]
        sequences.append(
            prefix
            + rng.choices(
                ["a", "b c", "d e f"], k=rng.randint(0, max_turns - len(prefix))
            )
        )
    return [
        (9 - conv_id, *turn)
        for conv_id, texts in enumerate(sequences)
        for turn in make_user_turns(texts)
    ]


def make_user_turns(texts):
    return [(turn, "user", text) for turn, text in enumerate(texts)]


def test_edge_case_rows_and_empty_conversations_match_reference(spark):
    rng = random.Random(1)
    rows = random_turns(
        rng,
        {conv_id: rng.randint(1, 4) for conv_id in [None, *range(-20, 150)]},
        n_texts=4,
    )
    rows += [
        *rows[:30],
        *random_turns(rng, {200: 9, 201: 17}),
        (300, 0, "ab", "c"),
        (301, 0, "a", "bc"),
    ]
    rows += [
        (conv_id, 0, "user", "word " * 600_000)
        for conv_id in (400, 2**62, -(2**62), 70_000)
    ]
    result = summarize_prefixes(
        make_turns_df(spark, rows), make_ids_df(spark, [1, 1, 999, -999, 999])
    )
    assert_rows(result, reference_trie_nodes(group_sorted_turns(rows, [999, -999])))


@pytest.mark.parametrize(("band_height", "n_rounds"), [(3, 4), (8, 2)])
def test_deep_trie_rollup_bounds_round_count_and_explode_size(
    spark, monkeypatch, band_height, n_rounds
):
    max_ancestors_per_round = []
    original_subtree_totals = prefix_trie._subtree_totals

    def spy_subtree_totals(nodes, *args):
        max_ancestors_per_round.append(nodes.agg(F.max(size("ancestors"))).first()[0])
        return original_subtree_totals(nodes, *args)

    monkeypatch.setattr(prefix_trie, "_subtree_totals", spy_subtree_totals)
    rows = generate_branching_turns(random.Random(band_height), 40, 60)
    nodes = PrefixTrie(make_turns_df(spark, rows), band_height=band_height).nodes()
    stats_df = nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    assert_rows(
        stats_df, [row[:-1] for row in reference_trie_nodes(group_sorted_turns(rows))]
    )
    assert (
        len(max_ancestors_per_round) == n_rounds
        and max(max_ancestors_per_round) == band_height
    )


def test_long_conversation_and_common_prefix_match_reference_when_split_across_tasks(
    spark, as_if_huge
):
    rng = random.Random(2)
    rows = [
        *generate_branching_turns(rng, 60, 5),
        *random_turns(rng, {100: 50, None: 30}),
    ]
    assert_rows(
        summarize_prefixes(make_turns_df(spark, rows)),
        reference_trie_nodes(group_sorted_turns(rows)),
    )


def test_conversations_round_trip_through_trie(spark):
    rows = generate_branching_turns(random.Random(3), 30, 7)
    trie = PrefixTrie(make_turns_df(spark, rows), tokens=length("text"))
    nodes = {
        row["node_id"]: row
        for row in collect_records(trie.nodes().join(trie.turns(), "node_id", "left"))
    }

    def read_path(node):
        return (
            [*read_path(nodes[node["parent_id"]]), node["text"]]
            if node["depth"]
            else []
        )

    reconstructed = {
        end["conv_id"]: make_user_turns(read_path(nodes[end["node_id"]]))
        for end in collect_records(trie.ends())
    }
    assert reconstructed == group_sorted_turns(rows)
    n_stored_tokens = sum(node["n_tokens"] for node in nodes.values())
    assert (
        nodes[prefix_trie.ROOT_ID]["saved_tokens"]
        == sum(len(row[-1]) for row in rows) - n_stored_tokens
    )


def test_empty_input_returns_no_nodes(spark):
    assert_rows(summarize_prefixes(make_turns_df(spark, [])), [])

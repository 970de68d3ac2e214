"""Tests for hierarchical budget allocation on hand-computed cases, and for the sampling that fills each budget."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from curvematch.llm import queries
from curvematch.llm.columns import word_count
from curvematch.llm.mixing import MixtureLevel, Mixture
from tests.limits import setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    make_documents_df,
    collect_records,
    read_sample_table,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, data_folder

# Available word count per (domain, lang) leaf. The "spam" domain has zero weight.
AVAILABLE = {
    ("web", "en"): 1_000,
    ("web", "de"): 50,
    ("books", "en"): 100,
    ("books", None): 100,
    ("spam", "en"): 900,
}


def make_levels():
    return [
        MixtureLevel(col("domain"), {"web": 1, "books": 1}, default=0),
        MixtureLevel(col("lang"), {"en": 3}),
    ]


def reference_budgets(capacities, weights, budget, path=()):
    """Recursively allocate a budget by weight, capping children at their capacity and redistributing the excess."""
    if len(path) == len(weights):
        return {path: budget}
    pending, allocations = Counter(), {}
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            pending[leaf[len(path)]] += capacity
    while pending:
        budget_per_weight = (budget - sum(allocations.values())) / sum(
            map(weights[len(path)], pending)
        )
        quotas = {
            child: budget_per_weight * weights[len(path)](child) for child in pending
        }
        allocations |= {
            child: capacity
            for child, capacity in pending.items()
            if capacity < quotas[child]
        } or quotas
        pending = {
            child: capacity
            for child, capacity in pending.items()
            if child not in allocations
        }
    child_budgets = (
        reference_budgets(capacities, weights, amount, (*path, child))
        for child, amount in allocations.items()
    )
    return {
        leaf: amount for budgets in child_budgets for leaf, amount in budgets.items()
    }


@pytest.mark.parametrize(
    ("budget", "max_epochs", "expected"),
    [
        pytest.param(160, 1, [60, 20, 60, 20, 0], id="no shortage"),
        pytest.param(
            360,
            1,
            [135, 45, 100, 80, 0],
            id="a sibling makes up for it and the domains stay even",
        ),
        pytest.param(
            800,
            1,
            [550, 50, 100, 100, 0],
            id="an exhausted domain leaves the rest to the other",
        ),
        pytest.param(720, 2, [270, 90, 200, 160, 0], id="a second epoch"),
        pytest.param(9_999, 2, [2_000, 100, 200, 200, 0], id="more than there is"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, budget, max_epochs, expected
):
    docs_df = make_documents_df(
        spark,
        [(1, "w " * size, *leaf) for leaf, size in AVAILABLE.items()],
        "domain",
        "lang",
    )
    budgets_df = Mixture(
        docs_df, make_levels(), word_count("text"), budget=budget, max_epochs=max_epochs
    ).budgets()
    budget_by_leaf = {
        tuple(row["leaf"]): row["budget"] for row in collect_records(budgets_df)
    }
    assert budget_by_leaf == dict(zip(AVAILABLE, expected, strict=True))


def test_allocates_budget_across_100k_siblings(spark):
    docs_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id % 2 = 0, 1, 9) AS size"
    )
    budgets_df = Mixture(
        docs_df, [MixtureLevel(col("doc_id"))], col("size"), budget=300_000
    ).budgets()
    assert_rows(
        budgets_df.groupBy("available", "budget").count(),
        [(1, 1, 50_000), (9, 5, 50_000)],
    )


def test_selects_shortest_prefix_of_epochs_that_fills_each_leaf_budget(
    spark, as_if_huge
):
    rng = random.Random(1)
    leaves = rng.choices(list(AVAILABLE), AVAILABLE.values(), k=400)
    rows = [
        (doc_id, "w " * rng.randint(1, 9), *leaf) for doc_id, leaf in enumerate(leaves)
    ]
    rows += [(None, text, "web", "en") for text in EDGE_CASE_TEXTS] + rows[:30]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows, "domain", "lang"), "epoch"
    )
    mixture = Mixture(
        docs_df, make_levels(), word_count("text"), budget=900, max_epochs=3, seed=7
    )
    selected_df = mixture.select()
    assert_no_python_or_cross_join(selected_df)

    sort_keys = array(
        *(
            xxhash64(lit(7), lit(epoch), xxhash64("doc_id", "text"))
            for epoch in range(3)
        )
    )
    keyed_rows = collect_records(docs_df.withColumn("draws", sort_keys))
    expected = Counter()
    for leaf in collect_records(mixture.budgets()):
        leaf_rows = [
            row for row in keyed_rows if [row["domain"], row["lang"]] == leaf["leaf"]
        ]
        remaining = leaf["budget"]
        for epoch, sort_key in sorted(
            {epoch_key for row in leaf_rows for epoch_key in enumerate(row["draws"])}
        ):
            sampled_rows = [
                row
                for row in leaf_rows
                if row["draws"][epoch] == sort_key and remaining > 0
            ]
            expected.update((row["doc_id"], row["text"], epoch) for row in sampled_rows)
            remaining -= sum(len(words(row["text"])) for row in sampled_rows)
    assert {epoch for _, _, epoch in expected} == {0, 1, 2}
    assert (
        Counter(
            (row["doc_id"], row["text"], row["epoch"])
            for row in collect_records(selected_df)
        )
        == expected
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents_df(spark, ((doc_id, "w") for doc_id in range(200)))

    def sample_ids(seed):
        mixture = Mixture(
            docs_df,
            [MixtureLevel(lit("all"))],
            word_count("text"),
            share=0.5,
            seed=seed,
        )
        return {row["doc_id"] for row in collect_records(mixture.select())}

    with setting(spark, "spark.sql.shuffle.partitions", "33"):
        baseline_ids = sample_ids(1)
    assert len(baseline_ids) == 100 and baseline_ids == sample_ids(1) != sample_ids(2)


def test_query_meets_budget_and_target_weights(spark):
    total_words = sum(
        len(words(doc["text"])) for doc in read_sample_table("documents", "sf0.1")
    )
    share_by_domain = Counter()
    for row in collect_records(queries.mix_sources(spark, data_folder("sf0.1"))):
        share_by_domain[len(row["text"].encode()) >= queries.LONG_FORM_BYTES] += (
            len(words(row["text"])) / total_words
        )
    assert share_by_domain == pytest.approx({False: 0.6, True: 0.4}, abs=0.03)


def test_query_matches_reference_allocation_and_sampling(spark):
    sort_keys = array(
        *(
            xxhash64(lit(0), lit(epoch), xxhash64("doc_id", "text"))
            for epoch in range(2)
        )
    )
    candidates_by_leaf = defaultdict(list)
    for doc in collect_records(
        queries.read_table(spark, data_folder("sf0.01"), "documents").withColumn(
            "draws", sort_keys
        )
    ):
        leaf = (
            len(doc["text"].encode()) >= queries.LONG_FORM_BYTES,
            doc["lang"],
            doc["source"],
        )
        candidates_by_leaf[leaf] += [
            (*epoch_key, doc["doc_id"], len(words(doc["text"])))
            for epoch_key in enumerate(doc["draws"])
        ]
    capacities = {
        leaf: sum(row[-1] for row in candidates)
        for leaf, candidates in candidates_by_leaf.items()
    }
    weights = [
        lambda is_long: 2 if is_long else 3,
        lambda lang: 2 if lang == "en" else 1,
        lambda source: 1,
    ]
    sample_counts = Counter(
        (row["doc_id"], row["epoch"])
        for row in collect_records(queries.mix_sources(spark, data_folder("sf0.01")))
    )
    for leaf, remaining in reference_budgets(
        capacities, weights, sum(capacities.values()) / 2
    ).items():
        for epoch, _, doc_id, n_words in sorted(candidates_by_leaf[leaf]):
            # Budgets are integer word counts, so each of the three levels can add one word of rounding error.
            assert sample_counts[doc_id, epoch] == (remaining > 0) or abs(remaining) < 3
            remaining -= n_words

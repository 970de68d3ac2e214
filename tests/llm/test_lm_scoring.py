"""Tests for cross-entropy difference scoring against pure-Python n-gram models."""

import random
from collections import Counter
from itertools import product
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from curvematch.llm import exchange, lm_scoring, queries
from curvematch.llm.kernels.arrays import from_varints, to_varints
from curvematch.llm.kernels.word_grams import (
    NgramCountReducer,
    NgramModelPair,
    WordCountReducer,
)
from curvematch.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    random_text,
    collect_records,
    with_block_size_limit,
    read_sample_table,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, data_folder

START, END, UNKNOWN = 0, 1, 2


def reference_scores(rows, order, prior_weight):
    word_counts = Counter(
        word
        for _, text, in_target in rows
        if in_target
        for word in words(lower_ascii(text))
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def extract_ngrams(text):
        """Return the n-grams ending at each predicted token, shortest first."""
        tokens = (
            START,
            *(
                word if word in vocabulary else UNKNOWN
                for word in words(lower_ascii(text))
            ),
            END,
        )
        ends = range(2, len(tokens) + 1)
        return [
            [tokens[end - length : end] for length in range(1, min(order, end) + 1)]
            for end in ends
        ]

    def fit_model(texts):
        ngrams = [
            ngram
            for text in texts
            for token_ngrams in extract_ngrams(text)
            for ngram in token_ngrams
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    def mean_loss(text, held_out, ngram_counts, context_counts):
        losses = []
        for token_ngrams in extract_ngrams(text):
            prob = 1 / (len(vocabulary) + 2)
            for ngram in token_ngrams:
                prob = (ngram_counts[ngram] - held_out + prior_weight * prob) / (
                    context_counts[ngram[:-1]] - held_out + prior_weight
                )
            losses.append(-log2(prob))
        return sum(losses) / len(losses)

    target = fit_model(text for _, text, in_target in rows if in_target)
    background = fit_model(text for _, text, _ in rows)
    for doc_id, text, in_target in rows:
        target_loss = mean_loss(text, bool(in_target), *target)
        background_loss = mean_loss(text, 1, *background)
        yield doc_id, len(
            words(text)
        ) + 1, target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize(
    ("order", "target"), [(1, "aa"), (2, "aa"), (3, "aa"), (4, "aa"), (2, "none")]
)
def test_edge_case_rows_match_reference(spark, order, target):
    rng = random.Random(order)
    rows = [
        (doc_id, random_text(rng, rng.randint(0, 60), lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 60)
    ]
    rows += [(-i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS, 1)] + [
        (None, "Ka KA mi", "aa")
    ] * 40
    rows += rows[:5]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows, "lang"), "in_target", "block"
    )
    flagged_rows = [
        (doc_id, text, lang == target and doc_id is not None)
        for doc_id, text, lang in rows
    ]
    scores_df = cross_entropy_difference(
        docs_df, docs_df.where(col("lang") == target), order, 5.0
    )
    assert_rows(scores_df, reference_scores(flagged_rows, order, 5.0))


def test_skewed_doc_ids_are_spread_across_blocks(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(lm_scoring, "BYTES_PER_BLOCK", 2_000)
    monkeypatch.setattr(
        NgramModelPair, "count", with_block_size_limit(200, NgramModelPair.count)
    )
    rng = random.Random(1)
    rows = [(doc_id, random_text(rng, 5)) for doc_id in [*range(50), *[-1] * 300]] + [
        (-2, "ka mi"),
        (None, "mi to"),
    ] * 300
    scores_df = cross_entropy_difference(
        make_documents_df(spark, rows), spark.range(-1, 20).toDF("doc_id")
    )
    flagged_rows = [(doc_id, text, doc_id in range(-1, 20)) for doc_id, text in rows]
    assert_rows(scores_df, reference_scores(flagged_rows, 2, 1000))


@pytest.mark.parametrize("max_senders", [4, 7])
def test_bucket_fan_in_is_bounded_for_common_words(spark, monkeypatch, max_senders):
    monkeypatch.setattr(lm_scoring, "n_blocks", lambda *_: 40)
    monkeypatch.setattr(exchange, "MAX_SENDERS", max_senders)
    monkeypatch.setattr(exchange, "GROUPS_PER_TASK", 4)
    for reducer, method_name in product(
        (WordCountReducer, NgramCountReducer), ("combine", "settle", "relay")
    ):
        monkeypatch.setattr(
            reducer,
            method_name,
            with_block_size_limit(max_senders, getattr(reducer, method_name)),
        )
    rng = random.Random(2)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(f"common {random_text(rng, 20)}" for _ in range(200))]
        )
    )
    scores_df = cross_entropy_difference(
        make_documents_df(spark, rows), spark.range(60).toDF("doc_id")
    )
    assert_rows(
        scores_df,
        reference_scores(
            [(doc_id, text, doc_id < 60) for doc_id, text in rows], 2, 1000
        ),
    )


def test_large_vocabulary_includes_every_word_seen_twice(spark):
    n_texts = 4_400
    n_words = 1_000
    prior_weight = 1000.0
    text_expr = f"array_join(sequence(id div 2 * {n_words} + 1, (id div 2 + 1) * {n_words}), ' ') AS text"
    docs_df = spark.range(n_texts).selectExpr("id AS doc_id", text_expr)

    def smooth(ngram_count, context_count, lower_order_prob):
        return (ngram_count + prior_weight * lower_order_prob) / (
            context_count + prior_weight
        )

    uniform_prob = 1 / (n_texts // 2 * n_words + 2)
    n_other_tokens = n_texts * (n_words + 1) - 1
    word_prob = smooth(1, n_other_tokens, uniform_prob)
    end_prob = smooth(n_texts - 1, n_other_tokens, uniform_prob)
    probs = [
        smooth(1, n_texts - 1, word_prob),
        *[smooth(1, 1, word_prob)] * (n_words - 1),
        smooth(1, 1, end_prob),
    ]
    cross_entropy = -sum(map(log2, probs)) / len(probs)
    scores_df = cross_entropy_difference(docs_df, docs_df, 2, prior_weight).drop(
        "score"
    )
    assert_rows(
        scores_df,
        [
            (doc_id, n_words + 1, cross_entropy, cross_entropy)
            for doc_id in range(n_texts)
        ],
    )


def test_varints_round_trip_at_every_bit_width():
    counts = [
        [0, 1],
        [],
        *([(1 << bits) - 1, 1 << bits] for bits in range(63)),
        [(1 << 63) - 1],
    ]
    assert [
        from_varints(encoded.values.to_numpy()).tolist()
        for encoded in to_varints(pa.array(counts))
    ] == counts


def test_blank_texts_are_scored_on_end_token(spark):
    scores_df = cross_entropy_difference(
        make_documents_df(spark, [(0, None), (1, " ")]), spark.range(1).toDF("doc_id")
    )
    assert_rows(
        scores_df, reference_scores([(0, None, True), (1, " ", False)], 2, 1000)
    )


def test_ignores_unmatched_target_ids(spark):
    scores_df = cross_entropy_difference(
        make_documents_df(spark, [(1, "a a b")]), spark.range(99).toDF("doc_id")
    )
    assert_rows(scores_df, reference_scores([(1, "a a b", True)], 2, 1000))


def test_query_ranks_low_quality_docs_below_high_quality_non_target_docs(spark):
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_records(
            queries.score_documents(spark, data_folder("sf0.01"))
        )
    }
    labels = read_sample_table("labels")
    low_quality = [scores[label["doc_id"]] for label in labels if not label["quality"]]
    high_quality = [
        scores[label["doc_id"]]
        for label in labels
        if label["quality"] and label["toxic"]
    ]
    assert (
        len(scores) == len(read_sample_table("documents"))
        and np.greater.outer(low_quality, high_quality).mean() > 0.9
    )


def test_query_matches_reference(spark):
    target_ids = {
        row["doc_id"]
        for row in read_sample_table("labels", "sf0.001")
        if (row["quality"], row["toxic"]) == (1, 0)
    }
    rows = [
        (doc["doc_id"], doc["text"], doc["doc_id"] in target_ids)
        for doc in read_sample_table("documents", "sf0.001")
    ]
    assert_rows(
        queries.score_documents(spark, data_folder("sf0.001")),
        reference_scores(rows, 2, 1000),
    )

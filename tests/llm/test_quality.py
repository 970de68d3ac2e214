"""Test the line model against brute-force enumeration, quality metrics against a reference, and held-out accuracy."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, sort_array, split, transform, xxhash64

from curvematch.llm import queries
from curvematch.llm.kernels.crf import Crf
from curvematch.llm.kernels.lines import FEATURES, list_features
from curvematch.llm.quality import (
    assess_quality,
    content_text,
    derive_examples,
    fit_line_model,
    find_recurring_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    collect_records,
    read_sample_table,
    with_clashing_columns,
    words,
    write_table,
)
from tests.support import assert_rows, data_folder

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def score_all_labellings(model, features):
    return {
        labels: features @ model.weights @ labels
        + sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


def find_best_labelling(model, features):
    """Run Viterbi decoding, tracking the best sequence that ends in each label at every line."""
    best = [(0.0, ())]
    for row in features:
        emission = model.weights @ row
        candidates = [
            (
                score
                + label * emission
                + (model.transitions[labels[-1], label] if labels else 0),
                (*labels, label),
            )
            for score, labels in best
            for label in (0, 1)
        ]
        best = [
            max(candidate for candidate in candidates if candidate[1][-1] == label)
            for label in (0, 1)
        ]
    return max(best)[1]


def generate_page(rng, n_paragraphs, n_menus):
    """Generate a synthetic page with paragraphs between two blocks of menu lines."""
    menus = [" | ".join(random_text(rng, 12).split()) for _ in range(2 * n_menus)]
    paragraphs = [random_text(rng, 30).capitalize() + "." for _ in range(n_paragraphs)]
    return "\n".join([*menus[:n_menus], *paragraphs, *menus[n_menus:]])


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = Crf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(8, 3))
    offsets = np.array([0, 1, 1, 8])
    best = [
        max((scores := score_all_labellings(model, features[a:b])), key=scores.get)
        for a, b in pairwise(offsets)
    ]
    assert model.decode(features, offsets).tolist() == [
        label for labels in best for label in labels
    ]

    scores = score_all_labellings(model, features)
    probabilities = np.exp(list(scores.values())) / np.exp(list(scores.values())).sum()
    transition_counts = [list(pairwise(labels)).count((0, 1)) for labels in scores]
    padded = np.vstack([features, rng.normal(size=(2, 3))])
    marginals, transitions = model.expectations(
        padded[:, None], np.arange(10)[:, None] < 8
    )
    assert marginals.ravel() == pytest.approx([*probabilities @ list(scores), 0, 0])
    assert transitions[0, 1] == pytest.approx(probabilities @ transition_counts)


def test_edge_case_text_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a ",
        "a a a a ",
        "b ",
        "é漢",
        "\n",
        "\n",
        "\r",
        "\t",
        "#<",
        " ",
        "long-word-of-many-bytes ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "kept", "n_words"
    )
    rows = collect_records(
        assess_quality(docs, Crf(np.zeros(len(FEATURES)), np.zeros((2, 2))))
    )
    assert_rows(
        [tuple(map(row.get, METRIC_COLUMNS)) for row in rows],
        [reference_metrics(None, text) for text in texts],
    )
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_removes_menu_lines_and_filters_by_content_ratio(spark):
    rng = random.Random(2)
    examples = make_documents_df(
        spark,
        [(None, None), *((doc_id, generate_page(rng, 4, 2)) for doc_id in range(60))],
    )
    is_menu = transform(split("text", "\n"), lambda line: line.contains("|"))
    model = fit_line_model(examples.withColumn("is_boilerplate", is_menu))
    pages = make_documents_df(
        spark, [(1, generate_page(rng, 6, 1)), (0, generate_page(rng, 1, 6))]
    )
    for row in collect_records(
        assess_quality(pages, model).withColumn("cleaned", content_text())
    ):
        assert row["cleaned"].split("\n") == [
            line for line in row["text"].split("\n") if "|" not in line
        ]
        assert row["kept"] == bool(row["doc_id"]) and not row["base_failed"]


def test_model_trained_on_document_labels_generalizes_to_held_out_documents(spark):
    docs, labels = (
        queries.read_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_line_model(derive_examples(docs, labels.where("doc_id % 2 = 0")))
    rows = collect_records(
        assess_quality(
            docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model
        ).where("NOT base_failed")
    )
    assert np.mean([row["kept"] for row in rows if row["quality"]]) > 0.99
    assert np.mean([row["kept"] for row in rows if not row["quality"]]) < 0.05


def test_finds_recurring_lines_across_unrelated_texts_but_not_duplicates(
    spark, as_if_huge
):
    rng = random.Random(3)
    original = [random_text(rng, 30) for _ in range(5)]
    duplicates = ["\n".join(original)] * 200 + [
        "\n".join([*original, f"copy {i}"]) for i in range(200)
    ]
    common_footer_texts = [
        f"{random_text(rng, 40)}\n\nthe footer\n{random_text(rng, 40)}\nthe footer"
        for _ in range(9)
    ]
    rare_footer_texts = [f"{random_text(rng, 40)}\na rare footer" for _ in range(5)]
    docs = make_documents_df(
        spark,
        [
            (None, text)
            for text in [
                *duplicates,
                *common_footer_texts,
                *common_footer_texts,
                *rare_footer_texts,
                *EDGE_CASE_TEXTS,
            ]
        ],
    )
    texts = docs.select("text", xxhash64("text").alias("text_hash")).distinct()
    result = find_recurring_lines(with_clashing_columns(docs)).join(texts, "text_hash")
    assert_rows(
        result.select("text", sort_array("recurring")),
        [(text, [2, 4]) for text in common_footer_texts],
    )


def test_query_flags_injected_boilerplate_and_keeps_content_in_held_out_documents(
    spark, tmp_path
):
    rng = random.Random(4)
    docs = read_sample_table("documents")
    labels = read_sample_table("labels")
    held_out_ids = {label["doc_id"] for label in labels[::3] if label["quality"]}
    # Synthetic notices that resemble ordinary sentences and appear in no labelled document.
    notices = [
        "All rights are reserved by the owner of this page.",
        "Sign up today, and never miss a story again.",
    ]
    for doc in docs:
        if doc["doc_id"] in held_out_ids:
            lines = doc["text"].split("\n")
            lines.insert(rng.randint(0, len(lines)), rng.choice(notices))
            doc["text"] = "\n".join(lines)
    write_table(
        tmp_path,
        "labels",
        [label for label in labels if label["doc_id"] not in held_out_ids],
    )
    folder = write_table(tmp_path, "documents", docs)
    docs_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    recurring = find_recurring_lines(docs_df)
    model = fit_line_model(derive_examples(docs_df, labels_df, recurring), recurring)

    doc_frequency = Counter(
        line for text in {doc["text"] for doc in docs} for line in set(text.split("\n"))
    )
    expected = []
    injected_flags = []
    unique_line_flags = []
    for doc in collect_records(
        docs_df.join(recurring, xxhash64("text") == col("text_hash"), "left")
    ):
        [line_features] = list_features(
            pa.array([doc["text"]]), pa.array([doc["recurring"]], pa.list_(pa.int32()))
        )
        flags = find_best_labelling(
            model, [line["features"] for line in line_features.as_py()]
        )
        lines = list(zip(filter(words, doc["text"].split("\n")), flags, strict=True))
        _, _, n_chars, *_, failed = reference_metrics(None, doc["text"])
        n_content_chars = sum(
            len(word) for line, flag in lines if not flag for word in words(line)
        )
        expected.append(
            (doc["doc_id"], not failed and 2 * n_content_chars >= n_chars, sum(flags))
        )
        if doc["doc_id"] in held_out_ids and not failed:
            injected_flags += [flag for line, flag in lines if line in notices]
            unique_line_flags += [
                flag for line, flag in lines if doc_frequency[line] == 1
            ]
    assert_rows(
        queries.document_quality(spark, folder).select(
            "doc_id", "kept", "n_boilerplate_lines"
        ),
        expected,
    )
    assert (
        len(injected_flags) > 50
        and np.mean(injected_flags) > 0.98
        and np.mean(unique_line_flags) < 0.02
    )


def test_query_computes_metrics_for_every_document(spark):
    expected = [
        reference_metrics(doc["doc_id"], doc["text"])
        for doc in read_sample_table("documents")
    ]
    assert_rows(
        queries.document_quality(spark, data_folder("sf0.01")).select(METRIC_COLUMNS),
        expected,
    )

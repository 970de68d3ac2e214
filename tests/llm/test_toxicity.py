"""Test the toxicity classifier against an n-gram reference and on held-out data. All texts and insults are synthetic."""

import random
import zlib
from collections import Counter
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curvematch.llm import queries, toxicity
from curvematch.llm.kernels import texts as text_kernels
from curvematch.llm.kernels.arrays import GOLDEN_GAMMA, MIX_MULTIPLIER_1
from curvematch.llm.kernels.char_grams import BUCKET_BITS, extract_ngram_sets
from curvematch.llm.toxicity import fit_toxicity_model, labelled_texts
from tests.frames import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    collect_records,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder

LENGTHS = (3, 4, 5, 6)
STEMS = ["grblx", "Zorkq", "щщыг"]


def reference_buckets(text):
    code_points = [max(ord(character), 32) for character in f" {(text or '').lower()} "]
    buckets = set()
    for ngram in {
        tuple(code_points[start : start + n])
        for n in LENGTHS
        for start in range(len(code_points) - n + 1)
    }:
        hash_value = 1
        for code_point in ngram:
            hash_value = hash_value * GOLDEN_GAMMA + code_point
        buckets.add(hash_value * MIX_MULTIPLIER_1 % 2**64 >> 64 - BUCKET_BITS)
    return buckets


def generate_example(rng, is_toxic):
    tokens = random_text(
        rng, rng.randint(10, 60), rng.choice(["aa", "bb", "cc"])
    ).split()
    if is_toxic:
        tokens.insert(
            rng.randrange(len(tokens)), rng.choice(STEMS) + random_text(rng, 1)
        )
    return " ".join(tokens), int(is_toxic)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [generate_example(rng, i % 5 == 0) for i in range(400)]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_label_rows = [("grblx", None), ("kamito", 7)]
    train_df = make_df(
        spark,
        [*examples, *examples[:1] * 300, *invalid_label_rows],
        "text string, toxic int",
    )
    return fit_toxicity_model(with_clashing_columns(train_df, "label", "bucket"))


@pytest.mark.parametrize("window", [1, 7, 1 << 20])
def test_edge_case_ngram_sets_match_reference_for_any_window_size(monkeypatch, window):
    monkeypatch.setattr(text_kernels, "BYTES_PER_WINDOW", window)
    texts = [
        text and text[:200] for text in [*EDGE_CASE_TEXTS, "ÉCOLE École", "ab", "a"]
    ]
    buckets, offsets = extract_ngram_sets(pa.array(texts), LENGTHS)
    assert [part.tolist() for part in np.split(buckets, offsets[1:-1])] == [
        sorted(reference_buckets(t)) for t in texts
    ]


def test_features_are_scaled_by_log_count_ratios_and_fit_is_optimal(examples, model):
    bucket_sets = [(reference_buckets(text), label) for text, label in examples]
    counts = [
        Counter(
            bucket
            for buckets, label in bucket_sets
            if label == target
            for bucket in buckets
        )
        for target in (0, 1)
    ]
    totals = [
        class_counts.total() + len(counts[0] | counts[1]) for class_counts in counts
    ]
    ratios = [
        log((counts[1][f] + 1) / totals[1] / ((counts[0][f] + 1) / totals[0]))
        for f in model.features
    ]
    assert len(ratios) > 20 and model.ratios == pytest.approx(ratios)

    feature_matrix = (
        np.array(
            [
                [feature in buckets for feature in model.features]
                for buckets, _ in bucket_sets
            ]
        )
        * ratios
    )
    errors = 1 / (
        1 + np.exp(-feature_matrix @ model.coefficients - model.intercept)
    ) - [label for _, label in bucket_sets]
    assert np.append(
        errors @ feature_matrix + model.coefficients, errors.sum()
    ) == pytest.approx(0, abs=0.01)


def test_edge_case_scores_match_reference(spark, examples, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *(text for text, _ in examples[:30])]
    docs = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "score", "predicted"
    )
    rows = collect_records(model.predict(docs))
    weights = dict(zip(model.features, model.coefficients * model.ratios, strict=True))
    assert Counter(row["text"] for row in rows) == Counter(texts)
    for row in rows:
        margin = model.intercept + sum(
            weights.get(bucket, 0) for bucket in reference_buckets(row["text"])
        )
        assert row["score"] == pytest.approx(1 / (1 + exp(-margin))) and row[
            "predicted"
        ] == (margin >= 0)


def test_detects_insult_at_end_of_multi_megabyte_text(spark, model):
    long_text = random_text(random.Random(2), 40) * 12_000
    docs = make_documents_df(spark, [(0, long_text), (1, f"{long_text} GRBLXsu")])
    assert len(long_text) > 2_000_000
    assert_rows(model.predict(docs).select("doc_id", "predicted"), [(0, 0), (1, 1)])


def test_training_sample_is_bounded_and_counts_use_full_dataset(
    spark, examples, model, monkeypatch
):
    samples, original_fit = [], toxicity.fit_scaled
    monkeypatch.setattr(
        toxicity,
        "fit_scaled",
        lambda sample, *args: samples.append(sample) or original_fit(sample, *args),
    )
    sampled_model = fit_toxicity_model(
        make_df(spark, examples, "text string, toxic int"), sample_entries=3_000
    )
    (sample,) = samples
    assert len(sample.labels) < 150 and np.bincount(
        sample.labels, sample.weights
    ) == pytest.approx([320, 80])
    assert sampled_model.ratios == pytest.approx(model.ratios)
    rng = random.Random(3)
    held_out_df = make_df(
        spark,
        [generate_example(rng, i % 2) for i in range(200)],
        "text string, toxic int",
    )
    assert sampled_model.predict(held_out_df).where("predicted != toxic").isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(1, 0)], 0), ([(1, 1), (1, 1), (None, 0), (2, None)], 1)],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, [(1, "kami"), (2, None), (None, "tora")])
    model = fit_toxicity_model(
        labelled_texts(docs, make_df(spark, labels, "doc_id long, toxic int"))
    )
    assert_rows(model.predict(docs).select("score", "predicted"), [(score, score)] * 3)


def test_score_equals_class_prior_when_training_texts_are_uninformative(spark):
    model = fit_toxicity_model(
        make_df(spark, [(None, 1), ("", 0)], "text string, toxic int")
    )
    assert_rows(
        model.predict(make_documents_df(spark, [(1, "kami")])).select(
            F.round("score", 3)
        ),
        [(0.5,)],
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_query_generalizes_to_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table("labels", "sf0.1")
    }
    rows = collect_records(queries.document_toxicity(spark, data_folder("sf0.1")))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in read_sample_table("documents", "sf0.1")
    )
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_query_does_not_leak_held_out_labels(spark, tmp_path):
    labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in read_sample_table("labels")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_sample_table("documents")),
        tmp_path / "documents.parquet",
    )
    assert_rows(
        *(
            queries.document_toxicity(spark, folder)
            for folder in (str(tmp_path), data_folder("sf0.01"))
        )
    )

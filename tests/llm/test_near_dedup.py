"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from curvematch.llm import near_dedup, queries
from curvematch.llm.kernels import overlaps
from curvematch.llm.kernels.shingles import min_max_signatures, shingle_sets, sketch
from curvematch.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    random_text,
    collect_records,
    read_sample_table,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, data_folder


def reference_duplicate_clusters(rows, width):
    sequences = [tuple(words(lower_ascii(text))) for _, text in rows]
    doc_shingles = [
        {
            seq[start : start + width]
            for start in range(max(len(seq) - width + 1, bool(seq)))
        }
        for seq in sequences
    ]
    labels = [doc_id for doc_id, _ in rows]
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and (
            n_shared := len(doc_shingles[i] & doc_shingles[j])
        ):
            if 100 * n_shared >= 80 * (
                len(doc_shingles[i]) + len(doc_shingles[j]) - n_shared
            ):
                low, high = sorted([labels[i], labels[j]])
                labels = [low if label == high else label for label in labels]
    return [
        (row[0], len(shingles), label, row[0] == label)
        for row, shingles, label in zip(rows, doc_shingles, labels, strict=True)
    ]


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of distinct candidate pairs passed to each `_confirm` call."""
    counts, original_confirm = [], near_dedup._confirm

    def confirm_spy(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return counts


@pytest.fixture
def tiled_sets(spark, monkeypatch):
    """Return an accumulator that counts the shingle sets passed to `link_tile`."""
    counter = spark.sparkContext.accumulator(0)

    def link_tile_spy(threshold_percent, tile):
        counter.add(len(tile))
        return overlaps.link_tile(threshold_percent, tile)

    monkeypatch.setattr(near_dedup, "link_tile", link_tile_spy)
    return counter


def generate_templated_texts(rng, n_texts, n_words):
    """Generate (doc_id, text) rows where every fifth word has two variants, for a bigram similarity of about 2/3."""
    variants = [[f"a{i}", f"b{i}"][: 1 + (i % 5 == 2)] for i in range(n_words)]
    return list(enumerate(" ".join(map(rng.choice, variants)) for _ in range(n_texts)))


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    texts = [" ".join(map(str, range(start, start + 3_000))) for start in (0, 1_000)]
    left, right = min_max_signatures(*shingle_sets(pa.array(texts), 1), 2_000)
    assert np.mean(left == right, axis=0) == pytest.approx([0.5, 0.5], abs=0.04)


def test_all_pairs_at_threshold_share_an_lsh_bucket():
    config = SimilarityConfig()
    texts = [
        " ".join(f"{pair}-{start + word}" for word in range(45))
        for pair in range(5_000)
        for start in (0, 5)
    ]
    buckets = sketch(
        1, config.n_bands, config.permutations_per_band, pa.array(texts)
    ).field("buckets")
    left_buckets, right_buckets = (
        np.array(buckets.to_pylist()).reshape(-1, 2, config.n_bands).swapaxes(0, 1)
    )
    assert (left_buckets == right_buckets).any(axis=1).all()


def test_transitive_chains_borderline_clusters_and_edge_cases_match_reference(
    spark, monkeypatch, as_if_huge, tiled_sets
):
    monkeypatch.setattr(
        near_dedup, "SHINGLES_PER_BLOCK", 30 * near_dedup.MIN_SHINGLES_PER_SET
    )
    monkeypatch.setattr(near_dedup, "BLOCKS_PER_TASK", 4)
    monkeypatch.setattr(overlaps, "CELLS_PER_STEP", 1_000)
    rng = random.Random(1)
    texts = [random_text(rng, 60)]
    for _ in range(260):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice([1, 3, 3, 4]))
        )
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        *[texts[5]] * 60,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0])]
    # Narrow LSH bands put dissimilar texts in the same bucket, leaving many candidates for the prefix filter.
    config = SimilarityConfig(shingle_words=2, permutations_per_band=1)
    clusters_df = cluster_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows)), config
    )
    assert_rows(clusters_df, reference_duplicate_clusters(rows, 2))
    assert tiled_sets.value


def test_templated_texts_match_reference(spark):
    rows = generate_templated_texts(random.Random(4), 300, 150)
    expected = reference_duplicate_clusters(rows, 2)
    assert 10 < sum(kept for *_, kept in expected) < 290
    assert_rows(
        cluster_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(shingle_words=2)
        ),
        expected,
    )


def test_shuffle_volume_is_subquadratic_for_templated_texts(
    spark, compared_pairs, tiled_sets
):
    def count_shuffled_sets(size):
        compared_pairs.clear()
        tiled_sets.value = 0
        rows = generate_templated_texts(random.Random(size), size, 500)
        clusters_df = cluster_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(shingle_words=2)
        )
        assert_rows(clusters_df, reference_duplicate_clusters(rows, 2))
        return 2 * sum(compared_pairs) + tiled_sets.value

    # With 4x the input, enumerating all pairs would shuffle 16x as many sets.
    assert count_shuffled_sets(400) < 8 * count_shuffled_sets(100)


def test_comparison_count_is_linear_in_cluster_size(spark, compared_pairs):
    rng = random.Random(2)
    config = SimilarityConfig(shingle_words=2)
    original = random_text(rng, 120)
    passage = random_text(rng, 120)

    def count_comparisons(size):
        texts = [apply_random_edits(rng, original, 2) for _ in range(size)] + [
            f"{passage} {random_text(rng, 25)}" for _ in range(size)
        ]
        compared_pairs.clear()
        rows = collect_records(
            cluster_near_duplicates(make_documents_df(spark, enumerate(texts)), config)
        )
        assert {row["doc_id"] for row in rows if row["kept"]} == {
            0,
            *range(size, 2 * size),
        }
        assert sum(compared_pairs) <= config.n_bands * len(texts)
        return sum(compared_pairs)

    # With 4x the input, an all-pairs approach would need 16x as many comparisons.
    assert count_comparisons(1_000) < 8 * count_comparisons(250)


def test_drop_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(3)
    first, second, third = (random_text(rng, 200) for _ in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, apply_random_edits(rng, first, 2)),
        (None, first),
        (9, second),
        (None, third),
        (1, None),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(5, first), (9, second), (None, third), (1, None)]
    assert_rows(
        [(row["doc_id"], row["text"]) for row in collect_records(deduped_df)], expected
    )


def test_query_matches_reference(spark):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table("documents", "sf0.001")
    ]
    assert_rows(
        queries.near_duplicates(spark, data_folder("sf0.001")),
        reference_duplicate_clusters(rows, 2),
    )

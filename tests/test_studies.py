"""Tests for studies: extreme values, near-duplicates, long chains, clustering and classification."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, lit, when

from curvematch import study_assign_points, study_best_fit
from curvematch.plans.studies import learn_and_store_curves, train_family_classifier
from curvematch.runtime import materialize, run_concurrently
from curvematch.schemas import SERIES_LABELS, STUDY_POINTS
from curvematch.sources.inputs import read_input, read_inputs
from curvematch.sources.tables import Table
from curvematch.studies import cells, curves, pruning, search, seeding, tiles
from curvematch.studies.clustering import learn_candidate_curves
from curvematch.studies.components import find_component_roots
from curvematch.studies.families import (
    classify_series_family,
    predict_families,
    extract_shape_features,
)
from curvematch.studies.history import find_best_per_edition, build_validity_periods
from curvematch.studies.kernels.bands import nearest_bands
from curvematch.studies.long_curves import LongCurves
from curvematch.studies.selection import (
    approx_best_fit,
    pack_studies,
    find_top_candidates,
)
from curvematch.studies.similarity import group_similar_candidates
from curvematch.studies.tiles import tiled
from curvematch.studies.usage import compute_candidate_usage
from tests.frames import make_df, study_candidates, study_series
from tests.support import assert_rows, data_folder, collect_rows


@pytest.mark.parametrize("max_packed", [100, 1])
def test_scores_are_exact_when_matrix_products_cancel_or_overflow(
    spark, monkeypatch, max_packed
):
    monkeypatch.setattr(curves, "MAX_PACKED_SAMPLES", max_packed)
    series = study_series(
        spark, {1: [1e12, 1e12], 2: [1e200, 1], 3: [math.inf, 2], 4: [-1e200, 0]}
    )
    candidates = {
        1: [1e12 + 0.5, 1e12],
        2: [1e12, 1e12 + 0.25],
        3: [1e200, 4],
        4: [math.inf, 7],
        5: [-math.inf, 2],
    }
    assert_rows(
        study_best_fit(series, study_candidates(spark, candidates)).drop("study_id"),
        [
            (1, 2, 0.0625, 0.25, 2),
            (2, 3, 9, 3, 2),
            (3, 4, 25, 5, 1),
            (4, None, None, None, 0),
        ],
    )


def test_ties_between_identical_long_curves_are_broken_by_id(spark, many_tasks):
    rng = Random(0)
    values, curve = ([rng.lognormvariate(0, 3) for _ in range(300)] for _ in range(2))
    top_candidates = find_top_candidates(
        study_series(spark, {1: values}),
        study_candidates(spark, dict.fromkeys(range(1, 30), curve)),
    )
    assert sorted(
        collect_rows(top_candidates.select("place", "candidate_id", "sse_ratio"))
    ) == [(rank, rank, 1) for rank in range(1, 6)]


@pytest.mark.parametrize("long_id", [1, 2])
def test_ties_between_identical_packed_and_long_curves_are_broken_by_id(
    spark, monkeypatch, long_id
):
    monkeypatch.setattr(curves, "MAX_PACKED_SAMPLES", 60)
    rng = Random(long_id)
    curve = [rng.uniform(-9, 9) for _ in range(50)]
    series = study_series(
        spark, {series_id: [rng.gauss(y, 1) for y in curve] for series_id in range(100)}
    )
    identical_candidates = study_candidates(spark, {1: curve, 2: curve}).withColumn(
        "edition", expr("int(3 - candidate_id)")
    )
    candidates = identical_candidates.union(
        identical_candidates.where(col("candidate_id") == long_id)
    )

    def count_by(df, *columns):
        return df.groupBy(*columns).count()

    def check_best_fit_and_assignments():
        model = materialize(study_best_fit(series, candidates))
        assert_rows(count_by(model, "candidate_id"), [(1, 100)])
        assignments = study_assign_points(
            make_df(spark, [(1, 1, 0, curve[0])], STUDY_POINTS), model, candidates
        )
        assert_rows(assignments.select("candidate_id"), [(1,)])

    def check_ranks():
        assert_rows(
            count_by(find_top_candidates(series, candidates), "place", "candidate_id"),
            [(1, 1, 100), (2, 2, 100)],
        )

    def check_usage():
        counts = compute_candidate_usage(series, candidates).drop("widest_max_dev")
        assert_rows(counts, [(1, 1, 100, 100, 0), (1, 2, 100, 0, 100)])

    def check_history():
        periods = build_validity_periods(find_best_per_edition(series, candidates))
        assert_rows(
            count_by(periods, "from_edition", "candidate_id"),
            [(1, 2, 100), (2, 1, 100)],
        )

    run_concurrently(
        spark, check_best_fit_and_assignments, check_ranks, check_usage, check_history
    )


def make_noisy_parabolas(spark, n_curves):
    """Return series and candidate DataFrames for random parabolas, with one noisy series per candidate."""
    rng = Random(n_curves)
    coefficients = [[rng.uniform(-5, 5) for _ in range(3)] for _ in range(n_curves)]
    exact = dict(
        enumerate(
            [a + b * x / 8 + c * (x / 8) ** 2 for x in range(-8, 8)]
            for a, b, c in coefficients
        )
    )
    noisy = {
        curve_id: [rng.gauss(y, 0.01) for y in values]
        for curve_id, values in exact.items()
    }
    return study_series(spark, noisy), study_candidates(spark, exact)


def test_approx_best_fit_pair_count_scales_subquadratically(spark, monkeypatch):
    def tiled_spy(left, right, keys, *args, **kwargs):
        pair_counts[-1] += left.join(right, keys).count()
        return tiled(left, right, keys, *args, **kwargs)

    monkeypatch.setattr(search, "tiled", tiled_spy)
    pair_counts = []
    for n_curves in (1_000, 4_000):
        pair_counts.append(0)
        fits = collect_rows(
            approx_best_fit(*make_noisy_parabolas(spark, n_curves)).select("sse")
        )
        assert len(fits) == n_curves and max(fits)[0] < 0.01
    assert pair_counts[0] < 1_000**2 / 10 and pair_counts[1] < 10 * pair_counts[0]


def test_candidates_are_not_reindexed_for_a_few_series_with_gaps(spark, monkeypatch):
    def cells_spy(candidates, *args):
        indexed_counts.append(candidates.count())
        return cells.Cells(candidates, *args)

    indexed_counts, (series, candidates) = [], make_noisy_parabolas(spark, 300)
    monkeypatch.setattr(tiles, "SAMPLES_PER_BLOCK", 2_000)
    monkeypatch.setattr(search, "Cells", cells_spy)
    fits = approx_best_fit(series.where("series_id > 3 OR x >= series_id"), candidates)
    assert_rows(
        fits.select("series_id", "candidate_id"),
        [(curve_id, curve_id) for curve_id in range(300)],
    )
    assert indexed_counts == [300]


def test_distant_long_curve_pairs_are_pruned_before_scoring(spark, monkeypatch):
    def score_spy(self, pairs, covering):
        pair_counts.append(pairs.count())
        return original_score(self, pairs, covering)

    pair_counts, original_score = [], LongCurves.score
    monkeypatch.setattr(curves, "MAX_PACKED_SAMPLES", 8)
    monkeypatch.setattr(LongCurves, "score", score_spy)
    best_fits = study_best_fit(*make_noisy_parabolas(spark, 300)).select(
        "series_id", "candidate_id"
    )
    assert_rows(best_fits, [(curve_id, curve_id) for curve_id in range(300)])
    assert sum(pair_counts) < 3 * 300


def test_cell_index_prunes_most_pairs_and_matches_exhaustive_search(spark, monkeypatch):
    series, candidates = read_inputs(
        spark, data_folder("sf0.1"), "study_series", "study_candidates"
    )
    packed = pack_studies(
        *(
            df.withColumn("study_id", lit(1).cast("bigint"))
            for df in (series, candidates)
        )
    )
    columns = ["series_id", "place", "candidate_id", "sse", "n_overlap"]
    exhaustive_rows = collect_rows(
        search.find_best_candidates(*packed, search.SearchConfig(keep=2)).select(
            *columns
        )
    )

    pair_counts = []

    def tiled_spy(left, right, keys, *args, **kwargs):
        pair_counts.append(left.join(right, keys).count())
        return tiled(left, right, keys, *args, **kwargs)

    monkeypatch.setattr(search, "MIN_PAIRS_SPARED", 100)
    monkeypatch.setattr(search, "tiled", tiled_spy)
    assert_rows(
        search.find_best_candidates(*packed, search.SearchConfig(keep=2)).select(
            *columns
        ),
        exhaustive_rows,
    )
    pair_counts.clear()
    search.shortlist_pairs(*packed, search.SearchConfig())
    assert (
        0 < sum(pair_counts) < packed[0].packed.count() * packed[1].packed.count() / 10
    )


def test_deep_tree_prunes_bounding_boxes_and_finds_best_fits_with_gaps(
    spark, monkeypatch
):
    series, candidates = make_noisy_parabolas(spark, 1_500)
    n_missing_expr = (
        "CASE candidate_id % 50 WHEN 0 THEN 14 WHEN 1 THEN 6 ELSE candidate_id % 2 END"
    )
    packed = pack_studies(
        series, candidates.where(f"pmod(hash(sample_id), 16) >= {n_missing_expr}")
    )
    columns = ["series_id", "candidate_id", "sse", "n_overlap"]
    exhaustive_rows = collect_rows(
        search.find_best_candidates(*packed, search.SearchConfig()).select(*columns)
    )
    assert sum(row[0] != row[1] for row in exhaustive_rows) > 20

    def tiled_spy(left, right, keys, kernel, *args, **kwargs):
        if "limit" in left.columns:
            box_counts.append((left.join(right, keys).count() / 1_500, right.count()))
        return tiled(left, right, keys, kernel, *args, **kwargs)

    box_counts = []
    monkeypatch.setattr(search, "MIN_PAIRS_SPARED", 100)
    monkeypatch.setattr(cells, "FAN_OUT", 8)
    monkeypatch.setattr(cells, "tiled", tiled_spy)
    assert_rows(
        search.find_best_candidates(*packed, search.SearchConfig()).select(*columns),
        exhaustive_rows,
    )
    visited_per_series, n_leaves = box_counts[-1]
    assert len(box_counts) == 3 and visited_per_series < n_leaves / 2


@pytest.mark.parametrize("links_per_task", [pruning.LINKS_PER_TASK, 500])
def test_long_chains_of_equal_coverage_candidates_are_pruned_without_voting(
    spark, monkeypatch, links_per_task
):
    """Each series lies midway between two adjacent candidates; every 200th is omitted to break the chain."""
    monkeypatch.setattr(pruning, "LINKS_PER_TASK", links_per_task)
    monkeypatch.delattr(pruning._CoverageMatcher, "_votes")
    series = study_series(
        spark,
        {
            series_id: [series_id + 0.5]
            for series_id in range(1_000)
            if series_id % 200 != 199
        },
    )
    picks = pruning.prune_catalogue(
        series, study_candidates(spark, {n: [n] for n in range(1_000)})
    ).picks
    two_series_picks = [
        (candidate_id, 2)
        for candidate_id in range(1, 1_000, 2)
        if candidate_id % 200 != 199
    ]
    expected = [
        *two_series_picks,
        *((candidate_id, 1) for candidate_id in range(198, 1_000, 200)),
    ]
    assert (
        collect_rows(picks.orderBy("pick_no").select("candidate_id", "n_served"))
        == expected
    )


_LEVELS = st.sampled_from(
    [-1e9, -1.0, -1e-20, 0.0, 1e-20, 2e-20, 0.1, 0.2, 0.1 + 0.2, 0.3, 1.0, 1e9]
)
_POSITIONS = st.sampled_from([0.0, 1.0, math.inf])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(_POSITIONS, _LEVELS), min_size=1, unique=True),
    st.lists(st.tuples(_POSITIONS, _LEVELS, _LEVELS.map(abs)), min_size=1, max_size=40),
)
def test_nearest_bands_matches_brute_force(coordinates, bands):
    points_table = pa.table(list(zip(*coordinates, strict=True)), names=["x", "y"])
    bands_table = pa.table(
        [*zip(*bands, strict=True), range(len(bands))],
        names=["x", "value", "threshold", "series_id"],
    )
    expected = []
    for x, y in coordinates:
        matches = [
            (abs(y - value), series_id)
            for series_id, (band_x, value, threshold) in enumerate(bands)
            if band_x == x and abs(y - value) <= threshold
        ]
        expected += [(x, y, *min(matches))] if matches else []
    assert (
        collect_rows(
            pa.table(next(nearest_bands(points_table, bands_table))).select(
                ["x", "y", "distance", "series_id"]
            )
        )
        == expected
    )


def test_finds_connected_components_of_long_chains(spark):
    nodes = Random(0).sample(range(-150, 150), 300)
    chains = [nodes[:200], nodes[200:]]
    edges = [
        (1, max(pair), min(pair))
        for chain in chains
        for pair in zip(chain, chain[1:], strict=False)
    ]
    roots = find_component_roots(
        make_df(spark, edges, "key int, node bigint, root bigint"), ["key"]
    )
    assert_rows(
        roots,
        [
            (1, node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_similar_candidates_are_grouped_transitively_across_tiles(spark, as_if_huge):
    ids = Random(0).sample(range(200), 200)
    candidates = study_candidates(
        spark,
        {candidate_id: [step * 0.04] * 3 for step, candidate_id in enumerate(ids)},
    )
    expected = [
        (1, candidate_id, 0, 200, 1 if candidate_id in (ids[0], ids[-1]) else 2)
        for candidate_id in ids
    ]
    assert_rows(group_similar_candidates(candidates), expected)


@pytest.mark.parametrize("max_packed", [100, 2])
def test_large_near_duplicate_group_is_counted_without_enumerating_pairs(
    spark, monkeypatch, max_packed
):
    monkeypatch.setattr(curves, "MAX_PACKED_SAMPLES", max_packed)
    near_duplicates = spark.range(120_000).selectExpr(
        "id AS sample_id",
        "1L AS study_id",
        "id DIV 3 AS candidate_id",
        "double(id % 3) AS x",
        "pmod(hash(id), 9999) / 1e6 AS y",
    )
    assert_rows(
        group_similar_candidates(near_duplicates)
        .groupBy("group_id", "group_size", "n_links")
        .count(),
        [(0, 40_000, 39_999, 40_000)],
    )


def test_clustering_separates_series_differing_only_at_least_frequent_x_values(spark):
    common_prefix = [0] * 512
    longer_series = {
        series_id: common_prefix + [100 * (-1) ** series_id] * 10
        for series_id in range(1, 21)
    }
    series = study_series(spark, {0: common_prefix, **longer_series})
    members = collect_rows(
        learn_candidate_curves(series).members.select("series_id", "cluster_no", "sse")
    )
    rising_clusters, falling_clusters = (
        {
            cluster
            for series_id, cluster, _ in members
            if series_id and series_id % 2 == parity
        }
        for parity in (0, 1)
    )
    assert rising_clusters.isdisjoint(falling_clusters)
    assert len(members) == 21 and not any(sse for _, _, sse in members)


@pytest.mark.parametrize("items_per_block", [seeding.ITEMS_PER_BLOCK, 64])
def test_clustering_recovers_true_clusters_under_heavy_noise(
    spark, monkeypatch, items_per_block
):
    """Ten studies each have eight curves with twenty series per curve, so noisy that clustering barely halves the error."""
    monkeypatch.setattr(seeding, "ITEMS_PER_BLOCK", items_per_block)
    rng, (study_ids, series_ids, x) = np.random.default_rng(
        items_per_block
    ), np.indices((10, 160, 400)).reshape(3, -1)
    y = rng.normal(size=(10, 8, 400))[study_ids, series_ids % 8, x] + rng.normal(
        scale=np.where(study_ids % 2, 0.92, 0.85)
    )
    series = spark.createDataFrame(
        pa.table(
            {
                "series_id": series_ids,
                "study_id": study_ids,
                "x": x.astype(float),
                "y": y,
            }
        )
    )
    members = learn_candidate_curves(materialize(series)).members
    assert_rows(
        members.groupBy("study_id", "cluster_no", col("series_id") % 8)
        .count()
        .select("count"),
        [(20,)] * 80,
    )
    assert members.select("study_id", "cluster_no").distinct().count() == 80


def test_learned_curves_are_deterministic_and_usable_as_candidates(spark, tmp_path):
    series = read_input(spark, data_folder("sf0.001"), "study_series")
    clusters = learn_and_store_curves(series, str(tmp_path))
    assert_rows(learn_and_store_curves(series.repartition(5), str(tmp_path)), clusters)
    fits = study_best_fit(series, Table(spark, str(tmp_path)).read()).selectExpr(
        "series_id", "sse AS least"
    )
    sse_pairs = collect_rows(
        clusters.join(fits, "series_id").select("least", "sse").dropna()
    )
    assert sse_pairs and all(
        best_sse <= cluster_sse + 1e-6 for best_sse, cluster_sse in sse_pairs
    )


def test_classifier_is_accurate_persisted_and_free_of_label_leakage(spark, tmp_path):
    series, labels = read_inputs(
        spark, data_folder("sf0.1"), "study_series", "series_labels"
    )
    predictions = train_family_classifier(series, labels, str(tmp_path))
    rows = sorted(collect_rows(predictions))
    held_out = [row for row in rows if row[2]]
    assert held_out == [row for row in rows if row[1] is not None][4::5]
    accuracy = sum(row[1] == row[3] for row in held_out) / len(held_out)
    assert len(held_out) >= 100 and accuracy >= 0.9
    assert_rows(
        Table(spark, f"{tmp_path}/accuracy").read(), [(len(held_out), accuracy)]
    )

    expected_predictions = [(row[0], row[3]) for row in rows]
    reloaded_predictions = predict_families(
        extract_shape_features(series), PipelineModel.load(f"{tmp_path}/classifier")
    )
    assert_rows(reloaded_predictions.drop("shape"), expected_predictions)
    is_held_out = col("series_id").isin([row[0] for row in held_out])
    modified_labels = labels.withColumn(
        "family", when(is_held_out, "other").otherwise(col("family"))
    )
    assert_rows(
        classify_series_family(series, modified_labels).predictions.select(
            "series_id", "predicted_family"
        ),
        expected_predictions,
    )


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [([], None), ([(1, None)], None), ([(1, "line"), (3, "vee")], "line")],
)
def test_classifier_handles_zero_or_one_label(spark, labels, predicted):
    series = study_series(spark, {1: range(8), 2: [5] * 8, 3: [*range(7), math.inf]})
    predictions = classify_series_family(
        series, make_df(spark, labels, SERIES_LABELS)
    ).predictions
    assert_rows(
        predictions.select("series_id", "predicted_family"),
        [(1, predicted), (2, predicted)],
    )


def test_single_class_classifier_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    series = study_series(spark, {1: range(8)})
    labels = make_df(spark, [(1, "line")], SERIES_LABELS)
    assert_rows(
        classify_series_family(series, labels).predictions.select("predicted_family"),
        [("line",)],
    )

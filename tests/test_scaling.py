"""Tests for the query plan and scratch storage properties needed to scale on large clusters."""

import re
from pathlib import Path
from unittest.mock import PropertyMock, patch

import pytest
from pyspark import SparkContext

from curvematch import (
    ConfigurationError,
    assign_points,
    fit_model,
    read_fit_inputs,
    select_best_fit,
)
from curvematch.operators import catalogue, pages, refinement
from curvematch.operators.reports import fit_overlay
from curvematch.queries import reports
from curvematch.runtime import (
    CHECKPOINT_SETTING,
    materialize,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
)
from tests import frames
from tests.support import assert_rows, get_shuffled_columns


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_candidate_values_are_not_shuffled_with_readings(
    spark, awkward_folder, as_if_huge, plan_of
):
    plan = plan_of(select_best_fit(read_fit_inputs(spark, awkward_folder)))
    explode_to_join_plan = re.search(
        r"posexplode\(curves.*?SortMergeJoin \[catalogue_id", plan, re.DOTALL
    ).group()
    assert "Exchange" not in explode_to_join_plan
    assert not re.search(r"hashpartitioning\(catalogue_id[^\n]*_lane", plan)


def test_run_summary_reads_only_columns_needed_for_assignment(
    spark, awkward_folder, plan_of
):
    assert "ReadSchema: struct<run_id:bigint,x:double,y:double>" in plan_of(
        reports.run_summary(spark, awkward_folder)
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(2000, "broadcast"), (1000, "shuffle_hash"), (100, "merge")]
)
def test_catalogue_uses_hash_join_only_within_size_limit(
    spark, awkward_folder, monkeypatch, limit, strategy
):
    monkeypatch.setattr(catalogue, "MAX_HASHED_VALUES", limit)
    assert read_fit_inputs(spark, awkward_folder).catalogue.join_hint == strategy


def test_materialize_writes_to_checkpoint_folder(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialize(spark.range(9)).inputFiles()
    )


def test_cluster_requires_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(
        "curvematch.runtime.CHECKPOINT_SETTING", "a.setting.that.is.unset"
    )
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    with patch.object(
        SparkContext, "master", PropertyMock(return_value="yarn"), create=True
    ):
        with pytest.raises(ConfigurationError):
            create_scratch_folder(spark, "test")


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark, "test"),
            *run_concurrently(spark, lambda: create_scratch_folder(spark, "test")),
        ]
        assert all(Path(folder).exists() for folder in scoped_folders)
    assert Path(unscoped_folder).exists() and not any(
        Path(folder).exists() for folder in scoped_folders
    )


def test_chart_points_are_shuffled_only_as_pixel_arrays(spark):
    coords = [(0, 0), (5, 111), (5, 110), (5, 20), (5, 20), (240, 120), (240, 117)]
    rows = [
        (1, 1, layer, None, layer == "series", *coord)
        for layer in ("series", "unmatched")
        for coord in coords
    ]
    points_schema = "run_id long, panel int, layer string, ideal_func_no string, is_line boolean, x double, y double"
    extents_schema = (
        "run_id long, panel int, min_x double, max_x double, min_y double, max_y double"
    )
    extents_df = materialize(
        frames.make_df(spark, [(1, 1, 0, 240, 0, 120)], extents_schema)
    )
    traces_df = pages._build_traces(
        materialize(frames.make_df(spark, rows, points_schema).repartition(3)),
        extents_df,
    )
    assert_rows(
        traces_df.select("layer", "steps", "end_height"),
        [
            ("series", "0 120L5 9 V100L240 0 V3", 0),
            ("unmatched", "0 120 h0M5 10 h0M5 100 h0M5 9 h0M240 0 h0M240 3 h0", 0),
        ],
    )
    shuffled_columns = set().union(*get_shuffled_columns(traces_df))
    assert "pixels" in shuffled_columns and not shuffled_columns & {
        "px",
        "pixel",
        "x",
        "steps",
    }


def test_refinement_pass_labels_and_scores_points_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "MAX_HASHED_VALUES", 1)
    model = frames.make_model(
        spark, [0, 1], {"low": [0, 0], "high": [2, 2]}, ("low", 1.0)
    )
    points_df = materialize(
        frames.make_points(spark, (-0.0, 1), (1, 0.5), (1, 9), (7, 0), (None, 0))
    )
    scores_df = refinement._score_matched_points(points_df, model)
    assert_rows(
        scores_df.select("slot", "sse", "n_values"), [(0, 1.25, 2), (1, 3.25, 2)]
    )
    assert set(points_df.inputFiles()) <= set(scores_df.inputFiles())
    assert sum("y" in columns for columns in get_shuffled_columns(scores_df)) == 1


def test_large_catalogue_join_shuffles_points_without_band_columns(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "MAX_HASHED_VALUES", 1)
    model = frames.make_model(
        spark, [0, 1], {"low": [0, 0], "high": [2, 2]}, ("low", 0.5), ("high", 0.5)
    )
    labelled_df = assign_points(
        materialize(frames.make_points(spark, (0, 0.5), (1, 2.25), (1, 9), (7, 0))),
        model,
    )
    expected = [(0, 0.5, "low"), (1, 0.25, "high"), (2, None, None), (3, None, None)]
    assert_rows(labelled_df.select("point_id", "delta_y", "ideal_func_no"), expected)
    (shuffled_columns,) = (
        columns for columns in get_shuffled_columns(labelled_df) if "y" in columns
    )
    assert not shuffled_columns & {
        name for band in model.bands() for name in (band.slot, band.max_dev)
    }


def test_overlay_finds_positions_without_readings_before_unpivoting_series(
    spark, as_if_huge
):
    inputs = frames.make_single_run_inputs(
        spark, [0, 5], {"a": [1, 4]}, {"rising": [1, 2]}, grid=[0, 1]
    )
    overlay_df = fit_overlay(inputs, fit_model(inputs))
    expected = [(0, 0, 1, 1), (5, 1, 4, None), (1, None, None, 2)]
    assert_rows(overlay_df.select("x", "row_id", "y_series", "y_candidate"), expected)
    shuffled_columns = set().union(*get_shuffled_columns(overlay_df))
    assert "x" in shuffled_columns and "y_candidate" not in shuffled_columns

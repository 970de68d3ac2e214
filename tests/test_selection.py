"""Tests for selecting the best-fit curve for each series."""

import math
from random import Random

import numpy as np
import pytest

from curvematch import Catalogue, DataLoadError, FitInputs, select_best_fit
from curvematch.operators.polynomial import polynomial_fit
from curvematch.operators.refinement import clipped_best_fit
from curvematch.operators.validation import validate_curves
from curvematch.schemas import CANDIDATE_COLUMNS, FIT_RUNS
from tests.frames import make_df, make_single_run_inputs, make_sheet
from tests.support import assert_rows

NAN, INF = math.nan, math.inf


def assert_fits(inputs, *expected):
    assert_rows(
        select_best_fit(inputs).select(
            "series_name", "ideal_func_no", "sse", "max_dev", "n_overlap"
        ),
        expected,
    )


def test_selects_least_squares_curve_for_each_series(spark):
    xs = np.arange(4.0)
    lines = {name: slope * xs for slope, name in enumerate(CANDIDATE_COLUMNS, 1)}
    series = {"y1": xs, "y2": xs**2, "y3": np.sin(xs), "y4": np.cos(xs)}
    assert_fits(
        make_single_run_inputs(spark, xs, series, lines | {"y2": xs**2}),
        ("y1", "y1", 0, 0, 4),
        ("y2", "y2", 0, 0, 4),
        ("y3", "y1", np.sum((np.sin(xs) - xs) ** 2), 3 - math.sin(3), 4),
        ("y4", "y1", np.sum((np.cos(xs) - xs) ** 2), 3 - math.cos(3), 4),
    )


def test_skips_missing_values_so_sparse_candidate_can_be_selected(spark):
    inputs = make_single_run_inputs(
        spark,
        [0, 1, 2],
        {"s": [0, 0, 0]},
        {"full": [1, 1, 1], "sparse": [1.5, None, NAN]},
    )
    assert_fits(inputs, ("s", "sparse", 2.25, 1.5, 1))


def test_candidate_without_residuals_is_not_selected(spark):
    assert_fits(
        make_single_run_inputs(
            spark, [0, 1], {"s": [0, None]}, {"apart": [None, 0], "poor": [9, 9]}
        ),
        ("s", "poor", 81, 9, 1),
    )


def test_breaks_ties_by_column_order_and_allows_shared_curves(spark):
    inputs = make_single_run_inputs(
        spark,
        [0, 1],
        {"a": [1, 2], "b": [1, 3]},
        {"y1": [7, 7], "y2": [1, 2], "y10": [1, 2]},
    )
    assert_fits(inputs, ("a", "y2", 0, 0, 2), ("b", "y2", 1, 1, 2))


def test_identical_curves_tie_regardless_of_partitioning(spark, many_tasks):
    rng = Random(0)
    values, curve = ([rng.lognormvariate(0, 3) for _ in range(3000)] for _ in range(2))
    inputs = make_single_run_inputs(
        spark, range(3000), {"s": values}, dict.fromkeys(CANDIDATE_COLUMNS, curve)
    )
    assert select_best_fit(inputs).first()["ideal_func_no"] == "y1"


@pytest.mark.parametrize(
    ("grid", "values"),
    [([], []), ([0, 1], [None, NAN]), ([0, 1], [INF, 0]), ([0, 1], [1e200, 0])],
)
def test_series_without_eligible_candidate_returns_null_fit(spark, grid, values):
    assert_fits(
        make_single_run_inputs(spark, [0, 1], {"s": [0, 0]}, {"c": values}, grid),
        ("s", None, None, None, 0),
    )


def test_same_sign_infinities_produce_no_residual(spark):
    assert_fits(
        make_single_run_inputs(
            spark, [0, 1], {"s": [INF, 0]}, {"flat": [0, 0], "pole": [INF, 2]}
        ),
        ("s", "pole", 4, 2, 1),
    )


def test_joins_on_exact_x_and_keeps_first_duplicate_catalogue_row(spark):
    xs = [-0.0, -0.0, 0.1 + 0.2, None, NAN]
    inputs = make_single_run_inputs(
        spark,
        xs,
        {"s": [1, 2, 9, 9, 9]},
        {"c": [0, 5, 0, 0, 0]},
        grid=[0.0, 0.0, 0.3, None, NAN],
    )
    assert_fits(inputs, ("s", "c", 5, 2, 2))


def test_supports_special_characters_in_curve_names(spark):
    inputs = make_single_run_inputs(
        spark, [0, 1], {"probe 1.a": [1, 1]}, {"it's `flat`": [1, 1], "a\\b": [5, 5]}
    )
    assert_fits(inputs, ("probe 1.a", "it's `flat`", 0, 0, 2))


def test_error_message_lists_missing_columns(spark):
    training_df = make_sheet(spark, "run_id", [1], {"y1": [1]})
    sheets_df = make_sheet(
        spark, "catalogue_id", [1], dict.fromkeys(CANDIDATE_COLUMNS[:48], [1])
    )
    with pytest.raises(
        DataLoadError, match="ideal_functions lacks required columns: y49, y50$"
    ):
        Catalogue.from_sheets(sheets_df)
    with pytest.raises(
        DataLoadError, match="training_data lacks required columns: y2, y3, y4$"
    ):
        FitInputs(
            make_df(spark, [], FIT_RUNS),
            training_df,
            Catalogue.from_sheets(sheets_df, ["y1"]),
        )
    with pytest.raises(
        DataLoadError, match="training_data lacks required columns: y2, y3, y4$"
    ):
        validate_curves({"training_data": training_df})


def test_clipping_excludes_outlier_from_selection(spark):
    inputs = make_single_run_inputs(
        spark,
        range(30),
        {"s": [100] + [0.5, -0.5] * 14 + [0]},
        {"raised": [3] * 30, "true": [0] * 30},
    )
    assert_rows(clipped_best_fit(inputs), [(1, "s", "true", 7, 0.5, 29, 2, 1)])


def test_final_clipping_pass_selects_without_dropping_readings(spark):
    inputs = make_single_run_inputs(
        spark, range(33), {"s": [1e4, 1e2, 1] + [0] * 30}, {"c": [0] * 33}
    )
    assert_rows(clipped_best_fit(inputs, max_passes=3), [(1, "s", "c", 1, 1, 31, 3, 2)])


def test_clipping_all_residuals_returns_null_fit(spark):
    inputs = make_single_run_inputs(spark, range(2), {"s": [1, -1]}, {"c": [0, 0]})
    assert_rows(
        clipped_best_fit(inputs, sigmas=0.5), [(1, "s", None, None, None, 0, 2, 2)]
    )


@pytest.mark.parametrize(
    "xs",
    [np.linspace(19.9, 19.98, 5), np.append(np.linspace(-2, 2, 40), 9999)],
    ids=["narrow", "stray"],
)
def test_cubic_fit_is_accurate_on_ill_conditioned_inputs(spark, xs):
    ys = np.sin(40 * xs)
    fit = polynomial_fit(
        make_single_run_inputs(spark, xs, {"s": ys}, {"c": xs})
    ).first()
    expected_sse = np.sum((ys - np.polynomial.Polynomial.fit(xs, ys, 3)(xs)) ** 2)
    assert fit["sse"] == pytest.approx(expected_sse, abs=1e-9 * (ys @ ys))

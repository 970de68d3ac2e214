"""Tests for assigning points to curves."""

import math

import pytest
from pyspark.sql.functions import count, desc

from curvematch import (
    DataLoadError,
    assign_points,
    fit_and_save,
    load_model,
    read_fit_inputs,
)
from curvematch.operators.reports import sample_chart_points
from curvematch.operators.selection import winner_residuals
from tests.frames import make_model, make_points
from tests.support import assert_rows, collect_rows

NAN, INF = math.nan, math.inf
UNMATCHED = (None, None)


def labels(spark, model, *coords, assign=assign_points, **options):
    labelled_df = assign(make_points(spark, *coords), model, **options)
    return [
        row[1:]
        for row in sorted(
            collect_rows(labelled_df.select("point_id", "ideal_func_no", "delta_y"))
        )
    ]


def test_match_requires_x_on_grid_and_deviation_within_threshold(spark):
    model = make_model(spark, [0, 1, 2], {"y1": [0, 1, 2]}, ("y1", 0.5))
    assert labels(spark, model, (1, 1), (1, 1.5), (1, 101), (999, 1)) == [
        ("y1", 0),
        ("y1", 0.5),
        UNMATCHED,
        UNMATCHED,
    ]


def test_threshold_is_inclusive_and_defaults_to_sqrt2_times_max_deviation(spark):
    model = make_model(spark, [0], {"c": [0]}, ("c", 0.5))
    threshold = 0.5 * math.sqrt(2)
    assert labels(spark, model, (0, -threshold), (0, math.nextafter(threshold, 1))) == [
        ("c", 0.707107),
        UNMATCHED,
    ]
    assert labels(spark, model, (0, 0.5), (0, 0.6), factor=1) == [("c", 0.5), UNMATCHED]


def test_zero_matches_negative_zero_but_not_near_zero(spark):
    assert labels(spark, make_model(spark, [1e-14], {"c": [1]}, ("c", 1)), (0, 1)) == [
        UNMATCHED
    ]
    assert labels(spark, make_model(spark, [0.0], {"c": [1]}, ("c", 1)), (-0.0, 1)) == [
        ("c", 0)
    ]


def test_assigns_farther_curve_when_nearest_exceeds_its_threshold(spark):
    model = make_model(spark, [0], {"near": [0], "far": [3]}, ("near", 0.1), ("far", 2))
    assert labels(spark, model, (0, 1)) == [("far", 2)]


def test_breaks_ties_by_series_order_not_curve_order(spark):
    model = make_model(spark, [0], {"y3": [2], "y9": [0]}, ("y9", 1), ("y3", 1))
    assert labels(spark, model, (0, 1)) == [("y9", 1)]


def test_shared_curve_uses_largest_threshold_and_keeps_duplicate_points(spark):
    model = make_model(spark, [0], {"c": [0]}, ("c", 0.1), ("c", 1))
    assert labels(spark, model, (0, 1), (0, 1)) == [("c", 1), ("c", 1)]


def test_missing_and_infinite_values_never_match(spark):
    curves = {"c": [0, NAN, None, INF, 0], "d": [5, 5, 5, 5, 5]}
    model = make_model(
        spark, [0, 1, 2, 3, NAN], curves, ("c", 1), ("d", NAN), ("d", None)
    )
    coords = [
        (0, NAN),
        (0, None),
        (0, INF),
        (NAN, 0),
        (None, 0),
        (1, 0),
        (2, 0),
        (3, INF),
        (0, 5),
    ]
    assert labels(spark, model, *coords) == [UNMATCHED] * len(coords)


def test_deviations_are_scaled_and_rounded_half_to_even(spark):
    model = make_model(spark, [0], {"c": [0]}, ("c", 1))
    rounded = labels(spark, model, (0, 0.0078125), (0, 0.0000025), (0, 0.1234565))
    assert rounded == [("c", 0.007812), ("c", 0.000002), ("c", 0.123456)]


def test_extra_columns_pass_through_and_empty_input_keeps_output_schema(spark):
    model = make_model(spark, [0], {"c": [0]}, ("c", 1))
    labelled_df = assign_points(
        make_points(spark, (0, 1)).selectExpr(
            "*", "7 AS catalogue_id", "'a' AS curves", "1 AS `a.b`"
        ),
        model,
    )
    assert collect_rows(labelled_df) == [(0, 1, 0, 1, 7, "a", 1, 1, "c")]
    empty_df = assign_points(make_points(spark), model)
    assert empty_df.isEmpty() and empty_df.dtypes[-2:] == [
        ("delta_y", "double"),
        ("ideal_func_no", "string"),
    ]


def test_missing_required_column_raises_data_load_error(spark):
    with pytest.raises(DataLoadError, match="lacks required columns: y$"):
        assign_points(
            make_points(spark).drop("y"), make_model(spark, [0], {"c": [0]}, ("c", 1))
        )


def test_saved_model_matches_all_of_its_training_readings(
    spark, awkward_folder, tmp_path
):
    inputs = read_fit_inputs(spark, awkward_folder)
    fit_and_save(inputs, str(tmp_path))
    model = load_model(str(tmp_path), inputs.catalogue)
    readings_df = winner_residuals(inputs, model).selectExpr(
        "run_id", "x", "y_series AS y"
    )
    n_total, n_matched = (
        assign_points(readings_df, model).agg(count("*"), count("delta_y")).first()
    )
    assert n_total == n_matched > 0


def test_chart_sample_is_uniform_and_independent_of_input_order(spark):
    labelled_df = spark.range(30_000).selectExpr(
        "id AS point_id",
        "id % 30 AS run_id",
        "'c' AS ideal_func_no",
        "0D AS x",
        "0D AS y",
        "0D AS delta_y",
    )
    sample = collect_rows(sample_chart_points(labelled_df))
    assert 0.45 <= sum(row[0] < 15_000 for row in sample) / len(sample) <= 0.55
    assert_rows(sample_chart_points(labelled_df.orderBy(desc("point_id"))), sample)
    assert set(collect_rows(sample_chart_points(labelled_df, seed=1))) != set(sample)

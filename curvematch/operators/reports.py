"""Report tables for a run's result page. `labelled` is always the output of `assign_points`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    row_number,
    struct,
    xxhash64,
)

from curvematch.functions.numeric import is_finite
from curvematch.operators.catalogue import get_candidate_value
from curvematch.operators.model import Model
from curvematch.operators.selection import FitInputs, get_series_value
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize

X_BINS = 64
Y_BINS = 32
POINTS_PER_LAYER = 100

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_LAYER_KEYS = ["run_id", "ideal_func_no"]
_COUNT_COLUMNS = ["n_points", "n_matched", "n_unmatched"]


def fit_report(model: Model) -> DataFrame:
    """Return each series' best-fit curve, squared error and maximum deviation, as raw values and formatted text."""
    return model.rows.selectExpr(
        "run_id",
        "series_name",
        "ideal_func_no",
        "sse",
        "max_dev",
        "concat('Train ', series_name, ' -> Ideal ', ideal_func_no) AS title",
        "format_number(sse, '0.00') AS sse_text",
        "format_number(max_dev, '0.0000') AS max_dev_text",
    )


def fit_overlay(inputs: FitInputs, model: Model) -> DataFrame:
    """Return each series' observed and best-fit values at every reading and every grid position without a reading."""
    runs = model.listed("ideal_func_no")
    # Shuffle only positions for the anti join. Curve values are looked up after the union with the readings.
    positions = model.catalogue.along_grid(
        runs.select("run_id", "catalogue_id").distinct()
    ).drop("curves")
    missing_positions = positions.join(
        inputs.training.select("run_id", "x").distinct(), ["run_id", "x"], "left_anti"
    )
    rows = inputs.readings().unionByName(missing_positions, allowMissingColumns=True)
    with_fits = join_per_key(
        rows, runs.drop("catalogue_id"), ["run_id"], spread_by=["row_id", "x"]
    )
    return (
        model.catalogue.lookup(with_fits)
        .selectExpr("*", "inline(series)")
        .select(
            "run_id",
            "series_name",
            "x",
            "row_id",
            "ideal_func_no",
            get_series_value(inputs.series).alias("y_series"),
            get_candidate_value("slot").alias("y_candidate"),
        )
    )


def label_counts() -> list[Column]:
    """Return aggregate expressions that count total, matched and unmatched points."""
    return [
        expr("count(*) AS n_points"),
        expr("count(delta_y) AS n_matched"),
        expr("count(*) - count(delta_y) AS n_unmatched"),
    ]


def table_counts(table: str) -> list[Column]:
    """Return the metrics to collect when writing `table`: `label_counts` for the results, otherwise a row count."""
    return label_counts() if table == "test_results" else [expr("count(*) AS n_rows")]


def run_summary(model: Model, labelled: DataFrame) -> DataFrame:
    """Return each run's series and best-fit curves with its matched and unmatched point counts."""
    counts = labelled.groupBy("run_id").agg(*label_counts())
    return (
        model.rows.select("run_id", "series_name", "ideal_func_no")
        .join(counts, "run_id", "left")
        .fillna(0, _COUNT_COLUMNS)
    )


def assignment_layers(model: Model, labelled: DataFrame) -> DataFrame:
    """Return each run's chart layers: best-fit curves, matched points and unmatched points."""
    best_fits = (
        model.winners()
        .select("run_id", "catalogue_id", "ideal_func_no", "slot")
        .distinct()
    )
    curves = model.catalogue.along_grid(best_fits).select(
        lit("curve").alias("layer"),
        *_LAYER_KEYS,
        "x",
        get_candidate_value("slot").alias("y"),
    )
    points = labelled.selectExpr(
        "if(delta_y IS NULL, 'unmatched', 'matched') AS layer",
        *_LAYER_KEYS,
        "point_id",
        "x",
        "y",
        "delta_y",
    )
    return points.unionByName(curves, allowMissingColumns=True)


def match_counts(labelled: DataFrame, runs: DataFrame) -> DataFrame:
    """Count total, matched and unmatched points at each `level`: per run, per catalogue and overall."""
    by_run = materialize(
        labelled.groupBy("run_id")
        .agg(*label_counts())
        .join(runs.select("run_id", "catalogue_id"), "run_id", "left")
    )
    # A rollup would give no grand total for an empty input.
    sums = [expr(f"ifnull(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS]
    by_catalogue = (
        by_run.groupBy("catalogue_id").agg(*sums).withColumn("level", lit("catalogue"))
    )
    overall = by_run.agg(*sums).withColumn("level", lit("all"))
    return (
        by_run.selectExpr("'run' AS level", "catalogue_id", "run_id", *_COUNT_COLUMNS)
        .unionByName(by_catalogue, allowMissingColumns=True)
        .unionByName(overall, allowMissingColumns=True)
    )


def assignment_density(
    labelled: DataFrame, runs: DataFrame, x_bins: int = X_BINS, y_bins: int = Y_BINS
) -> DataFrame:
    """Compute a 2D histogram of each layer over the run's extent, for charts with too many points to plot."""

    def bin_index(axis: str, n_bins: int) -> Column:
        normalized = (
            f"nanvl(try_divide({axis} - min_{axis}, max_{axis} - min_{axis}), 1)"
        )
        return expr(
            f"int(least(floor(ifnull({normalized}, 0) * {n_bins:d}), {n_bins - 1})) AS {axis}_bin"
        )

    finite_points = labelled.where(is_finite("x") & is_finite("y"))
    extent_aggs = [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in "xy"
        for agg in ("min", "max")
    ]
    extents = materialize(
        finite_points.groupBy("run_id")
        .agg(*extent_aggs)
        .join(runs.select("run_id"), "run_id")
    )
    return (
        join_per_key(finite_points, extents, ["run_id"], spread_by=["x", "y"])
        .groupBy(*_LAYER_KEYS, bin_index("x", x_bins), bin_index("y", y_bins))
        .agg(count("*").alias("n_points"), F.max("delta_y").alias("max_delta_y"))
    )


def sample_chart_points(
    labelled: DataFrame, per_layer: int = POINTS_PER_LAYER, seed: int = 0
) -> DataFrame:
    """Take a deterministic, uniform sample of each layer, so that curves with few points stay visible.

    Keeps the points with the lowest hashes. Spark applies the limit in each task before the shuffle,
    so a large layer does not create a skewed partition.
    """
    points = materialize(labelled.select("point_id", *_LAYER_KEYS, "x", "y", "delta_y"))
    sample_window = Window.partitionBy(*_LAYER_KEYS).orderBy(
        xxhash64(lit(seed), "point_id"), "point_id"
    )
    sample = points.withColumn("_place", row_number().over(sample_window)).where(
        col("_place") <= per_layer
    )
    # Wrap the keys in a struct to make the join null-safe.
    layer_key = struct(*_LAYER_KEYS).alias("_layer")
    layer_sizes = (
        points.groupBy(*_LAYER_KEYS)
        .agg(count("*").alias("n_layer"))
        .select(layer_key, "n_layer")
    )
    return (
        sample.select(*points.columns, layer_key)
        .join(layer_sizes, "_layer")
        .drop("_layer")
    )


def deviation_quantiles(labelled: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of the matched points' deviations, per run and curve."""
    quantiles = percentile_approx("delta_y", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
        "q"
    )
    return (
        labelled.where("delta_y IS NOT NULL")
        .groupBy(*_LAYER_KEYS)
        .agg(
            count("*").alias("n_points"),
            F.max("delta_y").alias("max_delta_y"),
            quantiles,
        )
        .selectExpr(
            *_LAYER_KEYS,
            "n_points",
            "max_delta_y",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )

"""The acceptance bands of a model, and what other tolerance factors would do."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from curvematch.functions.numeric import TOLERANCE_FACTOR, is_finite
from curvematch.functions.sql_text import double, finite
from curvematch.operators.assignment import Nearest, with_bands
from curvematch.operators.catalogue import get_candidate_value
from curvematch.operators.model import Model
from curvematch.operators.ordering import GroupCount, with_window_columns, row_number
from curvematch.runtime import materialize

SWEEP_FACTORS = (0.5, 1.0, TOLERANCE_FACTOR, 2.0, 3.0)
COVERAGE_PERCENTS = (50, 80, 95)


def tolerance_bands(model: Model, factor: float | None = None) -> DataFrame:
    """Return the accepted y range for each series at every x where its selected curve is finite."""
    return (
        model.catalogue.along_grid(model.winners())
        .select(
            "run_id",
            "series_name",
            "x",
            "ideal_func_no",
            get_candidate_value("slot").alias("y_ideal"),
            (col("max_dev") * model.effective_factor(factor)).alias("threshold"),
        )
        .where(is_finite("y_ideal"))
        .selectExpr(
            "*", "y_ideal - threshold AS y_low", "y_ideal + threshold AS y_high"
        )
    )


def band_overlaps(model: Model, factor: float | None = None) -> DataFrame:
    """Find ranges of consecutive grid positions where the bands of two different curves in a run overlap."""
    pair_keys = ["run_id", "series_a", "series_b"]
    # The series column pairs are known up front: six for the standard sheet.
    pair_structs = [
        f"struct(get(series, {a}) AS a, get(series, {b}) AS b)"
        for a, b in _index_pairs(model.n_series)
    ]
    series_pairs = model.listed("max_dev").selectExpr(
        "run_id", "catalogue_id", f"inline(array({', '.join(pair_structs)}))"
    )
    overlaps = (
        model.catalogue.along_grid(series_pairs.where("a.slot <> b.slot"))
        .withColumn("gap", expr("abs(get(curves, a.slot) - get(curves, b.slot))"))
        .where(
            f"gap <= (a.max_dev + b.max_dev) * {double(model.effective_factor(factor))}"
        )
        .selectExpr(
            "run_id",
            "a.series_name AS series_a",
            "b.series_name AS series_b",
            "catalogue_id",
            "x",
            "gap",
        )
    )
    indexed_grid = with_window_columns(
        model.catalogue.positions().where(is_finite("x")),
        ["catalogue_id"],
        ["x"],
        place=row_number(),
    )
    indexed_overlaps = materialize(overlaps.join(indexed_grid, ["catalogue_id", "x"]))
    # Gaps and islands: the grid index minus the pair's overlap row number is constant within a contiguous range.
    return (
        with_window_columns(
            indexed_overlaps, pair_keys, ["place"], meeting=row_number()
        )
        .groupBy(*pair_keys, expr("place - meeting AS _stretch"))
        .agg(
            F.min("x").alias("x_from"),
            F.max("x").alias("x_to"),
            count("*").alias("n_positions"),
            F.min("gap").alias("min_gap"),
        )
        .drop("_stretch")
    )


def factor_sweep(
    points: DataFrame, model: Model, factors: Sequence[float] = SWEEP_FACTORS
) -> DataFrame:
    """Count matched and relabelled points per run and tolerance factor.

    A point is relabelled if it matches a different curve than it does with the model's factor.
    All factors are evaluated in a single pass over the points.
    """
    labels = with_bands(points, model).selectExpr(
        "run_id",
        f"{Nearest.accepting(model).slot} AS usual",
        *(
            f"{Nearest.accepting(model, factor).slot} AS label_{index}"
            for index, factor in enumerate(factors)
        ),
    )
    indexes = range(len(factors))
    counts = labels.groupBy("run_id").agg(
        count("*").alias("n_points"),
        array(*(count(f"label_{index}") for index in indexes)).alias("matched"),
        array(*(expr(f"count_if(label_{index} <> usual)") for index in indexes)).alias(
            "relabelled"
        ),
    )
    return (
        model.runs()
        .join(counts, "run_id", "left")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(double, factors))})) AS (index, factor)",
        )
        .selectExpr(
            "run_id",
            "index + 1 AS factor_no",
            "factor",
            "ifnull(n_points, 0) AS n_points",
            "ifnull(matched[index], 0) AS n_matched",
            "ifnull(relabelled[index], 0) AS n_relabelled",
        )
    )


def factor_for_coverage(
    points: DataFrame, model: Model, percents: Sequence[int] = COVERAGE_PERCENTS
) -> DataFrame:
    """Compute, per run, the exact minimum tolerance factor needed to match each given percentage of points.

    Points that no factor can match are excluded.
    """
    ratio_exprs = [
        f"CASE WHEN {band.distance} = 0 THEN 0 "
        f"WHEN {finite(band.distance)} THEN try_divide({band.distance}, {band.max_dev}) END"
        for band in model.bands()
    ]
    required_factors = with_bands(points, model).selectExpr(
        "run_id", "point_id", f"least({', '.join(ratio_exprs)}, NULL) AS need"
    )
    required_factors = materialize(required_factors.where("need IS NOT NULL"))
    ranked = with_window_columns(
        required_factors,
        ["run_id"],
        ["need", "point_id"],
        place=row_number(),
        n=GroupCount(),
    )
    quantiles = ranked.groupBy("run_id").agg(
        count("*").alias("n_reachable"),
        *(
            expr(
                f"min(if(place * 100 >= n * {percent:d}, need, NULL)) AS factor_{percent}"
            )
            for percent in percents
        ),
    )
    return (
        model.runs()
        .select("run_id")
        .join(quantiles, "run_id", "left")
        .fillna(0, ["n_reachable"])
    )


def _index_pairs(n_series: int) -> list[tuple[int, int]]:
    return list(combinations(range(max(n_series, 2)), 2))

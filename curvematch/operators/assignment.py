"""Label each point with the nearest selected curve that is within tolerance.

Each point is joined to one run row and one grid row, and the curve is chosen with row-level
expressions. Points are never exploded or aggregated, so duplicate points need no unique id and the
same plan works for streaming.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    ifnull,
    inline,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from curvematch.functions.numeric import residual, round_deviation, nan_to_null_columns
from curvematch.functions.sql_text import finite
from curvematch.operators.catalogue import get_candidate_value
from curvematch.operators.model import ToleranceBand, Model
from curvematch.operators.skew import join_per_key
from curvematch.schemas import DOUBLE, STRING, TEST_POINTS, require_columns, schema

POINT_COLUMNS = ("point_id", "run_id", "x", "y")
LABEL_COLUMNS = ("delta_y", "ideal_func_no")
LABELLED_SCHEMA = StructType(
    [*TEST_POINTS, *schema(delta_y=DOUBLE, ideal_func_no=STRING)]
)


class Nearest:
    """SQL expressions for the nearest band satisfying `predicate`, or null if none does. Ties go to the earlier band.

    The expressions are kept short because filters inline them and the JVM does not compile very long methods.
    """

    def __init__(
        self, bands: Sequence[ToleranceBand], predicate: Callable[[ToleranceBand], str]
    ):
        def build_least_sql(band_expr: Callable[[ToleranceBand], str]) -> str:
            return f"least({', '.join(f'if({predicate(band)}, {band_expr(band)}, NULL)' for band in bands)}, NULL)"

        best = build_least_sql(
            lambda b: f"struct({b.distance} AS d, {b.rank} AS rank, {b.slot} AS slot, {b.value} AS value)"
        )
        self.exists = (
            f"ifnull({' OR '.join(f'({predicate(band)})' for band in bands)}, false)"
        )
        self.distance = build_least_sql(lambda band: band.distance)
        self.rank = f"{best}.rank"
        self.slot = f"{best}.slot"
        self.value = f"{best}.value"

    @classmethod
    def accepting(cls, model: Model, factor: float | None = None) -> "Nearest":
        """Select the nearest band within tolerance, even if a closer curve exists that is out of tolerance."""
        return cls(
            model.bands(), lambda band: band.accepts(model.effective_factor(factor))
        )


def with_run_bands(points: DataFrame, model: Model) -> DataFrame:
    """Add the run's `catalogue_id` and each band's slot and maximum deviation."""
    require_columns(points, [*model.keys, "x", "y"], "test_points")
    return model.attach_bands(points.withColumns(nan_to_null_columns("x", "y")))


def filter_by_runs(
    points: DataFrame, runs: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep points whose `run_id` is in `runs`, or exclude them if `how` is "left_anti"."""
    return join_per_key(
        points, runs.select("run_id").distinct(), ["run_id"], how, spread_by=["x", "y"]
    )


def with_band_values(points: DataFrame, model: Model) -> DataFrame:
    """Add each band's value from the joined `curves` array."""
    return points.withColumns(
        {
            band.value: expr(f"nanvl(get(curves, {band.slot}), NULL)")
            for band in model.bands()
        }
    )


def with_distances(points: DataFrame, model: Model) -> DataFrame:
    """Add the distance from `y` to each band's value."""
    return points.withColumns(
        {
            band.distance: expr(f"nanvl(abs(y - {band.value}), NULL)")
            for band in model.bands()
        }
    )


def with_bands(points: DataFrame, model: Model, aligned: bool = False) -> DataFrame:
    """Add all columns of `model.bands()`; `curves` is null for off-grid points.

    If `aligned`, off-grid points are dropped and the rest are partitioned for scoring by `Catalogue.align`.
    """
    join_grid = model.catalogue.align if aligned else model.catalogue.lookup
    points_with_bands = with_run_bands(points, model)
    if (
        aligned or model.catalogue.join_hint != "broadcast"
    ) and model.broadcasts_bands():
        # The bands are wider than the points, so shuffle the points with only `catalogue_id` and rejoin the bands.
        pruned = points_with_bands.drop(
            *(name for band in model.bands() for name in (band.slot, band.max_dev))
        )
        joined = model.attach_bands(join_grid(pruned).drop("catalogue_id"))
    else:
        joined = join_grid(points_with_bands)
    return with_distances(with_band_values(joined, model), model)


def label_columns(model: Model, factor: float | None = None) -> list[Column]:
    """Return the `delta_y` and `ideal_func_no` expressions for rows that already have band columns."""
    nearest = Nearest.accepting(model, factor)
    return [
        round_deviation(expr(nearest.distance)).alias("delta_y"),
        model.catalogue.name_of(nearest.slot).alias("ideal_func_no"),
    ]


def assign_points(
    points: DataFrame, model: Model, factor: float | None = None
) -> DataFrame:
    """Add the assigned curve (`ideal_func_no`) and the distance to it (`delta_y`) to every row of `points`.

    A point matches a series if its distance to the selected curve, at exactly the point's x, is at most `factor` times
    the series' maximum deviation. Both columns are null if no series matches. `factor` defaults to the model's.
    """
    # Temporarily rename pass-through columns to avoid collisions with the columns added during labelling.
    temp_names = [
        name if name in (*model.keys, "x", "y") else f"_own_{index}"
        for index, name in enumerate(points.columns)
    ]
    labelled = with_bands(points.toDF(*temp_names), model).select(
        *temp_names, *label_columns(model, factor)
    )
    return labelled.toDF(*points.columns, *LABEL_COLUMNS)


def points_for_curve(points: DataFrame, model: Model, curve_name: str) -> DataFrame:
    """Return the points assigned to `curve_name`, including `catalogue_id` because names are scoped to a catalogue."""
    is_target_curve = col("ideal_func_no") == curve_name
    run_points = filter_by_runs(points, model.rows.where(is_target_curve))
    labelled = with_bands(run_points, model).select(
        "point_id", "run_id", "catalogue_id", "x", "y", *label_columns(model)
    )
    return labelled.where(is_target_curve).drop("ideal_func_no")


def explain_assignments(
    points: DataFrame, model: Model, factor: float | None = None
) -> DataFrame:
    """Return the tolerance checks for each label: one row per on-grid point and series with a selected curve."""
    joined = model.catalogue.lookup(
        model.attach_winners(points.select(*POINT_COLUMNS)), "inner"
    )
    distance = F.abs(residual("y", get_candidate_value("slot")))
    threshold = col("max_dev") * model.effective_factor(factor)
    return joined.select("point_id", "y", "curves", inline("series")).select(
        "point_id",
        "series_name",
        model.catalogue.name_of("slot").alias("ideal_func_no"),
        get_candidate_value("slot").alias("y_ideal"),
        distance.alias("distance"),
        threshold.alias("threshold"),
        ifnull(distance <= threshold, lit(False)).alias("within_tolerance"),
    )


def find_unmatched_points(
    points: DataFrame, model: Model, factor: float | None = None
) -> DataFrame:
    """Return the points that match no curve, with the `reason` and the nearest curve."""
    nearest = Nearest(model.bands(), lambda band: finite(band.distance))
    reason = (
        when(coalesce(*(band.slot for band in model.bands())).isNull(), "no_model")
        .when(isnull("x") | isnull("y"), "missing_value")
        .when(isnull("curves"), "off_grid")
        .otherwise("out_of_tolerance")
    )
    unmatched = with_bands(points, model).where(
        f"NOT {Nearest.accepting(model, factor).exists}"
    )
    return unmatched.select(
        *POINT_COLUMNS,
        reason.alias("reason"),
        model.catalogue.name_of(nearest.slot).alias("nearest_func_no"),
        expr(nearest.distance).alias("distance"),
    )


def find_ambiguous_points(
    points: DataFrame, model: Model, factor: float | None = None
) -> DataFrame:
    """Return the points that match two or more distinct curves, with the runner-up and its `margin`."""
    factor = model.effective_factor(factor)
    nearest = Nearest.accepting(model, factor)
    runner_up = Nearest(
        model.bands(), lambda band: f"{band.accepts(factor)} AND {band.slot} <> _winner"
    )
    matching_slots = [
        expr(f"if({band.accepts(factor)}, {band.slot}, _winner)")
        for band in model.bands()
    ]
    return (
        with_bands(points, model)
        .withColumn("_winner", expr(nearest.slot))
        .withColumn(
            "n_curves", size(array_distinct(array(*matching_slots))).cast("bigint")
        )
        .where(_ambiguity_predicate(model, factor))
        .select(
            "point_id",
            "run_id",
            "n_curves",
            model.catalogue.name_of("_winner").alias("ideal_func_no"),
            model.catalogue.name_of(runner_up.slot).alias("runner_up"),
            expr(f"{runner_up.distance} - {nearest.distance}").alias("margin"),
        )
    )


def _ambiguity_predicate(model: Model, factor: float) -> str:
    slots = ", ".join(
        f"if({band.accepts(factor)}, {band.slot}, NULL)" for band in model.bands()
    )
    return f"least({slots}, NULL) < greatest({slots}, NULL)"

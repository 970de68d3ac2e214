"""Select best fits by criteria other than the sum of squared errors, among candidates with sufficient coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, explode, expr, ifnull, lit, try_divide, when

from curvematch.functions.numeric import TIE_MARGIN, finite_or_null, is_finite, square
from curvematch.functions.sql_text import finite
from curvematch.operators import scoring
from curvematch.operators.selection import FitInputs, compute_residuals
from curvematch.runtime import materialize

# SQL expression for each criterion, in terms of the metrics of a (series, candidate) pair.
CRITERIA = {
    "mean_squared": "sse / n_overlap",
    "mean_absolute": "sum_abs / n_overlap",
    "largest_absolute": "max_dev",
}

# A gain and an offset fit any two samples exactly.
MIN_SCALED_SAMPLES = 3

_SERIES_KEY = ["run_id", "series_name"]


def best_fit_by_criterion(inputs: FitInputs) -> DataFrame:
    """Return each series' best fit under each of `CRITERIA`, and whether it `differs` from the least-squares fit."""

    def build_metrics_sql(observed: str, expected: str) -> str:
        sum_abs_sql = f"sum(nanvl(abs({observed} - {expected}), NULL)) AS sum_abs"
        return f"{scoring.least_squares(observed, expected)}, {sum_abs_sql}, count({observed}) AS n_samples"

    scores = scoring.score(
        inputs.catalogue.align(inputs.readings()),
        inputs.series,
        measures=build_metrics_sql,
    )
    criteria_sql = ", ".join(
        f"'{name}', {formula}" for name, formula in CRITERIA.items()
    )
    candidates = (
        scores.where(scoring.is_eligible())
        .selectExpr(
            "*",
            f"stack({len(CRITERIA) + 1}, 'usual', sse, {criteria_sql}) AS (criterion, score)",
        )
        .where((col("criterion") == "usual") | _has_min_coverage())
    )
    # A maximum does not depend on aggregation order, so ties require exact equality.
    tie_margin = when(col("criterion") == "largest_absolute", 0.0).otherwise(TIE_MARGIN)
    best_fits = (
        scoring.select_min_per_group(
            candidates, [*_SERIES_KEY, "criterion"], by="score", margin=tie_margin
        )
        .groupBy(*_SERIES_KEY)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(criterion, struct(slot, score, n_overlap)))) AS best"
            )
        )
    )
    return (
        inputs.every_series()
        .join(best_fits, _SERIES_KEY, "left")
        .withColumn("criterion", explode(lit(list(CRITERIA))))
        .withColumn("ideal_func_no", inputs.catalogue.name_of("best[criterion].slot"))
        .selectExpr(
            *_SERIES_KEY,
            "criterion",
            "ideal_func_no",
            "best[criterion].score AS score",
            "ifnull(best[criterion].n_overlap, 0) AS n_overlap",
            "best[criterion].slot IS DISTINCT FROM best['usual'].slot AS differs",
        )
    )


def scaled_best_fit(inputs: FitInputs) -> DataFrame:
    """Find the candidate, `gain` and `y_offset` that minimize the mean square of value - gain * curve - offset.

    Candidates are ranked using central moments computed in one pass; the best fit's MSE is then computed directly.
    """

    def build_metrics_sql(observed: str, expected: str) -> str:
        curve_sql = (
            f"if({observed} IS NOT NULL AND {finite(expected)}, {expected}, NULL)"
        )
        value_sql = f"if({finite(expected)}, {observed}, NULL)"
        return (
            f"count({observed}) AS n_samples, count({curve_sql}) AS n_overlap, min({curve_sql}) < max({curve_sql}) AS varies, "
            f"avg({curve_sql}) AS curve_mean, avg({value_sql}) AS value_mean, var_pop({curve_sql}) AS curve_variance, "
            f"var_pop({value_sql}) AS value_variance, covar_pop({curve_sql}, {value_sql}) AS covariance"
        )

    readings = inputs.readings().withColumns(
        {name: finite_or_null(name) for name in inputs.series}
    )
    candidates = (
        scoring.score(
            inputs.catalogue.align(readings), inputs.series, measures=build_metrics_sql
        )
        .where(
            (col("n_samples") >= MIN_SCALED_SAMPLES)
            & col("varies")
            & _has_min_coverage()
        )
        .withColumn(
            "gain",
            ifnull(
                finite_or_null(try_divide("covariance", "curve_variance")), lit(0.0)
            ),
        )
        .withColumn(
            "unexplained", expr("greatest(value_variance - gain * covariance, 0)")
        )
    )
    best_fits = scoring.select_min_per_group(
        candidates, _SERIES_KEY, by="unexplained"
    ).withColumns(
        {
            "ideal_func_no": inputs.catalogue.name_of("slot"),
            "y_offset": expr("value_mean - gain * curve_mean"),
            "max_dev": lit(None).cast("double"),
        }
    )
    model = inputs.model_of(
        materialize(inputs.every_series().join(best_fits, _SERIES_KEY))
    )
    return (
        compute_residuals(
            readings, model, inputs.series, "n_samples", "gain", "y_offset"
        )
        .where(is_finite("y_candidate"))
        .groupBy(*_SERIES_KEY, "n_samples", "ideal_func_no", "gain", "y_offset")
        .agg(avg(square(expr("y_series - gain * y_candidate - y_offset"))).alias("mse"))
    )


def _has_min_coverage() -> Column:
    """Check that a candidate covers at least 80% of the samples, so missing values give it no advantage."""
    return expr("n_overlap * 5 >= n_samples * 4")

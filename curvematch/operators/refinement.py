"""Iterative fit refinement. Each pass is a Spark job over only the runs that have not converged."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, sqrt

from curvematch.functions.sql_text import quoted, string
from curvematch.operators import scoring
from curvematch.operators.assignment import Nearest, filter_by_runs, with_bands
from curvematch.operators.model import Model
from curvematch.operators.selection import FitInputs, build_model_rows, score_pairs
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize, union_all

CLIP_SIGMAS = 3.0
MAX_CLIP_PASSES = 10
MAX_REFINE_PASSES = 5

_SERIES_KEYS = ["run_id", "series_name"]


def clipped_best_fit(
    inputs: FitInputs, sigmas: float = CLIP_SIGMAS, max_passes: int = MAX_CLIP_PASSES
) -> DataFrame:
    """Fit with sigma clipping: drop readings with residuals beyond `sigmas` times the RMSE and refit until convergence.

    This prevents a few outliers from determining the curve or widening its tolerance. `n_rounds` counts a series'
    fitting passes and `n_dropped` its clipped readings.
    """
    history = (
        union_all(_iter_clipping_passes(inputs, sigmas, max_passes))
        .groupBy(*_SERIES_KEYS)
        .agg(
            expr("max_by(struct(*), pass_no) AS last"),
            F.max("n_values").alias("n_readings"),
        )
        # If a series dropped readings in its last pass, it has no residuals left and therefore no best fit.
        .withColumn("fit", expr("if(last.drops, NULL, last)"))
    )
    return (
        inputs.every_series()
        .join(history, _SERIES_KEYS, "left")
        .withColumn("ideal_func_no", inputs.catalogue.name_of("fit.slot"))
        .selectExpr(
            *_SERIES_KEYS,
            "ideal_func_no",
            "fit.sse AS sse",
            "fit.max_dev AS max_dev",
            "ifnull(fit.n_overlap, 0) AS n_overlap",
            "ifnull(last.pass_no + int(last.drops), 1) AS n_rounds",
            "ifnull(n_readings - last.n_values + if(last.drops, last.n_overlap, 0), 0) AS n_dropped",
        )
    )


def refine_fit_with_points(
    inputs: FitInputs, points: DataFrame, max_passes: int = MAX_REFINE_PASSES
) -> DataFrame:
    """Alternate labelling and curve selection, using each series' matched points as additional readings.

    Tolerances are fixed by the initial fit. A run converges when a pass changes none of its best-fit curves.
    The training rows are scored only once; each pass adds its point scores to the training scores.
    """
    passes = _iter_refinement_passes(
        inputs.with_materialized_catalogue(),
        points.select("run_id", "x", "y"),
        max_passes,
    )
    result_struct = "struct(first_func_no, ideal_func_no, sse, ifnull(n_values, 0) AS n_points, pass_no AS n_rounds)"
    latest = (
        union_all(passes)
        .groupBy(*_SERIES_KEYS)
        .agg(expr(f"max_by({result_struct}, pass_no) AS last"))
    )
    return latest.select(*_SERIES_KEYS, "last.*")


def _least_squares_with_count(observed: str, expected: str) -> str:
    return f"{scoring.least_squares(observed, expected)}, count({observed}) AS n_values"


def _iter_clipping_passes(
    inputs: FitInputs, sigmas: float, max_passes: int
) -> Iterator[DataFrame]:
    """Yield the best fits of each pass, with a `drops` flag on the series that have readings to clip.

    Each pass materializes only one row per series. Its readings are derived from the cutoffs of earlier passes.
    """
    readings, cutoffs_by_pass = inputs.readings(), []
    inliers = inputs.catalogue.align(readings)
    for pass_no in range(1, max_passes + 1):
        best_fits = scoring.winners(
            scoring.score(inliers, inputs.series, measures=_least_squares_with_count)
        )
        best_fits = materialize(
            best_fits.withColumn("cutoff", sigmas * sqrt(expr("sse / n_overlap")))
        )
        best_fits = best_fits.withColumn(
            "drops", expr("max_dev > cutoff") & lit(pass_no < max_passes)
        )
        yield best_fits.withColumn("pass_no", lit(pass_no))
        cutoffs_by_pass.append(best_fits.where("drops"))
        if cutoffs_by_pass[-1].isEmpty():
            return
        if pass_no == 1:
            # Most runs converge in the first pass, so materialize only the readings of the remaining runs.
            inputs = inputs.only(cutoffs_by_pass[0]).with_materialized_catalogue()
            readings = materialize(inputs.readings())
        inliers = _clip_readings(readings, cutoffs_by_pass, inputs)


def _clip_readings(
    readings: DataFrame, cutoffs_by_pass: Sequence[DataFrame], inputs: FitInputs
) -> DataFrame:
    """Align the readings of unconverged runs, nulling out values beyond a cutoff and all values of converged series."""
    by_series = (
        union_all(cutoffs_by_pass)
        .groupBy(*_SERIES_KEYS)
        .agg(expr("collect_list(struct(slot, cutoff)) AS cuts"))
    )
    cutoff_aggs, clipped_values = [], []
    for index, name in enumerate(inputs.series):
        cutoffs_col = f"_cuts_{index}"
        value_col = quoted(name)
        cutoff_aggs.append(
            expr(
                f"any_value(if(series_name = {string(name)}, cuts, NULL), true) AS {cutoffs_col}"
            )
        )
        is_outlier = f"exists({cutoffs_col}, cut -> nanvl(abs({value_col} - curves[cut.slot]), NULL) > cut.cutoff)"
        clipped_values.append(
            f"if({cutoffs_col} IS NULL OR {is_outlier}, NULL, {value_col}) AS {value_col}"
        )
    by_run = (
        by_series.where(size("cuts") == len(cutoffs_by_pass))
        .groupBy("run_id")
        .agg(*cutoff_aggs)
    )
    with_cutoffs = join_per_key(
        readings, materialize(by_run), ["run_id"], spread_by=["row_id"]
    )
    return inputs.catalogue.align(with_cutoffs).selectExpr(
        "run_id", *clipped_values, "curves"
    )


def _iter_refinement_passes(
    inputs: FitInputs, points: DataFrame, max_passes: int
) -> Iterator[DataFrame]:
    """Yield the best fits after each pass, for the runs processed in that pass."""
    train_scores = materialize(score_pairs(inputs))
    initial_fits = materialize(build_model_rows(inputs, train_scores))
    active_fits = initial_fits.select(
        *_SERIES_KEYS, "catalogue_id", "series_rank", "max_dev", "ideal_func_no"
    )
    active_fits = active_fits.withColumn("first_func_no", col("ideal_func_no"))
    for pass_no in range(1, max_passes + 1):
        point_scores = _score_matched_points(points, inputs.model_of(active_fits))
        scores = union_all(
            [train_scores.join(active_fits, "run_id", "left_semi"), point_scores]
        )
        best_fits = scoring.winners(
            scoring.merge_scores(scores, also=["n_values"])
        ).select(
            *_SERIES_KEYS,
            inputs.catalogue.name_of("slot").alias("ideal_func_no"),
            "sse",
            "n_values",
        )
        updated_fits = materialize(
            active_fits.withColumnRenamed("ideal_func_no", "previous").join(
                best_fits, _SERIES_KEYS, "left"
            )
        )
        yield updated_fits.withColumn("pass_no", lit(pass_no))
        changed_runs = updated_fits.where(
            "previous IS DISTINCT FROM ideal_func_no"
        ).select("run_id")
        if changed_runs.isEmpty():
            return
        active_fits = updated_fits.join(changed_runs, "run_id", "left_semi").select(
            *active_fits.columns
        )


def _score_matched_points(points: DataFrame, model: Model) -> DataFrame:
    """Score each matched point as a reading of the single series it was assigned to."""
    nearest = Nearest.accepting(model)
    matched = with_bands(filter_by_runs(points, model.rows), model, aligned=True).where(
        nearest.exists
    )
    readings = matched.selectExpr(
        "run_id", "y", "curves", f"{nearest.rank} AS series_rank"
    )
    scores = scoring.score(
        readings, ["y"], parts=["series_rank"], measures=_least_squares_with_count
    )
    series_names = model.rows.select("run_id", "series_rank", "series_name")
    return scores.drop("series_name").join(series_names, ["run_id", "series_rank"])

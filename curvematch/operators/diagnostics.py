"""Fit quality diagnostics: residual statistics and cross-validation."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
)

from curvematch.functions.numeric import TOLERANCE_FACTOR, square
from curvematch.operators import scoring
from curvematch.operators.model import Model
from curvematch.operators.ordering import Lag, with_window_columns, row_number
from curvematch.operators.selection import (
    FitInputs,
    build_model_rows,
    compute_residuals,
)
from curvematch.runtime import materialize

N_FOLDS = 5

_SERIES_KEY = ["run_id", "series_name"]


def residual_diagnostics(inputs: FitInputs, model: Model) -> DataFrame:
    """Return each series' residual bias, spread and autocorrelation, and the reading that sets its tolerance.

    `durbin_watson` is near 2 for independent noise and near 0 when the curve deviates systematically from the data.
    """
    series_keys = ["run_id", "series_rank"]
    residuals = compute_residuals(inputs.readings(), model, inputs.series, "n_overlap")
    residuals = materialize(
        residuals.select(*series_keys, "n_overlap", "x", "row_id", "residual")
    )
    serial_stats = (
        with_window_columns(
            residuals, series_keys, ["x", "row_id"], previous=Lag(col("residual"))
        )
        .groupBy(*series_keys)
        .agg(
            avg("residual").alias("mean_residual"),
            F.sum(square(expr("residual - previous"))).alias("steps"),
        )
    )
    # Invert row_id so that the lowest one sorts last among equal absolute residuals.
    abs_residuals = residuals.selectExpr(
        *series_keys, "n_overlap", "abs(residual) AS size", "~row_id AS reversed_id"
    )
    magnitude_stats = (
        with_window_columns(
            abs_residuals, series_keys, ["size", "reversed_id"], place=row_number()
        )
        .groupBy(*series_keys)
        .agg(
            expr(
                "avg(if(2 * place BETWEEN n_overlap AND n_overlap + 2, size, NULL)) AS median_abs"
            ),
            expr("max(if(place = n_overlap, ~reversed_id, NULL)) AS worst_row_id"),
        )
    )
    return (
        model.rows.join(serial_stats, series_keys)
        .join(magnitude_stats, series_keys)
        .selectExpr(
            *_SERIES_KEY,
            "ideal_func_no",
            "mean_residual",
            "sqrt(sse / n_overlap) AS rmse",
            "median_abs",
            "worst_row_id",
            "try_divide(steps, sse) AS durbin_watson",
        )
    )


def cross_validate_fit(
    inputs: FitInputs, n_folds: int = N_FOLDS, factor: float = TOLERANCE_FACTOR
) -> DataFrame:
    """Run k-fold cross-validation, evaluating the best-fit curve and its tolerance on each held-out fold.

    A run's readings are assigned to folds round-robin in order of x. Each reading is scored once regardless
    of the number of folds, because training scores are the sum of the other folds' scores.
    """
    fold_keys = ["run_id", "fold"]
    fold_ids = explode(sequence(lit(0), lit(n_folds - 1)))
    numbered = with_window_columns(
        inputs.readings(), ["run_id"], ["x", "row_id"], fold=row_number()
    )
    readings = materialize(
        numbered.withColumn("fold", ((col("fold") - 1) % n_folds).cast("int"))
    )

    fold_scores = scoring.score(
        inputs.catalogue.align(readings), inputs.series, parts=["fold"]
    )
    train_scores = (
        fold_scores.withColumnRenamed("fold", "source")
        .withColumn("fold", fold_ids)
        .where("fold <> source")
    )
    fold_inputs = replace(inputs, runs=inputs.runs.withColumn("fold", fold_ids))
    fits = materialize(
        build_model_rows(
            fold_inputs, scoring.merge_scores(train_scores, fold_keys), fold_keys
        )
    )

    holdout_metrics = (
        compute_residuals(
            readings, inputs.model_of(fits, fold_keys), inputs.series, "max_dev"
        )
        .groupBy(*fold_keys, "series_name")
        .agg(
            count("*").alias("n_held"),
            F.sum(square("residual")).alias("held_sse"),
            count_if(F.abs("residual") <= col("max_dev") * factor).alias("n_accepted"),
        )
    )
    return (
        fits.join(holdout_metrics, [*fold_keys, "series_name"], "left")
        .fillna(0, ["n_held", "n_accepted"])
        .select(
            *_SERIES_KEY,
            "fold",
            "ideal_func_no",
            "max_dev",
            "n_held",
            "held_sse",
            "n_accepted",
        )
    )

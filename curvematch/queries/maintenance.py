"""Incremental updates to stored tables for corrections and late-arriving points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from curvematch.functions.numeric import floor_div
from curvematch.operators import versions
from curvematch.operators.assignment import POINT_COLUMNS, assign_points
from curvematch.operators.model import FIT_COLUMNS
from curvematch.plans import maintenance
from curvematch.plans.drift import DriftTable
from curvematch.plans.loading import fit_and_save, model_table, read_fit_inputs
from curvematch.queries.shared import (
    FITTED_CTES,
    INPUT_CTES,
    LABELLED_CTES,
    nan_to_null_sql,
    fit_sql,
    fit_model_from_folder,
    labels_sql,
    read_points,
    samples_sql,
)
from curvematch.runtime import run_concurrently, create_scratch_folder
from curvematch.sources.inputs import read_input, read_inputs

_CORRECTED_CTES = f"""
latest AS (
    FROM training_corrections WHERE {nan_to_null_sql("x")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, x + 0 ORDER BY issued_at DESC, correction_id DESC) = 1),
corrected AS (
    SELECT row_id, NULL::BIGINT AS correction_id, run_id, x, y1, y2, y3, y4
    FROM training_data ANTI JOIN latest USING (run_id, x)
    UNION ALL SELECT NULL, correction_id, run_id, x, y1, y2, y3, y4 FROM latest WHERE NOT withdrawn)"""

REFITTED_CTES = f"{_CORRECTED_CTES}, {samples_sql('new_samples', 'corrected')}, {fit_sql('new_', 'new_samples')}"


def merge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the training data, merge the corrections, and return the current rows, excluding withdrawn ones."""
    training, corrections = read_inputs(
        spark, folder, "training_data", "training_corrections"
    )
    store = maintenance.TrainingStore(spark, create_scratch_folder(spark, "training"))
    store.load(training)
    store.merge(corrections)
    return store.read()


MERGE_CORRECTIONS_SQL = f"""
WITH {_CORRECTED_CTES}
SELECT row_id, correction_id, run_id, {nan_to_null_sql("x")} AS x, {nan_to_null_sql("y1")} AS y1, {nan_to_null_sql("y2")} AS y2,
       {nan_to_null_sql("y3")} AS y3, {nan_to_null_sql("y4")} AS y4
FROM corrected"""


def refit_corrected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Save the model, refit only the corrected runs, and return a comparison of the old and new fits."""
    inputs = read_fit_inputs(spark, folder)
    location = create_scratch_folder(spark, "model")
    fit_and_save(inputs, location)
    corrections = read_input(spark, folder, "training_corrections")
    return maintenance.refit_corrected_runs(
        model_table(spark, location), inputs, corrections
    )


REFIT_CORRECTED_RUNS_SQL = f"""
WITH {FITTED_CTES}, {REFITTED_CTES}
SELECT run_id, series_name, n.ideal_func_no, n.sse, n.max_dev, coalesce(n.n_overlap, 0) AS n_overlap,
       o.ideal_func_no AS old_func_no, o.max_dev AS old_max_dev, run_id IN (SELECT run_id FROM latest) AS refitted
FROM series LEFT JOIN new_winners n USING (run_id, series_name) LEFT JOIN winners o USING (run_id, series_name)"""


def reassign_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the labels, update them after applying corrections, and return the points whose label changed."""
    inputs = read_fit_inputs(spark, folder)
    output = create_scratch_folder(spark, "results")
    points, corrections = read_inputs(
        spark, folder, "test_points", "training_corrections"
    )
    old_model = fit_and_save(inputs, f"{output}/model")
    stored_model = model_table(spark, f"{output}/model")
    results = maintenance.results_table(spark, f"{output}/test_results")
    run_concurrently(
        spark,
        lambda: results.replace(
            assign_points(points.select(*POINT_COLUMNS), old_model)
        ),
        lambda: maintenance.refit_corrected_runs(stored_model, inputs, corrections),
    )
    return maintenance.reassign_points(
        results, old_model, inputs.model_of(stored_model.read())
    )


REASSIGN_AFTER_CORRECTIONS_SQL = f"""
WITH {LABELLED_CTES}, {REFITTED_CTES}, {labels_sql("new_", "new_winners")}
SELECT point_id, run_id,
       CASE WHEN o.delta_y IS NULL THEN 'gained' WHEN n.delta_y IS NULL THEN 'lost' ELSE 'moved' END AS change,
       o.ideal_func_no AS old_func_no, o.delta_y AS old_delta_y, n.ideal_func_no AS new_func_no,
              n.delta_y AS new_delta_y
FROM labelled o JOIN new_labelled n USING (point_id, run_id) WHERE o.ideal_func_no IS DISTINCT FROM n.ideal_func_no"""


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's initial model (null `model_at`) and one version per correction timestamp."""
    inputs = read_fit_inputs(spark, folder)
    history = versions.model_versions(
        inputs, read_input(spark, folder, "training_corrections")
    )
    return history.select("run_id", "model_at", *FIT_COLUMNS[1:])


# Sentinel for the start time of a run's initial model version.
INITIAL_VERSION_SENTINEL = -(2**63) + 1

VERSIONED_CTES = f"""{INPUT_CTES},
changes AS (
    SELECT DISTINCT * EXCLUDE (issued_at), epoch_us(issued_at) AS issued FROM training_corrections
    WHERE {nan_to_null_sql("x")} IS NOT NULL),
versions AS (SELECT run_id, issued AS version FROM changes UNION SELECT run_id, {INITIAL_VERSION_SENTINEL} FROM fit_runs),
in_force AS (
    FROM versions JOIN changes USING (run_id) WHERE issued <= version
    QUALIFY row_number() OVER (PARTITION BY run_id, version, x + 0 ORDER BY issued DESC, correction_id DESC) = 1),
versioned AS (
    SELECT run_id, version, x, y1, y2, y3, y4
    FROM training_data JOIN versions USING (run_id) ANTI JOIN in_force USING (run_id, version, x)
    UNION ALL SELECT run_id, version, x, y1, y2, y3, y4 FROM in_force WHERE NOT withdrawn),
{samples_sql("versioned_samples", "versioned")}, {fit_sql("", "versioned_samples", keys="run_id, version")}"""

MODEL_VERSIONS_SQL = f"""
WITH {VERSIONED_CTES}
SELECT run_id, make_timestamp(nullif(version, {INITIAL_VERSION_SENTINEL})) AS model_at, series_name, ideal_func_no, sse,
       max_dev, coalesce(n_overlap, 0) AS n_overlap
FROM (SELECT *, unnest(['y1', 'y2', 'y3', 'y4']) AS series_name FROM versions)
LEFT JOIN winners USING (run_id, version, series_name)"""


def daily_drift(spark: SparkSession, folder: str, n_loads: int = 2) -> DataFrame:
    """Load the drift table in `n_loads` batches covering equal arrival-time intervals, and return it."""
    points = read_points(spark, folder)
    model = fit_model_from_folder(spark, folder)
    drift = DriftTable(spark, create_scratch_folder(spark, "drift"))
    start_micros, end_micros = points.agg(
        unix_micros(F.min("received_at")), unix_micros(F.max("received_at"))
    ).first()
    if start_micros is not None:
        load_index_expr = floor_div(
            unix_micros("received_at") - start_micros,
            (end_micros - start_micros) // n_loads + 1,
        )
        for load_index in range(n_loads):
            drift.load(points.where(load_index_expr == load_index), model)
    return drift.read()


DAILY_DRIFT_SQL = f"""
WITH {LABELLED_CTES},
deviations AS (
    SELECT run_id, ideal_func_no, measured_at::DATE AS measured_day, y - y_ideal AS deviation
    FROM labelled WHERE delta_y IS NOT NULL AND measured_at IS NOT NULL)
SELECT run_id, ideal_func_no, measured_day, count(*) AS n_points, avg(deviation) AS mean_deviation,
       (SELECT avg(deviation) FROM deviations p WHERE p.run_id = d.run_id AND p.ideal_func_no = d.ideal_func_no
        AND d.measured_day - p.measured_day BETWEEN 1 AND 7) AS prior_mean
FROM deviations d GROUP BY run_id, ideal_func_no, measured_day"""

"""Shared query building blocks, as Spark helpers and SQL common table expressions (CTEs)."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from curvematch.functions.sql_text import string
from curvematch.operators.assignment import assign_points
from curvematch.operators.model import Model
from curvematch.operators.selection import fit_model
from curvematch.plans.loading import read_fit_inputs
from curvematch.runtime import create_scratch_folder
from curvematch.sources.inputs import read_input


def fit_model_from_folder(spark: SparkSession, folder: str) -> Model:
    return fit_model(read_fit_inputs(spark, folder))


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "test_points")


def fit_and_label_points(spark: SparkSession, folder: str) -> tuple[Model, DataFrame]:
    model = fit_model_from_folder(spark, folder)
    return model, assign_points(read_points(spark, folder), model)


def create_scratch_session(spark: SparkSession) -> SparkSession:
    """Create a session whose current database is a new, empty database in scratch storage."""
    session = spark.newSession()
    database = f"analysis_{uuid.uuid4().hex}"
    session.sql(
        f"CREATE DATABASE {database} LOCATION {string(create_scratch_folder(spark, 'database'))}"
    )
    session.catalog.setCurrentDatabase(database)
    return session


def nan_to_null_sql(expr: str) -> str:
    """Build a SQL expression that converts NaN to null.

    The value is compared as text because DuckDB may optimize away `isnan` based on file statistics.
    """
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


def samples_sql(cte_name: str, training_table: str) -> str:
    """Build a CTE that unpivots training data to one row per input row and series, excluding unknown runs."""
    return f"""
{cte_name} AS (
    SELECT t.* EXCLUDE (x, y), r.catalogue_id, {nan_to_null_sql("t.x")} + 0 AS x, {nan_to_null_sql("t.y")} AS y
    FROM (FROM {training_table} UNPIVOT INCLUDE NULLS (y FOR series_name IN (y1, y2, y3, y4))) t
    JOIN fit_runs r USING (run_id))"""


def fit_sql(
    prefix: str,
    samples_table: str,
    candidates_table: str = "candidates",
    keys: str = "run_id",
) -> str:
    """Build the `residuals`, `scores` (per series and candidate) and `winners` CTEs, prefixed with `prefix`."""
    return f"""
{prefix}residuals AS (
    SELECT s.*, c.ideal_func_no, c.curve_no, c.y AS y_candidate, s.y - c.y AS residual
    FROM {samples_table} s JOIN {candidates_table} c USING (catalogue_id, x)
    WHERE NOT isnan(s.y - c.y)),
{prefix}scores AS (
    SELECT {keys}, catalogue_id, series_name, ideal_func_no, curve_no,
           sum(residual * residual ORDER BY residual) AS sse, max(abs(residual)) AS max_dev, count(*) AS n_overlap
    FROM {prefix}residuals GROUP BY ALL),
{prefix}winners AS (
    FROM {prefix}scores WHERE isfinite(sse)
    QUALIFY row_number() OVER (PARTITION BY {keys}, series_name ORDER BY sse, curve_no) = 1)"""


def labels_sql(
    prefix: str,
    winners_table: str,
    candidates_table: str = "candidates",
    points_table: str = "points",
    keys: str = "run_id",
    factor: str = "sqrt(2)",
) -> str:
    """Build CTEs for point-to-winner `comparisons`, the `nearest` matches within tolerance, and `labelled` points."""
    return f"""
{prefix}comparisons AS (
    SELECT p.point_id, p.run_id, w.series_name, w.ideal_func_no, w.max_dev, c.y AS y_ideal,
           {nan_to_null_sql("abs(p.y - c.y)")} AS distance
    FROM {points_table} p JOIN {winners_table} w USING ({keys})
    JOIN {candidates_table} c ON c.catalogue_id = w.catalogue_id AND c.ideal_func_no = w.ideal_func_no AND c.x = p.x),
{prefix}nearest AS (
    FROM {prefix}comparisons WHERE distance <= max_dev * {factor}
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, series_name) = 1),
{prefix}labelled AS (
    SELECT p.*, round_even(n.distance * 1e6, 0) / 1e6 AS delta_y, n.ideal_func_no, n.y_ideal
    FROM {points_table} p LEFT JOIN {prefix}nearest n USING (point_id))"""


INPUT_CTES = f"""
candidates AS (
    SELECT catalogue_id, x + 0 AS x, ideal_func_no, ideal_func_no[2:]::INT AS curve_no, {nan_to_null_sql("y")} AS y
    FROM (FROM ideal_functions WHERE {nan_to_null_sql("x")} IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY catalogue_id, x + 0 ORDER BY row_id) = 1)
    UNPIVOT INCLUDE NULLS (y FOR ideal_func_no IN (COLUMNS('^y[0-9]+$')))),
grid AS (SELECT DISTINCT catalogue_id, x + 0 AS x FROM ideal_functions WHERE {nan_to_null_sql("x")} IS NOT NULL),
series AS (SELECT run_id, catalogue_id, unnest(['y1', 'y2', 'y3', 'y4']) AS series_name FROM fit_runs),
points AS (
    SELECT point_id, run_id, {nan_to_null_sql("x")} AS x, {nan_to_null_sql("y")} AS y,
           make_timestamp(epoch_us(measured_at)) AS measured_at, make_timestamp(epoch_us(received_at)) AS received_at
    FROM test_points),
{samples_sql("samples", "training_data")}"""

FITTED_CTES = f"{INPUT_CTES}, {fit_sql('', 'samples')}"

LABELLED_CTES = f"{FITTED_CTES}, {labels_sql('', 'winners')}"


def interpolated_sql(positions_table: str) -> str:
    """Build CTEs that linearly interpolate all candidates at the off-grid positions in `positions_table`.

    `between_values` holds the interpolated values, and `dense_candidates` unions them with the original samples.
    """
    return f"""
between_values AS (
    SELECT catalogue_id, q.x, ideal_func_no, curve_no,
           if(isfinite(c.y) AND isfinite(next_y), c.y + (next_y - c.y) * ((q.x - c.x) / (next_x - c.x)), NULL) AS y
    FROM (SELECT DISTINCT catalogue_id, x FROM {positions_table}) q
    JOIN (SELECT *, lead(x) OVER w AS next_x, lead(y) OVER w AS next_y FROM candidates WHERE isfinite(x)
          WINDOW w AS (PARTITION BY catalogue_id, curve_no ORDER BY x)) c USING (catalogue_id)
    WHERE c.x < q.x AND q.x < next_x),
dense_candidates AS (FROM candidates UNION ALL FROM between_values)"""

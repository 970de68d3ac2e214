"""Profiling, data quality and grid alignment queries for the typed input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curvematch.operators import grid, reshape, validation
from curvematch.operators.catalogue import Catalogue
from curvematch.plans.loading import read_fit_inputs
from curvematch.queries.shared import INPUT_CTES, nan_to_null_sql
from curvematch.runtime import union_all
from curvematch.schemas import CANDIDATE_COLUMNS, SERIES_COLUMNS
from curvematch.sources.inputs import read_input, read_inputs


def validate_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, duplicate or conflicting x positions in the series and candidate tables."""
    table_names = list(validation.CURVE_TABLES)
    return validation.validate_curves(
        dict(zip(table_names, read_inputs(spark, folder, *table_names), strict=True))
    )


def _normalize_columns_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{nan_to_null_sql(column)} + 0" for column in columns)


VALIDATE_CURVES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, owner_id, x,
           CASE WHEN x IS NULL THEN 'missing_x' WHEN count(DISTINCT content) > 1 THEN 'conflicting_x'
                ELSE 'repeated_x' END AS problem, count(*) AS n_rows
    FROM (SELECT {owner_column} AS owner_id, {nan_to_null_sql("x")} + 0 AS x, [{_normalize_columns_sql(value_columns)}] AS content FROM {table})
    GROUP BY owner_id, x HAVING x IS NULL OR count(*) > 1"""
    for table, (owner_column, value_columns) in validation.CURVE_TABLES.items()
)


def validate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points in each run that are incomplete, infinite, duplicated or have out-of-order timestamps."""
    return validation.validate_points(
        *read_inputs(spark, folder, "test_points", "fit_runs")
    )


VALIDATE_POINTS_SQL = f"""
WITH {INPUT_CTES}
SELECT run_id, coalesce(run_id IN (SELECT run_id FROM fit_runs), false) AS is_known, count(*) AS n_points,
       count(*) FILTER (x IS NULL OR y IS NULL) AS n_incomplete, count(*) FILTER (isinf(x) OR isinf(y)) AS n_infinite,
       count(*) - count(DISTINCT (x + 0, y + 0, measured_at)) AS n_redelivered,
       count(*) FILTER (measured_at IS NULL) AS n_untimed, count(*) FILTER (received_at < measured_at) AS n_early
FROM points GROUP BY ALL"""


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the size and completeness of each run's three input tables."""
    return validation.table_shapes(
        *read_inputs(
            spark, folder, "fit_runs", "training_data", "ideal_functions", "test_points"
        )
    )


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"""
    SELECT run_id, '{input_name}' AS input_name, count(cells) AS n_rows, {len(value_columns) + 1}::BIGINT AS n_columns,
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS n_missing_cells,
           count(DISTINCT cells[1]) AS n_distinct_x, min(cells[1]) AS min_x, max(cells[1]) AS max_x
    FROM fit_runs LEFT JOIN (SELECT {owner_column}, [{_normalize_columns_sql(("x", *value_columns))}] AS cells FROM {table}) USING ({owner_column})
    GROUP BY run_id"""
    for input_name, table, owner_column, value_columns in (
        ("train", "training_data", "run_id", SERIES_COLUMNS),
        ("ideal", "ideal_functions", "catalogue_id", CANDIDATE_COLUMNS),
        ("test", "test_points", "run_id", ("y",)),
    )
)


def curves_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide series and catalogue tables to one row per curve and position."""
    return union_all(
        reshape.to_long(
            read_input(spark, folder, name), *validation.CURVE_TABLES[name]
        ).select(lit(name).alias("table_name"), "*")
        for name in ("training_data", "ideal_functions")
    )


CURVES_LONG_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, row_id, curve_name, {owner_column} AS owner_id, curve_name[2:]::INT AS curve_ord,
           {nan_to_null_sql("x")} AS x, {nan_to_null_sql("y")} AS y
    FROM {table} UNPIVOT INCLUDE NULLS (y FOR curve_name IN (COLUMNS('^y[0-9]+$')))"""
    for table, owner_column in (
        ("training_data", "run_id"),
        ("ideal_functions", "catalogue_id"),
    )
)


def grid_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's training positions with its catalogue grid, and count mismatches due only to rounding."""
    return grid.grid_coverage(read_fit_inputs(spark, folder))


GRID_COVERAGE_SQL = f"""
WITH {INPUT_CTES},
used AS (
    SELECT run_id, s.x, min(abs(s.x - g.x)) AS gap
    FROM (SELECT DISTINCT run_id, catalogue_id, x FROM samples WHERE isfinite(x)) s
    LEFT JOIN grid g USING (catalogue_id) GROUP BY ALL)
SELECT run_id, count(*) FILTER (gap = 0) AS n_shared, count(x) - n_shared AS n_training_only,
       coalesce(n_grid, 0) - n_shared AS n_catalogue_only, count(*) FILTER (gap > 0 AND gap <= 1e-6) AS n_near_misses
FROM fit_runs LEFT JOIN used USING (run_id)
LEFT JOIN (SELECT catalogue_id, count(*) AS n_grid FROM grid WHERE isfinite(x) GROUP BY ALL) USING (catalogue_id)
GROUP BY run_id, n_grid"""


def grid_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each point's x is on its catalogue's grid, and find the nearest grid position."""
    points, runs, ideal_functions = read_inputs(
        spark, folder, "test_points", "fit_runs", "ideal_functions"
    )
    return grid.grid_membership(points, runs, Catalogue.from_sheets(ideal_functions))


GRID_MEMBERSHIP_SQL = f"""
WITH {INPUT_CTES}
SELECT point_id, run_id, p.x, coalesce(bool_or(p.x = g.x), false) AS on_grid,
       (min([abs(p.x - g.x), g.x]) FILTER (isfinite(p.x) AND isfinite(g.x)))[2] AS nearest_x,
              abs(p.x - nearest_x) AS gap
FROM points p LEFT JOIN fit_runs USING (run_id) LEFT JOIN grid g USING (catalogue_id) GROUP BY point_id, run_id, p.x"""


def frequent_off_grid_x(spark: SparkSession, folder: str) -> DataFrame:
    """Find the x values that each account for at least 1% of the off-grid points."""
    return grid.frequent_off_grid_x(
        *read_inputs(spark, folder, "test_points", "fit_runs", "ideal_functions")
    )


FREQUENT_OFF_GRID_X_SQL = f"""
WITH {INPUT_CTES}
SELECT x + 0 AS x, count(*) AS n_estimate, sum(count(*)) OVER ()::BIGINT AS n_off_grid
FROM points JOIN fit_runs USING (run_id) ANTI JOIN grid USING (catalogue_id, x)
WHERE isfinite(x) AND catalogue_id IN (SELECT catalogue_id FROM ideal_functions)
GROUP BY x + 0 QUALIFY n_estimate * 100 >= n_off_grid"""

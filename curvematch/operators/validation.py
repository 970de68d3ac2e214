"""Data quality checks and profiling for the typed input tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from curvematch.functions.numeric import canonicalize
from curvematch.functions.sql_text import finite, quoted
from curvematch.operators.skew import join_per_key
from curvematch.runtime import union_all
from curvematch.schemas import (
    CANDIDATE_COLUMNS,
    SERIES_COLUMNS,
    TIMED_POINTS,
    require_columns,
)

# Maps each curve table to its ID column and value columns.
CURVE_TABLES = {
    "training_data": ("run_id", SERIES_COLUMNS),
    "ideal_functions": ("catalogue_id", CANDIDATE_COLUMNS),
    "study_series": ("series_id", ("y",)),
    "study_candidates": ("candidate_id", ("y",)),
}


def find_invalid_positions(
    curves: DataFrame, id_column: str, value_columns: Sequence[str], table_name: str
) -> DataFrame:
    """Find x positions per `id_column` that are missing, duplicated, or duplicated with conflicting values."""
    require_columns(curves, [id_column, "x", *value_columns], table_name)
    # A struct gives a null-safe comparison of all value columns at once.
    values_struct = expr(
        f"struct({', '.join(f'nanvl({quoted(name)}, NULL)' for name in value_columns)})"
    )
    position_keys = ["owner_id", "x"]
    rows = curves.select(
        col(id_column).alias("owner_id"),
        canonicalize("x").alias("x"),
        values_struct.alias("content"),
    )
    invalid_positions = (
        rows.groupBy(*position_keys)
        .agg(count("*").alias("n_rows"))
        .where("x IS NULL OR n_rows > 1")
    )
    # Compare values only at the few duplicated positions.
    conflicts = (
        rows.join(invalid_positions, position_keys, "left_semi")
        .groupBy(*position_keys)
        .agg(expr("min(content) < max(content) AS differ"))
    )
    problem_sql = "CASE WHEN x IS NULL THEN 'missing_x' WHEN differ THEN 'conflicting_x' ELSE 'repeated_x' END AS problem"
    return invalid_positions.join(conflicts, position_keys, "left").selectExpr(
        *position_keys, problem_sql, "n_rows"
    )


def validate_curves(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `find_invalid_positions` on each table, keyed by its name in `CURVE_TABLES`, and union the results."""
    reports = [
        find_invalid_positions(df, *CURVE_TABLES[name], name).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    ]
    return union_all(reports)


def validate_points(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Count data quality issues per `run_id` in `points`, with `is_known` indicating whether the run is in `runs`.

    A point is redelivered if it duplicates another's x, y and `measured_at`, and early if it was received
    before it was measured, which suggests clock skew.
    """
    require_columns(points, TIMED_POINTS.names, "test_points")
    measurement_counts = points.groupBy(
        "run_id",
        canonicalize("x").alias("x"),
        canonicalize("y").alias("y"),
        "measured_at",
    ).agg(expr("count(*) AS n"), expr("count_if(received_at < measured_at) AS n_early"))
    issue_counts = measurement_counts.groupBy("run_id").agg(
        expr("sum(n) AS n_points"),
        expr("sum(if(x IS NULL OR y IS NULL, n, 0)) AS n_incomplete"),
        expr(f"sum(if(NOT ({finite('x')} AND {finite('y')}), n, 0)) AS n_infinite"),
        expr("sum(n - 1) AS n_redelivered"),
        expr("sum(if(measured_at IS NULL, n, 0)) AS n_untimed"),
        expr("sum(n_early) AS n_early"),
    )
    report = issue_counts.join(
        runs.selectExpr("run_id", "true AS is_known"), "run_id", "left"
    ).fillna(False, ["is_known"])
    return report.select("run_id", "is_known", *issue_counts.columns[1:])


def table_shapes(
    runs: DataFrame, training: DataFrame, catalogue_sheets: DataFrame, points: DataFrame
) -> DataFrame:
    """Return size and completeness statistics for each run's three inputs."""
    inputs = {
        "train": (training, "run_id", SERIES_COLUMNS),
        "ideal": (catalogue_sheets, "catalogue_id", CANDIDATE_COLUMNS),
        "test": (points, "run_id", ("y",)),
    }
    shapes = [
        join_per_key(
            runs,
            _compute_shape_stats(df, id_column, value_columns),
            [id_column],
            "left",
            spread_by=["run_id"],
        ).selectExpr(
            "run_id",
            f"'{name}' AS input_name",
            "ifnull(n_rows, 0) AS n_rows",
            f"{len(value_columns) + 1}L AS n_columns",
            "ifnull(n_missing_cells, 0) AS n_missing_cells",
            "ifnull(n_distinct_x, 0) AS n_distinct_x",
            "min_x",
            "max_x",
        )
        for name, (df, id_column, value_columns) in inputs.items()
    ]
    return union_all(shapes)


def count_missing_cells_sql(columns: Sequence[str]) -> str:
    """Return a SQL expression that counts a row's null or NaN values across `columns`."""
    return " + ".join(f"int(nanvl({quoted(name)}, NULL) IS NULL)" for name in columns)


def _compute_shape_stats(
    df: DataFrame, id_column: str, value_columns: Sequence[str]
) -> DataFrame:
    position_stats = df.groupBy(id_column, canonicalize("x").alias("x")).agg(
        count("*").alias("n_rows"),
        F.sum(expr(count_missing_cells_sql(["x", *value_columns]))).alias(
            "n_missing_cells"
        ),
    )
    return position_stats.groupBy(id_column).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing_cells").alias("n_missing_cells"),
        count("x").alias("n_distinct_x"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    )

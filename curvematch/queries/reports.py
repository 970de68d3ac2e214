"""Report metrics and chart data for each run."""

from pyspark.sql import DataFrame, SparkSession

from curvematch.operators import pages, reports
from curvematch.operators.assignment import assign_points
from curvematch.operators.selection import fit_model
from curvematch.plans import publishing
from curvematch.plans.loading import read_fit_inputs
from curvematch.queries.shared import (
    FITTED_CTES,
    LABELLED_CTES,
    fit_model_from_folder,
    fit_and_label_points,
    read_points,
)
from curvematch.runtime import create_scratch_folder


def fit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' best-fit curve, SSE and maximum deviation, as raw values and formatted text."""
    return reports.fit_report(fit_model_from_folder(spark, folder))


FIT_REPORT_SQL = f"""
WITH {FITTED_CTES}
SELECT run_id, series_name, ideal_func_no, sse, max_dev,
       'Train ' || series_name || ' -> Ideal ' || ideal_func_no AS title,
       printf('%.2f', sse) AS sse_text, printf('%.4f', max_dev) AS max_dev_text
FROM series LEFT JOIN winners USING (run_id, series_name)"""


def fit_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Join each series to its best-fit curve, keeping the full x range of both."""
    inputs = read_fit_inputs(spark, folder)
    return reports.fit_overlay(inputs, fit_model(inputs))


FIT_OVERLAY_SQL = f"""
WITH {FITTED_CTES}
SELECT run_id, series_name, x, row_id, ideal_func_no, s.y AS y_series, c.y AS y_candidate
FROM (FROM samples JOIN winners USING (run_id, series_name, catalogue_id) WHERE x IS NOT NULL) s
FULL JOIN (FROM winners JOIN candidates USING (catalogue_id, ideal_func_no, curve_no)) c
USING (run_id, series_name, ideal_func_no, x)"""


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's selected series-curve pairs with its matched and unmatched point counts."""
    return reports.run_summary(*fit_and_label_points(spark, folder))


RUN_SUMMARY_SQL = f"""
WITH {LABELLED_CTES}
SELECT run_id, series_name, w.ideal_func_no, count(point_id) AS n_points, count(delta_y) AS n_matched,
       count(point_id) - count(delta_y) AS n_unmatched
FROM series LEFT JOIN winners w USING (run_id, series_name) LEFT JOIN labelled USING (run_id) GROUP BY ALL"""


def assignment_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's chart layers: selected curves, matched points and unmatched points."""
    return reports.assignment_layers(*fit_and_label_points(spark, folder))


ASSIGNMENT_LAYERS_SQL = f"""
WITH {LABELLED_CTES}
SELECT if(delta_y IS NULL, 'unmatched', 'matched') AS layer, run_id, ideal_func_no, point_id, x, y, delta_y
FROM labelled
UNION ALL
SELECT DISTINCT 'curve', run_id, ideal_func_no, NULL::BIGINT, x, y, NULL::DOUBLE
FROM winners JOIN candidates USING (catalogue_id, ideal_func_no)"""


def match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, matched and unmatched points per run, per catalogue and overall."""
    model, labelled = fit_and_label_points(spark, folder)
    return reports.match_counts(labelled, model.runs())


MATCH_COUNTS_SQL = f"""
WITH {LABELLED_CTES}
SELECT CASE grouping(catalogue_id, run_id) WHEN 0 THEN 'run' WHEN 1 THEN 'catalogue' ELSE 'all' END AS level,
       catalogue_id, run_id, count(*) AS n_points, count(delta_y) AS n_matched, count(*) - count(delta_y) AS n_unmatched
FROM labelled LEFT JOIN fit_runs USING (run_id) GROUP BY ROLLUP (catalogue_id, run_id)"""


def assignment_density(spark: SparkSession, folder: str) -> DataFrame:
    """Bin each run's labelled points into a 2D histogram."""
    model, labelled = fit_and_label_points(spark, folder)
    return reports.assignment_density(labelled, model.runs())


ASSIGNMENT_DENSITY_SQL = f"""
WITH {LABELLED_CTES},
shares AS (
    SELECT *, coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0) AS across,
           coalesce((y - min(y) OVER w) / nullif(max(y) OVER w - min(y) OVER w, 0), 0) AS up
    FROM labelled SEMI JOIN fit_runs USING (run_id) WHERE isfinite(x) AND isfinite(y) WINDOW w AS (PARTITION BY run_id))
SELECT run_id, ideal_func_no, least(floor(across * 64), 63)::INT AS x_bin, least(floor(up * 32), 31)::INT AS y_bin,
       count(*) AS n_points, max(delta_y) AS max_delta_y
FROM shares GROUP BY ALL"""


def sample_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 100 points from each chart layer."""
    _, labelled = fit_and_label_points(spark, folder)
    return reports.sample_chart_points(labelled)


def deviation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and tail quantiles of the deviations, per run and curve."""
    _, labelled = fit_and_label_points(spark, folder)
    return reports.deviation_quantiles(labelled)


def result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Render each run's HTML result page with its fits, totals and charts."""
    inputs = read_fit_inputs(spark, folder)
    model = fit_model(inputs)
    return pages.result_pages(
        inputs, model, assign_points(read_points(spark, folder), model)
    )


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the result page's four reports and return their row counts per run."""
    inputs = read_fit_inputs(spark, folder).with_large_catalogue_materialized()
    model = fit_model(inputs)
    output = create_scratch_folder(spark, "reports")
    publishing.publish_reports(
        inputs, model, assign_points(read_points(spark, folder), model), output
    )
    return publishing.list_reports(spark, output)


PUBLISH_REPORTS_SQL = f"""
SELECT report, run_id, count(*) AS n_rows FROM (
    SELECT 'fit_report' AS report, run_id FROM ({FIT_REPORT_SQL})
    UNION ALL SELECT 'fit_overlay', run_id FROM ({FIT_OVERLAY_SQL})
    UNION ALL SELECT 'run_summary', run_id FROM ({RUN_SUMMARY_SQL})
    UNION ALL SELECT 'assignment_layers', run_id FROM ({ASSIGNMENT_LAYERS_SQL}))
GROUP BY ALL"""

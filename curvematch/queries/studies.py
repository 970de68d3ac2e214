"""Candidate selection, point labelling and catalogue maintenance queries for studies of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curvematch.operators.reshape import to_sheets
from curvematch.plans import studies
from curvematch.queries.shared import nan_to_null_sql
from curvematch.runtime import materialize, create_scratch_folder
from curvematch.schemas import CANDIDATE_COLUMNS
from curvematch.sources.csv_files import write_csv
from curvematch.sources.inputs import read_input, read_inputs
from curvematch.studies import selection, similarity, usage
from curvematch.studies.curves import CANDIDATE_KEY
from curvematch.studies.history import get_first_editions

_CURVES_CTE = f"""
curves AS (
    SELECT study_id, candidate_id, x + 0 AS x, {nan_to_null_sql("y")} + 0 AS y FROM study_candidates
    WHERE {nan_to_null_sql("x")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id, candidate_id, x + 0 ORDER BY sample_id) = 1),
all_candidates AS (SELECT study_id, candidate_id, min(edition) AS edition FROM study_candidates GROUP BY ALL)"""

_RANKED_CTES = f"""{_CURVES_CTE},
scores AS (
    SELECT study_id, series_id, candidate_id, sum(size * size ORDER BY size) AS sse, max(size) AS max_dev,
           count(*) AS n_overlap
    FROM (SELECT study_id, series_id, candidate_id, abs(s.y - c.y) AS size
          FROM (SELECT * REPLACE ({nan_to_null_sql("y")} AS y) FROM study_series) s JOIN curves c USING (study_id, x))
    WHERE NOT isnan(size) GROUP BY ALL),
ranked AS (
    SELECT *, (row_number() OVER w)::INT AS place, first(sse) OVER w AS least_sse FROM scores WHERE isfinite(sse)
    WINDOW w AS (PARTITION BY study_id, series_id ORDER BY sse, candidate_id)),
winners AS (FROM ranked WHERE place = 1)"""


def _read_series_and_candidates(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_inputs(spark, folder, "study_series", "study_candidates")


def study_best_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Select the least-squares best fit for each series in each study, save the model and read it back."""
    return studies.fit_studies(
        *_read_series_and_candidates(spark, folder),
        create_scratch_folder(spark, "model"),
    )


STUDY_BEST_FIT_SQL = f"""
WITH {_RANKED_CTES}
SELECT study_id, series_id, candidate_id, sse, max_dev, coalesce(n_overlap, 0) AS n_overlap
FROM (SELECT DISTINCT study_id, series_id FROM study_series) LEFT JOIN winners USING (study_id, series_id)"""


def study_assign_points(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each study point to the nearest series within tolerance, save the results and read them back."""
    series, candidates, points = read_inputs(
        spark, folder, "study_series", "study_candidates", "study_points"
    )
    output_path = create_scratch_folder(spark, "study")
    model = studies.fit_studies(series, candidates, f"{output_path}/model")
    return studies.label_study_points(
        points, model, candidates, f"{output_path}/results"
    )


STUDY_ASSIGN_POINTS_SQL = f"""
WITH {_RANKED_CTES},
nearest AS (
    SELECT point_id, series_id, candidate_id, abs(p.y - c.y) AS distance
    FROM study_points p JOIN winners USING (study_id) JOIN curves c USING (study_id, candidate_id, x)
    WHERE distance <= max_dev * sqrt(2)
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, series_id) = 1)
SELECT point_id, study_id, {nan_to_null_sql("x")} AS x, {nan_to_null_sql("y")} AS y, series_id, candidate_id,
       round_even(distance * 1e6, 0) / 1e6 AS delta_y
FROM study_points LEFT JOIN nearest USING (point_id)"""


def top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-fitting candidates for each series."""
    return selection.find_top_candidates(*_read_series_and_candidates(spark, folder))


TOP_CANDIDATES_SQL = f"""
WITH {_RANKED_CTES}
SELECT study_id, series_id, place, candidate_id, sse, max_dev, n_overlap, sse / nullif(least_sse, 0) AS sse_ratio
FROM ranked WHERE place <= 5"""


def candidate_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each candidate is the best or a near-best fit, including unused candidates."""
    return usage.compute_candidate_usage(*_read_series_and_candidates(spark, folder))


CANDIDATE_USAGE_SQL = f"""
WITH {_RANKED_CTES}
SELECT study_id, candidate_id, count(place) AS n_eligible, count(*) FILTER (place = 1) AS n_wins,
       count(*) FILTER (place > 1 AND sse <= 2 * least_sse) AS n_close,
              max(max_dev) FILTER (place = 1) AS widest_max_dev
FROM all_candidates LEFT JOIN ranked USING (study_id, candidate_id) GROUP BY ALL"""


def winner_history(spark: SparkSession, folder: str) -> DataFrame:
    """Save the best-fit history for all but the latest edition, then add the latest edition incrementally."""
    series, candidates = _read_series_and_candidates(spark, folder)
    first_editions = materialize(get_first_editions(candidates))
    new_candidates = first_editions.where(
        col("from_edition") == first_editions.agg(F.max("from_edition")).first()[0]
    )
    history_path = create_scratch_folder(spark, "history")
    studies.add_editions(
        series,
        candidates.join(new_candidates, CANDIDATE_KEY, "left_anti"),
        history_path,
    )
    return studies.add_editions(
        series,
        candidates.join(new_candidates, CANDIDATE_KEY, "left_semi"),
        history_path,
    )


WINNER_HISTORY_SQL = f"""
WITH {_RANKED_CTES},
by_edition AS (
    SELECT r.*, e.edition AS from_edition
    FROM ranked r JOIN all_candidates c USING (study_id, candidate_id)
    JOIN (SELECT DISTINCT study_id, edition FROM all_candidates) e ON e.study_id = r.study_id AND e.edition >= c.edition
    QUALIFY row_number() OVER (PARTITION BY r.study_id, series_id, e.edition ORDER BY place) = 1),
changes AS (
    FROM by_edition
    QUALIFY candidate_id IS DISTINCT FROM lag(candidate_id)
           OVER (PARTITION BY study_id, series_id ORDER BY from_edition))
SELECT study_id, series_id, from_edition,
       lead(from_edition) OVER (PARTITION BY study_id, series_id ORDER BY from_edition) AS to_edition, candidate_id,
              sse, max_dev
FROM changes"""


def approx_best_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Find an approximate best fit for each series among the candidates of all studies."""
    return selection.approx_best_fit(*_read_series_and_candidates(spark, folder))


def duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidates that exactly duplicate one with a lower ID in the same study."""
    return similarity.find_duplicate_candidates(
        read_input(spark, folder, "study_candidates")
    )


DUPLICATE_CANDIDATES_SQL = f"""
WITH {_CURVES_CTE}
SELECT study_id, candidate_id, min(candidate_id) OVER w AS original_id, count(*) OVER w AS n_alike,
       len(curve) AS n_samples
FROM (SELECT study_id, candidate_id, list([x, y] ORDER BY x) AS curve FROM curves WHERE y IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY study_id, curve) QUALIFY candidate_id > original_id"""


def candidate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate candidates into connected components, following direct and transitive matches."""
    return similarity.group_similar_candidates(
        read_input(spark, folder, "study_candidates")
    )


CANDIDATE_GROUPS_SQL = f"""
WITH RECURSIVE {_CURVES_CTE},
finite AS (
    SELECT *, count(*) OVER (PARTITION BY study_id, candidate_id) AS n FROM curves WHERE isfinite(x) AND isfinite(y)),
links AS (
    SELECT study_id, a.candidate_id, b.candidate_id AS other FROM finite a JOIN finite b USING (study_id, x, n)
    WHERE a.candidate_id <> b.candidate_id
    GROUP BY study_id, a.candidate_id, b.candidate_id, n HAVING count(*) = n AND max(abs(a.y - b.y)) <= 0.05::DOUBLE),
reached AS (
    SELECT study_id, candidate_id, candidate_id AS other FROM all_candidates
    UNION SELECT r.study_id, r.candidate_id, l.other
    FROM reached r JOIN links l ON l.study_id = r.study_id AND l.candidate_id = r.other)
SELECT study_id, candidate_id, min(other) AS group_id, count(*) AS group_size, count(is_direct) AS n_links
FROM reached LEFT JOIN (SELECT *, true AS is_direct FROM links) USING (study_id, candidate_id, other) GROUP BY ALL"""


def curves_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot candidates into wide catalogue sheets (x plus fifty curves), export them as CSV and return them."""
    sheets = materialize(to_sheets(read_input(spark, folder, "study_candidates")))
    write_csv(sheets, f"{create_scratch_folder(spark, 'export')}/sheets")
    return sheets


_SHEET_PIVOT_SQL = ", ".join(
    f"max(y) FILTER (place % 50 = {i}) AS {name}"
    for i, name in enumerate(CANDIDATE_COLUMNS)
)

CURVES_WIDE_SQL = f"""
WITH {_CURVES_CTE}
SELECT study_id, (place // 50 + 1)::INT AS sheet_no, x, {_SHEET_PIVOT_SQL}
FROM curves JOIN (SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY candidate_id) - 1 AS place
      FROM all_candidates)
USING (study_id, candidate_id) GROUP BY ALL"""


def prune_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Select a small set of candidates per study that fits every series within twice its best-fit error.

    The candidates are ranked by usage.
    """
    return studies.store_pruned_catalogue(
        *_read_series_and_candidates(spark, folder),
        create_scratch_folder(spark, "pruned"),
    )


def learn_candidate_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each study's series, store the clusters' mean curves as candidates, and return the clusters."""
    return studies.learn_and_store_curves(
        read_input(spark, folder, "study_series"),
        create_scratch_folder(spark, "curves"),
    )


def classify_series_family(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a classifier on manually labelled series, then predict the curve family of every series."""
    series, labels = read_inputs(spark, folder, "study_series", "series_labels")
    return studies.train_family_classifier(
        series, labels, create_scratch_folder(spark, "families")
    )

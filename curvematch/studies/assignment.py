"""Label the points of a study against all of its series at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, pmod, struct, xxhash64

from curvematch.functions.numeric import (
    TOLERANCE_FACTOR,
    canonicalize,
    is_finite,
    round_deviation,
    nan_to_null_columns,
)
from curvematch.operators.ordering import PrecedingMax, with_window_columns
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize, run_concurrently
from curvematch.schemas import BIGINT, DOUBLE, STUDY_POINTS, require_columns, schema
from curvematch.studies.curves import CANDIDATE_KEY, get_candidate_samples
from curvematch.studies.kernels.bands import nearest_bands
from curvematch.studies.tiles import tiled, with_lane_counts

STUDY_RESULTS_SCHEMA = schema(
    point_id=BIGINT,
    study_id=BIGINT,
    x=DOUBLE,
    y=DOUBLE,
    series_id=BIGINT,
    candidate_id=BIGINT,
    delta_y=DOUBLE,
)

_POINT_KEY = ["study_id", "x", "y"]


def study_assign_points(
    points: DataFrame,
    model: DataFrame,
    candidates: DataFrame,
    factor: float = TOLERANCE_FACTOR,
) -> DataFrame:
    """Label each point with the nearest series within tolerance, that series' candidate, and `delta_y`.

    `model` is a stored result of `study_best_fit`. To avoid cross joining points with series, the tolerance bands
    at each x are sorted by value and searched outwards from the y of each distinct point.
    """
    require_columns(points, STUDY_POINTS.names, "study_points")
    valid_points = (
        points.select("study_id", canonicalize("x").alias("x"), "y")
        .where(is_finite("y"))
        .dropna()
    )
    distinct_points, bands = run_concurrently(
        points.sparkSession,
        lambda: materialize(valid_points.distinct()),
        lambda: materialize(_build_tolerance_bands(model, candidates, factor)),
    )
    distinct_points, bands = (
        df.withColumn("lane", pmod(xxhash64("x"), "n_lanes")).drop("n_lanes")
        for df in with_lane_counts(["study_id"], distinct_points, bands)
    )
    passthrough_cols = [*_POINT_KEY, "series_id", "candidate_id"]
    labels = (
        tiled(
            distinct_points,
            bands,
            ["study_id", "lane"],
            nearest_bands,
            passthrough_cols,
            distance=DOUBLE,
        )
        .groupBy(*_POINT_KEY)
        .agg(F.min(struct("distance", "series_id", "candidate_id")).alias("best"))
    )
    delta_y = round_deviation(col("best.distance")).alias("delta_y")
    labelled = points.withColumns(nan_to_null_columns("x", "y")).join(
        labels.hint("merge"), _POINT_KEY, "left"
    )
    return labelled.select(
        *points.columns, "best.series_id", "best.candidate_id", delta_y
    )


def _build_tolerance_bands(
    model: DataFrame, candidates: DataFrame, factor: float
) -> DataFrame:
    """Return the curve value and threshold at each x for every series that could be a point's best match.

    A series is pruned if one with a lower id has the same candidate and an equal or wider tolerance.
    """
    fits = model.where(isnotnull("candidate_id") & is_finite("max_dev"))
    with_prev_max = with_window_columns(
        fits, CANDIDATE_KEY, ["series_id"], earlier=PrecedingMax(col("max_dev"))
    )
    non_dominated = with_prev_max.where("earlier IS NULL OR max_dev > earlier")
    candidate_keys = fits.select(*CANDIDATE_KEY).distinct()
    candidate_rows = join_per_key(
        candidates, candidate_keys, CANDIDATE_KEY, "left_semi", spread_by=["sample_id"]
    )
    samples = get_candidate_samples(candidate_rows).where(is_finite("y"))
    return non_dominated.join(samples, CANDIDATE_KEY).select(
        *CANDIDATE_KEY,
        "series_id",
        "x",
        col("y").alias("value"),
        (col("max_dev") * factor).alias("threshold")
    )

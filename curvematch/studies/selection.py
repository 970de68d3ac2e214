"""Least-squares selection for studies: best fit, top-k, and approximate best fit across all studies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from curvematch.functions.numeric import is_finite
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize, run_concurrently
from curvematch.schemas import BIGINT, DOUBLE, schema
from curvematch.studies.curves import (
    CANDIDATE_KEY,
    SERIES_KEY,
    Curves,
    get_candidate_samples,
    get_metadata_columns,
    pack,
    get_series_samples,
)
from curvematch.studies.search import SearchConfig, find_best_candidates

STUDY_MODEL_SCHEMA = schema(
    study_id=BIGINT,
    series_id=BIGINT,
    candidate_id=BIGINT,
    sse=DOUBLE,
    max_dev=DOUBLE,
    n_overlap=BIGINT,
)

DEFAULT_TOP_K = 5

# The SSE of an approximate best fit is at most this many times the optimal SSE.
NEAR_BEST_RATIO = 1.1


def pack_studies(
    series: DataFrame, candidates: DataFrame, finite_only: bool = False
) -> list[Curves]:
    """Filter both tables to their valid samples and pack them into curves."""
    is_valid = is_finite("x") & is_finite("y") if finite_only else isnotnull("y")
    return run_concurrently(
        series.sparkSession,
        lambda: pack(get_series_samples(series).where(is_valid), SERIES_KEY),
        lambda: pack(
            candidates,
            CANDIDATE_KEY,
            lambda df: get_candidate_samples(df).where(is_valid),
        ),
    )


def study_best_fit(series: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each series, select the candidate in its study with the lowest sum of squared residuals.

    Follows the same rules as `select_best_fit`, breaking ties by lowest `candidate_id`.
    """
    return model_of(
        series, find_best_candidates(*pack_studies(series, candidates), SearchConfig())
    )


def model_of(series: DataFrame, best_fits: DataFrame) -> DataFrame:
    """Return one row per series with its match from `best_fits`, or nulls if it has none."""
    series_keys = series.select(*SERIES_KEY).distinct()
    return (
        series_keys.join(best_fits, SERIES_KEY, "left")
        .fillna(0, ["n_overlap"])
        .select(*STUDY_MODEL_SCHEMA.names)
    )


def find_top_candidates(
    series: DataFrame, candidates: DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `top_k` candidates for each series; `sse_ratio` is each one's SSE relative to the best."""
    ranked = find_best_candidates(
        *pack_studies(series, candidates), SearchConfig(keep=top_k)
    )
    ratio_expr = (
        "try_divide(sse, min(sse) OVER (PARTITION BY study_id, series_id)) AS sse_ratio"
    )
    return ranked.selectExpr(
        *SERIES_KEY, "place", "candidate_id", "sse", "max_dev", "n_overlap", ratio_expr
    )


def approx_best_fit(
    series: DataFrame, candidates: DataFrame, slack: float = NEAR_BEST_RATIO
) -> DataFrame:
    """For each series, find a near-optimal candidate from any study that covers all its finite samples.

    The approximation bound holds for every row: `sse` is exact for the pair and at most `slack` times the minimum.
    The search is limited to candidates that contain the series' rarest x position, and among those to the cells of
    similar curves that are close enough.
    """
    packed_series, packed_candidates = pack_studies(
        series, candidates, finite_only=True
    )
    renamed = packed_candidates.transform(
        lambda df: df.withColumnRenamed("study_id", "candidate_study_id")
    )
    anchored = _key_by_rarest_position(packed_series, renamed)
    best_fits = find_best_candidates(
        *anchored, SearchConfig(keys=("anchor",), covering=True, slack=slack)
    )
    return best_fits.selectExpr(
        *SERIES_KEY,
        "n_overlap AS n_samples",
        "candidate_study_id",
        "candidate_id",
        "sse"
    )


def _key_by_rarest_position(series: Curves, candidates: Curves) -> list[Curves]:
    """Add an `anchor` join key: for each series, its x position that occurs in the fewest candidates.

    Each candidate gets every anchor it contains. All series rank positions the same way, so series on the same grid
    mostly share an anchor and each candidate has only a few.
    """
    candidate_positions = candidates.samples().drop("y")
    frequencies = materialize(candidate_positions.groupBy("x").count())
    with_counts = join_per_key(
        series.samples(), frequencies, ["x"], "left", spread_by=[*SERIES_KEY, "y"]
    )
    anchors = materialize(
        with_counts.groupBy(*SERIES_KEY).agg(expr("min(struct(count, x)).x AS anchor"))
    )
    anchor_positions = anchors.selectExpr("anchor AS x").distinct()
    candidate_anchors = join_per_key(
        candidate_positions,
        anchor_positions,
        ["x"],
        "left_semi",
        spread_by=candidate_positions.columns,
    )
    return [
        _join_tags(series, anchors),
        _join_tags(
            candidates, materialize(candidate_anchors.withColumnRenamed("x", "anchor"))
        ),
    ]


def _join_tags(curves: Curves, tags: DataFrame) -> Curves:
    join_keys = get_metadata_columns(curves.packed)
    return curves.transform(
        lambda df: materialize(join_per_key(df, tags, join_keys, spread_by=df.columns))
    )

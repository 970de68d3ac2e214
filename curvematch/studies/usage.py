"""Usage statistics showing which candidates are selected, which are close runners-up, and which are unused."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize, union_all
from curvematch.schemas import BIGINT
from curvematch.studies.cells import Cells
from curvematch.studies.curves import (
    CANDIDATE_KEY,
    SERIES_KEY,
    fingerprint,
    filter_by_curves,
    wide_hash,
)
from curvematch.studies.kernels.least_squares import count_within
from curvematch.studies.long_curves import LongCurves
from curvematch.studies.search import (
    SearchConfig,
    find_best_candidates,
    find_large_groups,
    iter_long_curves,
)
from curvematch.studies.selection import pack_studies
from curvematch.studies.tiles import tiled

# A candidate counts as close if its SSE is at most this many times that of the best fit.
CLOSE_RATIO = 2.0

# Eligibility depends only on where a curve has values, and on values large enough to overflow the SSE.
_VALUE_PATTERN_EXPR = "if(abs(y) < 1e100, 0, y)"
_CURVE_PATTERN_EXPR = f"transform(ys, y -> {_VALUE_PATTERN_EXPR})"

_STUDY_KEY = ["study_id"]


def compute_candidate_usage(
    series: DataFrame, candidates: DataFrame, close_ratio: float = CLOSE_RATIO
) -> DataFrame:
    """Count the series for which each candidate is eligible, the best fit, or a close runner-up, to guide pruning."""
    packed_series, packed_candidates = pack_studies(series, candidates)
    best_fits = materialize(
        find_best_candidates(packed_series, packed_candidates, SearchConfig())
    )
    sse_limits = best_fits.select(
        *SERIES_KEY, (col("sse") * close_ratio).alias("limit")
    )
    matched_series = packed_series.transform(
        lambda df: filter_by_curves(df, sse_limits, SERIES_KEY)
    )
    partial_results = [
        candidates.select(*CANDIDATE_KEY),
        best_fits.select(*CANDIDATE_KEY, "max_dev"),
        *_count_packed(
            packed_series.packed.join(sse_limits, SERIES_KEY), packed_candidates.packed
        ),
        *(
            _count_long(curves, sse_limits)
            for curves in iter_long_curves(
                matched_series, packed_candidates, _STUDY_KEY
            )
        ),
    ]
    agg_exprs = (
        "ifnull(sum(n_eligible), 0) AS n_eligible",
        "count(max_dev) AS n_wins",
        "ifnull(sum(n_within), 0) - count(max_dev) AS n_close",
        "max(max_dev) AS widest_max_dev",
    )
    return union_all(partial_results).groupBy(*CANDIDATE_KEY).agg(*map(expr, agg_exprs))


def _count_packed(series: DataFrame, candidates: DataFrame) -> list[DataFrame]:
    """Return partial counts of the series each candidate is eligible for and of those whose SSE `limit` it meets.

    In a very large study, eligibility is checked between missing-value patterns rather than individual curves, and a
    series' limit is checked only against the cells that could meet it.
    """
    large_groups = find_large_groups(series, candidates, _STUDY_KEY)
    series = series.withColumn("n_series", lit(1))
    if large_groups is None:
        return [_count_tiled(series, candidates, _STUDY_KEY)]
    large_series = series.join(large_groups, _STUDY_KEY, "left_semi")
    large_candidates = candidates.join(large_groups, _STUDY_KEY)

    def count_by_cell(deduplicated: DataFrame) -> DataFrame:
        cells = Cells(deduplicated, _STUDY_KEY, n_copies=1, covering=False)
        series_cells = large_series.join(
            materialize(cells.within_reach(large_series.drop("n_series"))), SERIES_KEY
        )
        return _count_tiled(series_cells, cells.members, cells.keys)

    by_pattern = large_series.groupBy(
        *_STUDY_KEY, "xs", expr(f"{_CURVE_PATTERN_EXPR} AS ys")
    )
    agg_exprs = ("min(series_id) AS series_id", "count(*) AS n_series", "0D AS `limit`")
    patterns = materialize(by_pattern.agg(*map(expr, agg_exprs)))
    return [
        _count_tiled(
            series.join(large_groups, _STUDY_KEY, "left_anti"),
            candidates.join(large_groups, _STUDY_KEY, "left_anti"),
            _STUDY_KEY,
        ),
        _compute_once_per_group(
            large_candidates,
            _CURVE_PATTERN_EXPR,
            "n_eligible",
            lambda df: _count_tiled(patterns, df, _STUDY_KEY),
        ),
        _compute_once_per_group(large_candidates, "ys", "n_within", count_by_cell),
    ]


def _count_long(curves: LongCurves, sse_limits: DataFrame) -> DataFrame:
    """Compute the same counts as `_count_packed` for curves too long to pack."""
    series, series_patterns = _deduplicate_patterns(curves.series, SERIES_KEY)
    candidates, candidate_patterns = _deduplicate_patterns(
        curves.candidates, CANDIDATE_KEY
    )
    patterns = LongCurves(series_patterns, candidate_patterns, _STUDY_KEY)
    weights = series.groupBy("study_id", col("first_id").alias("series_id")).count()
    eligible = patterns.score(patterns.within_reach()).join(weights, SERIES_KEY)
    by_pattern = eligible.groupBy("study_id", col("candidate_id").alias("first_id"))
    totals = by_pattern.agg(F.sum("count").alias("n_eligible"))
    eligible_counts = join_per_key(
        candidates,
        materialize(totals),
        ["study_id", "first_id"],
        spread_by=["candidate_id"],
    )
    return union_all(
        [
            curves.within(sse_limits).selectExpr(*CANDIDATE_KEY, "1L AS n_within"),
            eligible_counts.drop("first_id"),
        ]
    )


def _deduplicate_patterns(
    samples: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each curve with the lowest id sharing its pattern (`first_id`), and the samples of the distinct patterns."""
    pattern_samples = materialize(
        samples.withColumn("y", expr(_VALUE_PATTERN_EXPR)).distinct()
    )
    members = materialize(
        pattern_samples.groupBy(*key).agg(fingerprint("x", "y").alias("family"))
    )
    canonical_ids = members.groupBy("study_id", "family").agg(
        F.min(key[-1]).alias("first_id")
    )
    members = materialize(
        join_per_key(
            members, canonical_ids, ["study_id", "family"], spread_by=key
        ).drop("family")
    )
    return members, filter_by_curves(
        pattern_samples, members.where(col(key[-1]) == col("first_id")), key
    )


def _count_tiled(
    series: DataFrame, candidates: DataFrame, keys: list[str]
) -> DataFrame:
    return tiled(
        series,
        candidates,
        keys,
        count_within,
        CANDIDATE_KEY,
        n_eligible=BIGINT,
        n_within=BIGINT,
    )


def _compute_once_per_group(
    candidates: DataFrame,
    values_expr: str,
    metric_col: str,
    count_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute `metric_col` once per group of candidates with equal positions and `values_expr`, then join it back."""
    group_key = ["study_id", "family"]
    members = materialize(
        candidates.select(
            *CANDIDATE_KEY, struct(*wide_hash("xs", expr(values_expr))).alias("family")
        )
    )
    canonical_ids = materialize(
        members.groupBy(*group_key).agg(F.min("candidate_id").alias("candidate_id"))
    )
    counts = count_fn(candidates.join(canonical_ids, CANDIDATE_KEY, "left_semi")).join(
        canonical_ids, CANDIDATE_KEY
    )
    totals = materialize(
        counts.groupBy(*group_key).agg(F.sum(metric_col).alias(metric_col))
    )
    return join_per_key(members, totals, group_key, spread_by=["candidate_id"]).drop(
        "family"
    )

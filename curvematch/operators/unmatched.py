"""Analyze unmatched points to detect outages and curves missing from the model."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from curvematch.functions.sql_text import double
from curvematch.operators.assignment import Nearest, with_bands
from curvematch.operators.model import Model
from curvematch.operators.ordering import RunningSum, with_window_columns
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize, union_all
from curvematch.schemas import require_columns

MIN_STREAK = 10

EXPLAIN_WITHIN = 0.5
MAX_EXPLAIN_PICKS = 3
MIN_EXPLAINED = 5

_WORD_BITS = 64


def unmatched_streaks(
    labelled_points: DataFrame, runs: DataFrame, min_points: int = MIN_STREAK
) -> DataFrame:
    """Find each run's streaks of at least `min_points` unmatched points that are consecutive by `measured_at`."""
    require_columns(labelled_points, ["point_id", "measured_at"], "test_points")
    order_by = ["measured_at", "point_id"]
    timestamped_points = labelled_points.where(
        "run_id IS NOT NULL AND measured_at IS NOT NULL"
    )
    match_flags = materialize(
        timestamped_points.selectExpr(
            "run_id", *order_by, "int(delta_y IS NOT NULL) AS matched"
        )
    )
    # The running count of matched points is constant within a streak, so it serves as the streak ID.
    return (
        with_window_columns(
            match_flags, ["run_id"], order_by, streak=RunningSum(col("matched"))
        )
        .where("matched = 0")
        .groupBy("run_id", "streak")
        .agg(
            F.min(struct(*order_by)).alias("first"),
            F.max(struct(*order_by)).alias("last"),
            count("*").alias("n"),
        )
        .where(col("n") >= min_points)
        .join(runs, "run_id", "left_semi")
        .selectExpr(
            "run_id",
            "first.point_id AS first_point_id",
            "last.point_id AS last_point_id",
            "first.measured_at AS started_at",
            "last.measured_at AS ended_at",
            "n AS n_points",
        )
    )


def explain_unmatched(
    points: DataFrame,
    model: Model,
    within: float = EXPLAIN_WITHIN,
    max_candidates: int = MAX_EXPLAIN_PICKS,
    min_explained: int = MIN_EXPLAINED,
) -> DataFrame:
    """Greedily select, per run, the candidates outside the model that cover the most unmatched points.

    A candidate covers a point if their y values differ by at most `within`. Points covered by the same
    candidates are pre-aggregated, so the selection runs on those counts.
    """
    remaining_counts = materialize(_count_points_by_nearby_slots(points, model, within))
    selected_candidates = []
    for pick_no in range(1, max_candidates + 1):
        best_candidate = materialize(
            _select_max_coverage_candidate(remaining_counts).where(
                col("n_explained") >= min_explained
            )
        )
        selected_candidates.append(best_candidate.withColumn("pick_no", lit(pick_no)))
        remaining_counts = join_per_key(
            remaining_counts,
            best_candidate.select("run_id", "slot"),
            ["run_id"],
            spread_by=["slots"],
        )
        remaining_counts = remaining_counts.where(
            "NOT array_contains(slots, slot)"
        ).drop("slot")
    candidate_name = model.catalogue.name_of("slot").alias("ideal_func_no")
    return union_all(selected_candidates).select(
        "run_id", "pick_no", candidate_name, "n_explained", "n_left"
    )


def _count_points_by_nearby_slots(
    points: DataFrame, model: Model, within: float
) -> DataFrame:
    """Count each run's unmatched points, grouped by their list of nearby candidates outside the model."""
    n_slots = len(model.catalogue.names)
    is_near_sql = f"abs(y - y_candidate) <= {double(within)}"
    selected_slots_sql = (
        f"array({', '.join(band.slot for band in model.bands())}) AS chosen"
    )
    # Encode each point's candidates as a bitmask; only the distinct bitmasks are decoded into arrays.
    bitmask_words = [
        f"bit_or(if({is_near_sql} AND slot DIV {_WORD_BITS} = {word_index}, shiftleft(1L, slot % {_WORD_BITS}), 0))"
        for word_index in range(math.ceil(n_slots / _WORD_BITS))
    ]
    nearby_slots_sql = f"filter(sequence(0, {n_slots - 1}), slot -> getbit(bits[slot DIV {_WORD_BITS}], slot % {_WORD_BITS}) = 1)"
    return (
        with_bands(points, model)
        .where(f"catalogue_id IS NOT NULL AND NOT {Nearest.accepting(model).exists}")
        .selectExpr(
            "run_id",
            "point_id",
            "y",
            selected_slots_sql,
            "posexplode_outer(curves) AS (slot, y_candidate)",
        )
        .where(f"ifnull(slot, 0) = 0 OR {is_near_sql}")
        .withColumn(
            "y_candidate", expr("if(array_contains(chosen, slot), NULL, y_candidate)")
        )
        .groupBy("run_id", "point_id")
        .agg(expr(f"array({', '.join(bitmask_words)}) AS bits"))
        .groupBy("run_id", "bits")
        .agg(count("*").alias("n_points"))
        .selectExpr("run_id", f"{nearby_slots_sql} AS slots", "n_points")
    )


def _select_max_coverage_candidate(remaining_counts: DataFrame) -> DataFrame:
    # Also count every point under a null slot to get the run's total in the same pass.
    slot_counts = (
        remaining_counts.selectExpr(
            "run_id", "n_points", "explode(array_append(slots, NULL)) AS slot"
        )
        .groupBy("run_id", "slot")
        .agg(F.sum("n_points").alias("n"))
    )
    best_candidate = expr("min(if(slot IS NULL, NULL, struct(-n, slot, n))) AS best")
    return (
        slot_counts.groupBy("run_id")
        .agg(best_candidate, F.max("n").alias("total"))
        .selectExpr(
            "run_id",
            "best.slot AS slot",
            "best.n AS n_explained",
            "total - best.n AS n_left",
        )
    )

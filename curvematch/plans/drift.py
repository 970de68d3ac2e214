"""Incrementally loaded daily aggregates of the signed deviation between points and their matched curves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unix_date

from curvematch.functions.clock import utc_day
from curvematch.operators.assignment import Nearest, with_bands
from curvematch.operators.model import Model
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize, scratch_scope
from curvematch.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TEST_POINTS,
    require_columns,
    schema,
)
from curvematch.sources.tables import Table, partition_by_day

DEVIATIONS_SCHEMA = schema(
    point_id=BIGINT,
    run_id=BIGINT,
    ideal_func_no=STRING,
    measured_day=DATE,
    deviation=DOUBLE,
)
DRIFT_SCHEMA = schema(
    run_id=BIGINT,
    ideal_func_no=STRING,
    measured_day=DATE,
    n_points=BIGINT,
    sum_deviation=DOUBLE,
)

PRIOR_DAYS = 7

_CURVE_KEYS = ["run_id", "ideal_func_no"]
_CURVE_DAY_KEYS = [*_CURVE_KEYS, "measured_day"]


class DriftTable:
    """Stores each matched point's deviation along with daily counts and sums. Means are computed on read."""

    def __init__(self, spark: SparkSession, location: str):
        self._deviations = Table(
            spark,
            f"{location}/points",
            DEVIATIONS_SCHEMA,
            partition_by_day("measured_day", "run_id"),
        )
        self._days = Table(
            spark,
            f"{location}/days",
            DRIFT_SCHEMA,
            partition_by_day("measured_day", "run_id"),
        )

    def load(self, points: DataFrame, model: Model) -> None:
        """Append points with a new `point_id` and recompute the aggregates for the affected days.

        Loads are idempotent, may arrive out of order, and may overlap in time or in points.
        """
        with scratch_scope():
            batch = materialize(_deviations(points, model))
            self._deviations.append(
                batch.join(self._deviations.read_near(batch), "point_id", "left_anti")
            )
            batch_keys = materialize(batch.select(*_CURVE_DAY_KEYS).distinct())
            affected_rows = join_per_key(
                self._deviations.read_near(batch_keys),
                batch_keys,
                _CURVE_DAY_KEYS,
                "left_semi",
                spread_by=["point_id"],
            )
            agg_exprs = [
                count("*").alias("n_points"),
                F.sum("deviation").alias("sum_deviation"),
            ]
            self._days.upsert(
                affected_rows.groupBy(*_CURVE_DAY_KEYS).agg(*agg_exprs),
                _CURVE_DAY_KEYS,
                scope=batch_keys,
            )

    def read(self, prior_days: int = PRIOR_DAYS) -> DataFrame:
        """Return each curve's daily mean signed deviation and its mean over the previous `prior_days` calendar days."""
        # Each window partition has one row per day, regardless of the curve's point count.
        trailing_window = (
            Window.partitionBy(*_CURVE_KEYS)
            .orderBy(unix_date("measured_day"))
            .rangeBetween(-prior_days, -1)
        )
        return self._days.read().select(
            *_CURVE_DAY_KEYS,
            "n_points",
            expr("sum_deviation / n_points AS mean_deviation"),
            (
                F.sum("sum_deviation").over(trailing_window)
                / F.sum("n_points").over(trailing_window)
            ).alias("prior_mean"),
        )


def _deviations(points: DataFrame, model: Model) -> DataFrame:
    require_columns(points, [*TEST_POINTS.names, "measured_at"], "test_points")
    nearest = Nearest.accepting(model)
    matched = with_bands(points.where("measured_at IS NOT NULL"), model).where(
        nearest.exists
    )
    return matched.select(
        "point_id",
        "run_id",
        model.catalogue.name_of(nearest.slot).alias("ideal_func_no"),
        utc_day("measured_at").alias("measured_day"),
        expr(f"y - {nearest.value} AS deviation"),
    )

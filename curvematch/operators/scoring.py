"""Score readings against every candidate in their catalogue and select the best fit.

Each reading is joined once, to an array of all candidate values at its x. The array is exploded directly
into a partial aggregation, so residuals are never shuffled or stored.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from curvematch.functions.numeric import TIE_MARGIN, is_finite
from curvematch.functions.sql_text import quoted, string

# Builds a list of aliased SQL aggregates from the observed and candidate value columns.
MetricsSqlBuilder = Callable[[str, str], str]


def least_squares(observed: str, expected: str) -> str:
    """Return SQL aggregates for the sum of squared errors (SSE), maximum absolute residual and residual count."""
    residual_sql = f"nanvl({observed} - {expected}, NULL)"
    return f"sum({residual_sql} * {residual_sql}) AS sse, max(abs({residual_sql})) AS max_dev, count({residual_sql}) AS n_overlap"


def score(
    aligned_readings: DataFrame,
    series_columns: Sequence[str],
    keys: Sequence[str] = ("run_id",),
    parts: Sequence[str] = (),
    measures: MetricsSqlBuilder = least_squares,
    expected: Column | None = None,
) -> DataFrame:
    """Compute `measures` per `keys`, `parts`, `series_name` and candidate `slot`, partitioned by `keys`.

    `aligned_readings` comes from `Catalogue.align`. `parts` are extra low-cardinality grouping keys, such as folds.
    `expected` optionally replaces the candidate's tabulated value, `y_candidate`, with a derived expression.
    Streaming scores are not repartitioned, since they are written directly from the state store.
    """
    pairs = aligned_readings.selectExpr(
        "*", "posexplode(curves) AS (slot, y_candidate)"
    )
    if expected is not None:
        pairs = pairs.withColumn("y_candidate", expected)
    metric_structs = [
        f"struct({string(name)} AS series_name, {measures(quoted(name), 'y_candidate')})"
        for name in series_columns
    ]
    scores = pairs.groupBy(*keys, *parts, "slot").agg(
        expr(f"array({', '.join(metric_structs)}) AS _series")
    )
    if not aligned_readings.isStreaming:
        # With one row per candidate, no key is skewed. Exploding after the repartition keeps the shuffle small.
        scores = scores.repartition(*keys)
    return scores.select(*keys, *parts, "slot", inline("_series"))


def merge_scores(
    scores: DataFrame, keys: Sequence[str] = ("run_id",), also: Sequence[str] = ()
) -> DataFrame:
    """Combine the least-squares scores of disjoint sets of readings, and sum the columns in `also`."""
    sum_exprs = [F.sum(name).alias(name) for name in ("sse", "n_overlap", *also)]
    return scores.groupBy(*keys, "series_name", "slot").agg(
        F.max("max_dev").alias("max_dev"), *sum_exprs
    )


def is_eligible() -> Column:
    """Return a predicate for eligible candidates: those with at least one residual and a finite SSE."""
    return is_finite("sse")


def select_min_per_group(
    scores: DataFrame,
    keys: Sequence[str],
    by: str = "sse",
    tie_break: str = "slot",
    margin: Column | float = TIE_MARGIN,
) -> DataFrame:
    """Select the row with the minimum `by` for each group of `keys`.

    Rows within the relative `margin` of the minimum are tied, and the lowest `tie_break` is selected.
    Each window partition has one row per catalogue sheet column, so its size does not depend on the data.
    """
    window = Window.partitionBy(*keys)
    return (
        scores.withColumn("_least", F.min(by).over(window))
        .where(col(by) <= col("_least") * (1 + margin))
        .withColumn("_first", F.min(tie_break).over(window))
        .where(col(tie_break) == col("_first"))
        .drop("_least", "_first")
    )


def winners(
    scores: DataFrame, keys: Sequence[str] = ("run_id",), tie_break: str = "slot"
) -> DataFrame:
    """Return the eligible candidate with the lowest SSE for each series that has one."""
    return select_min_per_group(
        scores.where(is_eligible()), [*keys, "series_name"], tie_break=tie_break
    )

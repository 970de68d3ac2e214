"""Apply corrections to training readings: upserts and soft deletes (withdrawals), keyed by run and x."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curvematch.functions.numeric import nan_to_null, nan_to_null_columns
from curvematch.operators.selection import FitInputs
from curvematch.schemas import SERIES_COLUMNS, require_columns

_READING_KEY = ["run_id", "x"]


def get_valid_corrections(
    corrections: DataFrame, series_columns: Sequence[str] = SERIES_COLUMNS
) -> DataFrame:
    """Convert NaN to null and return the corrections with a non-null x."""
    columns = [
        "correction_id",
        *_READING_KEY,
        *series_columns,
        "withdrawn",
        "issued_at",
    ]
    require_columns(corrections, columns, "training_corrections")
    return (
        corrections.select(*columns)
        .withColumns(nan_to_null_columns("x", *series_columns))
        .where("x IS NOT NULL")
    )


def get_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that cannot be applied because x is null or NaN, deduplicated by `correction_id`."""
    return corrections.where(nan_to_null("x").isNull()).dropDuplicates(
        ["correction_id"]
    )


def apply_corrections(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction for each run and x, replacing all readings with that key.

    Expects the output of `get_valid_corrections`. Withdrawals are kept as tombstones with `withdrawn` set, so they
    take precedence over older, late-arriving corrections; `drop_withdrawn` filters them out.
    """
    unchanged = readings.join(
        corrections.select(*_READING_KEY).distinct(), _READING_KEY, "left_anti"
    )
    return unchanged.unionByName(
        get_latest_corrections(corrections, *_READING_KEY), allowMissingColumns=True
    )


def drop_withdrawn(readings: DataFrame) -> DataFrame:
    return readings.where("withdrawn IS NOT TRUE")


def corrected_runs(inputs: FitInputs, corrections: DataFrame) -> FitInputs:
    """Filter `inputs` to the runs that have valid corrections, and apply those corrections."""
    valid_corrections = get_valid_corrections(corrections, inputs.series)
    return replace(
        inputs.only(valid_corrections),
        training=drop_withdrawn(apply_corrections(inputs.training, valid_corrections)),
    )


def get_latest_corrections(corrections: DataFrame, *keys: str) -> DataFrame:
    """Return the latest correction per `keys` by `issued_at`, breaking ties by the highest `correction_id`."""
    latest = expr("max_by(struct(*), struct(issued_at, correction_id)) AS latest")
    return corrections.groupBy(*keys).agg(latest).select("latest.*")

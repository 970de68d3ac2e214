"""The fitted model: a best-fit curve and maximum deviation for each series."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from curvematch.errors import ConfigurationError
from curvematch.functions.numeric import TOLERANCE_FACTOR
from curvematch.functions.sql_text import double
from curvematch.operators.catalogue import Catalogue
from curvematch.operators.skew import join_per_key
from curvematch.runtime import can_broadcast, materialize, run_concurrently
from curvematch.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    SERIES_COLUMNS,
    STRING,
    require_columns,
    schema,
)

MODEL_SCHEMA = schema(
    run_id=BIGINT,
    catalogue_id=BIGINT,
    series_name=STRING,
    series_rank=INT,
    ideal_func_no=STRING,
    sse=DOUBLE,
    max_dev=DOUBLE,
    n_overlap=BIGINT,
)

# Per-series fit results, excluding the columns used only for labelling.
FIT_COLUMNS = ("run_id", "series_name", "ideal_func_no", "sse", "max_dev", "n_overlap")


def validate_tolerance_factor(factor: float) -> None:
    """Raise a `ConfigurationError` for a tolerance factor by which no labels make sense."""
    if not 0 <= factor < math.inf:
        raise ConfigurationError(
            f"a tolerance factor must be finite and not negative, unlike {factor}"
        )


class ToleranceBand:
    """Column names and SQL for one series' best-fit curve in a wide row containing all series of a run."""

    def __init__(self, rank: int):
        self.rank = rank
        self.slot = f"_slot_{rank}"
        self.max_dev = f"_max_dev_{rank}"
        self.value = f"_value_{rank}"
        self.distance = f"_distance_{rank}"

    def accepts(self, factor: float) -> str:
        """Return a SQL predicate that checks whether y is within tolerance. It is null if any input is null."""
        return f"{self.distance} <= {self.max_dev} * {double(factor)}"


@dataclass(frozen=True)
class Model:
    """Rows of `MODEL_SCHEMA` together with the catalogues they reference.

    `series_rank` numbers a run's `n_series` series from 1 and breaks ties between them. `keys` are the join keys
    between points and model rows: just `run_id`, unless a run has multiple versions. A series' tolerance is
    `factor` times its maximum deviation, unless an operator or stream overrides the factor.
    """

    rows: DataFrame
    catalogue: Catalogue
    n_series: int = len(SERIES_COLUMNS)
    keys: tuple[str, ...] = ("run_id",)
    factor: float = TOLERANCE_FACTOR

    def __post_init__(self):
        required_columns = [
            "catalogue_id",
            "series_name",
            "series_rank",
            "ideal_func_no",
            "max_dev",
        ]
        require_columns(self.rows, [*self.keys, *required_columns], "the model")
        validate_tolerance_factor(self.factor)

    def effective_factor(self, override: float | None) -> float:
        return self.factor if override is None else override

    def bands(self) -> list[ToleranceBand]:
        return [ToleranceBand(rank) for rank in range(1, self.n_series + 1)]

    def runs(self) -> DataFrame:
        """Return every `run_id` with its `catalogue_id`, including runs with no best-fit curve."""
        return self.rows.where(col("series_rank") == 1).select("run_id", "catalogue_id")

    def winners(self) -> DataFrame:
        """Return the series that have a best-fit curve, with that curve's `slot`."""
        with_slots = self.rows.withColumn(
            "slot", self.catalogue.slot_of("ideal_func_no")
        )
        return with_slots.where("ideal_func_no IS NOT NULL")

    def listed(self, *columns: str) -> DataFrame:
        """Return one row per fitted run, collecting up to `n_series` fitted series into the `series` array.

        Joining before exploding the array shuffles each reading or point once instead of once per series.
        """
        series_struct = struct("series_rank", "series_name", "slot", *columns)
        series_array = sort_array(collect_list(series_struct)).alias("series")
        return (
            self.winners()
            .groupBy(*self.keys)
            .agg(F.max("catalogue_id").alias("catalogue_id"), series_array)
        )

    def side_by_side(self) -> DataFrame:
        """Pivot to one row per run, with its `catalogue_id` and each band's slot and maximum deviation."""
        with_slots = self.rows.withColumn(
            "slot", self.catalogue.slot_of("ideal_func_no")
        )
        band_columns = [
            expr(f"max(if(series_rank = {band.rank}, {source}, NULL)) AS {target}")
            for band in self.bands()
            for source, target in (
                ("slot", band.slot),
                ("nanvl(max_dev, NULL)", band.max_dev),
            )
        ]
        return with_slots.groupBy(*self.keys).agg(
            F.max("catalogue_id").alias("catalogue_id"), *band_columns
        )

    def broadcasts_bands(self) -> bool:
        """Return whether `attach_bands` uses a broadcast join, which avoids shuffling the points."""
        return can_broadcast(self.side_by_side())

    def attach_bands(self, points: DataFrame) -> DataFrame:
        """Left join each point to its run's `side_by_side` row."""
        return join_per_key(
            points, self.side_by_side(), self.keys, "left", spread_by=["x", "y"]
        )

    def attach_winners(self, points: DataFrame) -> DataFrame:
        """Inner join points to fitted runs, adding the `listed` series and their maximum deviations."""
        return join_per_key(
            points, self.listed("max_dev"), self.keys, spread_by=["point_id"]
        )

    def prepared(self) -> "Model":
        """Return this model with its catalogue and band lookups materialized for reuse across labelling batches."""
        spark = self.rows.sparkSession
        catalogue, bands = run_concurrently(
            spark, self.catalogue.prepared, lambda: materialize(self.side_by_side())
        )
        return _PreparedModel(
            self.rows,
            catalogue,
            self.n_series,
            self.keys,
            self.factor,
            stored_bands=bands,
        )


@dataclass(frozen=True, kw_only=True)
class _PreparedModel(Model):
    stored_bands: DataFrame

    def side_by_side(self) -> DataFrame:
        return self.stored_bands

    def prepared(self) -> Model:
        return self

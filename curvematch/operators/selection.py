"""Select the catalogue curve with the lowest sum of squared residuals for each series."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, ifnull, inline, lit, posexplode

from curvematch.functions.numeric import canonicalize, nan_to_null, residual
from curvematch.functions.sql_text import quoted, string, string_array
from curvematch.operators import scoring
from curvematch.operators.catalogue import Catalogue, get_candidate_value
from curvematch.operators.model import Model
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize
from curvematch.schemas import FIT_RUNS, SERIES_COLUMNS, require_columns


@dataclass(frozen=True)
class FitInputs:
    """Input data for fitting a model.

    `runs` maps each run to its catalogue, and `training` holds the readings with one column per name
    in `series`. Ties go to the earlier name in `series` and in the catalogue, unless `runs` specifies a
    per-run order in the array columns `series_order` and `candidate_order`.
    """

    runs: DataFrame
    training: DataFrame
    catalogue: Catalogue
    series: tuple[str, ...] = SERIES_COLUMNS

    def __post_init__(self):
        require_columns(self.runs, FIT_RUNS.names, "fit_runs")
        require_columns(
            self.training, ["row_id", "run_id", "x", *self.series], "training_data"
        )

    def readings(self) -> DataFrame:
        """Return the training rows with a non-missing x and a known run, adding the run's `catalogue_id`."""
        value_columns = [nan_to_null(name).alias(name) for name in self.series]
        training_rows = self.training.select(
            "run_id", "row_id", canonicalize("x").alias("x"), *value_columns
        )
        runs = self.runs.select(*FIT_RUNS.names)
        return join_per_key(
            training_rows.where("x IS NOT NULL"),
            runs,
            ["run_id"],
            spread_by=["row_id", "x"],
        )

    def only(self, runs: DataFrame) -> "FitInputs":
        """Return a copy filtered to the runs whose `run_id` appears in `runs`."""
        return replace(
            self,
            runs=self.runs.join(
                runs.select("run_id").distinct(), "run_id", "left_semi"
            ),
        )

    def with_materialized_catalogue(self) -> "FitInputs":
        return replace(self, catalogue=self.catalogue.materialized())

    def with_large_catalogue_materialized(self) -> "FitInputs":
        """Materialize the catalogue unless it can be broadcast.

        Intended for jobs with few lookups, where a broadcastable catalogue is faster to recompute than to store.
        """
        return (
            self
            if self.catalogue.join_hint == "broadcast"
            else self.with_materialized_catalogue()
        )

    def model_of(
        self, model_rows: DataFrame, keys: Sequence[str] = ("run_id",)
    ) -> Model:
        """Build a `Model` from `model_rows`, the result of a selection on these inputs."""
        return Model(model_rows, self.catalogue, len(self.series), tuple(keys))

    def every_series(self) -> DataFrame:
        """Return one row per run and series, with `series_name` and `series_rank`."""
        order_sql = (
            "series_order"
            if "series_order" in self.runs.columns
            else string_array(self.series)
        )
        run_series = self.runs.selectExpr(
            "*", f"posexplode({order_sql}) AS (series_rank, series_name)"
        )
        return run_series.withColumn("series_rank", col("series_rank") + 1)


def unpivot_series(series_columns: Sequence[str]) -> Column:
    """Return a generator column that unpivots a wide reading into rows of `series_name` and `y_series`."""
    series_structs = [
        f"struct({string(name)} AS series_name, {quoted(name)} AS y_series)"
        for name in series_columns
    ]
    return inline(expr(f"array({', '.join(series_structs)})"))


def get_series_value(series_columns: Sequence[str]) -> Column:
    """Return the value of the column in `series_columns` that matches the row's `series_name`."""
    when_clauses = " ".join(
        f"WHEN {string(name)} THEN {quoted(name)}" for name in series_columns
    )
    return expr(f"CASE series_name {when_clauses} END")


def score_pairs(inputs: FitInputs) -> DataFrame:
    """Compute `sse`, `max_dev` and `n_overlap` for each series against every candidate `slot` in its catalogue."""
    return scoring.score(inputs.catalogue.align(inputs.readings()), inputs.series)


def pair_sse(inputs: FitInputs) -> DataFrame:
    """Return scores and candidate names for all series-candidate pairs with at least one residual."""
    return with_candidate_names(score_pairs(inputs), inputs.catalogue)


def with_candidate_names(scores: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Filter `scores` to rows with at least one residual and replace each candidate's slot with its name."""
    candidate_name = catalogue.name_of("slot").alias("ideal_func_no")
    return scores.where(col("n_overlap") > 0).select(
        "run_id", "series_name", candidate_name, "sse", "max_dev", "n_overlap"
    )


def build_model_rows(
    inputs: FitInputs, scores: DataFrame, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Reduce scores to one row per series of `inputs.runs`, with nulls where no candidate is eligible."""
    tie_break = "slot"
    if "candidate_order" in inputs.runs.columns:
        tie_break = "_place"
        candidate_ranks = inputs.runs.select(
            *keys, posexplode("candidate_order").alias(tie_break, "_name")
        )
        slot_ranks = candidate_ranks.select(
            *keys, tie_break, inputs.catalogue.slot_of("_name").alias("slot")
        )
        scores = scores.join(slot_ranks, [*keys, "slot"])
    best_fits = scoring.winners(scores, keys, tie_break)
    return (
        inputs.every_series()
        .join(best_fits, [*keys, "series_name"], "left")
        .select(
            *keys,
            "catalogue_id",
            "series_name",
            "series_rank",
            inputs.catalogue.name_of("slot").alias("ideal_func_no"),
            "sse",
            "max_dev",
            ifnull("n_overlap", lit(0)).alias("n_overlap"),
        )
    )


def select_best_fit(inputs: FitInputs) -> DataFrame:
    """Return the best-fit candidate for each series, with its SSE, maximum deviation and residual count.

    x must match exactly, and missing values are skipped. Errors are not normalised, so a candidate with
    gaps has an advantage, which `n_overlap` makes visible.
    """
    return build_model_rows(inputs, score_pairs(inputs))


def fit_model(inputs: FitInputs) -> Model:
    """Select the best fits once and materialize the result in scratch storage for labelling."""
    return inputs.model_of(materialize(select_best_fit(inputs)))


def compute_residuals(
    readings: DataFrame,
    model: Model,
    series_columns: Sequence[str],
    *model_columns: str,
) -> DataFrame:
    """Return the non-null `residual` against the best-fit curve per reading and series, with `model_columns`."""
    readings_with_model = join_per_key(
        readings,
        model.listed(*model_columns).drop("catalogue_id"),
        model.keys,
        spread_by=["row_id"],
    )
    return (
        model.catalogue.lookup(readings_with_model, "inner")
        .selectExpr("*", "inline(series)")
        .select(
            *model.keys,
            "series_name",
            "series_rank",
            model.catalogue.name_of("slot").alias("ideal_func_no"),
            *model_columns,
            "row_id",
            "x",
            get_series_value(series_columns).alias("y_series"),
            get_candidate_value("slot").alias("y_candidate"),
        )
        .withColumn("residual", residual("y_series", "y_candidate"))
        .where("residual IS NOT NULL")
    )


def winner_residuals(inputs: FitInputs, model: Model) -> DataFrame:
    """Return the signed residual of each reading against its series' selected curve."""
    return compute_residuals(inputs.readings(), model, inputs.series).select(
        "row_id",
        "series_name",
        "run_id",
        "ideal_func_no",
        "x",
        "y_series",
        "y_candidate",
        "residual",
    )


def get_selected_curves(model: Model) -> DataFrame:
    """Return the catalogues in long format, filtered to curves selected for at least one series."""
    selected_curves = (
        model.winners().select("catalogue_id", "ideal_func_no", "slot").distinct()
    )
    return model.catalogue.along_grid(selected_curves).select(
        "catalogue_id", "ideal_func_no", "x", get_candidate_value("slot").alias("y")
    )

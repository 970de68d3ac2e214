"""Incrementally load training rows and points into a stored analysis.

The tables are partitioned by run. New rows are appended, only runs that received training rows are refitted,
and only partitions with changed labels are rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from curvematch.operators.assignment import assign_points, filter_by_runs
from curvematch.operators.catalogue import Catalogue
from curvematch.operators.model import Model
from curvematch.operators.selection import FitInputs, select_best_fit
from curvematch.operators.skew import join_per_key
from curvematch.plans.analysis import (
    AnalysisInputs,
    AnalysisStore,
    get_latest_activity,
    get_partition_column,
)
from curvematch.runtime import materialize, run_concurrently, scratch_scope, union_all
from curvematch.sources.tables import Table, partition_by_id


def add_load(
    batch: AnalysisInputs,
    store: AnalysisStore,
    load_no: int,
    factor: float | None = None,
) -> None:
    """Append a batch's training rows and points, either of which may be empty, creating the analysis if needed.

    The model and labels are updated to reflect all rows loaded so far, and `load_log` records totals for each run in
    the batch. Row ids continue from the stored ones. New runs and catalogues are inserted; existing and archived ones
    are left unchanged. A `load_no` that is already logged is a no-op. The load is published atomically, and writes
    from a failed load are rolled back by the next one.

    Only the load that creates the analysis can set the tolerance `factor`; later loads use the stored value.
    """
    batch.require_storable()
    store.rewind()
    if store.table("load_log").read().where(col("load_no") == load_no).isEmpty():
        with scratch_scope():
            _IncrementalLoad(batch, store, store.agree_on_factor(factor)).apply(load_no)
    store.publish()


class _IncrementalLoad:
    def __init__(self, batch: AnalysisInputs, store: AnalysisStore, factor: float):
        self._store, self._factor = store, factor
        archived_runs = self._table("run_activity").read().where("is_archived")
        known_runs = union_all([self._table("fit_runs").read(), archived_runs]).select(
            "run_id"
        )
        known_catalogues = (
            self._table("ideal_functions").read().select("catalogue_id").distinct()
        )
        ideal_functions = join_per_key(
            batch.ideal_functions,
            known_catalogues,
            ["catalogue_id"],
            "left_anti",
            spread_by=["x"],
        )
        new_runs, new_ideal_functions = self._materialize(
            batch.fit_runs.join(known_runs, "run_id", "left_anti"), ideal_functions
        )
        self._new = batch._replace(
            fit_runs=new_runs, ideal_functions=new_ideal_functions
        )

    def apply(self, load_no: int) -> None:
        batch, spark = self._new, self._store.spark
        last_ids = self._last_ids()
        run_concurrently(
            spark,
            lambda: self._append("fit_runs", batch.fit_runs, last_ids),
            lambda: self._append("ideal_functions", batch.ideal_functions, last_ids),
            lambda: self._append("training_data", batch.training_data, last_ids),
            self._record_activity,
        )
        runs = self._table("fit_runs").read()
        fit_triggers = [
            batch.fit_runs,
            batch.training_data,
            runs.join(batch.ideal_functions, "catalogue_id", "left_semi"),
        ]
        runs_to_fit, loaded_runs = self._materialize(
            runs.join(_get_distinct_run_ids(*fit_triggers), "run_id", "left_semi"),
            _get_distinct_run_ids(batch.training_data, batch.test_points),
        )
        affected_runs = materialize(
            runs.join(
                _get_distinct_run_ids(runs_to_fit, loaded_runs), "run_id", "left_semi"
            )
        )
        catalogue = self._catalogues_of(affected_runs)
        changed_runs = self._fit(runs_to_fit, catalogue)
        model = Model(self._table("model").read_near(affected_runs), catalogue)
        relabelled = self._relabel(changed_runs, model)
        points = _offset_ids(
            batch.stored_form("test_results"), last_ids["test_results"]
        )
        self._table("test_results").append(assign_points(points, model, self._factor))

        log_columns = {
            "load_no": lit(load_no),
            "last_training_id": lit(
                last_ids["training_data"] + batch.training_data.count()
            ),
            "last_point_id": lit(last_ids["test_results"] + batch.test_points.count()),
        }
        self._store.table("load_log").append(
            self._totals(loaded_runs, relabelled).withColumns(log_columns)
        )

    def _table(self, name: str) -> Table:
        return self._store.table(name, partition_by_id(get_partition_column(name)))

    def _materialize(self, *dfs: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            self._store.spark, *(partial(materialize, df) for df in dfs)
        )

    def _last_ids(self) -> dict[str, int]:
        """Return each table's highest assigned id. After the first load, large tables get theirs from `load_log`."""
        log_row = (
            self._store.table("load_log")
            .read()
            .selectExpr("max(last_training_id)", "max(last_point_id)")
            .first()
        )
        logged_ids = dict(zip(("training_data", "test_results"), log_row, strict=True))
        return {
            name: logged_ids.get(name)
            or self._table(name).read().selectExpr("ifnull(max(id), 0)").first()[0]
            for name in (*logged_ids, "ideal_functions")
        }

    def _append(self, name: str, df: DataFrame, last_ids: dict[str, int]) -> None:
        if not df.isEmpty():
            new_rows = self._new.stored_form(name)
            self._table(name).append(
                _offset_ids(new_rows, last_ids[name]) if name in last_ids else new_rows
            )

    def _record_activity(self) -> None:
        updates = materialize(self._new.stored_form("run_activity"))
        self._table("run_activity").merge(
            updates, lambda existing: get_latest_activity(existing.unionByName(updates))
        )

    def _catalogues_of(self, runs: DataFrame) -> Catalogue:
        catalogue_ids = runs.select("catalogue_id").distinct()
        partition_rows = (
            self._table("ideal_functions")
            .read_near(catalogue_ids)
            .withColumnRenamed("id", "row_id")
        )
        ideal_functions = join_per_key(
            partition_rows,
            catalogue_ids,
            ["catalogue_id"],
            "left_semi",
            spread_by=["row_id"],
        )
        return Catalogue.from_sheets(ideal_functions).materialized()

    def _fit(self, runs: DataFrame, catalogue: Catalogue) -> DataFrame:
        """Fit `runs` on all their stored training data. Returns the runs whose best fit or tolerance changed."""
        if runs.isEmpty():
            return runs
        model_table = self._table("model")
        training = self._table("training_data").read_near(runs)
        fitted = materialize(
            select_best_fit(
                FitInputs(runs, training.withColumnRenamed("id", "row_id"), catalogue)
            )
        )
        compare_columns = ["run_id", "series_name", "ideal_func_no", "max_dev"]
        changed_runs = materialize(
            _get_distinct_run_ids(
                fitted.select(*compare_columns).subtract(
                    model_table.read_near(runs).select(*compare_columns)
                )
            )
        )
        model_table.upsert(fitted, ["run_id"])
        return changed_runs

    def _relabel(self, runs: DataFrame, model: Model) -> DataFrame:
        """Relabel the stored points of `runs`. Returns the `run_id` of each point whose `ideal_func_no` changed."""
        results = self._table("test_results")
        if not results.folders() or runs.isEmpty():
            return runs.select("run_id").limit(0)
        stored_points = results.read_near(runs).withColumnsRenamed(
            {"ideal_func_no": "old_func_no", "delta_y": "old_delta_y"}
        )
        relabelled = assign_points(
            filter_by_runs(stored_points, runs), model, self._factor
        )
        changed_points = materialize(
            relabelled.where(
                "NOT (ideal_func_no <=> old_func_no AND delta_y <=> old_delta_y)"
            )
        )
        results.upsert(
            changed_points.drop("old_func_no", "old_delta_y"), ["run_id", "id"]
        )
        return changed_points.where("NOT ideal_func_no <=> old_func_no").select(
            "run_id"
        )

    def _totals(self, runs: DataFrame, relabelled: DataFrame) -> DataFrame:
        """Return the current totals for `runs`. Aggregates over a union to avoid joining on a null `run_id`."""
        metrics_by_table = {
            "training_data": {"n_training_rows": "1"},
            "model": {"n_winners": "ideal_func_no"},
            "test_results": {"n_points": "1", "n_matched": "ideal_func_no"},
        }
        metric_dfs = [
            self._table(name)
            .read_near(runs)
            .selectExpr(
                "run_id", *(f"{expr} AS {alias}" for alias, expr in metrics.items())
            )
            for name, metrics in metrics_by_table.items()
        ]
        metric_dfs += [
            relabelled.selectExpr("*", "1 AS n_relabelled"),
            runs.selectExpr("*", "1 AS n_wanted"),
        ]
        combined = union_all(metric_dfs)
        totals = combined.groupBy("run_id").agg(
            *(count(name).alias(name) for name in combined.columns[1:])
        )
        return totals.where("n_wanted > 0").drop("n_wanted")


def _get_distinct_run_ids(*dfs: DataFrame) -> DataFrame:
    return union_all(df.select("run_id") for df in dfs).distinct()


def _offset_ids(df: DataFrame, last_id: int) -> DataFrame:
    return df.withColumn("id", col("id") + last_id)

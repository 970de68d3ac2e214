"""Tests that incremental loads produce the same analysis as a single full load."""

from datetime import timedelta

import pytest

from curvematch import (
    AnalysisInputs,
    AnalysisStore,
    DataLoadError,
    add_load,
    analyse_tables,
    archive_idle_runs,
    assign_points,
    fit_model,
)
from curvematch.plans import loads
from curvematch.queries.analysis import FIRST_LOAD_BEFORE, LOAD_LOG_SQL, update_analysis
from tests.awkward import START
from tests.support import assert_matches_sql, assert_rows

LABEL_COLUMNS = ["run_id", "x", "y", "delta_y", "ideal_func_no"]


@pytest.fixture(scope="module")
def whole(spark, awkward_folder):
    return AnalysisInputs.read(spark, awkward_folder)


def subset_inputs(inputs, readings="false", points="false"):
    filtered_tables = {
        "training_data": inputs.training_data.where(readings),
        "test_points": inputs.test_points.where(points),
    }
    return inputs._replace(**filtered_tables)


def assert_store_matches_inputs(inputs, store):
    model = fit_model(inputs.for_fit())
    assert_rows(store.read("model"), model.rows)
    assert_rows(
        store.read("test_results").select(LABEL_COLUMNS),
        assign_points(inputs.test_points, model).select(LABEL_COLUMNS),
    )
    for table_name, source_df in (
        ("training_data", inputs.training_data),
        ("test_results", inputs.test_points),
    ):
        assert_rows(
            store.read(table_name).select("id"),
            [(index + 1,) for index in range(source_df.count())],
        )


def test_load_log_matches_full_recompute_after_each_of_three_loads(
    spark, awkward_folder, as_if_huge
):
    cutoff = START + timedelta(seconds=100)
    log_df = update_analysis(spark, awkward_folder, cutoff)
    sql = LOAD_LOG_SQL.replace(
        str(FIRST_LOAD_BEFORE.timestamp()), str(cutoff.timestamp())
    )
    assert_matches_sql(log_df, sql, awkward_folder)
    assert (
        not log_df.where("n_relabelled > 0").isEmpty()
        and not log_df.where("run_id IS NULL").isEmpty()
    )


def test_handles_late_arriving_runs_and_catalogues(spark, whole, tmp_path):
    store = AnalysisStore(spark, str(tmp_path))
    sheets_df = whole.ideal_functions.where("catalogue_id != 2")
    add_load(
        whole._replace(
            fit_runs=whole.fit_runs.where("run_id != 1"), ideal_functions=sheets_df
        ),
        store,
        1,
    )
    add_load(subset_inputs(whole), store, 2)
    assert_store_matches_inputs(whole, store)


def test_invalid_load_writes_no_output(spark, whole, tmp_path):
    with pytest.raises(DataLoadError, match="lacks required columns: y$"):
        add_load(
            whole._replace(test_points=whole.test_points.drop("y")),
            AnalysisStore(spark, f"{tmp_path}/out"),
            1,
        )
    assert not (tmp_path / "out").exists()


def test_load_appends_to_full_analysis_without_restoring_archived_runs(
    spark, awkward_folder, whole, tmp_path
):
    store = AnalysisStore(spark, str(tmp_path / "live"))
    analyse_tables(spark, awkward_folder, store.output)
    archive_idle_runs(
        spark, store.output, str(tmp_path / "archive"), START + timedelta(days=99)
    )
    n_points = store.report().n_points + whole.test_points.where("run_id = 1").count()
    add_load(subset_inputs(whole, points="run_id = 1"), store, 1)
    assert store.read("fit_runs").isEmpty() and store.report()[2:] == (
        n_points,
        0,
        n_points,
    )
    assert store.read("test_results").select("id").distinct().count() == n_points

"""An analysis remembers its tolerance factor, and everything that labels by its model keeps to it."""

import math
from datetime import timedelta

import pytest

from curvematch import (
    AnalysisInputs,
    AnalysisStore,
    ConfigurationError,
    TableError,
    add_load,
    archive_idle_runs,
    assign_points,
    relabel,
    save_bucketed_model,
)
from curvematch.cli import main
from curvematch.operators.assignment import find_unmatched_points
from curvematch.operators.tolerance import tolerance_bands
from curvematch.queries.analysis import (
    FIRST_LOAD_BEFORE,
    TIGHTER_LABELS_SQL,
    relabel_analysis,
)
from curvematch.queries.shared import fit_model_from_folder, read_points
from curvematch.schemas import TEST_POINTS
from curvematch.streaming.batches import StreamConfig, read_parquet_stream
from curvematch.streaming.labelling import assign_stream, labels_table
from tests.awkward import START
from tests.support import assert_matches_sql, assert_rows, collect_rows

FACTOR = 0.25


@pytest.fixture(scope="module")
def store(spark, awkward_folder, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("analysis"))
    assert main(["analyse-tables", awkward_folder, output, "--factor", "3"]) == 0
    assert main(["relabel", output, str(FACTOR)]) == 0
    return AnalysisStore(spark, output)


def test_factor_is_stored_per_release(spark, store):
    assert AnalysisStore(spark, store.output, release=1).model().factor == 3
    assert_rows(store.sql("TABLE settings"), [(FACTOR,)])


def test_batch_bucketed_and_streaming_labelling_use_stored_factor(
    spark, awkward_folder, store, tmp_path
):
    points = read_points(spark, awkward_folder).select(*TEST_POINTS.names)
    default_model = fit_model_from_folder(spark, awkward_folder)
    model = store.model()
    expected = collect_rows(assign_points(points, default_model, FACTOR))
    assert find_unmatched_points(points, model).count() == store.report().n_unmatched
    assert (
        find_unmatched_points(points, default_model).count()
        < store.report().n_unmatched
    )
    assert_rows(
        tolerance_bands(model).select("threshold"),
        tolerance_bands(default_model, FACTOR).select("threshold"),
    )
    assert_rows(
        assign_points(points, save_bucketed_model(model, str(tmp_path / "buckets"))),
        expected,
    )

    points.write.parquet(str(tmp_path / "landing"))
    stream = read_parquet_stream(spark, f"{tmp_path}/landing", TEST_POINTS)
    labels = labels_table(spark, f"{tmp_path}/out")
    assign_stream(
        stream, model, labels, StreamConfig(str(tmp_path / "checkpoint"))
    ).awaitTermination()
    assert_rows(labels.read(), expected)


def test_load_after_relabelling_uses_new_factor(spark, awkward_folder):
    cutoff = START + timedelta(seconds=100)
    sql = TIGHTER_LABELS_SQL.replace(
        str(FIRST_LOAD_BEFORE.timestamp()), str(cutoff.timestamp())
    )
    assert_matches_sql(
        relabel_analysis(spark, awkward_folder, cutoff), sql, awkward_folder
    )


def test_load_and_archive_reject_mismatched_factor(
    spark, awkward_folder, store, tmp_path
):
    before = store.report()
    archive = AnalysisStore(spark, str(tmp_path))
    archive.set_factor(1.0)
    archive.publish()
    with pytest.raises(TableError, match="relabel it first"):
        add_load(AnalysisInputs.read(spark, awkward_folder), store, 1, factor=1.0)
    with pytest.raises(TableError, match="relabel it first"):
        archive_idle_runs(
            spark, store.output, archive.output, START + timedelta(days=99)
        )
    assert store.report() == before


@pytest.mark.parametrize("factor", [-1.0, math.nan, math.inf])
def test_rejects_invalid_factor(store, factor):
    with pytest.raises(ConfigurationError, match="tolerance factor"):
        relabel(store, factor)

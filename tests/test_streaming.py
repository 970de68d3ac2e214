"""Tests that streaming results match batch results despite out-of-order data and micro-batch replay."""

import os
import re
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from curvematch import assign_points, read_fit_inputs
from curvematch.operators import catalogue, ordering
from curvematch.queries.shared import fit_model_from_folder, read_points
from curvematch.schemas import TIMED_POINTS
from curvematch.sources.inputs import read_input
from curvematch.sources.tables import Table
from curvematch.streaming import labelling, monitoring
from curvematch.streaming.batches import StreamConfig, read_parquet_stream
from tests import brute_force
from tests.brute_force import grouped, read_records
from tests.support import assert_rows


@pytest.fixture
def deliver(spark, awkward_folder, tmp_path):
    """Stream a shuffled table to a job in three files, simulating a crash before the second batch commits."""

    def run_stream(table_name, schema, start_query):
        rows = pq.read_table(f"{awkward_folder}/{table_name}.parquet")
        landing = tmp_path / "landing"
        landing.mkdir()
        for parts in ([0, 1], [2]):
            for part in parts:
                pq.write_table(
                    rows.take(list(range(part, len(rows), 3))),
                    landing / f"{part}.parquet",
                )
            for commit_file in tmp_path.glob("checkpoint/commits/*1*"):
                commit_file.unlink()
            stream = read_parquet_stream(spark, str(landing), schema, files_per_batch=1)
            query = start_query(stream, StreamConfig(str(tmp_path / "checkpoint")))
            query.awaitTermination()
        assert [progress["batchId"] for progress in query.recentProgress] == [1, 2]

    return run_stream


@pytest.fixture(scope="module")
def model(spark, awkward_folder):
    return fit_model_from_folder(spark, awkward_folder)


@pytest.fixture(scope="module")
def labelled(spark, awkward_folder, model):
    return (
        assign_points(read_points(spark, awkward_folder), model).toArrow().to_pylist()
    )


def test_writes_exactly_once_with_equivalent_path_or_new_checkpoint(
    spark, tmp_path, model
):
    labels = labelling.labels_table(spark, str(tmp_path / "labels"))

    def run_and_count(landing, checkpoint):
        points = read_parquet_stream(spark, str(tmp_path / landing), TIMED_POINTS)
        labelling.assign_stream(
            points, model, labels, StreamConfig(f"{tmp_path}/{checkpoint}")
        ).awaitTermination()
        return labels.read().count()

    make_unmatched_points(spark, 0, 10).write.parquet(str(tmp_path / "first"))
    make_unmatched_points(spark, 10, 15).write.parquet(str(tmp_path / "second"))
    assert run_and_count("first", "progress") == 10
    for commit_file in tmp_path.glob("progress/commits/*0*"):
        commit_file.unlink()
    assert run_and_count("first", "./progress/") == 10
    (tmp_path / "progress").rename(tmp_path / "earlier-progress")
    assert run_and_count("second", "progress") == 15


def test_reads_new_file_with_old_modification_time(spark, tmp_path, model):
    labels = labelling.labels_table(spark, str(tmp_path / "labels"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for index, age in enumerate([timedelta(0), timedelta(days=400)]):
        file = landing / f"{index}.parquet"
        pq.write_table(
            make_unmatched_points(spark, 5 * index, 5 * index + 5).toArrow(), file
        )
        os.utime(file, (0, file.stat().st_mtime - age.total_seconds()))
        points = read_parquet_stream(spark, str(landing), TIMED_POINTS)
        labelling.assign_stream(
            points, model, labels, StreamConfig(str(tmp_path / "progress"))
        ).awaitTermination()
    assert_rows(labels.read().select("point_id"), [(index,) for index in range(10)])


def test_each_batch_reports_label_metrics(
    spark, awkward_folder, tmp_path, model, labelled
):
    read_points(spark, awkward_folder).repartition(3).write.parquet(
        str(tmp_path / "landing")
    )
    points = read_parquet_stream(
        spark, str(tmp_path / "landing"), TIMED_POINTS, files_per_batch=1
    )
    labels = labelling.labels_table(spark, str(tmp_path / "labels"))
    config = StreamConfig(str(tmp_path / "progress"))
    query = labelling.assign_stream(points, model, labels, config)
    query.awaitTermination()
    batch_metrics = [
        progress.observedMetrics[labelling.LABEL_METRICS]
        for progress in query.recentProgress
    ]
    n_unmatched = sum(row["delta_y"] is None for row in labelled)
    assert len(batch_metrics) == 3
    assert list(map(sum, zip(*batch_metrics, strict=True))) == [
        len(labelled),
        len(labelled) - n_unmatched,
        n_unmatched,
    ]


def test_skewed_run_is_distributed_across_tasks(spark, tmp_path, model, many_tasks):
    make_unmatched_points(spark, 0, 4_000).coalesce(1).write.parquet(
        str(tmp_path / "landing")
    )
    points = read_parquet_stream(spark, str(tmp_path / "landing"), TIMED_POINTS)
    labels = labelling.labels_table(spark, str(tmp_path / "labels"))
    # Broadcast the catalogue so the output files reflect how the points were partitioned for the join on run_id.
    model = replace(model, catalogue=replace(model.catalogue, join_hint="broadcast"))
    labelling.assign_stream(
        points, model, labels, StreamConfig(str(tmp_path / "progress"))
    ).awaitTermination()
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("labels/stream-*/*.parquet")
    ]
    assert sum(row_counts) == 4_000 and max(row_counts) < 1_000


def test_batch_logs_only_its_files_and_readers_ignore_uncommitted_files(
    spark, tmp_path, model
):
    make_unmatched_points(spark, 0, 13).repartitionByRange(
        13, "point_id"
    ).write.parquet(str(tmp_path / "landing"))
    points = read_parquet_stream(
        spark, str(tmp_path / "landing"), TIMED_POINTS, files_per_batch=1
    )
    labels = labelling.labels_table(spark, str(tmp_path / "labels"))
    assert labels.read().isEmpty()
    labelling.assign_stream(
        points, model, labels, StreamConfig(str(tmp_path / "progress"))
    ).awaitTermination()
    (folder,) = map(Path, labels.folders())
    first_log_size, last_log_size = (
        (folder / "_spark_metadata" / batch_id).stat().st_size
        for batch_id in ("0", "12")
    )
    assert last_log_size < 1.1 * first_log_size
    shutil.copy(next(folder.glob("*.parquet")), folder / "of-a-failed-batch.parquet")
    assert labels.read().count() == spark.read.parquet(str(folder)).count() == 13


def test_burst_detection_chunks_skewed_run_and_rewrites_only_affected_partitions(
    spark, tmp_path, model, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_CHUNK", 100)
    tables = monitoring.BurstTables(spark, str(tmp_path))
    config = StreamConfig(str(tmp_path / "progress"))
    merge_results, read_results = (
        capture_results(monkeypatch, *target)
        for target in ((monitoring, "_join_up"), (Table, "read_from"))
    )

    def ingest_and_list_folders(new_points):
        new_points.write.parquet(str(tmp_path / "landing"), mode="append")
        points = read_parquet_stream(spark, str(tmp_path / "landing"), TIMED_POINTS)
        monitoring.stream_unmatched_bursts(
            points, model, tables, config, min_points=3
        ).awaitTermination()
        return set(tables.bursts.folders())

    day_partitions = ingest_and_list_folders(make_unmatched_points(spark, 0, 2_000))
    plan = merge_results[0]._jdf.queryExecution().analyzed().toString()
    assert len(day_partitions) == 3 and re.search(
        r"windowspecdefinition\(run_id#\w+, _chunk#\w+, started_at", plan
    )
    late_point, midnight_point = (
        make_unmatched_points(spark, 0, 1).withColumn(
            "received_at", timestamp_seconds(lit(seconds))
        )
        for seconds in (190_050, 86_350)
    )
    assert len(ingest_and_list_folders(late_point) & day_partitions) == 2
    assert {Path(file).parent.name for file in read_results[-1].inputFiles()} == {
        "_part=2"
    }
    ingest_and_list_folders(midnight_point)
    alerts = (
        Table(spark, tables.alerts.location)
        .read()
        .selectExpr("int(started_at)", "int(ended_at)", "n_points")
    )
    assert_rows(alerts, [(86_300, 86_400, 3), (190_000, 190_100, 3)])
    assert tables.bursts.read().count() == 1_998


def test_batch_upserts_only_changed_counts_and_removes_stale_files(
    spark, tmp_path, model
):
    counts = monitoring.hourly_counts_table(spark, str(tmp_path / "counts"))
    config = StreamConfig(str(tmp_path / "job"))

    def ingest_and_get_state(new_points):
        new_points.write.parquet(str(tmp_path / "landing"), mode="append")
        points = read_parquet_stream(spark, str(tmp_path / "landing"), TIMED_POINTS)
        query = monitoring.stream_match_counts(points, model, counts, config)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    assert (
        ingest_and_get_state(make_unmatched_points(spark, 0, 2_000)).numRowsUpdated
        == 56
    )
    day_partitions = set(counts.folders())
    for _ in range(2):
        state = ingest_and_get_state(make_unmatched_points(spark, 0, 1))
    assert (state.numRowsTotal, state.numRowsUpdated) == (
        56,
        1,
    ) and "rocksdbGetCount" in state.customMetrics
    assert (
        len(day_partitions & set(counts.folders())) == 2
        and len(list(tmp_path.glob("counts/data/*/_part=*"))) == 4
    )
    assert (
        Table(spark, counts.location)
        .read()
        .where("int(hour_start) = 0")
        .first()
        .n_points
        == 38
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_model_preparation_is_idempotent(model):
    prepared = model.prepared()
    assert prepared.prepared() is prepared


def test_burst_sessionization_uses_single_window(spark):
    boundary_exprs = [
        f"timestamp_seconds(60 * id + id DIV 3) AS {name}"
        for name in ("started_at", "ended_at")
    ]
    intervals = spark.range(6).selectExpr(
        "1L AS run_id", *boundary_exprs, "1L AS n_points"
    )
    bursts = monitoring._join_up(intervals.limit(0), intervals)
    assert_rows(
        bursts.selectExpr("int(started_at)", "int(ended_at)", "n_points"),
        [(0, 120, 3), (181, 301, 3)],
    )
    assert (
        bursts._jdf.queryExecution().analyzed().toString().count("windowspecdefinition")
        == 1
    )


def capture_results(monkeypatch, target, name):
    """Patch a function to record its return values, and return the list they are appended to."""
    results, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


def make_unmatched_points(spark, start, end):
    """Create unmatched points for run 1, spaced 100 seconds apart."""
    timestamp_exprs = [
        f"timestamp_seconds(100 * id) AS {name}"
        for name in ("measured_at", "received_at")
    ]
    return spark.range(start, end).selectExpr(
        "id AS point_id", "1L AS run_id", "0D AS x", "id + 1e6 AS y", *timestamp_exprs
    )


def test_stream_upsert_results(spark, tmp_path, deliver, model, labelled):
    table = labelling.measurements_table(spark, str(tmp_path / "results"))
    deliver(
        "test_points",
        TIMED_POINTS,
        lambda points, config: labelling.stream_upsert_results(
            points, model, table, config
        ),
    )
    expected = [
        (
            min(row["point_id"] for row in rows),
            *key,
            len(rows),
            max(row["received_at"] for row in rows),
        )
        for key, rows in grouped(
            labelled, "run_id", "x", "y", "measured_at", "delta_y", "ideal_func_no"
        ).items()
    ]
    assert len(expected) < len(labelled)
    assert_rows(Table(spark, table.location).read(), expected)


def test_stream_match_counts(spark, tmp_path, deliver, model, labelled):
    table = monitoring.hourly_counts_table(spark, str(tmp_path / "counts"))
    deliver(
        "test_points",
        TIMED_POINTS,
        lambda points, config: monitoring.stream_match_counts(
            points, model, table, config
        ),
    )
    rows_with_hour = [
        row | {"hour": row["measured_at"].replace(minute=0, second=0)}
        for row in labelled
        if row["measured_at"]
    ]
    expected = []
    for key, rows in grouped(rows_with_hour, "run_id", "hour").items():
        n_matched = sum(row["delta_y"] is not None for row in rows)
        n_late = sum(
            row["received_at"] - row["measured_at"] > timedelta(hours=1) for row in rows
        )
        expected.append((*key, len(rows), n_matched, len(rows) - n_matched, n_late))
    assert_rows(table.read(), expected)


def test_stream_unmatched_bursts(
    spark, awkward_folder, tmp_path, deliver, model, labelled
):
    tables = monitoring.BurstTables(spark, str(tmp_path / "bursts"))
    deliver(
        "test_points",
        TIMED_POINTS,
        lambda points, config: monitoring.stream_unmatched_bursts(
            points, model, tables, config
        ),
    )
    expected = []
    for run in read_records(awkward_folder, "fit_runs"):
        bursts = []
        for received_at in sorted(
            row["received_at"]
            for row in grouped(labelled, "run_id", "delta_y")[run["run_id"], None]
        ):
            if not bursts or received_at - bursts[-1][-1] > timedelta(seconds=60):
                bursts.append([])
            bursts[-1].append(received_at)
        expected += [
            (run["run_id"], burst[0], burst[-1], len(burst))
            for burst in bursts
            if len(burst) >= 10
        ]
    assert expected
    assert_rows(tables.alerts.read(), expected)


def assert_candidates_not_reshuffled(query):
    query.awaitTermination()
    plan = query._jsq.explainInternal(False).partition("Initial Plan")[0]
    explode_to_join_plan, _, join_subtree = plan.partition("posexplode(curves")[
        2
    ].partition("SortMergeJoin")
    assert (
        "Exchange" not in explode_to_join_plan
        and join_subtree.count("Exchange hashpartitioning") == 1
    )


def test_assign_stream_live_model(spark, awkward_folder, tmp_path, deliver, as_if_huge):
    corrections = read_input(spark, awkward_folder, "training_corrections")
    versions = labelling.store_model_versions(
        read_fit_inputs(spark, awkward_folder), corrections, str(tmp_path / "versions")
    )
    table = labelling.live_labels_table(spark, str(tmp_path / "labels"))
    deliver(
        "test_points",
        TIMED_POINTS,
        lambda points, config: labelling.assign_stream_live_model(
            points, versions, table, config
        ),
    )

    runs = {run.run_id: run for run in brute_force.read_runs(awkward_folder)}
    changes = sorted(
        read_records(awkward_folder, "training_corrections"),
        key=lambda row: (row["issued_at"], row["correction_id"]),
    )
    changes = grouped(
        (change for change in changes if change["x"] is not None), "run_id"
    )
    fits_by_version, expected = {}, []
    for point in read_records(awkward_folder, "test_points"):
        issued_changes = [
            change
            for change in changes[point["run_id"],]
            if change["issued_at"] <= point["received_at"]
        ]
        version, run = (
            point["run_id"],
            issued_changes[-1]["issued_at"] if issued_changes else None,
        ), runs.get(point["run_id"])
        if version not in fits_by_version:
            fits_by_version[version] = (
                fit_after_corrections(run, issued_changes) if run else {}
            )
        matched_series, distance = brute_force.label_point(
            (point["x"], point["y"]), fits_by_version[version], run and run.curves
        )
        label = (
            (round(distance * 1e6) / 1e6, fits_by_version[version][matched_series].name)
            if matched_series
            else (None, None)
        )
        expected.append((point["point_id"], *version, *label))
    assert_rows(table.read(), expected)


def fit_after_corrections(run, changes):
    latest_by_x = {change["x"]: change for change in changes}
    upserts = [change for change in latest_by_x.values() if not change["withdrawn"]]
    return {
        name: brute_force.select(
            [r for r in readings if r[0] not in latest_by_x]
            + [(row["x"], row[name]) for row in upserts],
            run.curves,
        )
        for name, readings in run.series.items()
    }

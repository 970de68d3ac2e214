"""Tests that queries with no SQL equivalent match a brute-force reference or meet their documented bounds."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import numpy as np
import pytest

from curvematch.queries import studies, uploads
from tests import brute_force
from tests.brute_force import (
    grouped,
    is_finite,
    label_point,
    read_runs,
    read_records,
    select,
    build_curve,
)
from tests.limits import tiny_limits
from tests.support import assert_rows, data_folder, collect_rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, awkward_folder):
    return data_folder("sf0.01") if request.param == "sample" else awkward_folder


@pytest.fixture(scope="module")
def started(request, spark, folder, awkward_folder):
    """Run the selected tests' queries concurrently, since each uses only one core on data this small."""
    tests = [item for item in request.session.items if item.module is request.module]
    queries = dict.fromkeys(item.callspec.params["query"] for item in tests)
    with (
        tiny_limits(spark) if folder == awkward_folder else nullcontext()
    ), ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, folder).toArrow(), query
            )
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(started, query):
    return started[query].result()


def with_query_answer(query):
    """Parametrize a test so that its `answer` fixture returns this query's result."""
    return pytest.mark.parametrize("query", [query])


def finite_study_series(folder):
    samples = [
        row
        for row in read_records(folder, "study_series")
        if is_finite(row["x"], row["y"])
    ]
    return grouped(samples, "study_id", "series_id")


@with_query_answer(studies.approx_best_fit)
def test_approx_best_fit_is_near_optimal_for_every_covered_series(answer, folder):
    candidates = grouped(
        read_records(folder, "study_candidates"), "study_id", "candidate_id"
    )
    curves = {
        key: build_curve(rows, "y", "sample_id") for key, rows in candidates.items()
    }
    result = {row[:2]: row[2:] for row in collect_rows(answer)}
    for series_key, samples in finite_study_series(folder).items():
        errors = {
            key: sum((sample["y"] - curve[sample["x"]]) ** 2 for sample in samples)
            for key, curve in curves.items()
            if all(is_finite(curve.get(sample["x"])) for sample in samples)
        }
        if errors:
            n_samples, study_id, candidate_id, sse = result.pop(series_key)
            assert (n_samples, sse) == (
                len(samples),
                pytest.approx(errors[study_id, candidate_id]),
            )
            assert sse <= 1.1 * min(errors.values()) + 1e-9
    assert not result


@with_query_answer(studies.prune_catalogue)
def test_prune_catalogue_matches_greedy_set_cover(answer, folder):
    samples = sorted(
        read_records(folder, "study_candidates"), key=lambda row: -row["sample_id"]
    )
    by_candidate = grouped(
        (row for row in samples if row["x"] is not None), "study_id", "candidate_id"
    )
    curves = {
        key: {row["x"]: row["y"] for row in rows} for key, rows in by_candidate.items()
    }

    def score_candidates(study_id, readings):
        points = [(row["x"], row["y"]) for row in readings]
        fits = {
            candidate_id: select(points, {"only": curve})
            for (curve_study_id, candidate_id), curve in curves.items()
            if curve_study_id == study_id
        }
        return {candidate_id: fit.sse for candidate_id, fit in fits.items() if fit.name}

    expected = []
    for (study_id,), readings in grouped(
        read_records(folder, "study_series"), "study_id"
    ).items():
        series_errors = [
            errors
            for rows in grouped(readings, "series_id").values()
            if (errors := score_candidates(study_id, rows))
        ]
        uncovered = [
            {
                candidate_id
                for candidate_id in errors
                if errors[candidate_id] <= 2 * min(errors.values())
            }
            for errors in series_errors
        ]
        selected = {}
        while uncovered:
            gains = Counter(
                candidate_id
                for covering_ids in uncovered
                for candidate_id in covering_ids
            )
            selected_id = min(
                gains, key=lambda candidate_id: (-gains[candidate_id], candidate_id)
            )
            selected[selected_id], uncovered = gains[selected_id], [
                covering_ids
                for covering_ids in uncovered
                if selected_id not in covering_ids
            ]
        refits = [
            min(
                (errors[selected_id], selected_id)
                for selected_id in selected
                if selected_id in errors
            )
            for errors in series_errors
        ]
        for rank, (selected_id, n_covered) in enumerate(selected.items(), 1):
            assigned_errors = [sse for sse, best_id in refits if best_id == selected_id]
            expected.append(
                (
                    study_id,
                    selected_id,
                    rank,
                    n_covered,
                    len(assigned_errors),
                    sum(assigned_errors),
                )
            )
    assert_rows(answer, expected)


@with_query_answer(studies.learn_candidate_curves)
def test_learned_clusters_converge_and_halve_sse(answer, folder):
    series = finite_study_series(folder)
    result = {row[:2]: row[2:] for row in collect_rows(answer)}
    assert result.keys() == series.keys()
    samples = [
        sample | {"cluster": result[key][1]} for key in series for sample in series[key]
    ]

    def compute_mean_curves(*group_columns):
        return {
            group: {
                x: np.mean([row["y"] for row in rows])
                for (x,), rows in grouped(members, "x").items()
            }
            for group, members in grouped(samples, *group_columns).items()
        }

    def compute_sse(rows, curve):
        return sum((row["y"] - curve.get(row["x"], math.inf)) ** 2 for row in rows)

    centroids = compute_mean_curves("study_id", "cluster")
    study_means = compute_mean_curves("study_id")
    n_unconverged = 0
    assert all(
        cluster_id == 1 or cluster_id <= 8 and (study_id, cluster_id - 1) in centroids
        for study_id, cluster_id in centroids
    )
    for (study_id, series_id), (n_samples, cluster_id, sse) in result.items():
        rows = series[study_id, series_id]
        assert (n_samples, sse) == (
            len(rows),
            pytest.approx(compute_sse(rows, centroids[study_id, cluster_id]), abs=1e-6),
        )
        n_unconverged += (
            min(
                compute_sse(rows, curve)
                for key, curve in centroids.items()
                if key[0] == study_id
            )
            < 0.99 * sse - 1e-9
        )
    assert n_unconverged <= 0.05 * len(result)
    assert (
        sum(row[2] for row in result.values())
        <= sum(compute_sse(rows, study_means[key[:1]]) for key, rows in series.items())
        / 2
    )


@with_query_answer(uploads.validate_csv_files)
def test_validate_csv_files(answer, folder):
    expected = []
    for file in brute_force.read_csv_files(folder):
        missing_columns = [
            name
            for name in brute_force.REQUIRED_COLUMNS.get(file.upload["kind"], ())
            if name not in file.header
        ]
        stats = (
            file.n_rows,
            len(file.header),
            len(file.extra),
            len(missing_columns),
            ",".join(missing_columns),
        )
        expected.append(
            (file.upload["file_id"], file.upload["kind"], file.status, *stats)
        )
    assert_rows(answer, expected)


@with_query_answer(uploads.csv_scan)
def test_csv_scan(answer, folder):
    expected = [
        (file.upload["file_id"], row_no, name, row["x"], row[name])
        for file in brute_force.read_csv_files(folder)
        if file.status == "ok"
        for row_no, row in enumerate(file.rows, 1)
        for name in row.keys() - {"x"}
    ]
    assert_rows(answer, expected)


@with_query_answer(uploads.csv_bad_lines)
def test_csv_bad_lines(answer, folder):
    invalid_files = [
        file
        for file in brute_force.read_csv_files(folder)
        if file.status in ("ragged", "not_numeric", "repeated_x")
    ]
    expected = [
        (file.upload["file_id"], *error)
        for file in invalid_files
        for error in file.faults
    ]
    assert_rows(answer, expected)


@with_query_answer(uploads.store_csv_inputs)
def test_store_csv_inputs(answer, folder):
    expected = []
    files = [
        file.upload | {"file": file} for file in brute_force.read_csv_files(folder)
    ]
    for (submission_id, kind), entries in grouped(
        files, "submission_id", "kind"
    ).items():
        if kind not in ("train", "ideal"):
            continue
        valid_files = [entry["file"] for entry in entries if entry["file"].is_storable]
        file_id, rows = (
            (valid_files[-1].upload["file_id"], valid_files[-1].rows)
            if valid_files
            else (None, [])
        )
        n_missing = sum(
            value is None for row in rows for name, value in row.items() if name != "x"
        )
        stats = (
            len(entries) - len(valid_files),
            len(rows),
            len(rows) or None,
            rows[0]["x"] if rows else None,
            n_missing,
        )
        expected.append(
            (
                submission_id,
                "training_data" if kind == "train" else "ideal_functions",
                file_id,
                *stats,
            )
        )
    assert_rows(answer, expected)


@with_query_answer(uploads.analysis_from_csv)
def test_analysis_from_csv(answer, folder):
    expected = brute_force.analyse_submissions(brute_force.read_csv_files(folder))
    assert any(row[-1] for row in expected)
    assert_rows(answer, expected)

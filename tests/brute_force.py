"""Brute-force reference implementation in plain Python, for expected results that SQL cannot express."""

import csv
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow.parquet as pq

# Duplicated here rather than imported, so the tests catch mistakes in the library's own constants.
SERIES = ("y1", "y2", "y3", "y4")
CANDIDATES = tuple(f"y{i + 1}" for i in range(50))
REQUIRED_COLUMNS = {
    "train": ("x", *SERIES),
    "ideal": ("x", *CANDIDATES),
    "test": ("x", "y"),
}
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    *(
        sign + token
        for token in ("NaN", "nan", "1.#IND", "1.#QNAN")
        for sign in ("", "-")
    ),
)

Curve = dict[float, float | None]
Reading = tuple[float | None, float | None]


class Fit(NamedTuple):
    name: str | None = None
    sse: float | None = None
    max_dev: float | None = None
    n_overlap: int = 0


class Run(NamedTuple):
    run_id: int
    series: dict[str, list[Reading]]
    curves: dict[str, Curve]
    points: list[Reading]


class CsvFile(NamedTuple):
    upload: dict
    status: str
    header: list[str]
    rows: list[dict[str, float | None]]
    faults: list[tuple]
    n_rows: int

    @property
    def extra(self) -> list[str]:
        return [
            name
            for name in self.header
            if name not in REQUIRED_COLUMNS.get(self.upload["kind"], ())
        ]

    @property
    def is_storable(self) -> bool:
        return self.status == "ok" and not self.extra


def read_records(folder: str, table: str) -> list[dict]:
    """Read a table's rows, converting NaN to None."""
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return [
        {name: None if value != value else value for name, value in row.items()}
        for row in rows
    ]


def grouped(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in keys)].append(row)
    return groups


def is_finite(*values: float | None) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def build_curve(rows: list[dict], value_col: str, order_col: str) -> Curve:
    return {
        row["x"]: row[value_col]
        for row in sorted(rows, key=lambda row: -row[order_col])
        if row["x"] is not None
    }


def read_runs(folder: str) -> list[Run]:
    training, points = (
        grouped(read_records(folder, table), "run_id")
        for table in ("training_data", "test_points")
    )
    catalogues = grouped(read_records(folder, "ideal_functions"), "catalogue_id")
    return [
        Run(
            run["run_id"],
            {
                name: [(row["x"], row[name]) for row in training[run["run_id"],]]
                for name in SERIES
            },
            {
                name: build_curve(catalogues[run["catalogue_id"],], name, "row_id")
                for name in CANDIDATES
            },
            [(point["x"], point["y"]) for point in points[run["run_id"],]],
        )
        for run in read_records(folder, "fit_runs")
    ]


def deviation(reading: Reading, curve: Curve) -> float | None:
    x, y = reading
    if y is None or curve.get(x) is None or math.isnan(y - curve[x]):
        return None
    return abs(y - curve[x])


def select(readings: Sequence[Reading], curves: dict[str, Curve]) -> Fit:
    fits = []
    for name, curve in curves.items():
        deviations = [
            dev
            for reading in readings
            if (dev := deviation(reading, curve)) is not None
        ]
        if deviations and max(deviations) < math.inf:
            fits.append(
                Fit(
                    name,
                    math.fsum(dev * dev for dev in deviations),
                    max(deviations),
                    len(deviations),
                )
            )
    return min(fits, key=lambda fit: fit.sse, default=Fit())


def label_point(
    point: Reading, fits: dict[str, Fit], curves: dict[str, Curve]
) -> tuple[str | None, float | None]:
    """Return the series a point is assigned to and the distance to its fitted curve."""
    distances = {
        series: deviation(point, curves[fit.name])
        for series, fit in fits.items()
        if fit.name
    }
    accepted = [
        pair
        for pair in distances.items()
        if pair[1] is not None and pair[1] <= fits[pair[0]].max_dev * 2**0.5
    ]
    return min(accepted, key=lambda pair: pair[1], default=(None, None))


def read_csv_files(folder: str) -> list[CsvFile]:
    """Read and parse all uploads, oldest first."""
    return [
        parse_csv(upload)
        for upload in sorted(read_records(folder, "csv_uploads"), key=_arrival_sort_key)
    ]


def parse_csv(upload: dict) -> CsvFile:
    required = REQUIRED_COLUMNS.get(upload["kind"], ())
    lines = [
        line
        for line in re.split("\r?\n", (upload["content"] or "").removeprefix("\ufeff"))
        if line
    ]
    header, header_has_unclosed_quote = (
        _split_csv_line(lines[0]) if lines else ([], False)
    )
    rows, errors, seen_xs = [], [], set()
    for row_no, line in enumerate(lines[1:], 1):
        cells, has_unclosed_quote = _split_csv_line(line)
        raw_values = {
            name: cell.strip(" ")
            for name, cell in zip(header, cells, strict=False)
            if name in required
        }
        invalid_cols = [
            name for name, text in raw_values.items() if not _is_valid_cell(text)
        ]
        if has_unclosed_quote or len(cells) != len(header):
            errors.append((row_no, "ragged", None, line))
        elif invalid_cols:
            errors.append((row_no, "not_numeric", invalid_cols[0], line))
        else:
            rows.append(
                {
                    name: None if text in MISSING_TOKENS else float(text)
                    for name, text in raw_values.items()
                }
            )
            x = rows[-1].get("x")
            if upload["kind"] != "test" and x is not None and x in seen_xs:
                errors.append((row_no, "repeated_x", "x", line))
            seen_xs.add(x)
    reasons = {error[1] for error in errors}
    checks = {
        "missing_file": upload["content"] is None,
        "empty": len(lines) < 2,
        "repeated_header": len(set(header)) < len(header),
        "missing_columns": not set(required) <= set(header),
        "ragged": header_has_unclosed_quote or "ragged" in reasons,
        "not_numeric": "not_numeric" in reasons,
        "repeated_x": "repeated_x" in reasons,
    }
    status = next((name for name, failed in checks.items() if failed), "ok")
    return CsvFile(upload, status, header, rows, errors, len(lines[1:]))


def latest_by_submission(files: list[CsvFile]) -> dict[int, dict[str, CsvFile]]:
    latest = defaultdict(dict)
    for file in files:
        if file.upload["kind"] in REQUIRED_COLUMNS:
            latest[file.upload["submission_id"]][file.upload["kind"]] = file
    return latest


def analyse_submissions(files: list[CsvFile]) -> list[tuple]:
    results = []
    for submission_id, latest in latest_by_submission(files).items():
        if len(latest) < 3 or not all(file.is_storable for file in latest.values()):
            continue
        train, ideal = latest["train"], latest["ideal"]
        rows_with_x = [row for row in ideal.rows if row["x"] is not None]
        curves = {
            name: {row["x"]: row[name] for row in rows_with_x}
            for name in ideal.header
            if name != "x"
        }
        series = {
            name: [(row["x"], row[name]) for row in train.rows]
            for name in train.header
            if name != "x"
        }
        fits = {name: select(readings, curves) for name, readings in series.items()}
        for row_no, row in enumerate(latest["test"].rows, 1):
            matched_series, distance = label_point((row["x"], row["y"]), fits, curves)
            outcome = (
                (round(distance * 1e6) / 1e6, fits[matched_series].name)
                if matched_series
                else (None, None)
            )
            results.append((submission_id, row_no, row["x"], row["y"], *outcome))
    return results


def get_submission_statuses(files: list[CsvFile]) -> list[tuple]:
    results, statuses = analyse_submissions(files), []
    for submission_id, latest in latest_by_submission(files).items():
        blockers = [
            ("waiting", kind) for kind in REQUIRED_COLUMNS if kind not in latest
        ]
        blockers = blockers or [
            ("rejected", kind)
            for kind in REQUIRED_COLUMNS
            if not latest[kind].is_storable
        ]
        labels = [row[-1] for row in results if row[0] == submission_id]
        outcome = (
            (*blockers[0], None, None)
            if blockers
            else ("done", None, len(labels), sum(map(bool, labels)))
        )
        statuses.append((submission_id, *outcome))
    return statuses


def _arrival_sort_key(upload: dict) -> tuple:
    return upload["received_at"], upload["file_id"]


def _split_csv_line(line: str) -> tuple[list[str], bool]:
    """Return a line's cells and whether it has an unclosed quote, in which case appending a cell leaves the count unchanged."""
    cells, extended_cells = (
        next(csv.reader([line.replace("\r", "?") + suffix]))
        for suffix in ("", ",another")
    )
    return cells, len(extended_cells) == len(cells)


def _is_valid_cell(text: str) -> bool:
    number_pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)"
    return text in MISSING_TOKENS or bool(
        re.fullmatch(number_pattern, text, re.ASCII | re.IGNORECASE)
    )

"""A small data folder, made up for the tests, in which everything that may go wrong does so often.

Values are multiples of 1/64, so sums of squares are exact and ties really occur.
"""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curvematch.schemas import (
    CANDIDATE_COLUMNS,
    INPUT_SCHEMAS,
    SERIES_COLUMNS,
    TIMED_POINTS,
    TIMESTAMP,
    TRAINING_DATA,
    schema,
)

START = datetime(2025, 3, 3, 22, 30, tzinfo=UTC)
GRID = [-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0, 4.5]
SPECIAL_VALUES = [None, math.nan, math.inf, -math.inf, -0.0]
LARGE_ID = 2**62 + 1

# Run 6 has no readings and run 7 has no points. Catalogue 3 has a single row with a null x, and 9 has no rows.
RUNS = {1: 1, 2: 1, 3: 2, 4: None, 5: 9, 6: 1, 7: 2, 8: 3, -5: 2, LARGE_ID: 1}


def write_edge_case_tables(folder: Path, seed: int = 0, empty: bool = False) -> None:
    rng = Random(seed)
    tables = (
        _generate_run_tables(rng)
        | _generate_study_tables(rng)
        | {"csv_uploads": _generate_uploads(rng)}
    )
    schemas = INPUT_SCHEMAS | {
        "fit_runs": StructType(
            [*INPUT_SCHEMAS["fit_runs"], *schema(opened_at=TIMESTAMP)]
        ),
        "test_points": TIMED_POINTS,
        "training_data": StructType([*TRAINING_DATA, *schema(received_at=TIMESTAMP)]),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        records = (
            []
            if empty
            else [dict(zip(schemas[name].names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schemas[name])),
            folder / f"{name}.parquet",
        )


def _evaluate_curve(curve_id: int, x: float | None) -> float:
    """Evaluate a synthetic curve at `x`. Curves whose ids differ by 35 are identical, and many others intersect."""
    x = x if x is not None and math.isfinite(x) else 0.0
    return round(((curve_id % 5 - 2) * x + (curve_id % 7) / 2) * 64) / 64


def _maybe_corrupt(
    rng: Random, value: float | None, corruption_rate: float = 0.05
) -> float | None:
    return rng.choice(SPECIAL_VALUES) if rng.random() < corruption_rate else value


def _random_position(rng: Random) -> float | None:
    off_grid = [0.25, 1.5, 1e-14, 2.0000005, 99.0, -7.0]
    return _maybe_corrupt(
        rng, rng.choice(off_grid if rng.random() < 0.12 else GRID), 0.08
    )


def _random_reading(
    rng: Random, curve_id: int, x: float | None, corruption_rate: float = 0.03
) -> float | None:
    spike = 6 if rng.random() < 0.04 else 0
    return _maybe_corrupt(
        rng,
        _evaluate_curve(curve_id, x) + rng.randint(-2, 2) / 8 + spike,
        corruption_rate,
    )


def _random_timestamp(rng: Random) -> datetime:
    return START + timedelta(
        days=rng.choice([0, 0, 0, 0, 1, 7, 8, 9]), seconds=30 * rng.randint(0, 12)
    )


def _with_random_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    return [
        (row_id, *row)
        for row_id, row in zip(
            rng.sample(range(-9999, 9999), len(rows)), rows, strict=True
        )
    ]


def _generate_run_tables(rng: Random) -> dict[str, list[tuple]]:
    catalogue_rows = [(3, None, *[1.0] * len(CANDIDATE_COLUMNS))]
    for catalogue_id in (1, 2):
        for x in [*GRID, -0.0, 2.0, None, math.nan, math.inf]:
            catalogue_rows.append(
                (
                    catalogue_id,
                    x,
                    *(
                        _maybe_corrupt(rng, _evaluate_curve(curve_id, x))
                        for curve_id in range(len(CANDIDATE_COLUMNS))
                    ),
                )
            )

    true_curves = {
        run_id: rng.choices(range(12), k=len(SERIES_COLUMNS))
        for run_id in [*RUNS, 77, None]
    }
    training, corrections, points = [], [], []
    for run_id in rng.choices([1, 1, 1, 2, 3, 4, 5, 7, 8, -5, LARGE_ID, 77], k=260):
        x = _random_position(rng)
        training.append(
            (
                run_id,
                x,
                *(
                    _random_reading(rng, curve_id, x, 0.015)
                    for curve_id in true_curves[run_id]
                ),
                _random_timestamp(rng),
            )
        )
    for run_id in rng.choices([1, 1, 3, 6, 4, 77, LARGE_ID], k=60):
        x = _random_position(rng)
        values = [
            _random_reading(rng, curve_id + rng.choice([0, 0, 7]), x)
            for curve_id in true_curves[run_id]
        ]
        corrections.append(
            (run_id, x, *values, rng.random() < 0.3, _random_timestamp(rng))
        )
    for run_id in rng.choices(
        [1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 8, -5, LARGE_ID, 77, None], k=900
    ):
        x, measured_at = _random_position(rng), _random_timestamp(rng)
        y = _random_reading(rng, rng.choice([*true_curves[run_id], 20, 31]), x, 0.08)
        received_at = measured_at + timedelta(
            seconds=rng.choice([0, 0, 0, 60, -30, 3600, 3601, 200_000])
        )
        points.append(
            (run_id, x, y, None if rng.random() < 0.04 else measured_at, received_at)
        )
    points += [
        (*point[:4], _random_timestamp(rng)) for point in rng.choices(points, k=60)
    ]
    corrections = _with_random_ids(rng, corrections)
    return {
        "fit_runs": [(*run, START) for run in RUNS.items()],
        "ideal_functions": _with_random_ids(rng, catalogue_rows),
        "training_data": _with_random_ids(rng, training),
        "training_corrections": corrections + rng.sample(corrections, 8),
        "test_points": _with_random_ids(rng, points),
    }


def _generate_study_tables(rng: Random) -> dict[str, list[tuple]]:
    def sample_positions() -> list[float | None]:
        grid_xs = GRID if rng.random() < 0.8 else rng.sample(GRID, rng.randint(1, 9))
        return grid_xs + [
            _random_position(rng) for _ in range(rng.choice([0, 0, 0, 0, 1, 12]))
        ]

    candidates, series, points = [], [], []
    for study_id, n_candidates, n_series in [
        (1, 70, 30),
        (2, 9, 8),
        (LARGE_ID, 4, 3),
        (4, 0, 2),
        (5, 3, 0),
    ]:
        for candidate_id in rng.sample(range(-20, 80), n_candidates):
            # Using few shapes and small offsets produces exact duplicates and chains of near-duplicates.
            curve_id, offset, edition = (
                rng.randint(0, 7),
                rng.randint(0, 5) / 32,
                rng.randint(1, 4),
            )
            for x in sample_positions():
                y = _maybe_corrupt(rng, _evaluate_curve(curve_id, x) + offset, 0.025)
                candidates.append(
                    (study_id, candidate_id, edition + (rng.random() < 0.1), x, y)
                )
        for series_id in range(n_series):
            curve_id = rng.randint(0, 9)
            series += [
                (series_id, study_id, x, _random_reading(rng, curve_id, x))
                for x in sample_positions()
            ]
    series += [
        (90, 1, None, 1.0),
        (91, 1, 123.0, 1.0),
        *((92, 1, x, _evaluate_curve(3, x)) for x in GRID),
    ]
    for study_id in rng.choices([1, 1, 1, 2, LARGE_ID, 4, 5, 6, None], k=400):
        x = _random_position(rng)
        points.append((study_id, x, _random_reading(rng, rng.randint(0, 9), x, 0.08)))
    points = _with_random_ids(rng, points)
    return {
        "study_candidates": _with_random_ids(rng, candidates),
        "study_series": series + rng.sample(series, 15),
        "study_points": points + rng.choices(points, k=20),
        "series_labels": [
            (series_id, rng.choice(["line", "Line", "vee", None]))
            for series_id in range(25)
        ],
    }


def _generate_uploads(rng: Random) -> list[tuple]:
    """CSV text made up for the tests, a good share of it damaged on purpose."""
    columns = {
        "train": SERIES_COLUMNS,
        "ideal": CANDIDATE_COLUMNS,
        "test": ("y",),
        "notes": ("remark",),
    }
    files = []
    for submission_id in range(24):
        for kind in [
            *rng.sample(list(columns)[:3], rng.choice([2, 3, 3, 3, 3])),
            rng.choice(list(columns)),
        ]:
            header = rng.sample(["x", *columns[kind]], len(columns[kind]) + 1)
            xs = rng.choices([*GRID, 0.25], k=15) if kind == "test" else GRID
            rows = [
                [
                    str(x) if name == "x" else _random_cell(rng, kind, name, x)
                    for name in header
                ]
                for x in xs
            ]
            files.append(
                (
                    submission_id,
                    kind,
                    _random_timestamp(rng),
                    _render_csv(rng, [header, *rows]),
                )
            )
    return _with_random_ids(rng, files)


def _random_cell(rng: Random, kind: str, column: str, x: float) -> str:
    if rng.random() < 0.03:
        return rng.choice(
            [
                "",
                "NA",
                "#N/A N/A",
                "-1.#IND",
                "nan",
                "+INF",
                "-Infinity",
                "1e999",
                ".5",
                "5.",
                "-0",
            ]
        )
    curve_id = int(column[1:]) if column[1:].isdigit() else rng.randint(1, 5)
    return str(
        _evaluate_curve(curve_id, x)
        + (0 if kind == "ideal" else rng.randint(-2, 2) / 4)
    )


def _render_csv(rng: Random, rows: list[list[str]]) -> str | None:
    corruption = rng.choice(
        [
            *[None] * 30,
            "lost",
            "blank",
            "header",
            "drop",
            "add",
            "twice",
            "ragged",
            "text",
            "x",
        ]
    )
    if corruption in ("lost", "blank"):
        return None if corruption == "lost" else rng.choice(["", "\ufeff", "\n\r\n"])
    if corruption == "header":
        rows = rows[:1]
    elif corruption == "drop":
        rows = [row[1:] for row in rows]
    elif corruption in ("add", "twice"):
        rows = [
            [*rows[0], "note" if corruption == "add" else rows[0][0]],
            *([*row, 'a, "b"'] for row in rows[1:]),
        ]
    if corruption in ("ragged", "text", "x"):
        rows += [rows[2].copy(), rows[3].copy()]
    if corruption in ("ragged", "text"):
        for row in rng.sample(rows[1:], 3):
            row[rng.randrange(len(row))] = rng.choice(
                ["abc", "1f", "0x10", "1 2", "\t1", "\u0661", "NAN", "1e", "1\r2"]
            )

    padding = rng.choice(["", "", " "])
    quote_all = rng.random() < 0.3
    rows = [
        rows[0],
        *([f"{padding}{cell}{padding}" for cell in row] for row in rows[1:]),
    ]
    lines = [
        ",".join(_quote(cell) if quote_all or '"' in cell else cell for cell in row)
        for row in rows
    ]
    if corruption == "ragged":
        lines += [lines[1] + ",7", '"' + lines[1].replace('"', ""), " "]
    lines.insert(rng.randint(0, len(lines)), "")
    return rng.choice(["", "", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)


def _quote(cell: str) -> str:
    return '"' + cell.replace('"', '""') + '"'

"""Helpers for building small test inputs from literal values."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curvematch import Catalogue, FitInputs, Model
from curvematch.operators.model import MODEL_SCHEMA
from curvematch.schemas import (
    BIGINT,
    FIT_RUNS,
    STUDY_CANDIDATES,
    STUDY_SERIES,
    TEST_POINTS,
    double_fields,
    schema,
)

Curves = dict[str, Sequence[float | None]]


def make_df(
    spark: SparkSession, rows: Sequence[tuple], df_schema: StructType | str
) -> DataFrame:
    df_schema = (
        StructType.fromDDL(df_schema) if isinstance(df_schema, str) else df_schema
    )
    records = [dict(zip(df_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(df_schema)), df_schema
    )


def make_sheet(
    spark: SparkSession, id_col: str, xs: Sequence[float | None], curves: Curves
) -> DataFrame:
    rows = [
        (row_id, 1, *row)
        for row_id, row in enumerate(zip(xs, *curves.values(), strict=True))
    ]
    return make_df(
        spark,
        rows,
        schema(row_id=BIGINT, **{id_col: BIGINT}, **double_fields("x", *curves)),
    )


def make_single_run_inputs(
    spark: SparkSession,
    xs: Sequence,
    series: Curves,
    candidates: Curves,
    grid: Sequence | None = None,
) -> FitInputs:
    """Build inputs for run 1 and catalogue 1. The catalogue uses the readings' x positions unless `grid` is given."""
    catalogue = Catalogue.from_sheets(
        make_sheet(spark, "catalogue_id", xs if grid is None else grid, candidates),
        list(candidates),
    )
    return FitInputs(
        make_df(spark, [(1, 1)], FIT_RUNS),
        make_sheet(spark, "run_id", xs, series),
        catalogue,
        tuple(series),
    )


def make_model(
    spark: SparkSession,
    xs: Sequence,
    candidates: Curves,
    *fits: tuple[str, float | None],
) -> Model:
    """Build a model for run 1 from one (selected curve, maximum deviation) pair per series."""
    rows = [
        (1, 1, f"s{rank}", rank, name, 0.0, max_dev, 1)
        for rank, (name, max_dev) in enumerate(fits, 1)
    ]
    catalogue = Catalogue.from_sheets(
        make_sheet(spark, "catalogue_id", xs, candidates), list(candidates)
    )
    return Model(make_df(spark, rows, MODEL_SCHEMA), catalogue, len(fits))


def make_points(spark: SparkSession, *coordinates: tuple) -> DataFrame:
    return make_df(
        spark,
        [(point_id, 1, x, y) for point_id, (x, y) in enumerate(coordinates)],
        TEST_POINTS,
    )


def study_candidates(
    spark: SparkSession, curves: dict[int, Sequence[float | None]]
) -> DataFrame:
    """Build candidates for study 1, sampled at x = 0, 1, 2, ..."""
    samples = [
        (1, candidate_id, 1, x, y)
        for candidate_id, ys in curves.items()
        for x, y in enumerate(ys)
    ]
    return make_df(
        spark,
        [(sample_id, *sample) for sample_id, sample in enumerate(samples)],
        STUDY_CANDIDATES,
    )


def study_series(
    spark: SparkSession, curves: dict[int, Sequence[float | None]]
) -> DataFrame:
    return make_df(
        spark,
        [
            (series_id, 1, x, y)
            for series_id, ys in curves.items()
            for x, y in enumerate(ys)
        ],
        STUDY_SERIES,
    )

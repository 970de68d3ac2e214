"""Least-squares cubic fits, used as a baseline for the catalogue's curves.

The monomial basis loses all precision when a run covers a narrow x range or has an outlier in x.
The fit therefore uses the Newton basis 1, (x - a), (x - a)(x - b), (x - a)(x - b)(x - c), where a and b
are a series' minimum and maximum x and c is the x farthest from both. In that basis the normal equations
are well conditioned for any spread of x, and every step is a plain aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from curvematch.functions.numeric import is_finite, square
from curvematch.operators.selection import FitInputs, select_best_fit, unpivot_series
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize

_SERIES_KEYS = ["run_id", "series_name"]
_TERMS = range(4)
_BASIS = ("1D", "(x - a)", "(x - a) * (x - b)", "(x - a) * (x - b) * (x - c)")


def polynomial_fit(inputs: FitInputs) -> DataFrame:
    """Fit c0 + c1 x + c2 x^2 + c3 x^3 to each series with at least four distinct x, and join its best catalogue fit."""
    samples = inputs.readings().select("run_id", "x", unpivot_series(inputs.series))
    samples = samples.where(is_finite("x") & is_finite("y_series"))
    coefficients = materialize(
        _solve_normal_equations(_build_normal_equations(samples))
    )
    residual = expr("y_series - (c0 + x * (c1 + x * (c2 + x * c3)))")
    errors = (
        _join_series_stats(samples, coefficients)
        .groupBy(*_SERIES_KEYS)
        .agg(F.sum(square(residual)).alias("sse"))
    )
    best_fits = select_best_fit(inputs).selectExpr(
        *_SERIES_KEYS, "ideal_func_no", "sse AS catalogue_sse"
    )
    return coefficients.join(errors, _SERIES_KEYS).join(best_fits, _SERIES_KEYS)


def _join_series_stats(samples: DataFrame, series_stats: DataFrame) -> DataFrame:
    return join_per_key(
        samples, series_stats, _SERIES_KEYS, spread_by=["x", "y_series"]
    )


def _build_normal_equations(samples: DataFrame) -> DataFrame:
    """Compute each series' Newton nodes and upper-triangle matrix entries `m<i><j>`. Column 4 is the right-hand side."""
    x_bounds = samples.groupBy(*_SERIES_KEYS).agg(
        F.min("x").alias("a"), F.max("x").alias("b")
    )
    middle_node = expr("max_by(x, (x - a) * (b - x)) AS c")
    nodes = materialize(
        _join_series_stats(samples, materialize(x_bounds))
        .groupBy(*_SERIES_KEYS, "a", "b")
        .agg(middle_node)
    )
    terms = [*_BASIS, "y_series"]
    sums = [
        expr(f"sum(({terms[i]}) * ({terms[j]})) AS m{i}{j}")
        for i in _TERMS
        for j in range(i, len(terms))
    ]
    has_four_distinct_x = expr("any(x <> a AND x <> b AND x <> c) AS is_determined")
    return (
        _join_series_stats(samples, nodes)
        .groupBy(*_SERIES_KEYS, "a", "b", "c")
        .agg(count("*").alias("n_samples"), has_four_distinct_x, *sums)
        .where("is_determined")
    )


def _solve_normal_equations(equations: DataFrame) -> DataFrame:
    """Solve by Gaussian elimination, then expand the Newton form into monomial coefficients."""
    for pivot in _TERMS[:-1]:
        equations = equations.withColumns(
            {
                f"m{i}{j}": expr(
                    f"m{i}{j} - {_safe_divide_sql(f'm{pivot}{i}', f'm{pivot}{pivot}')} * m{pivot}{j}"
                )
                for i in _TERMS[pivot + 1 :]
                for j in range(i, len(_TERMS) + 1)
            }
        )
    for i in reversed(_TERMS):
        remainder = " - ".join(
            [f"m{i}4", *(f"m{i}{j} * w{j}" for j in _TERMS[i + 1 :])]
        )
        equations = equations.withColumn(
            f"w{i}", expr(_safe_divide_sql(remainder, f"m{i}{i}"))
        )
    return equations.selectExpr(
        *_SERIES_KEYS,
        "n_samples",
        "w0 - a * (w1 - b * (w2 - c * w3)) AS c0",
        "w1 - (a + b) * w2 + (a * b + a * c + b * c) * w3 AS c1",
        "w2 - (a + b + c) * w3 AS c2",
        "w3 AS c3",
    )


def _safe_divide_sql(numerator: str, pivot: str) -> str:
    """Return a SQL division that yields 0 if the pivot underflows to zero, which drops that term from the fit."""
    return f"ifnull(try_divide({numerator}, {pivot}), 0)"

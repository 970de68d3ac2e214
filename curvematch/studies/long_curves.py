"""Score curves that are too long to pack by pruning pairs and joining the rest on x.

Summary statistics per segment of x give a lower bound on each pair's SSE. For the remaining pairs, each series is
pre-aggregated by position, so its length does not multiply the work. Squared errors are then bucketed by magnitude
and summed as integers. This makes the total independent of row order, so identical candidates tie exactly.
"""

import math
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from curvematch.functions.numeric import is_finite, residual
from curvematch.operators.skew import split_into_tiles, join_per_key
from curvematch.runtime import materialize, union_all
from curvematch.schemas import DOUBLE
from curvematch.studies.curves import get_metadata_columns
from curvematch.studies.kernels.outlines import likeliest_pairs, pairs_within_reach
from curvematch.studies.tiles import tiled

N_SEGMENTS = 128

# Rows on each side of a tile when joining a series' positions to its shortlisted candidates.
ROWS_PER_TILE_SIDE = 2_000

# Power-of-two unit that scales `squares` to an integer of 46 to 62 bits. There are 125 such units.
_UNIT = "pow(2, 16 * least(greatest(floor(log2(squares) / 16), -60), 64) - 46)"


class LongCurves:
    """Scores unpacked series samples against candidate samples, joined on `keys`."""

    def __init__(self, series: DataFrame, candidates: DataFrame, keys: Sequence[str]):
        self.series = series
        self.candidates = candidates
        self._keys = list(keys)
        self._who = get_metadata_columns(series)
        self._pair = get_metadata_columns(series, candidates)

    def likeliest(self, keep: int, covering: bool) -> DataFrame:
        """Return the `keep` nearest candidates for each series, estimated from segment summaries."""
        kernel = partial(likeliest_pairs, keep=keep, covering=covering)
        estimates = tiled(
            *self._outlines,
            self._keys,
            kernel,
            self._pair,
            unmet=DOUBLE,
            estimate=DOUBLE,
        )
        rank = row_number().over(
            Window.partitionBy(*self._who).orderBy("unmet", "estimate", *self._pair)
        )
        return (
            estimates.withColumn("place", rank)
            .where(col("place") <= keep)
            .select(*self._pair)
        )

    def within_reach(self, limits: DataFrame | None = None) -> DataFrame:
        """Return the pairs that may be eligible and within `limit`. Series missing from `limits` are unbounded."""
        series, candidates = self._outlines
        if limits is None:
            series = series.withColumn("limit", lit(math.inf))
        else:
            series = series.join(limits, self._who, "left").fillna(math.inf, ["limit"])
        return tiled(series, candidates, self._keys, pairs_within_reach, self._pair)

    def within(self, limits: DataFrame) -> DataFrame:
        """Return the eligible pairs whose SSE is within the series' `limit`."""
        scores = self.score(self.within_reach(limits)).join(limits, self._who)
        return scores.where("sse <= `limit`").select(*self._pair)

    def score(self, pairs: DataFrame, covering: bool = False) -> DataFrame:
        """Compute `sse`, `max_dev` and `n_overlap` for `pairs`, dropping ineligible ones."""
        sums, pairs, tile_keys = split_into_tiles(
            self._sums, materialize(pairs), self._who, ROWS_PER_TILE_SIDE
        )
        aligned = sums.join(pairs, tile_keys).join(
            self.candidates, [*get_metadata_columns(self.candidates), "x"]
        )
        eligible = _sum_squared_errors(aligned, self._pair)
        if not covering:
            return eligible
        lengths = self._sums.groupBy(*self._who).agg(F.sum("n").alias("n_overlap"))
        return eligible.join(lengths, [*self._who, "n_overlap"], "left_semi")

    @cached_property
    def _sums(self) -> DataFrame:
        return materialize(_aggregate_by_position(self.series, self._who))

    @cached_property
    def _outlines(self) -> list[DataFrame]:
        """Summaries of both sides, one row per curve: segment indices in `xs`, plus per-segment stats of finite values."""
        sides = [side.where(is_finite("y")) for side in (self.series, self.candidates)]
        segment_keys = [*self._keys, "xs"]
        positions = materialize(
            union_all(side.select(*self._keys, "x") for side in sides).distinct()
        )
        x_bounds = positions.groupBy(*self._keys).agg(
            percentile_approx("x", [0.01, 0.99]).alias("ends")
        )
        segment = expr(f"ifnull(width_bucket(x, ends[0], ends[1], {N_SEGMENTS}), 0)")
        join_bounds = partial(
            join_per_key, lookup=materialize(x_bounds), keys=self._keys
        )
        sizes = materialize(
            join_bounds(positions, spread_by=["x"])
            .withColumn("xs", segment)
            .groupBy(*segment_keys)
            .count()
        )
        aggregations = {
            "lows": F.min("y"),
            "highs": F.max("y"),
            "means": avg("y"),
            "n_rows": count("*"),
            "n_positions": count_distinct("x"),
        }

        def summarize_segments(samples: DataFrame) -> DataFrame:
            curve_keys = get_metadata_columns(samples)
            by_segment = (
                join_bounds(samples, spread_by=samples.columns)
                .withColumn("xs", segment)
                .groupBy(*curve_keys, "xs")
            )
            segment_stats = materialize(
                by_segment.agg(*(agg.alias(name) for name, agg in aggregations.items()))
            )
            stats_struct = struct(
                "xs", *aggregations, expr("count - n_positions AS n_gaps")
            )
            by_curve = join_per_key(
                segment_stats, sizes, segment_keys, spread_by=curve_keys
            ).groupBy(*curve_keys)
            collected = by_curve.agg(collect_list(stats_struct).alias("s"))
            return materialize(
                collected.select(
                    *curve_keys,
                    *(f"s.{name}" for name in ("xs", *aggregations, "n_gaps")),
                )
            )

        return [summarize_segments(side) for side in sides]


def _sum_squared_errors(aligned: DataFrame, pair_keys: list[str]) -> DataFrame:
    bucket_sums = (
        aligned.withColumn("shift", residual("low", "y"))
        .where("shift IS NOT NULL")
        .withColumn("squares", expr("rise_squares + shift * (2 * rise + n * shift)"))
        .withColumn("unit", expr(_UNIT))
        .groupBy(*pair_keys, "unit")
        .agg(
            expr(
                "double(sum(CAST(try_cast(squares / unit AS bigint) AS decimal(19)))) * unit AS part"
            ),
            expr("max(greatest(abs(shift), abs(high - y))) AS max_dev"),
            F.sum("n").alias("n_overlap"),
        )
    )
    scores = bucket_sums.groupBy(*pair_keys).agg(
        expr(
            "aggregate(sort_array(collect_list(ifnull(part, double('inf')))), 0D, (a, b) -> a + b) AS sse"
        ),
        F.max("max_dev").alias("max_dev"),
        F.sum("n_overlap").alias("n_overlap"),
    )
    return scores.where(is_finite("sse") & is_finite(expr("max_dev * max_dev")))


def _aggregate_by_position(series: DataFrame, series_keys: list[str]) -> DataFrame:
    """Compute the count, min and max of y per position, and the sums of `y - low` and its square.

    Shifting by the minimum avoids losing precision to cancellation. Each signed infinity is grouped separately.
    """
    keys = [*series_keys, "x", "infinity"]
    samples = series.withColumn(
        "infinity", when(is_finite("y"), 0.0).otherwise(col("y"))
    )
    minima = samples.groupBy(*keys).agg(F.min("y").alias("low"))
    agg_exprs = (
        "count(*) AS n",
        "max(y) AS high",
        "sum(y - low) AS rise",
        "sum((y - low) * (y - low)) AS rise_squares",
    )
    return (
        join_per_key(samples, minima, keys, spread_by=["y"])
        .groupBy(*keys, "low")
        .agg(*map(expr, agg_exprs))
    )

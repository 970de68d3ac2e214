"""Clean series and candidate samples, and pack them into one row per curve."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from curvematch.functions.numeric import canonicalize, nan_to_null
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize_special_keys, materialize
from curvematch.schemas import STUDY_SERIES, require_columns

SERIES_KEY = ["study_id", "series_id"]
CANDIDATE_KEY = ["study_id", "candidate_id"]

# A curve with more rows than this is never packed; its samples stay distributed across the cluster.
MAX_PACKED_SAMPLES = 8192


@dataclass(frozen=True)
class Curves:
    """A set of curves, split into two DataFrames by curve length.

    `packed` has one row per curve within the size limit, with its samples in the arrays `xs` and `ys`, sorted by
    ascending x. `oversized` has one `x`, `y` row per sample of the remaining curves, or is None if there are none.
    """

    packed: DataFrame
    oversized: DataFrame | None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Curves":
        """Apply `func` to both DataFrames. It must only touch curve-level metadata columns."""
        return Curves(
            func(self.packed), None if self.oversized is None else func(self.oversized)
        )

    def samples(self) -> DataFrame:
        """Return one row per sample for both packed and oversized curves."""
        return (
            unpack(self.packed)
            if self.oversized is None
            else unpack(self.packed).unionByName(self.oversized)
        )


def unpack(packed: DataFrame) -> DataFrame:
    return packed.selectExpr(
        "* EXCEPT (xs, ys)", "inline(arrays_zip(xs, ys)) AS (x, y)"
    )


def get_metadata_columns(*dfs: DataFrame) -> list[str]:
    """Return the distinct curve-level column names of packed or unpacked DataFrames."""
    return list(
        dict.fromkeys(
            name
            for df in dfs
            for name in df.columns
            if name not in ("x", "y", "xs", "ys")
        )
    )


def filter_by_curves(
    rows: DataFrame, curves: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose `key` appears in `curves`, or exclude them if `how` is "left_anti"."""
    return join_per_key(rows, curves.select(*key), key, how, spread_by=rows.columns)


def get_series_samples(series: DataFrame) -> DataFrame:
    """Return the samples that have both an x and a y, keeping duplicates."""
    require_columns(series, STUDY_SERIES.names, "study_series")
    return series.select(
        *SERIES_KEY, canonicalize("x").alias("x"), nan_to_null("y").alias("y")
    ).dropna(subset=["x", "y"])


def get_candidate_samples(candidates: DataFrame) -> DataFrame:
    """Deduplicate samples by candidate and x, keeping the `y` of the lowest `sample_id` even if it is null."""
    require_columns(
        candidates, ["sample_id", *CANDIDATE_KEY, "x", "y"], "study_candidates"
    )
    return (
        candidates.withColumns({"x": canonicalize("x"), "y": nan_to_null("y")})
        .where("x IS NOT NULL")
        .groupBy(*CANDIDATE_KEY, "x")
        .agg(min_by("y", "sample_id").alias("y"))
    )


def pack(
    rows: DataFrame,
    key: Sequence[str],
    clean: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Curves:
    """Apply `clean` to `rows` and pack the samples. Oversized curves are split off first to bound array sizes."""
    oversized_keys = materialize_special_keys(
        rows.groupBy(*key).count().where(col("count") > MAX_PACKED_SAMPLES)
    )
    oversized = None
    if oversized_keys is not None:
        oversized = materialize(
            clean(rows.join(oversized_keys, list(key), "left_semi"))
        )
        rows = rows.join(oversized_keys, list(key), "left_anti")
    # Repartition by curve so that cleaning and packing share a single shuffle.
    return Curves(materialize(listed(clean(rows.repartition(*key)), key)), oversized)


def listed(samples: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect each curve's samples into arrays sorted by x. Use only for curves known to be short."""
    collected = samples.groupBy(*key).agg(
        expr("sort_array(collect_list(struct(x, y))) AS s")
    )
    return collected.selectExpr(*key, "s.x AS xs", "s.y AS ys")


def wide_hash(*cols: Column | str) -> list[Column]:
    """Return two independent 64-bit hashes. The collision probability is below 1e-14 even for a trillion curves."""
    return [xxhash64(lit(seed), *cols) for seed in ("first", "second")]


def fingerprint(*cols: Column | str) -> Column:
    """Return an order-independent aggregate that identifies a set of distinct rows by count and 128-bit hash."""
    return struct(count("*").alias("n"), *map(bit_xor, wide_hash(*cols)))

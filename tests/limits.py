"""Lower size limits so that small tables exercise the code paths for very large and skewed data."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from curvematch.operators import catalogue, ordering, skew, versions
from curvematch.sources import tables
from curvematch.studies import (
    cells,
    curves,
    long_curves,
    pruning,
    search,
    similarity,
    tiles,
)
from curvematch.studies.kernels import packed

TINY_LIMITS = [
    (catalogue, "MAX_HASHED_VALUES", 1),
    (catalogue, "ROWS_PER_LANE", 8),
    (catalogue, "ROWS_PER_TILE_SIDE", 4),
    (skew, "ROWS_PER_PART", 20),
    (ordering, "ROWS_PER_CHUNK", 3),
    (tables, "IDS_PER_STRIPE", 2),
    (curves, "MAX_PACKED_SAMPLES", 14),
    (tiles, "SAMPLES_PER_BLOCK", 90),
    (search, "MIN_PAIRS_SPARED", 200),
    (cells, "FAN_OUT", 6),
    (cells, "CANDIDATES_PER_LEAF", 3),
    (pruning, "LINKS_PER_TASK", 8),
    (packed, "MAX_PAIRS", 40),
    (long_curves, "N_SEGMENTS", 4),
    (similarity, "N_PROBES", 2),
    (versions, "STARTS_PER_PAGE", 3),
]


@contextmanager
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower every size limit and disable automatic broadcast joins."""
    with pytest.MonkeyPatch.context() as monkeypatch, setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        for module, limit_name, value in TINY_LIMITS:
            monkeypatch.setattr(module, limit_name, value)
        yield


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)

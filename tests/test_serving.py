"""Tests for bucketed models, which label points like any other model without being shuffled for each batch."""

import re

import pytest

from curvematch import (
    TableError,
    assign_points,
    load_bucketed_model,
    save_bucketed_model,
)
from curvematch.queries.shared import fit_model_from_folder
from curvematch.runtime import materialize
from tests.support import max_partition_fraction


@pytest.fixture(scope="module")
def location(spark, awkward_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    save_bucketed_model(
        fit_model_from_folder(spark, awkward_folder),
        folder,
        n_buckets=12,
        copies_per_position=16,
    )
    return folder


@pytest.fixture
def session(spark):
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_points_with_same_run_and_x_are_spread_across_partitions(session, location):
    skewed_df = session.range(4_000).selectExpr(
        "id AS point_id", "1L AS run_id", "0D AS x", "id / 7 AS y"
    )
    assert (
        max_partition_fraction(
            assign_points(
                materialize(skewed_df), load_bucketed_model(session, location)
            )
        )
        < 0.3
    )


def test_model_is_never_overwritten_and_leaves_no_catalog_tables(
    spark, location, tmp_path
):
    with pytest.raises(TableError, match="already"):
        save_bucketed_model(load_bucketed_model(spark, location), location)
    with pytest.raises(TableError, match="no model"):
        load_bucketed_model(spark, str(tmp_path))
    assert not spark.catalog.listTables("default", "curvematch*")

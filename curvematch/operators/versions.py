"""Build model versions from corrections and label points with an as-of version lookup.

Refitting every version would cost O(readings * versions). However, each reading is valid for a range of
versions, and any range is covered by a few nodes of a segment tree. Readings are therefore scored per node,
and a version's score is the sum along its path to the root. No subtraction is needed.

The tree uses heap indexing: the root is 1, node n has children 2n and 2n + 1, and version v is the
leaf `n_leaves` + v.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    explode,
    expr,
    ifnull,
    lit,
    size,
)
from pyspark.sql.types import StructType

from curvematch.functions.numeric import canonicalize
from curvematch.operators import scoring
from curvematch.operators.assignment import LABEL_COLUMNS, assign_points
from curvematch.operators.corrections import (
    get_valid_corrections,
    get_latest_corrections,
    drop_withdrawn,
)
from curvematch.operators.model import MODEL_SCHEMA, Model
from curvematch.operators.ordering import (
    GroupCount,
    FollowingMin,
    with_window_columns,
    row_number,
)
from curvematch.operators.selection import FitInputs, build_model_rows
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize
from curvematch.schemas import BIGINT, TIMESTAMP, require_columns, schema

VERSION_KEY = ["run_id", "version"]
VERSIONED_MODEL_SCHEMA = StructType(
    [*MODEL_SCHEMA, *schema(version=BIGINT, model_at=TIMESTAMP)]
)

# Page size (fan-out) of the search tree over a run's version start times.
STARTS_PER_PAGE = 64

_READING_KEYS = ["run_id", "x"]
_LEVELS = "sequence(0, length(bin(n_leaves)) - 1)"
_PATH_TO_ROOT = f"transform({_LEVELS}, level -> shiftright(n_leaves + version, level))"

# At each tree level, the half-open range [`version`, `until`) needs at most one covering node at either end.
_COVERING_NODES = f"""
    array_compact(flatten(transform(
        transform({_LEVELS}, level -> named_struct(
            'low', shiftright(n_leaves + version - 1, level) + 1,
            'high', shiftright(n_leaves + ifnull(until, n_leaves), level))),
        ends -> array(
            if(ends.low < ends.high AND ends.low % 2 = 1, ends.low, NULL),
            if(ends.low < ends.high AND ends.high % 2 = 1, ends.high - 1, NULL)))))"""


def model_versions(inputs: FitInputs, corrections: DataFrame) -> DataFrame:
    """Fit each run's initial model as `version` 0, plus one version per correction timestamp (`model_at`)."""
    changes = get_latest_corrections(
        get_valid_corrections(corrections, inputs.series), *_READING_KEYS, "issued_at"
    )
    start_times = materialize(_get_version_start_times(changes))
    run_versions = materialize(_expand_run_versions(inputs.runs, start_times))

    # An uncorrected reading is valid for all versions, so it is assigned to the root node.
    nodes = explode(expr(f"if(n_leaves IS NULL, array(1L), {_COVERING_NODES})"))
    node_readings = inputs.catalogue.align(
        _build_validity_ranges(inputs, changes, start_times)
    ).withColumn("node", nodes)
    node_scores = scoring.score(node_readings, inputs.series, ["run_id", "node"])

    paths = run_versions.selectExpr(*VERSION_KEY, f"explode({_PATH_TO_ROOT}) AS node")
    scores = scoring.merge_scores(
        join_per_key(paths, node_scores, ["run_id", "node"], spread_by=["version"]),
        VERSION_KEY,
    )
    model_rows = build_model_rows(
        replace(inputs, runs=run_versions), scores, VERSION_KEY
    )
    return model_rows.join(run_versions.select(*VERSION_KEY, "model_at"), VERSION_KEY)


def assign_as_of(points: DataFrame, versioned_model: Model) -> DataFrame:
    """Label each point using its run's model version as of the point's `received_at`.

    The version is found by descending a search tree of start times, with one lookup per level. Each point is
    processed independently, so `points` may be a stream.
    """
    require_columns(points, ["point_id", "run_id", "received_at"], "test_points")
    start_times = versioned_model.rows.where("version > 0 AND series_rank = 1")
    strides = [1]
    max_version = start_times.selectExpr("ifnull(max(version), 0)").first()[0]
    while strides[0] * STARTS_PER_PAGE <= max_version:
        strides.insert(0, strides[0] * STARTS_PER_PAGE)
    versioned_points = points.selectExpr(
        "*", "0L AS version", "timestamp(NULL) AS model_at"
    )
    prior_start_times = F.filter(
        ifnull("_starts", array()), lambda start_time: start_time <= col("received_at")
    )
    for stride in strides:
        pages = materialize(_build_search_tree_level(start_times, stride))
        versioned_points = (
            join_per_key(
                versioned_points, pages, VERSION_KEY, "left", spread_by=["point_id"]
            )
            .withColumns(
                {
                    "version": col("version")
                    + stride * size(prior_start_times).cast("bigint"),
                    "model_at": ifnull(array_max(prior_start_times), "model_at"),
                }
            )
            .drop("_starts")
        )
    return assign_points(versioned_points, versioned_model).select(
        *points.columns, "model_at", *LABEL_COLUMNS
    )


def _build_search_tree_level(start_times: DataFrame, stride: int) -> DataFrame:
    """Build one search tree level: each page's base `version` and the `_starts` of every `stride`-th version in it."""
    offset = col("version") % (stride * STARTS_PER_PAGE)
    page_entries = start_times.where((offset > 0) & (offset % stride == 0))
    pages = page_entries.groupBy(
        "run_id", (col("version") - offset).cast("bigint").alias("version")
    )
    return pages.agg(collect_list("model_at").alias("_starts"))


def _get_version_start_times(changes: DataFrame) -> DataFrame:
    """Number each run's correction timestamps from 1, and size its segment tree to hold them plus version 0."""
    correction_times = changes.select("run_id", "issued_at").distinct()
    start_times = with_window_columns(
        correction_times,
        ["run_id"],
        ["issued_at"],
        version=row_number(),
        n=GroupCount(),
    )
    return start_times.selectExpr(
        *VERSION_KEY, "issued_at", "shiftleft(1L, length(bin(n))) AS n_leaves"
    )


def _expand_run_versions(runs: DataFrame, start_times: DataFrame) -> DataFrame:
    """Expand `runs` to one row per version. Unknown runs also get versions, but have no catalogue."""
    tree_sizes = start_times.where("version = 1").select("run_id", "n_leaves")
    initial_versions = (
        runs.join(tree_sizes, "run_id", "left")
        .fillna(1, ["n_leaves"])
        .withColumn("version", lit(0))
    )
    corrected_versions = join_per_key(
        start_times, runs, ["run_id"], "left", spread_by=["version"]
    )
    return initial_versions.unionByName(
        corrected_versions, allowMissingColumns=True
    ).withColumnRenamed("issued_at", "model_at")


def _build_validity_ranges(
    inputs: FitInputs, changes: DataFrame, start_times: DataFrame
) -> DataFrame:
    """Return original and added readings, each valid from `version` (inclusive) to `until` (exclusive)."""
    changes = materialize(
        changes.withColumn("x", canonicalize("x")).join(
            start_times, ["run_id", "issued_at"]
        )
    )
    first_changes = changes.groupBy(*_READING_KEYS).agg(
        F.min("version").alias("until"), F.max("n_leaves").alias("n_leaves")
    )
    original_readings = (
        inputs.readings()
        .join(first_changes, _READING_KEYS, "left")
        .withColumn("version", lit(0))
    )
    added_readings = drop_withdrawn(
        with_window_columns(
            changes, _READING_KEYS, ["version"], until=FollowingMin(col("version"))
        )
    )
    added_readings = join_per_key(
        added_readings,
        inputs.runs.select("run_id", "catalogue_id"),
        ["run_id"],
        spread_by=["correction_id"],
    )
    return original_readings.unionByName(
        added_readings.drop("correction_id", "withdrawn", "issued_at"),
        allowMissingColumns=True,
    )

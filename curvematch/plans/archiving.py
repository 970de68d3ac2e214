"""Move idle runs from a live analysis store to an archive store."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curvematch.operators.skew import join_per_key
from curvematch.plans.analysis import (
    STORED_SCHEMAS,
    AnalysisStore,
    get_partition_column,
)
from curvematch.runtime import materialize, run_concurrently
from curvematch.sources.tables import partition_by_id


def archive_idle_runs(
    spark: SparkSession, live_path: str, archive_path: str, cutoff: datetime
) -> list[str]:
    """Archive the runs last active before `cutoff`, preserving their ids, models and labels.

    Their catalogues are archived too, and also stay live if a remaining run uses them. Runs without input timestamps
    are never idle. The archive is published before live rows are deleted, so an interruption loses no data and a
    rerun completes the move. Returns the directories of superseded data that `AnalysisStore.retire` could not remove.

    Raises `TableError` before moving anything if `archive_path` is the live analysis itself, holds another kind of
    analysis, or uses a different tolerance factor.
    """
    source = AnalysisStore(spark, live_path).pinned()
    target = AnalysisStore(spark, archive_path)
    source.require_apart(archive_path)
    target.rewind()
    target.agree_on_factor(source.model().factor)
    stale_activity = source.read("run_activity").where(col("last_active_at") < cutoff)
    idle_runs = materialize(
        source.read("fit_runs").join(stale_activity, "run_id", "left_semi")
    )
    active_catalogue_ids = (
        source.read("fit_runs")
        .join(idle_runs, "run_id", "left_anti")
        .select("catalogue_id")
        .distinct()
    )
    keys_to_archive = {
        "run_id": idle_runs.select("run_id"),
        "catalogue_id": idle_runs.select("catalogue_id").distinct(),
    }
    keys_to_delete = keys_to_archive | {
        "catalogue_id": keys_to_archive["catalogue_id"].subtract(active_catalogue_ids)
    }

    def filter_by_keys(name: str, keys: dict[str, DataFrame], how: str) -> DataFrame:
        df = source.read(name)
        key_col = get_partition_column(name)
        return join_per_key(df, keys[key_col], [key_col], how, spread_by=df.columns[:1])

    def copy_to_archive(name: str) -> None:
        key_col = get_partition_column(name)
        target.table(name, partition_by_id(key_col)).upsert(
            filter_by_keys(name, keys_to_archive, "left_semi"),
            [key_col],
            scope=keys_to_archive[key_col],
        )

    def delete_from_source(name: str) -> None:
        source.table(name).replace(filter_by_keys(name, keys_to_delete, "left_anti"))

    def mark_archived() -> None:
        archived_activity = filter_by_keys(
            "run_activity", keys_to_archive, "left_semi"
        ).withColumn("is_archived", lit(True))
        source.table("run_activity").upsert(archived_activity, ["run_id"])

    run_concurrently(
        spark, *(partial(copy_to_archive, name) for name in STORED_SCHEMAS)
    )
    target.publish()
    if not idle_runs.isEmpty():
        source.rewind()
        run_concurrently(
            spark,
            mark_archived,
            *(partial(delete_from_source, name) for name in STORED_SCHEMAS)
        )
        source.publish()
    return source.retire() + target.retire()

"""Spark runtime utilities: session setup, shared scratch storage and execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from curvematch.errors import ConfigurationError
from curvematch.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum number of key/count rows (a few megabytes) to collect to the driver and broadcast.
MAX_LISTED_ROWS = 100_000

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for standalone use. Any classic session also works; Spark Connect is not supported."""
    builder = SparkSession.builder.appName("curvematch")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # These four settings only reduce query planning and compilation time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application or the `scratch_scope`.

    Only a local session may leave the setting unset; it then uses the machine's temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = f"file://{tempfile.gettempdir()}"
    path = f"{root.rstrip('/')}/curvematch-{purpose}-{uuid.uuid4().hex}"
    folder = TemporaryFolder(spark, path)
    if scope := _scratch_scope.get():
        scope.callback(folder.remove)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to shared storage as Parquet and read it back, so it is computed only once.

    The result survives executor loss, and downstream joins are planned using its actual size.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_special_keys(keys: DataFrame) -> DataFrame | None:
    """Evaluate a typically small DataFrame of keys that need special handling. Return None if it is empty.

    The result gets a broadcast hint if it has at most `MAX_LISTED_ROWS` rows and is materialized otherwise.
    """
    collected_keys = keys.limit(MAX_LISTED_ROWS + 1).toArrow()
    if not collected_keys.num_rows:
        return None
    if collected_keys.num_rows > MAX_LISTED_ROWS:
        return materialize(keys)
    return broadcast(keys.sparkSession.createDataFrame(collected_keys, keys.schema))


def can_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size of `frame` is within the session's auto-broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

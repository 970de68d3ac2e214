"""Persist a model of any size as bucketed tables for repeated batch labelling.

Labelling joins each point on its run and then on its grid position. When those lookup tables are too large to
broadcast, a regular join would shuffle them for every batch. With bucketing, only the points are shuffled.
"""

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from curvematch.errors import TableError
from curvematch.files import Location
from curvematch.functions.numeric import TOLERANCE_FACTOR
from curvematch.operators.catalogue import Catalogue
from curvematch.operators.model import Model
from curvematch.operators.skew import COPIES_PER_KEY
from curvematch.runtime import run_concurrently
from curvematch.sources.lookups import BucketedLookup


@dataclass(frozen=True, kw_only=True)
class BucketedModel(Model):
    """A model that serves per-run lookups from the bucketed table `by_run`."""

    by_run: BucketedLookup

    def broadcasts_bands(self) -> bool:
        return False

    def attach_bands(self, points: DataFrame) -> DataFrame:
        return self.by_run.join(points, "left", ["x", "y"]).drop("series")

    def attach_winners(self, points: DataFrame) -> DataFrame:
        winners = self.by_run.copies.where("series IS NOT NULL").select(
            *self.keys, "_copy", "catalogue_id", "series"
        )
        return replace(self.by_run, copies=winners).join(points, "inner", ["point_id"])

    def prepared(self) -> Model:
        return self


def save_bucketed_model(
    model: Model,
    location: str,
    n_buckets: int | None = None,
    copies_per_run: int = COPIES_PER_KEY,
    copies_per_position: int = 1,
) -> BucketedModel:
    """Save `model` and its catalogues to the new folder `location`.

    `n_buckets` sets the number of labelling tasks per batch and defaults to the number of shuffle partitions. To limit
    skew, the points of one run are spread over `copies_per_run` tasks, and those at one x over `copies_per_position`.
    """
    spark = model.rows.sparkSession
    if _get_metadata_location(spark, location).exists():
        raise TableError(f"there is a model at {location} already")
    run_lookup = model.side_by_side().join(
        model.listed("max_dev").drop("catalogue_id"), list(model.keys), "left"
    )
    run_concurrently(
        spark,
        lambda: model.rows.write.parquet(f"{location}/model"),
        lambda: BucketedLookup.write(
            run_lookup, f"{location}/bands", model.keys, copies_per_run, n_buckets
        ),
        lambda: model.catalogue.bucketed(
            f"{location}/grid", copies_per_position, n_buckets
        ),
    )
    metadata = {
        "names": model.catalogue.names,
        "n_series": model.n_series,
        "factor": model.factor,
    }
    _get_metadata_location(spark, location).write_text(json.dumps(metadata))
    return load_bucketed_model(spark, location)


def load_bucketed_model(spark: SparkSession, location: str) -> BucketedModel:
    """Load a saved model in any Spark session. Raises `TableError` if it is missing or only partially written."""
    if not _get_metadata_location(spark, location).exists():
        raise TableError(f"there is no model at {location}")
    metadata = json.loads(_get_metadata_location(spark, location).read_text())
    by_run, grid = (
        BucketedLookup.read(spark, f"{location}/{name}") for name in ("bands", "grid")
    )
    model_df = spark.read.parquet(f"{location}/model")
    catalogue = Catalogue.from_buckets(grid, metadata["names"])
    factor = metadata.get("factor", TOLERANCE_FACTOR)
    return BucketedModel(
        model_df, catalogue, metadata["n_series"], by_run.keys, factor, by_run=by_run
    )


def _get_metadata_location(spark: SparkSession, location: str) -> Location:
    return Location(spark, f"{location}/model.json")

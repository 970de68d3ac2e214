"""Lookup tables bucketed by join key, so that only the other side of a join is shuffled."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from curvematch.errors import TableError
from curvematch.files import Location
from curvematch.functions.sql_text import quoted, string


@dataclass(frozen=True)
class BucketedLookup:
    """A salted, bucketed table. Each row is stored `n_copies` times to spread skewed keys across that many tasks."""

    copies: DataFrame
    keys: tuple[str, ...]
    n_copies: int

    @classmethod
    def write(
        cls,
        df: DataFrame,
        location: str,
        keys: Sequence[str],
        n_copies: int = 1,
        n_buckets: int | None = None,
    ) -> "BucketedLookup":
        """Write `df` to the new folder `location`. `n_buckets` defaults to the number of shuffle partitions.

        Keys must not be floating-point: Spark normalises such join keys, which prevents it from using the bucketing.
        """
        spark = df.sparkSession
        bucket_keys = [*keys, "_copy"]
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        salted_df = df.withColumn("_copy", explode(sequence(lit(0), lit(n_copies - 1))))
        # Repartition to match the bucketing so that each task writes one file.
        writer = salted_df.repartition(n_buckets, *bucket_keys).write.bucketBy(
            n_buckets, *bucket_keys
        )
        with _temporary_table_name(spark) as name:
            writer.sortBy(*bucket_keys).saveAsTable(
                name, "parquet", path=_get_rows_path(spark, location)
            )
        layout = {
            "columns": salted_df.schema.toDDL(),
            "keys": list(keys),
            "n_copies": n_copies,
            "n_buckets": n_buckets,
        }
        Location(spark, f"{location}/layout.json").write_text(json.dumps(layout))
        return cls.read(spark, location)

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "BucketedLookup":
        """Load a stored lookup table in any session."""
        layout_file = Location(spark, f"{location}/layout.json")
        if not layout_file.exists():
            raise TableError(f"there is no lookup table at {location}")
        layout = json.loads(layout_file.read_text())
        keys = ", ".join(map(quoted, [*layout["keys"], "_copy"]))
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({layout['columns']}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                f"INTO {layout['n_buckets']:d} BUCKETS LOCATION {string(_get_rows_path(spark, location))}"
            )
            return cls(spark.table(name), tuple(layout["keys"]), layout["n_copies"])

    def rows(self) -> DataFrame:
        """Return the original rows, without the replicas or the salt column."""
        return self.copies.where("_copy = 0").drop("_copy")

    def join(self, df: DataFrame, how: str, salt_columns: Sequence[str]) -> DataFrame:
        """Join a batch or streaming DataFrame to the lookup table, salting each row with a hash of `salt_columns`."""
        salted_df = self._with_copy(df, salt_columns)
        return salted_df.join(
            self.copies.hint("merge"), [*self.keys, "_copy"], how
        ).drop("_copy")

    def search(
        self, df: DataFrame, predicate: Column, salt_columns: Sequence[str]
    ) -> DataFrame:
        """Left join `df` to the lookup table on its keys and an additional `predicate`.

        The predicate must not be an equality: Spark would treat it as another join key and shuffle both sides.
        """
        key_aliases = {key: f"_stored_{key}" for key in (*self.keys, "_copy")}
        condition = [
            *(col(key) == col(alias) for key, alias in key_aliases.items()),
            predicate,
        ]
        lookup_df = self.copies.withColumnsRenamed(key_aliases).hint("merge")
        return (
            self._with_copy(df, salt_columns)
            .join(lookup_df, condition, "left")
            .drop("_copy", *key_aliases.values())
        )

    def _with_copy(self, df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        return df.withColumn(
            "_copy", pmod(F.hash(*map(quoted, salt_columns)), lit(self.n_copies))
        )


def _get_rows_path(spark: SparkSession, location: str) -> str:
    return Location(spark, f"{location}/rows").qualified()


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog. Dropping an external table keeps its files,
    and existing DataFrames over it remain usable.
    """
    name = f"curvematch_lookup_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

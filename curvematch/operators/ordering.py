"""Running totals and neighbouring values within groups of any size.

A window hands a whole group to one task. `in_order` first cuts large groups into consecutive chunks,
runs the window inside each chunk, and completes the result from one summary row per chunk.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    greatest,
    ifnull,
    lag,
    least,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from curvematch.runtime import materialize

# The average length of a chunk, until the number of cuts reaches its limit and chunks grow instead.
ROWS_PER_CHUNK = 25_000

# Bounds everything that is collected or broadcast for chunks: the cuts, and two summary rows per cut.
MAX_CUTS = 100_000

# A bitmap of integer keys has pages of eight 64-bit words. It is broadcast if there are at most this many (50 MB),
# and if they hold at least this many keys on average.
MAX_PAGES = 500_000
MIN_KEYS_PER_PAGE = 16


class ChunkedWindowFunction(Protocol):
    """A value that can be computed chunk by chunk and then completed from the other chunks."""

    def local(self, rows: WindowSpec, order: Sequence[str]) -> Column:
        """The value as seen from inside the row's chunk."""

    def summary(self, order: Sequence[str]) -> Column:
        """The aggregate by which a chunk is known to the others."""

    def carried(self, summary: Column, chunks: WindowSpec) -> Column:
        """What the summaries of its group mean for one chunk."""

    def combine(self, local: Column, carried: Column) -> Column:
        """The value within the whole group. `carried` is null in a group that was not cut."""


@dataclass(frozen=True)
class RunningSum:
    """The sum of `value` up to and including the row."""

    value: Column

    def local(self, rows, order):
        return F.sum(self.value).over(
            rows.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, order):
        return F.sum(self.value)

    def carried(self, summary, chunks):
        return F.sum(summary).over(_preceding_window(chunks, ["_chunk"]))

    def combine(self, local, carried):
        return local + ifnull(carried, lit(0))


@dataclass(frozen=True)
class GroupCount:
    """The number of rows in the group."""

    def local(self, rows, order):
        whole = rows.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return count("*").over(whole)

    def summary(self, order):
        return count("*")

    def carried(self, summary, chunks):
        return F.sum(summary).over(chunks)

    def combine(self, local, carried):
        return ifnull(carried, local)


@dataclass(frozen=True)
class Lag:
    """The `value` of the row before, which must not be null."""

    value: Column

    def local(self, rows, order):
        return lag(self.value).over(rows.orderBy(*order))

    def summary(self, order):
        return max_by(self.value, struct(*order))

    def carried(self, summary, chunks):
        return lag(summary).over(chunks.orderBy("_chunk"))

    def combine(self, local, carried):
        return ifnull(local, carried)


@dataclass(frozen=True)
class PrecedingMax:
    """The greatest `value` among the earlier rows."""

    value: Column

    def local(self, rows, order):
        return F.max(self.value).over(_preceding_window(rows, order))

    def summary(self, order):
        return F.max(self.value)

    def carried(self, summary, chunks):
        return F.max(summary).over(_preceding_window(chunks, ["_chunk"]))

    def combine(self, local, carried):
        return greatest(local, carried)


@dataclass(frozen=True)
class FollowingMin:
    """The least `value` among the later rows."""

    value: Column

    def local(self, rows, order):
        return F.min(self.value).over(
            _preceding_window(rows, [desc(name) for name in order])
        )

    def summary(self, order):
        return F.min(self.value)

    def carried(self, summary, chunks):
        return F.min(summary).over(_preceding_window(chunks, [desc("_chunk")]))

    def combine(self, local, carried):
        return least(local, carried)


def row_number() -> ChunkedWindowFunction:
    """The row's place in its group, from 1, as a bigint."""
    return RunningSum(lit(1))


def with_window_columns(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **scans: ChunkedWindowFunction,
) -> DataFrame:
    """Add one column per scan, computed over each group of equal `keys` in ascending `order`.

    `order` must tell the rows of a group apart. Without keys the whole frame is one group.
    `frame` is read up to three times, so materialize one that is costly to compute.
    """
    chunked = _assign_range_chunks(frame, list(keys), order)
    if chunked is None:
        groups = Window.partitionBy(*keys)
        return frame.withColumns(
            {name: scan.local(groups, order) for name, scan in scans.items()}
        )

    chunk = [*keys, "_chunk"]
    summaries = (
        chunked.where("_was_cut")
        .groupBy(*chunk)
        .agg(*(scan.summary(order).alias(name) for name, scan in scans.items()))
    )
    chunks = Window.partitionBy(*keys)
    carried = summaries.select(
        *chunk,
        *(
            scan.carried(col(name), chunks).alias(f"_carried_{name}")
            for name, scan in scans.items()
        ),
    )
    rows = Window.partitionBy(*chunk)
    return (
        # Stated outright, since rows that are already partitioned by `keys` would otherwise stay as they are.
        chunked.repartition(*chunk)
        .withColumns({name: scan.local(rows, order) for name, scan in scans.items()})
        .join(broadcast(carried), chunk, "left")
        .withColumns(
            {
                name: scan.combine(col(name), col(f"_carried_{name}"))
                for name, scan in scans.items()
            }
        )
        .drop("_chunk", "_was_cut", *(f"_carried_{name}" for name in scans))
    )


def with_row_ids(frame: DataFrame, *order: str, name: str = "id") -> DataFrame:
    """Number all rows 1, 2, 3, ... without gaps, in ascending `order`.

    If that is one column of distinct integers that lie close together, no row is shuffled.
    """
    ranked = _rank_with_bitmap(frame, order[0], name) if len(order) == 1 else None
    return (
        with_window_columns(frame, [], order, **{name: row_number()})
        if ranked is None
        else ranked
    )


def _rank_with_bitmap(frame: DataFrame, key: str, name: str) -> DataFrame | None:
    """Add the number of keys up to the row's own. None if they are few, sparse, repeated, null or not integers."""
    if not isinstance(frame.select(key).schema[0].dataType, IntegralType):
        return None
    value = col(key).cast("bigint")
    word = shiftright(value, 6).bitwiseAND(7)
    bit = value.bitwiseAND(63).cast("int")
    placed = frame.withColumns(
        {"_page": shiftright(value, 9), "_word": word, "_bit": bit}
    )
    n_rows, n_pages = placed.agg(count("*"), approx_count_distinct("_page")).first()
    if n_rows <= ROWS_PER_CHUNK or n_pages > min(MAX_PAGES, n_rows / MIN_KEYS_PER_PAGE):
        return None

    words = [f"_word_{index}" for index in range(8)]
    bits = [
        f"bit_or(if(_word = {index}, shiftleft(1L, _bit), 0L)) AS {word}"
        for index, word in enumerate(words)
    ]
    pages = materialize(
        placed.groupBy("_page").agg(count("*").alias("_n_rows"), *map(expr, bits))
    )
    if not pages.where(col("_n_rows") != sum(map(bit_count, words))).isEmpty():
        return None
    pages = with_window_columns(
        pages, [], ["_page"], _n_through=RunningSum(col("_n_rows"))
    ).drop("_n_rows")
    n_from_here = sum(
        expr(
            f"if(_word > {index}, 0, bit_count(shiftrightunsigned({word}, if(_word = {index}, _bit, 0))))"
        )
        for index, word in enumerate(words)
    )
    ranked = placed.join(broadcast(pages), "_page").withColumn(
        name, col("_n_through") - n_from_here + 1
    )
    return ranked.drop("_page", "_word", "_bit", "_n_through", *words)


def _preceding_window(window: WindowSpec, order: Sequence[Column | str]) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _assign_range_chunks(
    frame: DataFrame, keys: list[str], order: Sequence[str]
) -> DataFrame | None:
    """Add `_chunk`, which rises with `order`, and `_was_cut`. None if every group is small.

    The cuts are rows picked by a hash, so a task that is run again finds the same chunks.
    """
    place = struct(*order)
    draw = xxhash64(*keys, *order)
    picked = (
        frame.where(draw % ROWS_PER_CHUNK == 0)
        .select(*keys, *order)
        .orderBy(draw)
        .limit(MAX_CUTS)
    )
    cuts = picked.groupBy(*keys).agg(sort_array(collect_list(place)).alias("_cuts"))
    # Among many small groups some are hit once by chance; they stay whole.
    found = (cuts.where(size("_cuts") > 1) if keys else cuts).toArrow()
    if not found.num_rows:
        return None

    cuts = frame.sparkSession.createDataFrame(found, cuts.schema)
    chunked = (
        frame.join(broadcast(cuts), keys, "left")
        if keys
        else frame.withColumn("_cuts", cuts.scalar())
    )
    chunked = chunked.withColumns(
        {"_chunk": lit(0), "_was_cut": col("_cuts").isNotNull()}
    )
    # A binary search, unrolled so that it stays in generated code and never copies the array.
    most_cuts = max(1, *map(len, found["_cuts"]))
    for bit in reversed(range(most_cuts.bit_length())):
        further = col("_chunk") + (1 << bit)
        passed = get("_cuts", further - 1) <= place
        chunked = chunked.withColumn(
            "_chunk", when(passed, further).otherwise(col("_chunk"))
        )
    return chunked.drop("_cuts")

"""Test best-fit-decreasing bin packing against a reference that places one item at a time."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, md5, octet_length

from curvematch.llm import queries
from curvematch.llm.bin_packing import (
    OpenBin,
    OpenBins,
    best_fit_decreasing,
    find_min_capacity,
    rebalance_bins,
)
from curvematch.llm.sharding import assign_shards, with_slots, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    collect_records,
    read_sample_table,
    with_clashing_columns,
    write_table,
)
from tests.support import data_folder

SIZES = st.lists(st.integers(0, 60), max_size=80)


def reference_shard_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        free_capacities = [
            (max(capacity - load, 0), shard) for shard, load in enumerate(loads)
        ]
        _, shard = min(
            (pair for pair in free_capacities if pair[0] >= size),
            default=(0, len(loads)),
        )
        loads += [0] * (shard == len(loads))
        loads[shard] += size
    return dict(enumerate(loads))


def sum_by_key(pairs):
    sums = defaultdict(int)
    for key, value in pairs:
        sums[key] += value
    return sums


def assert_gapless_and_grouped(rows, group_key):
    counts = Counter(row["shard"] for row in rows)
    expected_slots = {
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    }
    assert {(row["shard"], row["slot"]) for row in rows} == expected_slots
    assert len({(group_key(row), row["shard"]) for row in rows}) == len(
        set(map(group_key, rows))
    )


@given(SIZES, st.integers(1, 100))
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    plan = best_fit_decreasing(Counter(sizes), capacity)
    assert sum_by_key(
        (placement.bin, placement.size * placement.n_items) for placement in plan
    ) == reference_shard_loads(sizes, capacity)


@given(SIZES, st.integers(1, 12))
def test_min_capacity_fits_within_requested_bin_count(sizes, n_bins):
    assert (
        len(reference_shard_loads(sizes, find_min_capacity(Counter(sizes), n_bins)))
        <= n_bins
    )


@given(SIZES, st.integers(1, 12))
def test_rebalanced_bin_exceeds_min_load_by_at_most_its_smallest_item(sizes, n_bins):
    counts = Counter(sizes)
    plan = list(
        rebalance_bins(
            best_fit_decreasing(counts, find_min_capacity(counts, n_bins)), n_bins
        )
    )
    items = [
        (placement.size, placement.first + offset)
        for placement in plan
        for offset in range(placement.n_items)
    ]
    assert sorted(items) == sorted(
        (size, index) for size, count in counts.items() for index in range(count)
    )
    loads = sum_by_key(
        (placement.bin, placement.size * placement.n_items) for placement in plan
    )
    min_load = min(loads[bin_id] for bin_id in range(n_bins))
    assert all(
        loads[placement.bin] - min_load <= placement.size
        for placement in plan
        if placement.size
    )
    assert max(loads.values()) <= max(
        reference_shard_loads(sizes, find_min_capacity(counts, n_bins)).values(),
        default=0,
    )


def test_oversized_item_leaves_other_bins_balanced():
    assert find_min_capacity({1_000: 1, 1: 90}, 4) == 30


def test_open_bins_tree_stays_balanced():
    bins = OpenBins()
    for i in range(1_000):
        bins.add(OpenBin(i, i))
    assert [bins.take_tightest(300).room for _ in range(700)] == list(range(300, 1_000))
    assert bins.take_tightest(300) is None and bins.height <= 11


def test_packing_edge_case_rows_and_hot_key_matches_reference(spark, as_if_huge):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *["hot"] * 300, *(f"{i:04}" for i in range(400))]
    texts += [random_text(rng, rng.randint(1, 40)) for _ in range(150)]
    rows = [*enumerate(texts), (None, "hot"), (None, None), (4, "x"), (4, "x")]
    docs = with_clashing_columns(make_documents_df(spark, rows), "shard", "slot")
    result = collect_records(
        with_slots(assign_shards(docs, octet_length("text"), md5("text"), capacity=500))
    )
    group_sizes = sum_by_key((text, len((text or "").encode())) for _, text in rows)
    loads = sum_by_key(
        (row["shard"], len((row["text"] or "").encode())) for row in result
    )
    assert len(result) == len(rows) and loads == reference_shard_loads(
        group_sizes.values(), 500
    )
    assert_gapless_and_grouped(result, lambda row: row["text"])


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    sharded = make_documents_df(
        spark, ((doc_id, "t") for doc_id in range(60))
    ).withColumn("shard", col("doc_id") % 3)
    write_shards(sharded, str(tmp_path / "shards"))
    slots = {row["doc_id"]: row["slot"] for row in collect_records(with_slots(sharded))}
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) == 3
    for file in files:
        assert [
            slots[doc_id]
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ] == list(range(20))


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(
    spark, tmp_path, many_tasks
):
    docs = with_clashing_columns(
        make_documents_df(spark, ((doc_id, "t") for doc_id in range(900))), "part"
    )
    sharded = docs.withColumn("shard", (col("doc_id") >= 40).cast("int"))
    write_shards(sharded, str(tmp_path / "shards"), rows_per_part=100)
    slots = {row["doc_id"]: row["slot"] for row in collect_records(with_slots(sharded))}
    small_shard_files, large_shard_files = (
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in (0, 1)
    )
    parts = [pq.ParquetFile(file).read() for file in large_shard_files]
    assert (
        len(small_shard_files) == 1
        and max(map(len, parts)) < 300
        and parts[0].column_names == docs.columns
    )
    assert [
        slots[doc_id] for part in parts for doc_id in part["doc_id"].to_pylist()
    ] == list(range(860))


@pytest.mark.parametrize(
    "limits", [{}, {"capacity": 5, "n_shards": 5}, {"n_shards": 0}]
)
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), lit(1), col("text"), **limits)


def test_query_fills_all_shards_evenly(spark):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_sample_table("documents")
    }
    rows = collect_records(queries.shard_documents(spark, data_folder("sf0.01")))
    assert sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    loads = sum_by_key((row["shard"], row["size"]) for row in rows)
    assert sorted(loads) == list(range(24)) and max(loads.values()) < 1.005 * min(
        loads.values()
    )
    assert_gapless_and_grouped(rows, lambda row: texts[row["doc_id"]])


@pytest.mark.parametrize("n_groups", [25, 100, 250])
def test_query_distributes_few_equal_size_groups_across_all_shards(
    spark, tmp_path, n_groups
):
    docs = [
        {"doc_id": doc_id, "text": f"text {doc_id % n_groups:03}"}
        for doc_id in range(4 * n_groups)
    ]
    rows = collect_records(
        queries.shard_documents(spark, write_table(tmp_path, "documents", docs))
    )
    round_robin_loads = sum_by_key((group % 24, 4 * 16) for group in range(n_groups))
    assert sorted(
        sum_by_key((row["shard"], row["size"]) for row in rows).values()
    ) == sorted(round_robin_loads.values())
    assert_gapless_and_grouped(rows, lambda row: row["doc_id"] % n_groups)

"""Test that the shared shuffle helpers lose no rows and distribute skewed keys across partitions."""

from pyspark.sql.functions import col

from curvematch.llm import shuffles
from curvematch.llm.exact_dedup import mark_exact_duplicates
from curvematch.llm.shuffles import (
    SHUFFLE_CLEANUP_CONF,
    bloom_semi_join,
    with_bloom_filter_flag,
    store,
    with_exclusive_prefix_sum,
)
from tests.support import assert_rows, max_partition_fraction


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df = with_bloom_filter_flag(
        spark.range(50_000), spark.range(1_000), "id", "passes"
    ).where("passes")
    assert matched_df.where("id < 1000").count() == 1_000 and matched_df.count() < 1_020


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "SIEVE_WORDS", 1)
    assert_rows(
        bloom_semi_join(spark.range(5_000), spark.range(1_000), "id"),
        spark.range(1_000),
    )
    docs = spark.range(1_500).selectExpr("id AS doc_id", "string(id % 1000) AS text")
    assert_rows(
        mark_exact_duplicates(docs).where("kept").select("doc_id"),
        spark.range(500, 1_500),
    )


def test_prefix_sum_on_skewed_key_matches_window_and_balances_partitions(
    spark, many_tasks
):
    df = spark.range(4_000).selectExpr(
        "id DIV 3990 AS key", "xxhash64(id) AS draw", "id"
    )
    prefix_sums = with_exclusive_prefix_sum(df, "before", col("id"), "key", "draw")
    assert_rows(
        prefix_sums,
        df.selectExpr("*", "sum(id) OVER (PARTITION BY key ORDER BY draw) - id"),
    )
    assert max_partition_fraction(prefix_sums) < 0.5


def test_large_duplicate_group_is_distributed_across_partitions(spark, many_tasks):
    docs = store(spark.range(4_000).selectExpr("id AS doc_id", "'copy' AS text"))
    assert max_partition_fraction(mark_exact_duplicates(docs).where("NOT kept")) < 0.5


def test_store_preserves_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    assert (
        store(spark.range(9).repartition(2)).count() == 9
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value
    )

"""Exact deduplication by progressive refinement, using only built-in Spark expressions.

Texts are grouped by length, then by prefix hash, and only candidates that match on both are hashed in full.
All other rows are unique and pass straight through from the scan without a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    ifnull,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from curvematch.llm.columns import isolate_columns, null_to_empty, restore_columns
from curvematch.llm.shuffles import n_partitions, with_bloom_filter_flag, store

PREFIX_CHARS = 256


def mark_exact_duplicates(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """Add `keep_id` (the largest `doc_id` with an identical `text`), `group_size` and a `kept` flag.

    `text` may be a normalising expression; null is treated as empty. Texts are compared by SHA-256. Exactly one
    row per text is kept, even when entire rows are duplicated. A null `doc_id` ranks below all others. Empty input
    produces empty output.
    """
    text = null_to_empty(text)
    probe = struct(
        octet_length(text).alias("length"),
        xxhash64(text.substr(1, PREFIX_CHARS)).alias("prefix"),
    )
    df = isolate_columns(docs, content=text, probe=probe)
    df = with_bloom_filter_flag(df, _find_candidate_keys(df), "probe", "survives")
    defaults = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    resolved_df = restore_columns(
        _resolve_duplicate_groups(df.where("survives")),
        docs,
        **{name: col(name) for name in defaults}
    )
    return restore_columns(df.where("NOT survives"), docs, **defaults).union(
        resolved_df
    )


def drop_exact_duplicates(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with their original columns."""
    marked_df = mark_exact_duplicates(
        isolate_columns(docs, content=null_to_empty(text)), "content"
    )
    return restore_columns(marked_df.where("kept"), docs)


def _find_candidate_keys(df: DataFrame) -> DataFrame:
    """Return the (length, prefix hash) keys that occur in more than one row."""
    keys_df = store(df.select("probe", "probe.length"))
    duplicate_lengths_df = keys_df.groupBy("length").count().where("count > 1")
    candidates_df = with_bloom_filter_flag(
        keys_df, duplicate_lengths_df, "length", "survives"
    ).where("survives")
    return store(candidates_df.groupBy("probe").count().where("count > 1"))


def _resolve_duplicate_groups(candidates_df: DataFrame) -> DataFrame:
    """Group by full hash, salted by `doc_id` to avoid skew: each group merges only one partial aggregate per salt."""
    salt = pmod(xxhash64("doc_id"), lit(n_partitions(candidates_df.sparkSession)))
    # With a nullable join key, Spark would push a null check down to the scan and hash the non-candidates too.
    digest = ifnull(unhex(sha2("content", 256)), lit(b""))
    hashed_df = candidates_df.withColumns({"digest": digest, "salt": salt})
    window = Window.partitionBy("digest")
    group_stats_df = hashed_df.groupBy("digest", "salt").agg(
        F.max(F.max("doc_id")).over(window).alias("keep_id"),
        F.sum(count("*")).over(window).alias("group_size"),
    )
    is_first_in_salt = (
        row_number().over(Window.partitionBy("digest", "salt").orderBy(desc("doc_id")))
        == 1
    )
    is_kept = is_first_in_salt & expr("doc_id <=> keep_id")
    return hashed_df.join(group_stats_df, ["digest", "salt"], "left").withColumn(
        "kept", is_kept
    )

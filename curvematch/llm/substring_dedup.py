"""Remove long substrings that also occur in an earlier document, using matching statistics on run-length indexes.

The corpus is too large to index in one task, so passages are first partitioned by anchor (see `kernels.anchors`): all
occurrences of a string are routed to its owner, the first document containing the string's anchor. A run-length index
is built from the owner's passages and probed with the others. A match resolves every occurrence of the string.
Unmatched strings stay unresolved in every occurrence and are routed again with the whole string as the anchor, until
none remain. Hashes only determine where bytes are compared, so the search is exact. Among exact duplicate documents,
identified by SHA-256, only the first and last are searched; those in between reuse the last one's spans.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from curvematch.llm.columns import isolate_columns, let, map_texts, restore_columns
from curvematch.llm.exchange import Exchange
from curvematch.llm.kernels.anchors import AnchorSelector, AnchorClaimReducer
from curvematch.llm.kernels.repeats import cut_spans, match_passages
from curvematch.llm.shuffles import (
    n_blocks,
    with_bloom_filter_flag,
    split_skewed_ids,
    store,
)
from curvematch.operators.skew import join_per_key
from curvematch.runtime import union_all

# Long texts are split into overlapping sections of this many windows to bound block and index sizes.
SECTION_WINDOWS = 1 << 16

ANCHORS_PER_BLOCK = 600_000
MAX_CHOICES = 32

CLAIMS_SCHEMA = "block long, bucket long, keys array<long>, owners array<long>, sections array<int>, uses array<int>"
REPLIES_SCHEMA = "block long, bucket long, keys array<long>, owners array<long>, sections array<int>, n_parts array<int>"
EXCERPT_SCHEMA = "doc_id long, text_hash long, section int, start long, content binary"
PASSAGES_SCHEMA = f"{EXCERPT_SCHEMA}, owner long, owner_section int, n_parts int"
DEDUP_RESULT_SCHEMA = (
    "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
)

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add `removed_spans` and `kept_bytes` by removing substrings of at least `min_bytes` found in an earlier document.

    Earlier means a smaller `doc_id`, and comparisons use the original texts. Spans are maximal removed ranges, given
    as half-open UTF-8 byte offsets. They may split a character, so `kept_bytes` is binary.
    Null text is treated as empty, and long texts are searched in overlapping sections. Rows with the same `doc_id` are
    not deduplicated against each other, so duplicate rows get identical results. Rows with a null `doc_id` are left
    intact and do not affect other rows. Other columns pass through, and empty input produces empty output.
    """
    regular_docs, skewed_docs = split_skewed_ids(
        isolate_columns(docs, text_hash=xxhash64("text"))
    )
    texts = union_all(
        df.select(*_DOCUMENT_KEY, "text")
        for df in (regular_docs, skewed_docs.dropDuplicates(_DOCUMENT_KEY))
    )
    spans = _spans_by_document(texts, min_bytes)
    skewed_with_spans = join_per_key(
        skewed_docs, spans, _DOCUMENT_KEY, "left", spread_by=["_number"]
    )
    docs_with_spans = union_all(
        [regular_docs.join(spans, _DOCUMENT_KEY, "left"), skewed_with_spans]
    )
    deduped = docs_with_spans.withColumn(
        "cut",
        map_texts(cut_spans, DEDUP_RESULT_SCHEMA, col("text").cast("binary"), "spans"),
    )
    return restore_columns(
        deduped,
        docs,
        removed_spans=col("cut.removed_spans"),
        kept_bytes=col("cut.kept_bytes"),
    )


def repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return possibly overlapping spans (`doc_id`, `text_hash`, `start`, `length`) covering all duplicated bytes."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    excerpts = _split_into_sections(docs, min_bytes)
    n_choices = min(min_bytes // 2 + 1, MAX_CHOICES)
    matched_spans = [excerpts.limit(0).withColumn("length", lit(0).cast("long"))]
    for seed in count():
        n_bytes = excerpts.agg(F.sum(F.length("content"))).first()[0]
        if not n_bytes:
            return union_all(matched_spans).select(
                "doc_id", "text_hash", "start", "length"
            )
        exchange = Exchange(
            n_blocks(
                docs.sparkSession, n_bytes, ANCHORS_PER_BLOCK * (n_choices + 1) / 2
            )
        )
        selector = AnchorSelector(min_bytes, n_choices, seed, exchange.hops[0])
        results = store(
            _match_passages(
                _find_candidate_passages(excerpts, selector, exchange), min_bytes
            )
        )
        matched_spans.append(results.where("content IS NULL"))
        excerpts = results.where("content IS NOT NULL").drop("length")
        n_choices = 1


def _spans_by_document(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the sorted duplicate `spans` per document, omitting documents with none."""

    def find_spans(df: DataFrame) -> DataFrame:
        span = struct("start", expr("start + length AS end"))
        return (
            repeated_spans(df, window_size)
            .groupBy(*_DOCUMENT_KEY)
            .agg(sort_array(collect_list(span)).alias("spans"))
        )

    duplicates = _find_intermediate_duplicates(
        texts.where(octet_length("text") >= window_size)
    )
    if duplicates.isEmpty():
        return find_spans(texts)
    flagged = with_bloom_filter_flag(texts, duplicates, "doc_id", "_likely")
    false_positives = store(
        flagged.where("_likely").join(duplicates, _DOCUMENT_KEY, "left_anti")
    )
    spans = store(
        find_spans(union_all([flagged.where("NOT _likely"), false_positives]))
    )
    last_doc_spans = spans.withColumnRenamed("doc_id", "last_id")
    duplicate_spans = join_per_key(
        duplicates, last_doc_spans, ["last_id", "text_hash"], spread_by=["doc_id"]
    )
    return union_all([spans, duplicate_spans.drop("last_id")])


def _find_intermediate_duplicates(texts: DataFrame) -> DataFrame:
    """Return documents that have both an earlier and a later exact duplicate, with their group's `last_id`."""
    digest = unhex(sha2(col("text").cast("binary"), 256)).alias("digest")
    digests = store(texts.select(*_DOCUMENT_KEY, digest))
    id_bounds = [
        expr("min(bigint(doc_id)) AS first_id"),
        expr("max(bigint(doc_id)) AS last_id"),
    ]
    groups = store(
        digests.groupBy("digest").agg(*id_bounds, expr("count(*) AS n")).where("n > 2")
    )
    members = join_per_key(digests, groups, ["digest"], spread_by=["doc_id"])
    return store(
        members.where("first_id < doc_id AND doc_id < last_id")
        .select(*_DOCUMENT_KEY, "last_id")
        .distinct()
    )


def _split_into_sections(docs: DataFrame, window_size: int) -> DataFrame:
    starts = sequence(
        lit(1), octet_length("text") - (window_size - 1), lit(SECTION_WINDOWS)
    )
    length = lit(SECTION_WINDOWS + window_size - 1)
    sections = let(
        col("text").cast("binary"),
        lambda data: transform(starts, lambda start: data.substr(start, length)),
    )
    return (
        docs.where(col("doc_id").isNotNull() & (octet_length("text") >= window_size))
        .select(
            col("doc_id").cast("long"),
            xxhash64("text").alias("text_hash"),
            sections.alias("sections"),
        )
        .select(
            "doc_id",
            "text_hash",
            posexplode_outer("sections").alias("section", "content"),
        )
        .withColumn("start", col("section").cast("long") * SECTION_WINDOWS)
    )


def _find_candidate_passages(
    excerpts: DataFrame, selector: AnchorSelector, exchange: Exchange
) -> DataFrame:
    """Return passages that share an anchor, with their owners. Each block emits one claim per distinct anchor."""
    block_id = pmod(xxhash64("doc_id", "text_hash", "start"), lit(exchange.n_blocks))
    blocks = exchange.grouped(excerpts.withColumn("block", block_id), "block")
    claims = blocks.applyInArrow(lambda table: selector.claim(table), CLAIMS_SCHEMA)
    replies = exchange.grouped(
        exchange.answer(claims, AnchorClaimReducer(), REPLIES_SCHEMA), "block"
    )
    return blocks.cogroup(replies).applyInArrow(
        lambda table, owners: selector.cut_passages(table, owners), PASSAGES_SCHEMA
    )


def _match_passages(passages: DataFrame, window_size: int) -> DataFrame:
    """Match passages against their owner's. Skewed owners are salted, with their own passages replicated per salt."""
    salts_sql = "if(is_source, sequence(0, n_parts - 1), array(pmod(hash(doc_id, start), n_parts)))"
    return (
        passages.withColumn(
            "is_source", expr("doc_id = owner AND section = owner_section")
        )
        .withColumn("part", explode(expr(salts_sql)))
        .withColumn("group", xxhash64("owner", "owner_section", "n_parts", "part"))
        .drop("owner_section", "n_parts", "part")
        .repartition("group")
        .sortWithinPartitions("group", desc("is_source"))
        .mapInArrow(
            partial(match_passages, window_size), f"{EXCERPT_SCHEMA}, length long"
        )
    )

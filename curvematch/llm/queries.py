"""Predefined queries that each run one operator with production settings on a full table in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    char_length,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    ifnull,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
    when,
)

from curvematch.llm.bpe import BytePairTokenizer
from curvematch.llm.chat import ChatTemplate, format_conversations
from curvematch.llm.columns import null_to_empty, with_struct_fields, word_count
from curvematch.llm.exact_dedup import mark_exact_duplicates
from curvematch.llm.language_id import fit_language_identifier
from curvematch.llm.lm_scoring import cross_entropy_difference
from curvematch.llm.mixing import MixtureLevel, Mixture
from curvematch.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from curvematch.llm.prefix_trie import PrefixTrie
from curvematch.llm.quality import (
    assess_quality,
    derive_examples,
    fit_line_model,
    find_recurring_lines,
)
from curvematch.llm.repair import ConversationRepair
from curvematch.llm.sharding import assign_shards, with_slots
from curvematch.llm.shuffles import store
from curvematch.llm.substring_dedup import remove_repeated_passages
from curvematch.llm.toxicity import fit_toxicity_model, labelled_texts
from curvematch.llm.turns import conversation_key, digest_by_key

TOKENIZER_FILE = "byte_bpe_50k.json"

N_SHARDS = 24

# Size of a document id, which counts towards the shard size in addition to the text.
ID_BYTES = 8

# Documents have no domain column, so the mixture uses this size threshold to separate long-form from short-form text.
LONG_FORM_BYTES = 4_000

# Scores at or above this are classified as toxic. Set low because false negatives cost more than false positives.
TOXICITY_THRESHOLD = 0.3

# Ids of identical conversations are concatenated in pages of this size before the pages are combined and hashed.
IDS_PER_PAGE = 1 << 16


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def with_token_ids(docs: DataFrame) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and SHA-256 digests of the token ids and the decoded text."""
    encoded = with_struct_fields(
        docs, BytePairTokenizer.from_file(TOKENIZER_FILE).round_trip("text")
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests for comparing runs or tokenizers."""
    encoded = with_token_ids(read_table(spark, folder, "documents"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of 24 byte-balanced shards with identical texts co-located. `grown_shard` is always null."""
    text = null_to_empty("text")
    entries = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(_sha256(text)).alias("digest"),
    )
    sharded = assign_shards(
        store(entries), col("size"), col("digest"), n_shards=N_SHARDS
    )
    return with_slots(store(sharded), ["doc_id", "digest"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates by text, keeping the document with the highest `doc_id` in each group."""
    docs = read_table(spark, folder, "documents").withColumn(
        "text_sha256", _sha256(null_to_empty("text"))
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize each document's removed and remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256(col("kept_bytes")).alias("kept_sha256"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document. The 25% `held_out` split is excluded from training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _is_held_out())
    predictions = fit_language_identifier(docs.where("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_char", "rejected"
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference against the high-quality, non-toxic set; lower is more similar."""
    reference_labels = read_table(spark, folder, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(
        read_table(spark, folder, "documents"), reference_labels
    )


def training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture weighted by domain, then by language, then uniformly by source.

    The budget is the total word count of `docs`, with a limit of two epochs.
    """
    domain = when(octet_length("text") >= LONG_FORM_BYTES, "long-form").otherwise(
        "short-form"
    )
    levels = [
        MixtureLevel(domain, {"short-form": 0.6, "long-form": 0.4}),
        MixtureLevel(col("lang"), {"en": 0.4}, default=0.2),
        MixtureLevel(col("source")),
    ]
    return Mixture(docs, levels, word_count("text"), share=1.0, max_epochs=2)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents sampled by `training_mixture`, each with its `epoch`."""
    return training_mixture(read_table(spark, folder, "documents")).select()


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the output and hash the recovered turns and loss-span text."""
    template = ChatTemplate()
    parsed = format_conversations(turns, template).withColumns(
        {
            "turns": template.read_turns(col("formatted")),
            "trained": array_join(
                template.read_trained_texts(col("formatted"), col("loss_spans")), ""
            ),
        }
    )
    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256(array_join(transcript, "")).alias("turns_sha256"),
        char_length("trained").cast("long").alias("loss_chars"),
        _sha256(col("trained")).alias("loss_sha256"),
        char_length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose two-word shingle sets are at least 80% similar."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=2, percent=80),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Assess the quality of each document with a line classifier trained on the labelled documents."""
    docs = read_table(spark, folder, "documents")
    recurring = find_recurring_lines(docs)
    model = fit_line_model(
        derive_examples(docs, read_table(spark, folder, "labels"), recurring), recurring
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_boilerplate = (
        size(array_remove("is_boilerplate", False))
        .cast("long")
        .alias("n_boilerplate_lines")
    )
    assessed = assess_quality(docs, model, recurring)
    return assessed.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share", n_boilerplate
    )


def summarize_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return metrics for each prefix trie node, with a digest of the sorted ids of the conversations ending there."""
    trie = PrefixTrie(turns, conversations)
    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    pages = (
        trie.ends()
        .dropna()
        .groupBy("node_id", expr(f"conv_id div {IDS_PER_PAGE} AS place"))
    )
    digests = digest_by_key(pages.agg(ids.alias("piece")), "node_id", ",")
    node_cols = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    return (
        trie.nodes()
        .join(digests, "node_id", "left")
        .select(*node_cols, _digest_or_empty_hash().alias("ends_sha256"))
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic. The 25% `held_out` split is excluded from training."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = fit_toxicity_model(
        labelled_texts(docs, labels.where(~_is_held_out()))
    ).predict(docs, TOXICITY_THRESHOLD)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def audit_repairs(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's faults and minimum-cost repair, with a digest of its repaired `role:text` lines."""
    repair = ConversationRepair(turns, conversations)
    lines = repair.turns().select(
        conversation_key(), expr("turn AS place"), expr("role || ':' || text AS piece")
    )
    report = repair.report()
    joined = report.select("*", conversation_key()).join(
        digest_by_key(lines, "conv", "\n"), "conv", "left"
    )
    return joined.select(
        *report.columns, _digest_or_empty_hash().alias("repaired_sha256")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _digest_or_empty_hash() -> Column:
    return ifnull("sha256", _sha256(lit("")))


def _sha256(content: Column) -> Column:
    return sha2(content, 256)

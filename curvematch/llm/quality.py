"""Score document quality by classifying lines and computing the fraction of text that is content.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate based on its length, character
classes, repetition within the document and across the corpus, and the labels of adjacent lines. Viterbi decoding finds
the best label sequence for each document. There are no lexical features, so one model covers all space-delimited
languages. Apart from the columns the caller selects, only a few numbers per line are shuffled.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    lit,
    size,
    split,
    xxhash64,
)

from curvematch.llm.columns import (
    isolate_columns,
    map_texts,
    null_to_empty,
    restore_columns,
)
from curvematch.llm.kernels import crf
from curvematch.llm.kernels.arrays import lengths_to_offsets, runs
from curvematch.llm.kernels.lines import (
    FEATURES,
    fingerprint,
    flag_lines,
    label,
    list_features,
    measure,
)
from curvematch.llm.shuffles import with_bloom_filter_flag, store
from curvematch.operators.skew import join_per_key

# Training data is sampled in runs of this many consecutive lines, so a long document cannot dominate the sample.
LINES_PER_RUN = 16

# Edits move at most one in five near-duplicates into a similarity group (`kin`) of its own, i.e. one outlier group
# for every four copies that stay in the main group.
COPIES_PER_OUTLIER_GROUP = 4

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, lines array<struct<number: int, n_chars: long, score: double>>"
)
LABELS_SCHEMA = "is_boilerplate array<boolean>, content_share double"


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeated_percent: int = 30
    min_content_share: float = 0.5


def find_recurring_lines(docs: DataFrame, min_documents: int = 6) -> DataFrame:
    """Find lines that occur in at least `min_documents` unrelated texts.

    Returns their zero-based line numbers in `recurring`, per `text_hash`. Exact and near-duplicates of a text do not
    make its lines recurring, however many there are. Texts with no recurring lines are omitted.
    """
    fingerprints = map_texts(
        fingerprint, "kin long, lines array<struct<number: int, hash: long>>", "text"
    )
    texts = docs.select(
        _text_hash().alias("text_hash"), fingerprints.alias("marks")
    ).select("text_hash", "marks.*")
    lines = store(texts.dropDuplicates(["text_hash"])).select(
        "text_hash", "kin", inline("lines")
    )
    by_text = lines.select("hash", "kin", "text_hash").distinct()
    by_group = by_text.groupBy("hash", "kin").agg((count("*") - 1).alias("n_copies"))
    n_unrelated = count("*") - F.sum("n_copies") / COPIES_PER_OUTLIER_GROUP
    frequent = store(
        by_group.groupBy("hash")
        .agg(n_unrelated.alias("n"))
        .where(col("n") >= min_documents)
        .drop("n")
    )
    candidates = with_bloom_filter_flag(lines, frequent, "hash", "is_likely").where(
        "is_likely"
    )
    matches = join_per_key(candidates, frequent, ["hash"], spread_by=["text_hash"])
    return store(
        matches.groupBy("text_hash").agg(collect_list("number").alias("recurring"))
    )


def assess_quality(
    docs: DataFrame,
    model: crf.Crf,
    recurring: DataFrame | None = None,
    rules: QualityRules | None = None,
) -> DataFrame:
    """Add document-level metrics, per-line labels, and the `base_failed` and `kept` flags.

    Words are split on ASCII whitespace and lines on line feeds. `recurring` is the output of `find_recurring_lines`
    for a corpus containing these texts; if omitted, each text is scored in isolation.

    - `n_words` and `word_chars`: the word count, and the total length of the words in code points.
    - `n_symbols`: the number of `# * $ % & | < >` characters.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by an 8-gram that occurs more than once in the text.
    - `is_boilerplate`: one flag per line, false for blank lines. Ties resolve to content.
    - `content_share`: the fraction of `word_chars` in non-boilerplate lines.
    - `base_failed`: true if there are too few words or too many repeated words.
    - `kept`: true if `base_failed` is false and `content_share` meets the minimum.

    Null text is treated as empty: all metrics are 0 and `kept` is false. Long texts are processed in full by a single
    task. Each input row, including duplicates, produces one output row, and other columns pass through.
    """
    rules = rules or QualityRules()
    rows = isolate_columns(
        docs,
        text_hash=_text_hash(),
        own=map_texts(partial(measure, model), METRICS_SCHEMA, "text"),
    )
    labels = map_texts(
        partial(label, model), LABELS_SCHEMA, "own.lines", "own.n_lines", "recurring"
    )
    counts = {name: col("own")[name] for name in COUNT_COLUMNS}
    content_share = col("labels.content_share")
    n_words = counts["n_words"]
    n_repeated = counts["n_repeat_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeated_percent * n_words
    )
    return restore_columns(
        _with_recurring(rows, recurring).withColumn("labels", labels),
        docs,
        **counts,
        is_boilerplate=col("labels.is_boilerplate"),
        content_share=content_share,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= rules.min_content_share),
    )


def content_text() -> Column:
    """Return the text with boilerplate lines removed. Apply to the output of `assess_quality`."""
    content_lines = F.filter(
        _split_lines(), lambda _, index: ~col("is_boilerplate")[index]
    )
    return array_join(content_lines, "\n")


def derive_examples(
    docs: DataFrame,
    labels: DataFrame,
    recurring: DataFrame | None = None,
    max_documents: int = 4_000,
) -> DataFrame:
    """Derive weakly supervised line-level training examples from the document-level `quality` in `labels`.

    All `recurring` lines, and all lines of documents with quality 0, are labelled as boilerplate. Up to `max_documents`
    are sampled by id hash. Null labels are ignored, and the minimum is used if a document has several.
    """
    valid_labels = labels.dropna(subset=["doc_id", "quality"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("is_poor")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    texts = store(
        docs.select("doc_id", "text", _text_hash().alias("text_hash")).join(
            broadcast(sample), "doc_id"
        )
    )
    recurring_flags = map_texts(
        flag_lines, "array<boolean>", "recurring", size(_split_lines())
    )
    flagged = _with_recurring(texts, recurring).withColumn("recurs", recurring_flags)
    return store(
        flagged.selectExpr(
            "doc_id",
            "text",
            "transform(recurs, flag -> flag OR is_poor) AS is_boilerplate",
        )
    )


def fit_line_model(
    examples: DataFrame,
    recurring: DataFrame | None = None,
    max_lines: int = 32_000,
    penalty: float = 1.0,
) -> crf.Crf:
    """Fit the CRF on a sample of up to `max_lines` lines, using `is_boilerplate` as the labels.

    Blank and unlabelled lines are ignored. If duplicate texts have conflicting labels, boilerplate takes precedence.
    With no training lines, the model predicts content for every line.
    """
    texts = examples.select(
        "doc_id", "text", "is_boilerplate", _text_hash().alias("text_hash")
    )
    line_features = map_texts(
        list_features,
        "array<struct<number: int, features: array<double>>>",
        "text",
        "recurring",
    )
    sample = (
        _with_recurring(texts, recurring)
        .select("text_hash", "is_boilerplate", line_features.alias("lines"))
        .select("text_hash", "is_boilerplate", inline("lines"))
        .groupBy("text_hash", "number", "features")
        .agg(F.max(get("is_boilerplate", "number").cast("int")).alias("label"))
        .where("label IS NOT NULL")
        .withColumn("run", expr(f"xxhash64(text_hash, number div {LINES_PER_RUN})"))
        .orderBy("run", "number")
        .limit(max_lines)
        .toArrow()
    )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    _, run_lengths = runs(sample["run"].to_numpy())
    return crf.fit(
        features, sample["label"].to_numpy(), lengths_to_offsets(run_lengths), penalty
    )


def _with_recurring(df: DataFrame, recurring: DataFrame | None) -> DataFrame:
    if recurring is None:
        return df.withColumn("recurring", lit(None).cast("array<int>"))
    return join_per_key(df, recurring, ["text_hash"], "left", spread_by=["doc_id"])


def _text_hash() -> Column:
    return xxhash64("text")


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")

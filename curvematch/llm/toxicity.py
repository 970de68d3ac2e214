"""Score texts for toxicity with a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

Features are binary n-gram indicators, which capture stems, inflections and misspellings in any script. Spark computes
each n-gram's toxic and non-toxic document frequency over all labelled texts. Each feature is scaled by the log-count
ratio of the two, and logistic regression learns its coefficient (Wang and Manning, "Baselines and Bigrams", 2012).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    ln,
    make_valid_utf8,
    size,
    try_divide,
    when,
    xxhash64,
)

from curvematch.llm.columns import (
    MEGABYTE,
    isolate_columns,
    map_texts,
    null_to_empty,
    restore_columns,
)
from curvematch.llm.kernels.arrays import lengths_to_offsets
from curvematch.llm.kernels.char_grams import (
    count_texts,
    extract_feature_sets,
    list_features,
)
from curvematch.llm.kernels.logistic import Examples, fit_scaled, sigmoid, sparse_sums
from curvematch.llm.shuffles import (
    n_blocks,
    with_bloom_filter_flag,
    store,
    with_exclusive_prefix_sum,
)

# Per-task counts have a fixed maximum size, so each task pre-aggregates this much text before the shuffle.
BYTES_PER_COUNT = 64 * MEGABYTE

# Fixed memory overhead per sampled text, measured in feature entries.
ENTRIES_PER_TEXT = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier over sorted n-gram hash buckets (`features`), with log-count `ratios` and `coefficients`."""

    lengths: tuple[int, ...]
    features: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability that the text is toxic, and `predicted`: 1 if `score >= threshold`, else 0.

        Only `text` is read; long texts are processed in chunks without truncation. Null or empty text has no features
        and is scored by the intercept alone. All rows are kept, including duplicates, and equal texts get equal scores.
        """
        ngram_lengths = self.lengths
        features = self.features
        intercept = self.intercept
        weights = self.coefficients * self.ratios

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    sparse_sums(
                        weights, *extract_feature_sets(ngram_lengths, features, texts)
                    )
                    + intercept
                )
            )

        scored = isolate_columns(
            docs, score=map_texts(predict_proba, "double", make_valid_utf8("text"))
        )
        return restore_columns(
            scored,
            docs,
            score=col("score"),
            predicted=(col("score") >= threshold).cast("int"),
        )


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `text` and `toxic` for each labelled document. A Bloom filter drops most others during the scan."""
    valid_labels = labels.select("doc_id", "toxic").dropna().distinct()
    candidates = with_bloom_filter_flag(
        docs.select("doc_id", "text"), valid_labels, "doc_id", "is_likely"
    ).where("is_likely")
    return candidates.join(valid_labels, "doc_id").select("text", "toxic")


def fit_toxicity_model(
    labelled: DataFrame,
    ngram_lengths: Sequence[int] = (3, 4, 5, 6),
    min_g_statistic: float = 15.1,
    max_features: int = 1 << 16,
    sample_entries: int = 1 << 22,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on `text` and `toxic` (0 or 1), after dropping duplicates and rows with any other label.

    Feature selection keeps the top `max_features` n-grams whose likelihood-ratio statistic against the label is at
    least `min_g_statistic` (the default corresponds to p = 0.0001). This bounds the size of the model, which is sent
    to every task. Coefficients are fitted with `l2_penalty` on a sample of at most `sample_entries` feature entries,
    half per label, plus one text. The sample is selected by text hash and reweighted to the true class proportions.
    Every score is 0 if there are no toxic texts, and 1 if there are only toxic texts.
    """
    ngram_lengths = tuple(ngram_lengths)
    text = make_valid_utf8(null_to_empty("text"))
    examples = labelled.select(
        text.alias("text"), expr("try_cast(toxic AS int) AS label")
    ).where("label IN (0, 1)")
    examples = store(
        examples.withColumn("draw", xxhash64("text")).dropDuplicates(["draw", "label"])
    )
    totals = examples.selectExpr(
        "count_if(label = 0)",
        "count_if(label = 1)",
        "ifnull(sum(octet_length(text)), 0)",
    )
    *n_texts, n_bytes = totals.first()
    if not all(n_texts):
        return ToxicityModel(
            ngram_lengths,
            np.zeros(0, int),
            np.zeros(0),
            np.zeros(0),
            np.inf if n_texts[1] else -np.inf,
        )

    blocks = examples.coalesce(
        n_blocks(labelled.sparkSession, n_bytes, BYTES_PER_COUNT)
    )
    counts = blocks.mapInArrow(
        partial(count_texts, ngram_lengths), "bucket int, n_0 int, n_1 int"
    )
    counts = store(
        counts.groupBy("bucket").agg(
            F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1")
        )
    )
    significant = counts.withColumn("evidence", _g_statistic(n_texts)).where(
        col("evidence") >= min_g_statistic
    )
    selected = significant.orderBy(desc("evidence"), "bucket").limit(max_features)
    feature_table = (
        selected.select("bucket", _log_count_ratio(counts).alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    features = feature_table["bucket"].to_numpy()
    ratios = feature_table["ratio"].to_numpy()

    features_col = map_texts(
        partial(list_features, ngram_lengths, features), "array<int>", "text"
    )
    sample = _sample_per_label(examples, features_col, sample_entries, n_texts)
    return ToxicityModel(
        ngram_lengths, features, ratios, *fit_scaled(sample, ratios, l2_penalty)
    )


def _log_count_ratio(counts: DataFrame) -> Column:
    """Return the log ratio of an n-gram's relative frequency in toxic vs. non-toxic texts, with add-one smoothing."""
    total_0, total_1 = counts.selectExpr(
        "ifnull(sum(n_0 + 1), 1)", "ifnull(sum(n_1 + 1), 1)"
    ).first()
    return ln((col("n_1") + 1) / total_1) - ln((col("n_0") + 1) / total_0)


def _g_statistic(n_texts: Sequence[int]) -> Column:
    """Return the G statistic for the 2x2 contingency table of label and n-gram presence."""
    doc_fraction = (col("n_0") + col("n_1")) / sum(n_texts)
    terms = []
    for label, total in enumerate(n_texts):
        n_present = col(f"n_{label}")
        for observed, expected in (
            (n_present, total * doc_fraction),
            (total - n_present, total * (1 - doc_fraction)),
        ):
            terms.append(
                when(
                    observed > 0, observed * ln(try_divide(observed, expected))
                ).otherwise(0)
            )
    return 2 * sum(terms)


def _sample_per_label(
    examples: DataFrame, features_col: Column, n_entries: int, n_texts: Sequence[int]
) -> Examples:
    """Collect a stratified sample of `features_col`, taking each label's first texts in `draw` order."""
    sizes = store(
        examples.select(
            "label", "draw", (size(features_col) + ENTRIES_PER_TEXT).alias("size")
        )
    )
    in_budget = with_exclusive_prefix_sum(
        sizes, "before", col("size"), "label", "draw"
    ).where(col("before") <= n_entries / 2)
    label_cutoffs = in_budget.groupBy("label").agg(F.max("draw").alias("last_draw"))
    sampled = examples.join(broadcast(label_cutoffs), "label").where(
        "draw <= last_draw"
    )
    table = (
        sampled.select("label", "draw", features_col.alias("places"))
        .toArrow()
        .sort_by("label")
        .sort_by("draw")
    )
    labels = table["label"].to_numpy()
    feature_indices = table["places"]
    weights = (np.array(n_texts) / np.bincount(labels))[labels]
    offsets = lengths_to_offsets(pc.list_value_length(feature_indices).to_numpy())
    return Examples(
        pc.list_flatten(feature_indices).to_numpy(), offsets, labels, weights
    )

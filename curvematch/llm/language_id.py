"""Identify languages with one interpolated Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy, in bits per character. Cross-validation
on the labelled texts calibrates the confidence score and the thresholds for rejecting unknown languages.
"""

from dataclasses import dataclass
from functools import partial
from math import log, log2
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    exp,
    get,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    sqrt,
    when,
    xxhash64,
)

from curvematch.llm.columns import MEGABYTE, isolate_columns, map_texts, restore_columns
from curvematch.llm.kernels.char_models import (
    ALPHABET_SIZE,
    CharModel,
    cross_entropies,
    cross_validate,
)
from curvematch.llm.shuffles import store
from curvematch.operators.skew import join_per_key

UNDETERMINED = "und"

N_FOLDS = 4

# Prior cross-entropy for a known language: half the bits per character of an unseen script.
PRIOR_BITS = log2(ALPHABET_SIZE) / 2

# Pseudo-count, in texts, for shrinking a language's typical cross-entropy towards the pooled estimate.
PRIOR_WEIGHT = 10

# Texts above this multiple of their language's median cross-entropy count as mislabelled and do not affect the margin.
OUTLIER_FACTOR = 2.5

# Minimum size charged for a sampled text, which also bounds the number of calibration rows.
MIN_SAMPLED_BYTES = 100

MODEL_SCHEMA = (
    "lang string, gram_hashes array<long>, weights array<float>, context_hashes array<long>, backoffs array<float>, "
    "unseen_bits array<double>"
)


@dataclass(frozen=True)
class Calibration:
    """A text of n characters is rejected above `typical_bits[language] + margin * sqrt(1 + short_chars / n)`.

    Each additional bit of loss over the whole text makes a language `exp(sharpness)` times less likely.
    """

    typical_bits: list[float]
    margin: float = 0.0
    short_chars: float = 0.0
    sharpness: float = log(2)


@dataclass(frozen=True)
class LanguageIdentifier:
    models: dict[str, CharModel]
    order: int
    calibration: Calibration

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its probability `score`, its `bits_per_char`, and a `rejected` flag.

        Only `text` is read, without truncation; long texts are scored in chunks. A rejected text matches no trained
        language, but `lang_pred` still holds the nearest one. Ties are broken by language name. If the text is null or
        has no letters, or no language was trained, the result is "und", 0, null and rejected. Each input row,
        including duplicates, produces one output row, and other columns pass through.
        """
        scored = isolate_columns(
            docs, measured=_score_texts(self.models, self.order)
        ).select("*", "measured.*")
        calibration = self.calibration
        n_chars = col("n_chars")
        min_bits = array_min("bits")
        best_index = array_position("bits", min_bits).cast("int") - 1
        is_scorable = _has_letter() & (n_chars > 0) & min_bits.isNotNull()
        scale = calibration.sharpness * n_chars
        normalizer = aggregate(
            "bits", lit(0.0), lambda acc, bits: acc + exp(scale * (min_bits - bits))
        )
        excess_bits = min_bits - get(
            lit(calibration.typical_bits).cast("array<double>"), best_index
        )
        exceeds_margin = excess_bits > calibration.margin * sqrt(
            1 + calibration.short_chars / n_chars
        )
        language = get(lit(list(self.models)).cast("array<string>"), best_index)
        return restore_columns(
            scored,
            docs,
            lang_pred=when(is_scorable, language).otherwise(UNDETERMINED),
            score=when(is_scorable, 1 / normalizer).otherwise(0.0),
            bits_per_char=when(is_scorable, min_bits),
            rejected=when(is_scorable, exceeds_margin).otherwise(True),
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `predict` does not reject, with their columns unchanged."""
        return restore_columns(
            self.predict(isolate_columns(docs)).where("NOT rejected"), docs
        )


def fit_language_identifier(
    labelled: DataFrame,
    order: int = 4,
    sample_bytes: int = 16 * MEGABYTE,
    false_rejection_rate: float = 0.002,
) -> LanguageIdentifier:
    """Train on a sample of `text` and `lang`, ignoring rows with no language or no letters.

    The sample holds at most `sample_bytes`, split equally across languages, plus one text per language. It is selected
    by text hash and deduplicated. The cap bounds the size of the models, which are sent to every task. Every language
    gets a finite rejection threshold: the fewer texts it has, the closer this is to the pooled threshold.
    """
    sample = store(_sample_per_language(labelled, sample_bytes))

    def fit_model(texts: pa.Table) -> pa.Table:
        model, held_out_bits = cross_validate(
            texts.sort_by("draw")["text"].combine_chunks(), order, N_FOLDS
        )
        arrays = model._asdict() | {"unseen_bits": held_out_bits}
        return pa.table(
            {
                "lang": texts["lang"][:1],
                **{name: [array] for name, array in arrays.items()},
            }
        )

    fitted = (
        sample.groupBy("lang")
        .applyInArrow(fit_model, MODEL_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    models = {
        language: CharModel(
            *(np.array(fitted[name][index].values) for name in CharModel._fields)
        )
        for index, language in enumerate(fitted["lang"].to_pylist())
    }
    if not models:
        return LanguageIdentifier(models, order, Calibration([]))
    scored = sample.select(
        "lang", "draw", _score_texts(models, order).alias("measured")
    )
    scores = (
        scored.select("lang", "draw", "measured.*")
        .toArrow()
        .sort_by("draw")
        .sort_by("lang")
        .to_pydict()
    )
    label_mask = np.array(scores["lang"], object)[:, None] == np.array(
        list(models), object
    )
    bits = np.array(scores["bits"])
    n_chars = np.array(scores["n_chars"])
    # Only the model of a text's own language was trained on it, so only that score needs a held-out value.
    bits[label_mask] = np.concatenate(fitted["unseen_bits"].to_pylist())
    is_valid = ~np.isnan(bits[label_mask]) & (n_chars > 0)
    calibration = _calibrate(
        bits[is_valid], n_chars[is_valid], label_mask[is_valid], false_rejection_rate
    )
    return LanguageIdentifier(models, order, calibration)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _score_texts(models: dict[str, CharModel], order: int) -> Column:
    kernel = partial(cross_entropies, list(models.values()), order)
    return map_texts(
        kernel, "n_chars long, bits array<double>", make_valid_utf8("text")
    )


def _sample_per_language(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Take each language's first texts by `draw`. A prefilter keeps only about twice that, regardless of input size."""
    texts = labelled.where(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        make_valid_utf8("text").alias("text"),
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
        greatest(octet_length("text"), lit(MIN_SAMPLED_BYTES)).alias("size"),
    )
    language_stats = store(
        texts.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("draw").alias("first_draw")
        )
    )
    bytes_per_language = sample_bytes / max(language_stats.count(), 1)
    by_draw = Window.partitionBy("lang").orderBy("draw")
    return (
        join_per_key(texts, language_stats, ["lang"], spread_by=["draw"])
        .where(col("draw") <= col("first_draw") + 2 * bytes_per_language / col("total"))
        .dropDuplicates(["lang", "draw"])
        .withColumn("before", F.sum("size").over(by_draw) - col("size"))
        .where(col("before") < bytes_per_language)
        .select("lang", "text", "draw")
    )


def _calibrate(
    bits: np.ndarray,
    n_chars: np.ndarray,
    label_mask: np.ndarray,
    false_rejection_rate: float,
) -> Calibration:
    """Fit the calibration to the held-out cross-entropies in `bits`. Thresholds use each text's nearest language."""
    if not len(bits):
        return Calibration([PRIOR_BITS] * bits.shape[1])
    min_bits = bits.min(axis=1)
    predicted = bits.argmin(axis=1)
    bits_by_language = [
        min_bits[(predicted == index) & has_label]
        for index, has_label in enumerate(label_mask.T)
    ]
    pooled_bits = _shrink_towards_prior(PRIOR_BITS, 1, min_bits)
    typical_bits = np.array(
        [
            _shrink_towards_prior(pooled_bits, PRIOR_WEIGHT, values)
            for values in bits_by_language
        ]
    )
    # Measure the spread around each language's own median, so a rare language's poor model does not inflate it.
    medians = np.array(
        [np.median(values if len(values) else min_bits) for values in bits_by_language]
    )[predicted]
    is_inlier = min_bits <= OUTLIER_FACTOR * medians
    margin_params = _fit_margin(
        (min_bits - medians)[is_inlier], n_chars[is_inlier], false_rejection_rate
    )
    return Calibration(
        typical_bits.tolist(), *margin_params, _fit_sharpness(bits, n_chars, label_mask)
    )


def _shrink_towards_prior(prior: float, weight: int, values: np.ndarray) -> float:
    """Average the median of `values` with a `prior` that counts as `weight` observations."""
    return (
        float(np.average([prior, np.median(values)], weights=[weight, len(values)]))
        if len(values)
        else prior
    )


def _fit_margin(
    excess_bits: np.ndarray, n_chars: np.ndarray, false_rejection_rate: float
) -> tuple[float, float]:
    """Fit the rejection margin above a language's typical bits, and the text length below which variance grows."""

    def deviance(short_chars: float) -> float:
        variances = 1 + short_chars / n_chars
        return np.mean(excess_bits**2 / variances) * np.exp(np.mean(np.log(variances)))

    short_chars = min(np.geomspace(1, 4096, 25), key=deviance)
    scaled = excess_bits / np.sqrt(1 + short_chars / n_chars)
    # The normal approximation provides a floor when there are too few texts to estimate such an extreme quantile.
    normal_quantile = NormalDist().inv_cdf(1 - false_rejection_rate) * np.sqrt(
        np.mean(scaled**2)
    )
    margin = max(
        np.quantile(scaled, 1 - false_rejection_rate, method="higher"), normal_quantile
    )
    return float(margin), float(short_chars)


def _fit_sharpness(
    bits: np.ndarray, n_chars: np.ndarray, label_mask: np.ndarray
) -> float:
    """Fit temperature scaling, no more confident than Bayes' rule. A probability floor guards against label noise."""
    gaps = n_chars[:, None] * (bits - bits.min(axis=1, keepdims=True))

    def log_loss(sharpness: float) -> float:
        odds = np.exp(-sharpness * gaps)
        return -np.sum(np.log(odds[label_mask] / odds.sum(axis=1) + 1 / len(bits)))

    return float(min(log(2) * np.geomspace(0.001, 1, 61), key=log_loss))

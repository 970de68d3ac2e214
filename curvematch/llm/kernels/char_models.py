"""Character n-gram models with interpolated Kneser-Ney smoothing, stored in arrays sorted by hash.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from curvematch.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    factorize,
    is_first_occurrence,
    lengths_to_offsets,
    rows_to_lists,
    segment_sums,
    to_struct,
)
from curvematch.llm.kernels.texts import char_windows, read_texts

WORD_SEPARATOR = ord(" ")

# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16


class CharModel(NamedTuple):
    """P(c | context) = weight of (context, c) + backoff of context * P(c | context without its first character)."""

    gram_hashes: np.ndarray
    weights: np.ndarray
    context_hashes: np.ndarray
    backoffs: np.ndarray

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        result = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for length in range(1, ngrams.shape[1] + 1):
            weight = _lookup_by_hash(
                self.gram_hashes, self.weights, _hash_rows(ngrams[:, -length:]), 0
            )
            backoff = _lookup_by_hash(
                self.context_hashes, self.backoffs, _hash_rows(ngrams[:, -length:-1]), 1
            )
            result = weight + backoff * result
        return result


class NgramWindow(NamedTuple):
    """A window's distinct n-grams, the code of the n-gram ending at each predicted character, and per-text offsets."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class NgramCounts(NamedTuple):
    grams: np.ndarray
    counts: np.ndarray


def iter_ngram_windows(column: pa.Array, order: int) -> Iterator[NgramWindow]:
    """Yield the n-grams of all texts in bounded-size windows, carrying context across window boundaries.

    Letters and combining marks are lowercased, and everything between two words collapses to one separator.
    """
    padding = " " * (order - 1)
    padded = pc.binary_join_element_wise(
        padding, column.cast(pa.string()).fill_null(""), " ", ""
    )
    pad_indices = (
        lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1, None]
        + np.arange(len(padding))
    ).ravel()
    context = np.full(order, WORD_SEPARATOR, np.uint32)
    for code_points, text_ids in char_windows(read_texts(padded)):
        symbols = _normalize_code_points(code_points)
        is_predicted = (symbols != WORD_SEPARATOR) | (
            np.append(context[-1], symbols[:-1]) != WORD_SEPARATOR
        )
        keep_mask = is_predicted.copy()
        keep_mask[pad_indices[pad_indices < len(symbols)]] = True

        sequence = np.append(context, symbols[keep_mask])
        ngrams = sliding_window_view(sequence, order)[1:]
        predicted = np.flatnonzero(is_predicted[keep_mask])
        _, codes = factorize(_hash_rows(ngrams)[predicted])
        n_predicted = segment_sums(
            is_predicted, np.searchsorted(text_ids, np.arange(len(column) + 1))
        )
        yield NgramWindow(
            ngrams[predicted[is_first_occurrence(codes)]],
            codes,
            lengths_to_offsets(n_predicted),
        )
        context = sequence[-order:]
        pad_indices = pad_indices[pad_indices >= len(symbols)] - len(symbols)


def cross_validate(
    column: pa.Array, order: int, n_folds: int
) -> tuple[CharModel, np.ndarray]:
    """Fit a model on all texts, each of which must contain a letter.

    Also returns each text's out-of-fold bits per character, or NaN if there is only one fold.
    """
    folds = [
        np.arange(start, len(column), n_folds)
        for start in range(min(n_folds, len(column)))
    ]
    counts = [_count_ngrams(column.take(rows), order) for rows in folds]
    bits = np.full(len(column), np.nan)
    for i, rows in enumerate(folds):
        if train_counts := counts[:i] + counts[i + 1 :]:
            bits[rows] = _mean_bits_per_char(
                [_fit_smoothed_model(_merge_counts(train_counts))],
                order,
                column.take(rows),
            )[1][:, 0]
    return _fit_smoothed_model(_merge_counts(counts)), bits


def cross_entropies(
    models: Sequence[CharModel], order: int, column: pa.Array
) -> pa.StructArray:
    """Return each text's number of predicted characters and its bits per character under each model."""
    n_chars, bits = _mean_bits_per_char(models, order, column)
    return to_struct(n_chars=n_chars, bits=rows_to_lists(bits))


def _mean_bits_per_char(
    models: Sequence[CharModel], order: int, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    n_chars = np.zeros(len(column), np.int64)
    bits = np.zeros((len(column), len(models)))
    for window in iter_ngram_windows(column, order):
        n_chars += np.diff(window.offsets)
        for i, model in enumerate(models):
            losses = -np.log2(model.probabilities(window.distinct))
            bits[:, i] += segment_sums(
                losses.take(window.codes), window.offsets, np.float64
            )
    return n_chars, bits / np.maximum(n_chars, 1)[:, None]


def _count_ngrams(column: pa.Array, order: int) -> NgramCounts:
    return _merge_counts(
        NgramCounts(window.distinct, np.bincount(window.codes))
        for window in iter_ngram_windows(column, order)
    )


def _merge_counts(partial_counts: Iterable[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    _, codes = factorize(_hash_rows(ngrams))
    return NgramCounts(ngrams[is_first_occurrence(codes)], np.bincount(codes, counts))


def _fit_smoothed_model(ngram_counts: NgramCounts) -> CharModel:
    (ngrams, counts), levels = ngram_counts, []
    while ngrams.shape[1]:
        n_singletons = np.sum(counts == 1) + 1
        n_doubletons = np.sum(counts == 2) + 1
        discount = n_singletons / (n_singletons + 2 * n_doubletons)
        contexts, context_ids = factorize(_hash_rows(ngrams[:, :-1]))
        totals = np.bincount(context_ids, counts)
        weights = (counts - discount) / totals[context_ids]
        backoffs = discount * np.bincount(context_ids) / totals
        levels.append((_hash_rows(ngrams), weights, contexts, backoffs))
        # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
        _, suffix_ids = factorize(_hash_rows(ngrams[:, 1:]))
        ngrams = ngrams[is_first_occurrence(suffix_ids), 1:]
        counts = np.bincount(suffix_ids)
    hashes, weights, contexts, backoffs = map(np.concatenate, zip(*levels, strict=True))
    return CharModel(
        *_sort_by_hash(hashes, weights), *_sort_by_hash(contexts, backoffs)
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    lookup_table = np.full(len(counts), WORD_SEPARATOR, np.uint32)
    for code_point in np.flatnonzero(counts):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes *= GOLDEN_GAMMA
        hashes += column
    return hashes.view(np.int64)


def _sort_by_hash(
    hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)


def _lookup_by_hash(
    hashes: np.ndarray, values: np.ndarray, query_hashes: np.ndarray, default: float
) -> np.ndarray:
    distinct, codes = factorize(query_hashes)
    indices = np.minimum(np.searchsorted(hashes, distinct), len(hashes) - 1)
    return np.where(hashes[indices] == distinct, values[indices], default)[codes]

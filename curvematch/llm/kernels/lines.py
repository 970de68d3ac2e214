"""Extract line-level features from a batch of texts, and classify each line as content or boilerplate."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    factorize,
    is_first_occurrence,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    ranges,
    rows_to_lists,
    run_start_mask,
    offsets_to_segment_ids,
    segment_sums,
    to_lists,
    to_struct,
)
from curvematch.llm.kernels.crf import Crf
from curvematch.llm.kernels.texts import Words, find_words, read_texts, span_hashes

# A window of this many words counts as repeated if it occurs at least twice in the same text.
WINDOW_WORDS = 8

# Character classes within words. A non-ASCII character counts as one lowercase letter, via its UTF-8 leading byte.
UNCOUNTED, SMALL, CAPITAL, DIGIT, SYMBOL, EXCLAMATION, PUNCTUATION = range(7)
NON_LOWERCASE_CLASSES = (UNCOUNTED, CAPITAL, DIGIT, SYMBOL, EXCLAMATION, PUNCTUATION)
CHARS_BY_CLASS = {
    UNCOUNTED: string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    SMALL: string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    CAPITAL: string.ascii_uppercase.encode(),
    DIGIT: string.digits.encode(),
    SYMBOL: b"#*$%&|<>",
    EXCLAMATION: b"!",
}

# All features except the last can be computed from the text that contains the line.
FEATURES = (
    "constant",
    "log_words",
    "log_word_length",
    "capital_share",
    "digit_share",
    "symbol_share",
    "exclamation_share",
    "punctuation_share",
    "repeated_share",
    "stutter_share",
    "is_duplicate",
    "opens_with_capital",
    "closes_with_punctuation",
    "log_words_if_prose",
    "recurs_in_corpus",
)

# Scale of `recurs_in_corpus`. Few lines recur, so at 1 the L2 penalty would leave it too weak to outweigh adjacent lines.
RECURRENCE_SCALE = 4.0


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, PUNCTUATION, np.uint8)
    for char_class, characters in CHARS_BY_CLASS.items():
        table[list(characters)] = char_class
    return table


BYTE_CLASS_TABLE = _build_byte_class_table()


class Lines:
    """The non-blank lines of a batch. `numbers` holds each line's index within its text, counting blank lines."""

    def __init__(self, column: pa.Array):
        self.texts = texts = read_texts(column)
        self.words = words = find_words(texts)
        newlines = np.flatnonzero(texts.data == ord("\n"))
        starts = np.sort(np.append(texts.offsets[:-1], newlines + 1))
        ends = np.sort(np.append(texts.offsets[1:], newlines))
        first_words = np.searchsorted(words.starts, starts)
        non_blank = np.flatnonzero(np.searchsorted(words.starts, ends) > first_words)
        offsets_with_blanks = np.searchsorted(newlines, texts.offsets) + np.arange(
            len(texts.offsets)
        )
        self.n_with_blanks = np.diff(offsets_with_blanks)
        self.offsets = np.searchsorted(non_blank, offsets_with_blanks)
        self.numbers = (
            non_blank - np.repeat(offsets_with_blanks[:-1], np.diff(self.offsets))
        ).astype(np.int32)
        self.starts = starts[non_blank]
        self.ends = ends[non_blank]
        self.hashes = span_hashes(texts.data, self.starts, self.ends)
        self.word_offsets = np.append(first_words[non_blank], len(words.starts))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, self.offsets)

    def listed(self, **fields: np.ndarray | pa.Array) -> pa.ListArray:
        """Return a list of structs per text, with each line's `number` and the given fields."""
        return to_lists(to_struct(number=self.numbers, **fields), self.offsets)


class MeasuredLines(Lines):
    def __init__(self, column: pa.Array):
        super().__init__(column)
        words = self.words
        word_offsets = self.word_offsets
        self.n_words = np.diff(word_offsets)
        self.n_repeated = segment_sums(_in_repeated_window(words), word_offsets)
        self.n_stutters = segment_sums(
            ~run_start_mask(words.hashes, offsets_to_segment_ids(word_offsets)),
            word_offsets,
        )
        text_salts = offsets_to_segment_ids(self.offsets).view(np.uint64) * GOLDEN_GAMMA
        self.is_duplicate = ~is_first_occurrence(factorize(self.hashes + text_salts)[1])

        # Line starts suffice as bounds: lines are separated only by whitespace, which is not counted.
        classes = BYTE_CLASS_TABLE[self.texts.data]
        bounds = np.append(self.starts, len(self.texts.data))
        counts = [
            np.diff(np.searchsorted(np.flatnonzero(classes == char_class), bounds))
            for char_class in NON_LOWERCASE_CLASSES
        ]
        self.n_chars = np.diff(bounds) - counts[0]
        self.n_by_kind = np.column_stack(counts[1:])
        self.n_symbols = counts[NON_LOWERCASE_CLASSES.index(SYMBOL)]
        self.first_kind, self.last_kind = (
            classes[words.starts[word_offsets[:-1]]],
            classes[self.ends - 1],
        )

    def features(self) -> np.ndarray:
        """Return one row per line with all `FEATURES` but the last. Square roots amplify small character ratios."""
        starts_with_capital = self.first_kind == CAPITAL
        ends_with_punctuation = self.last_kind == PUNCTUATION
        is_prose = (
            starts_with_capital
            & ends_with_punctuation
            & (self.n_symbols == 0)
            & (self.n_repeated == 0)
        )
        return np.column_stack(
            [
                np.ones(len(self.numbers)),
                np.log(self.n_words) / 4,
                np.log(self.n_chars / self.n_words / 5),
                np.sqrt(self.n_by_kind / self.n_chars[:, None]),
                self.n_repeated / self.n_words,
                self.n_stutters / self.n_words,
                self.is_duplicate,
                starts_with_capital,
                ends_with_punctuation,
                is_prose * np.log1p(self.n_words),
            ]
        )


def fingerprint(column: pa.Array) -> pa.StructArray:
    """Return, per text, the `hash` of each of its `lines` and the MinHash of its word bigrams (`kin`).

    The probability that two texts share a MinHash is approximately their Jaccard similarity.
    """
    lines = Lines(column)
    hashes = lines.words.hashes
    offsets = lines.words.offsets
    prev_hashes = np.where(
        run_start_mask(offsets_to_segment_ids(offsets)), 0, np.roll(hashes, 1)
    )
    minhashes = np.zeros(len(column), np.int64)
    has_words = np.diff(offsets) > 0
    minhashes[has_words] = np.minimum.reduceat(
        mix64(prev_hashes * GOLDEN_GAMMA + hashes).view(np.int64),
        offsets[:-1][has_words],
    )
    return to_struct(
        kin=minhashes, lines=lines.listed(hash=lines.hashes.view(np.int64))
    )


def flag_lines(numbers: pa.ListArray, n_lines: pa.Array) -> pa.ListArray:
    """Return a mask of length `n_lines` per text, true at the given line `numbers`. A null list flags no lines."""
    offsets = lengths_to_offsets(n_lines.to_numpy())
    flags = np.zeros(offsets[-1], bool)
    flags[_to_global_line_indices(numbers, numbers.flatten(), offsets)] = True
    return to_lists(flags, offsets)


def list_features(column: pa.Array, recurring: pa.ListArray) -> pa.ListArray:
    """Return the line number and feature vector of each non-blank line, grouped by text."""
    lines = MeasuredLines(column)
    offsets = lengths_to_offsets(lines.n_with_blanks)
    recurrence = _recurrence_feature(
        np.repeat(offsets[:-1], np.diff(lines.offsets)) + lines.numbers,
        recurring,
        offsets,
    )
    return lines.listed(
        features=rows_to_lists(np.column_stack([lines.features(), recurrence]))
    )


def measure(model: Crf, column: pa.Array) -> pa.StructArray:
    """Return per-text counts, plus only the per-line fields that `label` needs: `n_chars` and a partial `score`."""
    lines = MeasuredLines(column)
    return to_struct(
        n_words=lines.per_text(lines.n_words),
        word_chars=lines.per_text(lines.n_chars),
        n_symbols=lines.per_text(lines.n_symbols),
        n_dup_lines=lines.per_text(lines.is_duplicate),
        n_repeat_words=lines.per_text(lines.n_repeated),
        n_lines=lines.n_with_blanks,
        lines=lines.listed(
            n_chars=lines.n_chars, score=lines.features() @ model.weights[:-1]
        ),
    )


def label(
    model: Crf, lines: pa.ListArray, n_lines: pa.Array, recurring: pa.ListArray
) -> pa.StructArray:
    """Classify the `lines` from `measure` as content or boilerplate, given each text's `recurring` line numbers."""
    fields = lines.flatten()
    offsets_with_blanks = lengths_to_offsets(n_lines.to_numpy())
    offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
    n_chars = fields.field("n_chars").to_numpy()
    indices = _to_global_line_indices(
        lines, fields.field("number"), offsets_with_blanks
    )
    features = np.column_stack(
        [
            fields.field("score"),
            _recurrence_feature(indices, recurring, offsets_with_blanks),
        ]
    )
    labels = model._replace(weights=np.array([1, model.weights[-1]])).decode(
        features, offsets
    )
    is_boilerplate = np.zeros(offsets_with_blanks[-1], bool)
    is_boilerplate[indices] = labels
    return to_struct(
        is_boilerplate=to_lists(is_boilerplate, offsets_with_blanks),
        content_share=segment_sums(n_chars * ~labels, offsets)
        / np.maximum(segment_sums(n_chars, offsets), 1),
    )


def _to_global_line_indices(
    lists: pa.ListArray, numbers: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    """Convert per-text line `numbers`, one for each element of `lists`, to batch-wide line indices."""
    return (
        np.repeat(offsets[:-1], pc.list_value_length(lists).fill_null(0).to_numpy())
        + numbers.to_numpy()
    )


def _recurrence_feature(
    line_indices: np.ndarray, recurring: pa.ListArray, offsets: np.ndarray
) -> np.ndarray:
    return RECURRENCE_SCALE * np.isin(
        line_indices, _to_global_line_indices(recurring, recurring.flatten(), offsets)
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    n_windows = np.maximum(np.diff(words.offsets) - WINDOW_WORDS + 1, 0)
    window_starts = ranges(words.offsets[:-1], n_windows)
    hashes = offsets_to_segment_ids(words.offsets).view(np.uint64) * GOLDEN_GAMMA
    for shift, multiplier in enumerate(odd_multipliers(WINDOW_WORDS)):
        shifted_hashes = words.hashes[shift:]
        hashes[: len(shifted_hashes)] += shifted_hashes * multiplier
    _, codes = factorize(hashes[window_starts])
    repeated_starts = window_starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(words.starts), bool)
    for shift in range(WINDOW_WORDS):
        is_covered[repeated_starts + shift] = True
    return is_covered

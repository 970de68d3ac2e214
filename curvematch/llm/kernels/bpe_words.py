"""Pre-tokenize texts into words for byte-level BPE. Merges never cross word boundaries.

The output matches that of the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Its boundaries depend only on a few adjacent characters, so they can be computed for a whole batch at once.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np

from curvematch.llm.kernels.texts import Texts, code_points

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a single word with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_words(
    texts: Texts, char_classes: np.ndarray, special_tokens: Collection[bytes]
) -> Texts:
    """Split all texts into a flat sequence of words. A special token is one word and terminates the preceding text."""
    data = texts.data
    special_spans = _find_special_tokens(texts, special_tokens)
    byte_classes = _classify_bytes(data, char_classes)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.offsets] = True
    is_hard_boundary[special_spans.ravel()] = True

    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (
        data[:-1] != ord(" ")
    )
    last_spaces = np.flatnonzero(
        (byte_classes[:-1] == SPACE)
        & (byte_classes[1:] != SPACE)
        & ~is_hard_boundary[1:-1]
    )
    while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation_byte
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return Texts(data, np.flatnonzero(is_boundary))


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    byte_classes = char_classes[data]
    is_multibyte = data >= 0x80
    chars = code_points(data[is_multibyte])
    byte_classes[is_multibyte] = np.repeat(
        char_classes[chars], 2 + (chars >= 0x800) + (chars >= 0x10000)
    )
    return byte_classes


def _find_special_tokens(texts: Texts, special_tokens: Collection[bytes]) -> np.ndarray:
    """Return the (start, end) span of each special token, using leftmost-longest matching."""
    data, spans = texts.data.tobytes(), []
    if present_tokens := sorted(
        (token for token in special_tokens if token in data), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        for start, end in pairwise(texts.offsets):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)

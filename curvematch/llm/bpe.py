"""Byte-level BPE encoding and decoding, as column expressions.

Each batch of texts is pre-tokenized into words. The distinct words go into a trie, and one depth-first traversal
computes the last token of each node's prefix, so shared prefixes are encoded only once. No shuffle is required.
"""

import json
import os
import sys
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Regex, normalizers

from curvematch.llm.columns import map_texts
from curvematch.llm.kernels.bpe_trie import Encoder, Vocabulary, decode, round_trip
from curvematch.llm.kernels.bpe_words import LETTER, NUMBER, OTHER, SPACE


class BytePairTokenizer:
    """Produces the same ids as the `tokenizers` library for a given file, without adding tokens or truncating."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @classmethod
    def from_file(cls, filename: str, folder: str | None = None) -> Self:
        """Load a `tokenizers` JSON file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(_read_vocabulary(json.loads(path.read_text(encoding="utf-8"))))

    def encode(self, text: Column | str) -> Column:
        """Encode each text in full as an `array<int>` of token ids.

        Null and empty texts produce no ids. Special tokens that appear literally in the text map to their ids.
        Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return map_texts(Encoder(self._vocabulary), "array<int>", make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode each `array<int>` of token ids to text, including special tokens.

        A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        return map_texts(self._decoder(), "string", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of `token_ids`, `ids_sha256` and `decoded_sha256`.

        The digests are computed over the ids as little-endian 32-bit integers and over the decoded text, respectively.
        """
        kernel = partial(round_trip, Encoder(self._vocabulary), self._decoder())
        schema = "token_ids array<int>, ids_sha256 string, decoded_sha256 string"
        return map_texts(kernel, schema, make_valid_utf8(text))

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        bytes_by_id = dict(
            zip(self._vocabulary.ids, self._vocabulary.spellings, strict=True)
        )
        bytes_by_id |= {
            token_id: token_bytes
            for token_bytes, token_id in self._vocabulary.special_ids.items()
        }
        return partial(
            decode,
            pa.array(
                map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.large_binary()
            ),
        )


def _read_vocabulary(config: dict) -> Vocabulary:
    _require_plain_byte_level(config)
    ids = config["model"]["vocab"]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    tokens = [*_bytes_to_unicode(), *(left + right for left, right in pairs)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    if len(ranks) < len(tokens):
        raise ValueError("a token is the result of several merges")
    return Vocabulary(
        spellings=[bytes(map(ranks.get, token)) for token in tokens],
        merges=[(ranks[left], ranks[right]) for left, right in pairs],
        ids=[ids[token] for token in tokens],
        special_ids={
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        },
        character_kinds=_build_char_class_table(),
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError("only plain byte-level BPE is supported")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary file character: visible Latin-1 to itself, all others to U+0100 onwards."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(0x100)
    ]


@cache
def _build_char_class_table() -> np.ndarray:
    """Classify every code point using the `tokenizers` library's Unicode version, which may differ from Python's."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, negated_pattern in {
        LETTER: r"\P{L}+",
        NUMBER: r"\P{N}+",
        SPACE: r"\S+",
    }.items():
        table[
            list(
                map(
                    ord,
                    normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                        characters
                    ),
                )
            )
        ] = char_class
    return table

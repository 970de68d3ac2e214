"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import itertools
import os
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from curvematch.llm import queries
from curvematch.llm.bpe import BytePairTokenizer
from curvematch.llm.kernels.bpe_trie import Trie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_records,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "'",
    "s",
    "t",
    "re",
    "ve",
    "ll",
    "l",
    "d",
    "S",
    "a",
    "the",
    "é",
    "漢",
    "😀",
    "7",
    "²",
    "!",
    "<|endoftext|>",
    "<|",
    "endoftext",
    "|>",
    "՘",
    "\U00016d43",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.from_file(queries.TOKENIZER_FILE)


def test_trie_stores_shared_prefix_once():
    trie = Trie(pa.array([b"tone", b"to", b"ton", b"tea", b"a"]))
    assert list(trie.branches()) == [
        (0, b"a"),
        (0, b"tea"),
        (1, b"o"),
        (2, b"n"),
        (3, b"e"),
    ]
    assert trie.branch_of.tolist() == [4, 2, 3, 1, 0]


def test_edge_case_and_random_texts_match_reference_and_round_trip(
    spark, library, tokenizer
):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(6_000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endof",
        "text|>",
        "".join(random_texts) * 3,
        *random_texts,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, ((None, text) for text in texts))
    )
    rows = collect_records(
        docs_df.withColumn("ids", tokenizer.encode("text")).withColumn(
            "back", tokenizer.decode("ids")
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        ), row["text"]
        assert row["back"] == (row["text"] or "")


def test_random_merges_with_unreachable_tokens_match_reference(spark, tmp_path):
    rng = random.Random(2)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 60:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {
        token: i
        for i, token in enumerate(
            sorted({*tokens, *pre_tokenizers.ByteLevel.alphabet()})
        )
    }
    reference_tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    reference_tokenizer.save(str(tmp_path / "random.json"))
    texts = [
        "".join(letters)
        for length in range(1, 12)
        for letters in itertools.product("ab", repeat=length)
    ]
    ids_col = BytePairTokenizer.from_file("random.json", str(tmp_path)).encode("text")
    for row in collect_records(
        make_documents_df(spark, enumerate(texts)).withColumn("ids", ids_col)
    ):
        assert row["ids"] == reference_tokenizer.encode(row["text"]).ids


def test_decoding_arbitrary_ids_matches_reference(spark, library, tokenizer):
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(6)] for _ in range(500)
    ] + [None, [], [None, 64]]
    df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    for row in collect_records(df.withColumn("text", tokenizer.decode("ids"))):
        non_null_ids = [
            token_id for token_id in row["ids"] or [] if token_id is not None
        ]
        assert row["text"] == library.decode(non_null_ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file("word_bpe_49k.json")


def test_query_returns_token_count_and_hashes_per_document(spark, library):
    expected = []
    for doc in read_sample_table("documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed, doc["text"].encode())
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows(queries.encode_documents(spark, data_folder("sf0.01")), expected)

"""Test the run-length index and substring deduplication against brute-force substring search."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curvematch.llm import exchange, queries, shuffles, substring_dedup
from curvematch.llm.kernels import anchors, repeats
from curvematch.llm.kernels.run_index import SubstringIndex
from curvematch.llm.kernels.texts import read_texts
from curvematch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    collect_records,
    with_block_size_limit,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder

GROUPED_TEXTS = st.lists(
    st.tuples(st.integers(0, 2), st.text("abc\0", max_size=40)), min_size=1, max_size=6
)


def reference_substring_dedup(rows, window):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(pair for pair in texts if pair[0] is not None):
        for start in range(len(data) - window + 1):
            first_seen.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if doc_id is not None and first_seen[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


def grouped(pairs):
    return read_texts(pa.array([text for _, text in pairs])), np.array(
        [group for group, _ in pairs]
    )


@settings(deadline=None)
@given(GROUPED_TEXTS, GROUPED_TEXTS, st.integers(1, 12))
def test_matching_statistics_match_brute_force(sources, patterns, limit):
    expected = [
        sum(
            any(
                pattern[start:end] in text
                for source_group, text in sources
                if source_group == group
            )
            for end in range(start + 1, min(start + limit, len(pattern)) + 1)
        )
        for group, pattern in patterns
        for start in range(len(pattern))
    ]
    assert (
        SubstringIndex(*grouped(sorted(sources)))
        .matching_statistics(*grouped(patterns), limit)
        .tolist()
        == expected
    )


def test_duplicate_texts_add_few_index_runs():
    text = random_text(random.Random(1), 200)
    assert (
        SubstringIndex(*grouped([(0, text)] * 50)).n_runs
        <= SubstringIndex(*grouped([(0, text)])).n_runs + 2
    )


@pytest.mark.parametrize("window", [50, 6])
def test_edge_case_rows_and_spliced_passages_match_brute_force(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "SECTION_WINDOWS", 700)
    monkeypatch.setattr(anchors, "POSITIONS_PER_STEP", 999)
    monkeypatch.setattr(repeats, "BYTES_PER_STEP", 20_000)
    rng = random.Random(window)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 300, language) for language in ("aa", "bb", "cc")),
    ]
    for _ in range(150):
        sources = [
            (source, rng.randrange(len(source)))
            for source in rng.choices(texts[20:], k=4)
        ]
        texts.append(
            "".join(
                source[start : start + rng.choice([24, 49, 50, 51, 400])]
                for source, start in sources
            )
        )
    texts += [f"{i} {texts[20][:80]} {i % 7} {texts[21][:30]}" for i in range(600)]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -50), (-50, texts[0]), (7, texts[99])]
    rows += [(None, texts[5]), (None, "z" * 99), (10**15, "z" * 99)]
    result = collect_records(
        remove_repeated_passages(
            with_clashing_columns(make_documents_df(spark, rows)), window
        )
    )
    assert_rows(
        [
            (
                row["doc_id"],
                [tuple(span.values()) for span in row["removed_spans"]],
                row["kept_bytes"],
            )
            for row in result
        ],
        reference_substring_dedup(rows, window),
    )


def test_heavily_duplicated_row_is_sent_to_its_block_once(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(
        anchors.AnchorSelector,
        "claim",
        with_block_size_limit(200, anchors.AnchorSelector.claim),
    )
    first = random_text(random.Random(1), 30)
    second = random_text(random.Random(2), 30)
    rows = [(1, first), (3, second), *[(2, f"{first} {second}"), (None, first)] * 300]
    result = collect_records(
        remove_repeated_passages(
            with_clashing_columns(make_documents_df(spark, rows), "_number")
        )
    )
    expected = [
        (doc_id, kept_bytes)
        for doc_id, _, kept_bytes in reference_substring_dedup(rows, 50)
    ]
    assert_rows([(row["doc_id"], row["kept_bytes"]) for row in result], expected)


def test_bucket_fan_in_is_bounded_for_common_passage(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "n_blocks", lambda *_: 40)
    monkeypatch.setattr(exchange, "MAX_SENDERS", 4)
    for method in ("combine", "settle", "relay"):
        monkeypatch.setattr(
            anchors.AnchorClaimReducer,
            method,
            with_block_size_limit(4, getattr(anchors.AnchorClaimReducer, method)),
        )
    rng = random.Random(3)
    common, *rare = (random_text(rng, 15) for _ in range(100))
    rows = [
        (
            doc_id,
            f"{random_text(rng, 9)} {common} {random_text(rng, 9)} {rng.choice(rare)}",
        )
        for doc_id in range(200)
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows)).select(
        "doc_id", "kept_bytes"
    )
    assert_rows(
        result,
        [
            (doc_id, kept_bytes)
            for doc_id, _, kept_bytes in reference_substring_dedup(rows, 50)
        ],
    )


@pytest.mark.parametrize("texts", [["short", None], ["a" * 60, "b" * 60]])
def test_corpus_without_repeated_passages_is_unchanged(spark, texts):
    result = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).select("kept_bytes", "removed_spans")
    assert_rows(result, [((text or "").encode(), []) for text in texts])


def test_query_matches_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_sample_table("documents")]
    expected = []
    for doc_id, spans, kept_bytes in reference_substring_dedup(rows, 50):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows(queries.repeated_passages(spark, data_folder("sf0.01")), expected)


def test_searches_only_two_copies_of_each_duplicate_text(spark, monkeypatch):
    def spy_repeated_spans(docs, min_bytes):
        input_counts.append(docs.count())
        return original_repeated_spans(docs, min_bytes)

    input_counts = []
    original_repeated_spans = substring_dedup.repeated_spans
    rng = random.Random(4)
    monkeypatch.setattr(substring_dedup, "repeated_spans", spy_repeated_spans)
    monkeypatch.setattr(shuffles, "SIEVE_WORDS", 1)
    first, second, third = (random_text(rng, 40) for _ in range(3))
    rows = [*enumerate([first, f"{second} {first[:70]}"] * 60), (8, first), (8, third)]
    result = remove_repeated_passages(make_documents_df(spark, rows)).select(
        "doc_id", "kept_bytes"
    )
    assert_rows(
        result,
        [
            (doc_id, kept_bytes)
            for doc_id, _, kept_bytes in reference_substring_dedup(rows, 50)
        ],
    )
    assert input_counts == [5]


def test_index_lookup_deduplicates_passages_and_skips_those_without_shared_window(
    monkeypatch,
):
    def spy_matching_statistics(index, patterns, *args):
        queried_patterns.extend(patterns.to_arrow().to_pylist())
        return original_matching_statistics(index, patterns, *args)

    queried_patterns = []
    original_matching_statistics = SubstringIndex.matching_statistics
    monkeypatch.setattr(SubstringIndex, "matching_statistics", spy_matching_statistics)
    common_fields = dict.fromkeys(
        ["text_hash", "section", "start", "owner", "group"], 0
    )
    contents = enumerate([b"abcdefgh", b"xxcdexxx", *[b"xbcdefgx"] * 9])
    passages = [
        common_fields | {"doc_id": n, "content": content, "is_source": n == 0}
        for n, content in contents
    ]
    (batch,) = repeats.match_passages(6, [pa.RecordBatch.from_pylist(passages)])
    matches = [
        (row["doc_id"], row["start"], row["length"])
        for row in batch.to_pylist()
        if row["content"] is None
    ]
    assert matches == [
        (doc_id, 1, 6) for doc_id in range(2, 11)
    ] and queried_patterns == [b"xbcdefgx"]

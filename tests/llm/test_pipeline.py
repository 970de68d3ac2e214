"""Tests for the corpus pipeline on synthetic cases, and for every job on empty tables."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from curvematch.llm import queries
from curvematch.llm.shuffles import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    collect_records,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, data_folder

JOBS = [
    queries.encode_documents,
    queries.shard_documents,
    queries.exact_duplicates,
    queries.repeated_passages,
    queries.identify_languages,
    queries.score_documents,
    queries.mix_sources,
    queries.near_duplicates,
    queries.document_quality,
    queries.document_toxicity,
    corpus_pipeline.run,
]


def count_words_by_leaf(rows):
    return Counter(
        (row["lang"], row["source"]) for row in rows for _ in words(row["text"])
    )


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(1)
    clean_rows = [
        (doc_id, random_text(rng, 150, lang), lang, f"s{doc_id % 3}")
        for doc_id, lang in enumerate(["aa", "bb"] * 150)
    ]
    clean_rows += [
        (doc_id, random_text(rng, 150), "aa", "s0") for doc_id in range(300, 330)
    ]
    unknown_lang_row = (900, random_text(rng, 150, "cc"), None, None)
    exact_duplicate = (901, *clean_rows[0][1:])
    near_duplicate = (902, clean_rows[1][1] + " ung", "bb", None)
    blank_rows = [(None, text, "aa", "s0") for text in EDGE_CASE_TEXTS[:4]]
    rows = [
        *clean_rows,
        clean_rows[2],
        unknown_lang_row,
        exact_duplicate,
        near_duplicate,
        *blank_rows,
    ]
    docs_df = input_df = with_clashing_columns(
        make_documents_df(spark, rows, "lang", "source"), "kept", "rejected", "epoch"
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = store(stage(spark, docs_df, "unused"))
        outputs[name] = collect_records(docs_df)
    ids = {
        name: sorted(row["doc_id"] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert 900 not in ids["language_id"] and len(ids["language_id"]) > 0.98 * len(
        clean_rows
    )
    assert {0, 1, 2, 901, 902} <= set(ids["language_id"])
    assert ids["exact_dedup"] == sorted(set(ids["language_id"]) - {0})
    assert ids["near_dedup"] == sorted(set(ids["exact_dedup"]) - {902})
    before, after = (
        count_words_by_leaf(outputs[name]) for name in ("near_dedup", "mixing")
    )
    # Weights are equal here, and each leaf may exceed its budget by up to one document.
    assert (
        all(0 <= after[leaf] - before.total() // len(before) <= 150 for leaf in before)
        and after != before
    )
    assert set(ids["mixing"]) < set(ids["near_dedup"])
    assert ids["bpe"] == ids["mixing"] and all(
        len(row["token_ids"]) == row["n_tokens"] > 0 for row in outputs["bpe"]
    )


def test_mixing_keeps_all_rows_when_corpus_matches_weights(spark):
    texts = ["w " * 10] * 6 + [("w" * (queries.LONG_FORM_BYTES // 10) + " ") * 10] * 4
    docs = [
        (text, lang, source)
        for text in texts
        for lang in ("en", "en", "de", None)
        for source in ("s0", None)
    ]
    rows = [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    assert_rows(
        corpus_pipeline.mix_to_weights(
            spark, make_documents_df(spark, rows, "lang", "source"), "unused"
        ),
        rows,
    )


@pytest.mark.parametrize(
    "strays",
    [
        pytest.param([("long " * 1_000, "en", "web")], id="one long document"),
        pytest.param(
            [("w " * 20, "en", f"tiny {i}") for i in range(20)],
            id="twenty sources of one",
        ),
    ],
)
def test_outlier_rows_displace_at_most_their_own_word_count(spark, strays):
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([("w " * 20, "en", "web")] * 5_000 + strays)
    ]
    mixed_df = corpus_pipeline.mix_to_weights(
        spark, make_documents_df(spark, rows, "lang", "source"), "unused"
    )
    n_displaced = sum(len(words(text)) for text, *_ in strays) // 20
    assert mixed_df.select("doc_id").distinct().count() == len(rows) - n_displaced


def test_language_filter_keeps_all_documents_when_no_labels_exist(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    assert_rows(
        corpus_pipeline.keep_known_languages(
            spark, make_documents_df(spark, rows, "lang"), "unused"
        ),
        rows,
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_folder('sf0.001')}/{name}").empty_table(),
            tmp_path / name,
        )
    assert_rows(job(spark, str(tmp_path)), [])

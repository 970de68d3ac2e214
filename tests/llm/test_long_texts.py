"""Tests for every operator and pipeline stage on multi-megabyte texts that exceed the kernels' slice size."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from curvematch.llm import queries
from curvematch.llm.language_id import fit_language_identifier
from curvematch.llm.shuffles import store
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    collect_records,
    words,
    write_table,
)
from tests.llm.test_chat import reference_audit, make_turns_df
from tests.llm.test_lm_scoring import reference_scores
from tests.llm.test_near_dedup import reference_duplicate_clusters
from tests.llm.test_quality import METRIC_COLUMNS, reference_metrics
from tests.support import assert_rows

LONG, COPY, NEAR_COPY, EXCERPT = range(100, 104)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    long_text = "\n".join(random_text(rng, 50, "bb") for _ in range(7_000))
    assert len(long_text) > 2_500_000
    short_texts = {doc_id: random_text(rng, 60, "bb") for doc_id in range(40)}
    return short_texts | {
        LONG: long_text,
        COPY: long_text,
        NEAR_COPY: long_text[:-1] + "!",
        EXCERPT: f"{long_text[-500:]}###",
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts):
    path = tmp_path_factory.mktemp("long")
    write_table(
        path,
        "labels",
        [{"doc_id": doc_id, "quality": 1, "toxic": 0} for doc_id in (0, 1, LONG)],
    )
    docs = [
        {"doc_id": doc_id, "text": text, "lang": "bb", "source": "web"}
        for doc_id, text in texts.items()
    ]
    return write_table(path, "documents", docs)


def test_each_distinct_long_text_gets_its_own_shard(spark, folder):
    shards = {
        row["doc_id"]: row["shard"]
        for row in collect_records(queries.shard_documents(spark, folder))
    }
    row_counts = Counter(shards.values())
    assert (
        row_counts[shards[LONG]],
        shards[COPY],
        row_counts[shards[NEAR_COPY]],
        len(row_counts),
    ) == (2, shards[LONG], 1, 24)


def test_exact_dedup_distinguishes_long_texts_by_last_character(spark, folder):
    result_df = queries.exact_duplicates(spark, folder).where(
        col("doc_id").isin(LONG, COPY, NEAR_COPY)
    )
    assert_rows(
        result_df.select("doc_id", "keep_id"),
        [(LONG, COPY), (COPY, COPY), (NEAR_COPY, NEAR_COPY)],
    )


def test_finds_repeated_passages_throughout_long_text(spark, folder):
    result_df = queries.repeated_passages(spark, folder).where(col("doc_id") > LONG)
    expected = [(COPY, 0, 1), (NEAR_COPY, 1, 1), (EXCERPT, 3, 1)]
    assert_rows(
        result_df.selectExpr("doc_id", "n_bytes - n_removed", "n_spans"), expected
    )


def test_predicts_majority_language_of_long_text(spark, texts):
    rng = random.Random(2)
    train_df = make_documents_df(
        spark,
        [(0, random_text(rng, 60, lang), lang) for lang in ["aa", "bb"] * 50],
        "lang",
    )
    mixed_df = make_documents_df(
        spark, [(1, f"{random_text(rng, 200_000, 'aa')} {texts[LONG]} {texts[LONG]}")]
    )
    assert_rows(
        fit_language_identifier(train_df).predict(mixed_df).select("lang_pred"),
        [("bb",)],
    )


def test_lm_scoring_uses_all_words_of_long_texts(spark, folder, texts):
    rows = [(doc_id, text, doc_id in (0, 1, LONG)) for doc_id, text in texts.items()]
    assert_rows(queries.score_documents(spark, folder), reference_scores(rows, 2, 1000))


def test_long_turns_round_trip(spark, texts):
    # Synthetic conversation.
    rows = [(1, 0, "user", texts[LONG]), (1, 1, "assistant", texts[LONG] + "</s>")]
    assert_rows(
        queries.audit_conversations(make_turns_df(spark, rows)).drop("formatted_chars"),
        reference_audit(rows),
    )


def test_near_dedup_uses_all_shingles_of_long_texts(spark, folder, texts):
    assert_rows(
        queries.near_duplicates(spark, folder),
        reference_duplicate_clusters(list(texts.items()), 2),
    )


def test_quality_metrics_cover_full_text(spark, folder, texts):
    expected = [(*reference_metrics(*row), True) for row in texts.items()]
    assert_rows(
        queries.document_quality(spark, folder).select(*METRIC_COLUMNS, "kept"),
        expected,
    )


def test_pipeline_keeps_one_long_duplicate_without_truncation(spark, folder, texts):
    docs_df = queries.read_table(spark, folder, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, folder))
        rows = collect_records(docs_df.where(col("doc_id").isin(LONG, COPY, NEAR_COPY)))
        ids_by_stage.append({row["doc_id"] for row in rows})
    assert ids_by_stage == [
        {LONG, COPY, NEAR_COPY},
        {COPY, NEAR_COPY},
        {COPY},
        {COPY},
        {COPY},
    ]
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    assert [row["token_ids"] for row in rows] == [
        reference_tokenizer.encode(texts[COPY], add_special_tokens=False).ids
    ]
    assert rows[0]["n_tokens"] > len(words(texts[COPY]))

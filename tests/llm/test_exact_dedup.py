"""Tests for exact deduplication against hand-computed cases and SQL and Python reference implementations."""

import hashlib
from collections import defaultdict

import duckdb
from pyspark.sql.functions import lower

from curvematch.llm import queries
from curvematch.llm.exact_dedup import (
    PREFIX_CHARS,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.corpus import (
    assert_no_python_or_cross_join,
    make_documents_df,
    collect_records,
    read_sample_table,
    with_clashing_columns,
    write_table,
)
from tests.support import assert_rows, data_folder

SHARED_PREFIX = "s" * (400 * PREFIX_CHARS)

# Input doc_id and text, followed by the expected keep_id, group_size and kept.
CASES = [
    (1, None, 2, 2, False),
    (2, "", 2, 2, True),
    (3, "one length", 3, 1, True),
    (4, "One length", 4, 1, True),
    (5, SHARED_PREFIX + "a", 7, 2, False),
    (6, SHARED_PREFIX + "b", 6, 1, True),
    (7, SHARED_PREFIX + "a", 7, 2, True),
    (8, "twice", 8, 3, True),
    (8, "twice", 8, 3, False),
    (None, "twice", 8, 3, False),
    (None, "no id at all", None, 2, True),
    (None, "no id at all", None, 2, False),
    *((doc_id, "hot", 399, 300, doc_id == 399) for doc_id in range(100, 400)),
]


def test_marks_every_row_with_its_duplicate_group(spark, many_tasks):
    marked_df = mark_exact_duplicates(
        with_clashing_columns(
            make_documents_df(spark, (case[:2] for case in CASES)), "kept"
        )
    )
    assert_no_python_or_cross_join(marked_df)
    columns = ("doc_id", "text", "keep_id", "group_size", "kept")
    assert_rows(
        [tuple(row[name] for name in columns) for row in collect_records(marked_df)],
        CASES,
    )


def test_drop_keeps_one_row_per_normalised_text_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, (case[:2] for case in CASES)), "kept"
    )
    deduped_df = drop_exact_duplicates(docs_df, lower("text"))
    assert deduped_df.columns == docs_df.columns
    expected = [(doc_id, "kept") for doc_id in (2, 4, 6, 7, 8, None, 399)]
    assert_rows(
        [(row["doc_id"], row["kept"]) for row in collect_records(deduped_df)], expected
    )


def test_full_text_hash_is_not_pushed_into_filter_or_scan(spark, capsys):
    mark_exact_duplicates(
        queries.read_table(spark, data_folder("sf0.001"), "documents")
    ).explain()
    hash_lines = [
        line for line in capsys.readouterr().out.splitlines() if "sha2" in line
    ]
    assert hash_lines and not any(
        "Filter" in line or "FileScan" in line for line in hash_lines
    )


def test_query_matches_sql_reference(spark):
    folder = data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        assert_rows(
            queries.exact_duplicates(spark, folder),
            connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall(),
        )


def test_query_matches_python_reference(spark, tmp_path):
    texts = [doc["text"] for doc in read_sample_table("documents")] + [
        case[1] for case in CASES
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    assert_rows(
        queries.exact_duplicates(spark, write_table(tmp_path, "documents", docs)),
        expected,
    )

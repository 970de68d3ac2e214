"""Synthetic test corpora: random text in artificial languages, edge-case rows and shared helpers."""

import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_folder

SYLLABLES = {
    "aa": ["ka", "mi", "to", "ra", "su", "ne", "ho", "ya", "shi", "ku"],
    "bb": ["sch", "ung", "ber", "keit", "ach", "ver", "tz", "ö", "ei", "pf"],
    "cc": ["ло", "ва", "ни", "стр", "ко", "же", "пу", "дь"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "x",
    "1234 5678 !?",
    "naïve café 漢字 😀👍🏽 é  　  ﻿\x00\x1c\x85",
    "a" * 5_000,
    "ab " * 3_000,
    "same line\nsame line\n\nsame line",
]

# Column names used internally by the operators and their helpers, plus names that need quoting.
CLASHING_NAMES = [
    "size",
    "group",
    "draw",
    "node",
    "probe",
    "content",
    "digest",
    "salt",
    "leaf",
    "tokens",
    "bits",
    "fields",
    "spans",
    "text_hash",
    "hidden_0",
    "hidden_3",
    "_salt",
    "_key",
    "_n_parts",
    "_word",
    "_range",
    "a.b",
    "back`tick",
]


def random_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame with `doc_id`, `text` and any extra string columns."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns to test for name collisions, each holding its own name as a literal."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CLASHING_NAMES, *extra_names])
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that column names are unique and any clashing columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    if CLASHING_NAMES[-1] in df.columns:
        assert all(row[name] == name for row in rows for name in CLASHING_NAMES)
    return rows


def with_block_size_limit(max_rows: int, method: Callable) -> Callable:
    """Wrap a kernel method so that its task fails if the input block exceeds `max_rows`."""

    def wrapper(kernel, *args):
        block = next(arg for arg in args if isinstance(arg, pa.Table))
        if len(block) > max_rows:
            raise MemoryError(f"a block of {len(block)} rows")
        return method(kernel, *args)

    return wrapper


def read_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{name}.parquet").to_pylist()


def write_table(folder: Path, name: str, rows: list[dict]) -> str:
    """Write rows to a Parquet table in `folder` and return the folder as the string path that queries expect."""
    pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    return str(folder)


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)

"""Pipeline that converts raw documents to token ids for training.

Each stage consumes the output of the previous one. That output is written to shared storage and read back, so a lost
executor forces at most one stage to be recomputed. Every stage passes extra columns through, whatever their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from curvematch.llm.exact_dedup import drop_exact_duplicates
from curvematch.llm.language_id import fit_language_identifier
from curvematch.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from curvematch.llm.queries import read_table, training_mixture, with_token_ids
from curvematch.llm.shuffles import transient_shuffles
from curvematch.runtime import build_session, create_scratch_folder, scratch_scope

ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the size Python workers process at once; several copies of a batch are held off heap."""
    spark.conf.set(ARROW_MAX_BYTES_CONF, "4m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters (including null and empty texts) or match no language in `lang`.

    If `lang` has no language labels, no model can be fitted and all rows are kept. Long texts are scored in full, in
    chunks. Duplicate rows are kept or dropped together, other columns are unchanged, and empty input gives no rows.
    """
    limit_arrow_batch_size(spark)
    identifier = fit_language_identifier(docs)
    return identifier.drop_rejected(docs) if identifier.models else docs


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including fully duplicate rows, keeping one row with the largest `doc_id`.

    Null and empty texts are treated as equal, and long texts are compared in full. Other columns are unchanged, and
    empty input gives no rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster (80% similarity on five-word shingles).

    Null and empty texts match nothing, long texts are compared in full, and duplicate rows collapse to one. Other
    columns are unchanged, and empty input gives no rows.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain, language and source weights, using the input word count as the budget.

    Null counts as its own domain, language or source. An underrepresented source is upsampled at most 2x, and any
    remaining shortfall is redistributed to its siblings. Overrepresented sources therefore lose only what the others
    gain, and a corpus already on target is unchanged. Null and empty texts have no words, long texts are sampled whole,
    and duplicate rows are sampled together. Other columns are unchanged, and empty input gives no rows.
    """
    return training_mixture(docs).select(epoch_column=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its untruncated `token_ids`, the token count, and digests of the ids and decoded text.

    Null and empty texts have no tokens. Every input row, including duplicates, produces one output row. Existing
    columns with the same name as an output column are overwritten.
    """
    limit_arrow_batch_size(spark)
    return with_token_ids(docs).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives no rows."""
    docs = read_table(spark, sf_dir, "documents")
    original_max_bytes = spark.conf.get(ARROW_MAX_BYTES_CONF)
    try:
        for name, stage in STAGES:
            stage_path = f"{create_scratch_folder(spark, name)}/rows"
            with scratch_scope(), transient_shuffles(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_path)
            docs = spark.read.parquet(stage_path)
    finally:
        spark.conf.set(ARROW_MAX_BYTES_CONF, original_max_bytes)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)

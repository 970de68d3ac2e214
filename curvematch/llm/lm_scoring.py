"""Score documents by the cross-entropy difference between a target model and a background model of all texts.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both are word n-gram models with
the same vocabulary, order and smoothing:

    P(word | history) = (count(history, word) + prior_weight * P(word | shorter history))
                        / (count(history) + prior_weight)

The counts cover every document and stay distributed. Each block of documents sends its partial counts through an
`Exchange`, receives the totals, and uses them to score its documents. The vocabulary is built the same way beforehand:
each block only learns which of its own words are known, so no process holds the full vocabulary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from curvematch.llm.columns import MEGABYTE
from curvematch.llm.exchange import Exchange
from curvematch.llm.kernels.word_grams import (
    NgramCountReducer,
    NgramModelPair,
    WordCountReducer,
    count_words,
)
from curvematch.llm.shuffles import n_blocks, split_skewed_ids, store
from curvematch.operators.skew import join_per_key
from curvematch.runtime import union_all

BYTES_PER_BLOCK = 6 * MEGABYTE

# Per-row overhead added to the text length when sizing blocks.
BYTES_PER_ROW = 16

WORDS_SCHEMA = "block long, bucket long, keys array<long>, target array<int>"
VOCABULARY_SCHEMA = "block long, bucket long, known array<boolean>, n_known long"
TOTALS_SCHEMA = "block long, bucket long, target array<byte>, background array<byte>"
COUNTS_SCHEMA = "block long, bucket long, keys array<long>, target array<byte>, background array<byte>"
LOSSES_SCHEMA = "doc_id long, n_tokens long, target_bits double, background_bits double"


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, order: int = 2, prior_weight: float = 1000.0
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, per-token `target_bits` and `background_bits`, and their difference `score` per row.

    A lower score means a text is more similar to the documents whose `doc_id` is in `target`; null ids never match.
    To target another corpus, add its rows. Scoring is leave-one-out: each token's own occurrence is excluded, so being
    in the training data is no advantage. Duplicate rows still contribute to each other's counts.

    Tokens are whitespace-separated, ASCII-lowercased words plus an end token. A null or empty text is scored on the
    end token alone, and a long text is scored in full in one task. The vocabulary holds every word that occurs at least
    twice in the target, with no size cap; all other words map to one unknown token. With no target rows, the target
    model is uniform. Other columns are ignored, and empty input gives empty output.
    """
    if not (order >= 1 and prior_weight > 0):
        raise ValueError("need an order of at least 1 and a positive prior")
    texts = docs.select(col("doc_id").cast("long"), "text")
    target = target.select(col("doc_id").cast("long")).dropna().distinct()
    n_bytes = texts.agg(
        F.sum(zeroifnull(octet_length("text")) + BYTES_PER_ROW)
    ).first()[0]
    exchange = Exchange(n_blocks(docs.sparkSession, n_bytes or 0, BYTES_PER_BLOCK))
    non_skewed, skewed = split_skewed_ids(texts)
    skewed = _assign_blocks(skewed, "_number", exchange)
    skewed_targets = join_per_key(
        skewed, target, ["doc_id"], "left_semi", spread_by=["_number"]
    )

    # Send the target ids to their documents' blocks as marker rows to avoid shuffling the texts for a join.
    markers = _assign_blocks(target, "doc_id", exchange).union(
        skewed_targets.select("doc_id", "block").distinct()
    )
    texts = _assign_blocks(non_skewed, "doc_id", exchange).unionByName(
        skewed.drop("_number")
    )
    rows = union_all(
        [
            texts.withColumn("is_mark", lit(False)),
            markers.withColumn("is_mark", lit(True)),
        ]
    )
    blocks = exchange.grouped(rows, "block")
    stage = exchange.hops[0]
    word_counts = blocks.applyInArrow(
        lambda rows: count_words(rows, stage), WORDS_SCHEMA
    )
    vocabulary = store(
        exchange.answer(word_counts, WordCountReducer(), VOCABULARY_SCHEMA)
    )
    models = NgramModelPair(
        vocabulary.agg(F.sum("n_known")).first()[0] or 0, order, prior_weight, stage
    )

    vocab_flags = vocabulary.drop("n_known")
    blocks_with_vocab = blocks.cogroup(exchange.grouped(vocab_flags, "block"))
    counts = blocks_with_vocab.applyInArrow(
        lambda rows, flags: models.count(rows, flags), COUNTS_SCHEMA
    )
    block_replies = exchange.grouped(
        union_all(
            [exchange.answer(counts, NgramCountReducer(), TOTALS_SCHEMA), vocab_flags]
        ),
        "block",
    )
    losses = blocks.cogroup(block_replies).applyInArrow(
        lambda rows, replies: models.score(rows, replies), LOSSES_SCHEMA
    )
    return losses.withColumn("score", col("target_bits") - col("background_bits"))


def _assign_blocks(rows: DataFrame, by: str, exchange: Exchange) -> DataFrame:
    return rows.withColumn("block", pmod(xxhash64(by), lit(exchange.n_blocks)))

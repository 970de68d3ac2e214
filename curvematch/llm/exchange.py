"""Multi-stage shuffle that gives each text block corpus-wide aggregates for its keys, even for hot keys in all blocks.

Records are routed to their key's bucket one hash digit at a time, as in a butterfly network, and are partially
aggregated at each stage. No bucket receives from more than `MAX_SENDERS` senders, however many blocks share a key,
and messages stay well batched regardless of the bucket count. Replies follow the same route in reverse.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil

from pyspark.sql import DataFrame, GroupedData

from curvematch.llm.kernels.parcels import ShuffleStage, BucketReducer
from curvematch.llm.shuffles import n_partitions

# With blocks of a few megabytes, one stage handles tens of gigabytes and two handle hundreds of terabytes.
MAX_SENDERS = 8_192

GROUPS_PER_TASK = 32


@dataclass(frozen=True)
class Exchange:
    n_blocks: int

    @property
    def hops(self) -> list[ShuffleStage]:
        """The fewest stages `MAX_SENDERS` allows, using the smallest radix that gives at least `n_blocks` buckets."""
        n_stages = next(n for n in count(1) if MAX_SENDERS**n >= self.n_blocks)
        radix = next(n for n in count(1) if n**n_stages >= self.n_blocks)
        return [
            ShuffleStage(radix, radix**stage_index) for stage_index in range(n_stages)
        ]

    def grouped(self, rows: DataFrame, key: str) -> GroupedData:
        """Group by block or bucket, repartitioning if the session's setting would give each task too many groups."""
        n_tasks = ceil(self.n_blocks / GROUPS_PER_TASK)
        return (
            rows.repartition(n_tasks, key)
            if n_tasks > n_partitions(rows.sparkSession)
            else rows
        ).groupBy(key)

    def answer(
        self, messages_df: DataFrame, reducer: BucketReducer, schema: str
    ) -> DataFrame:
        """Reduce the messages that the blocks packed for the first stage and return replies with the given `schema`."""
        return self._answer(messages_df, reducer, schema, self.hops[1:])

    def _answer(
        self,
        messages_df: DataFrame,
        reducer: BucketReducer,
        schema: str,
        remaining_stages: Sequence[ShuffleStage],
    ) -> DataFrame:
        buckets = self.grouped(messages_df, "bucket")
        if not remaining_stages:
            return buckets.applyInArrow(lambda rows: reducer.settle(rows), schema)
        stage = remaining_stages[0]
        combined_df = buckets.applyInArrow(
            lambda rows: reducer.combine(stage, rows), messages_df.schema
        )
        grouped_replies = self.grouped(
            self._answer(combined_df, reducer, schema, remaining_stages[1:]), "block"
        )
        return buckets.cogroup(grouped_replies).applyInArrow(
            lambda rows, replies: reducer.relay(stage, rows, replies), schema
        )

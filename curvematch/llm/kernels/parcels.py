"""Shuffle messages: rows that pack all records from one `block` for one key `bucket` into parallel lists.

Blocks and buckets share an ID space, so a bucket can combine its input and forward the result as a block.
"""

from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvematch.llm.kernels.arrays import mix64, lengths_to_offsets, runs, to_lists


class ShuffleStage(NamedTuple):
    """Routes a key to a bucket by replacing the sender ID's digit at place value `stride` with the key hash's digit."""

    radix: int
    stride: int = 1

    def digits(self, keys: np.ndarray) -> np.ndarray:
        # Use the narrowest dtype so that NumPy's stable sort can use radix sort.
        return (mix64(keys.view(np.uint64)) // self.stride % self.radix).astype(
            np.min_scalar_type(self.radix)
        )

    def pack(
        self, senders: pa.ChunkedArray, keys: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Partition records by `keys` into one message per destination bucket. All `senders` must be the same ID."""
        digits = self.digits(keys)
        sender = senders[0].as_py()
        order = np.argsort(digits, kind="stable")
        starts, lengths = runs(digits[order])
        buckets = (
            sender
            + (
                digits[order[starts]].astype(np.int64)
                - sender // self.stride % self.radix
            )
            * self.stride
        )
        offsets = lengths_to_offsets(lengths)
        list_columns = {
            name: to_lists(values[order], offsets)
            for name, values in {"keys": keys, **columns}.items()
        }
        return pa.table(
            {"block": np.full(len(buckets), sender), "bucket": buckets, **list_columns}
        )

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the packed messages, which is also its index in the replies sorted by bucket."""
        indices = np.empty(len(keys), np.int32)
        indices[np.argsort(self.digits(keys), kind="stable")] = np.arange(len(keys))
        return indices


class BucketReducer(Protocol):
    """Interface for processing the messages that a bucket receives."""

    def settle(self, messages: pa.Table) -> pa.Table:
        """Compute the final replies. `messages` must contain all records for their keys."""

    def combine(self, stage: ShuffleStage, messages: pa.Table) -> pa.Table:
        """Aggregate to one record per key and forward the result."""

    def relay(
        self, stage: ShuffleStage, messages: pa.Table, replies: pa.Table
    ) -> pa.Table:
        """Route the `replies` for the combined records back to the senders of `messages`."""


def unpack_messages(messages: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each named list column across all messages."""
    return [pc.list_flatten(messages[name]).to_numpy() for name in names]


def build_replies(
    messages: pa.Table, record_indices: np.ndarray | None = None, **columns: np.ndarray
) -> pa.Table:
    """Build replies to the senders. `columns` hold one value per record, or per entry of `record_indices` if given."""
    offsets = lengths_to_offsets(pc.list_value_length(messages["keys"]).to_numpy())
    if record_indices is not None:
        offsets = np.searchsorted(record_indices, offsets)
    list_columns = {name: to_lists(values, offsets) for name, values in columns.items()}
    return pa.table(
        {"block": messages["block"], "bucket": messages["bucket"], **list_columns}
    ).filter(np.diff(offsets) > 0)

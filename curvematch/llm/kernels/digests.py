"""Incrementally hash long strings that are split into chunks."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa

DIGESTS_PER_BATCH = 4096


def digest_runs(
    schema: pa.Schema, separator: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group consecutive (key, chunk) rows by key, and emit each key with the SHA-256 of its joined chunks."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    digests = (
        (key, _hash_joined_pieces(separator, map(itemgetter(1), run)))
        for key, run in groupby(rows, itemgetter(0))
    )
    for digest_batch in batched(digests, DIGESTS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*digest_batch, strict=True)], schema=schema
        )


def _hash_joined_pieces(separator: bytes, chunks: Iterator[bytes]) -> str:
    digest = hashlib.sha256(next(chunks))
    for chunk in chunks:
        digest.update(separator)
        digest.update(chunk)
    return digest.hexdigest()

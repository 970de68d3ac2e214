"""Reduce a Python worker's memory footprint between tasks."""

import ctypes
import sys

import pyarrow as pa


def release_free_memory() -> None:
    """Return unused allocator memory to the OS. Spark reuses workers, so idle ones would stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)

"""Memory management for Python workers, which run outside the executor heap and are reused across tasks."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc (used by NumPy) both retain it until explicitly released."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))

"""Tests for releasing a worker's freed memory to the operating system."""

import mmap
import platform
from pathlib import Path

import numpy as np
import pytest

from siftwood.llm.memory import release_memory


def get_resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Other allocators cannot be asked"
)
def test_release_memory_trims_fragmented_heap():
    arrays = [np.ones(8000) for _ in range(1000)]
    release_memory()
    baseline_bytes = get_resident_bytes()
    del arrays[::2]
    release_memory()
    assert baseline_bytes - get_resident_bytes() > 20 << 20

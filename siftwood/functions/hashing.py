"""Hash expressions for deterministic sampling and compact keys.

``rand`` depends on how rows are partitioned, so its results can change after a task retry or table
compaction. A hash of the row's content is stable in both cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, struct, xxhash64

from siftwood.functions.columns import quoted


def row_hash(names: Sequence[str], seed: int) -> Column:
    """Return a seeded, uniformly distributed 64-bit hash of the named columns.

    ``xxhash64`` skips nulls, so each null flag is hashed too: (1, null) must differ from (null, 1).
    """
    hash_inputs = [f"{quoted(name)}, {quoted(name)} is null" for name in names]
    return expr(f"xxhash64({', '.join([f'{int(seed)}L', *hash_inputs])})")


def hash_threshold(fraction: float) -> int:
    """Return the inclusive upper bound that selects the given fraction of uniform 64-bit hashes."""
    return min(max(int(fraction * 2**64) - 2**63, -(2**63)), 2**63 - 1)


def fingerprint(value: Column) -> Column:
    """Hash a wide, null-free value into a 128-bit key that is much cheaper to shuffle and compare."""
    return struct(
        xxhash64(lit(1), value).alias("high"), xxhash64(lit(2), value).alias("low")
    )

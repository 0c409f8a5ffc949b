"""Seeded, partition-independent pseudo-randomness.

``rand()`` depends on how rows fall into partitions, so a retried task or a
different cluster size draws other numbers.  These helpers derive every
random quantity from a hash of (seed, row key) instead: the same seed gives
the same draw anywhere, and a lost executor recomputes identical values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and key columns (xxhash64)."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) from the first 8 hex digits of an MD5 digest."""
    text = F.concat_ws(":", F.lit(str(seed)), *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def shuffled(seed: int, key: Column | str) -> Column:
    """A whole number for each 64-bit ``key``, never the same for two, in an order that looks random.

    Three rounds swap the halves of the key and mix one into the other, which can be undone and so keeps keys apart.
    """
    low = F.lit(0xFFFFFFFF)
    value = (F.col(key) if isinstance(key, str) else key).cast("long")
    left, right = F.shiftrightunsigned(value, 32), value.bitwiseAND(low)
    for k in range(3):
        left, right = right, left.bitwiseXOR(F.hash(F.lit(seed + k), right).cast("long").bitwiseAND(low))
    return F.shiftleft(left, 32).bitwiseOR(right)

"""Repeatable uniform draws keyed by row content.

A draw is ``(N + 0.5) / 2^32`` where ``N`` is the value of the first eight hex
digits of ``md5(seed:tag:key)``. It depends only on the seed and the row's own
key, so it does not change with row order, partitioning, retries or executor
loss, unlike ``rand()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_text(seed: int, *parts) -> Column:
    """``'seed:part1:part2...'`` with column parts rendered as text."""
    pieces = [F.lit(str(seed))]
    for part in parts:
        pieces.append(F.lit(":"))
        pieces.append(part.cast("string") if isinstance(part, Column) else F.lit(str(part)))
    return F.concat(*pieces)


def unit_draw(seed: int, *parts) -> Column:
    """Uniform value in (0, 1) from the MD5 of ``seed:parts``."""
    digest = F.md5(hash_text(seed, *parts))
    n = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (n + F.lit(0.5)) / F.lit(TWO_POW_32)

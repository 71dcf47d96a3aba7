"""Repeatable random numbers as column expressions.

A draw is a hash of the seed and the row's own key, so it does not depend on
partitioning, task retries or row order: the same seed and input always give
the same result. The hash is Spark's built-in md5, kept JVM-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = 4503599627370496.0


def uniform(seed: int, *parts: Column | str) -> Column:
    """A double in (0, 1) from the first 52 bits of md5('<seed>:<part>:<part>...')."""
    cols = [F.lit(str(seed))] + [F.col(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    high = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (high + F.lit(0.5)) / F.lit(TWO_52)


def geometric_gap(u: Column, fraction: float) -> Column:
    """Distance to the next kept item when each item is kept with probability `fraction`.

    The gaps between survivors of a Bernoulli(p) pass are geometric on 1, 2, ...
    so inverting the CDF of one uniform draw gives the next survivor directly.
    """
    if fraction >= 1.0:
        return F.lit(1).cast("long")
    if fraction <= 0.0:
        raise ValueError("fraction must be positive to draw gaps")
    return (F.lit(1) + F.floor(F.log(u) / F.lit(math.log1p(-fraction)))).cast("long")


def max_gap(fraction: float) -> int:
    """Largest gap geometric_gap can return, given the smallest possible uniform draw."""
    if fraction >= 1.0:
        return 1
    smallest = 0.5 / TWO_52
    return 1 + math.floor(math.log(smallest) / math.log1p(-fraction))

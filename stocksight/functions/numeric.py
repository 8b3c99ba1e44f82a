"""Arithmetic helpers with the rounding the stock report uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, scale: int = 2) -> Column:
    """Round to `scale` decimals, halves away from zero, on the binary value.

    `floor(|x| * 10^s + 0.5) / 10^s` with the sign restored.  Unlike Spark's
    `round`, which rounds the shortest decimal text of the double, this agrees
    with engines that round the stored binary value.
    """
    c = _col(c)
    f = float(10 ** scale)
    mag = F.floor(F.abs(c) * F.lit(f) + F.lit(0.5)) / F.lit(f)
    # From 2**52 on a double has no decimals, and floor would leave the range of a 64-bit integer.
    return F.when(F.abs(c) >= 2.0**52, c).when(c < 0, -mag).otherwise(mag)


def safe_divide(num, den) -> Column:
    """num / den, NULL when the divisor is 0 or NULL."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num / den)

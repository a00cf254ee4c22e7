"""Exact z-score arithmetic from integer moments.

For an entity with ``n`` active days, daily counts ``c``, ``S = sum(c)`` and
``Q = sum(c^2)``, let ``V = n*Q - S^2``.  Then

    mean = S / n,  std = sqrt(V) / n,  z = (n*c - S) / sqrt(V)   (0 when V = 0).

``V`` and ``n*c - S`` are integers, so the threshold test ``|z| >= t`` is done
exactly as ``(n*c - S)^2 >= t^2 * V`` in decimal arithmetic.  The floating
point form ``(c - avg) / stddev_pop`` lands on either side of a threshold that
is hit exactly (nine equal days and one different day give ``|z| = 3``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for counts of 10^11 rows per day over decades of days.
EXACT = "decimal(38,0)"
THRESHOLD = "decimal(20,6)"


def exact(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)


def spread(n: Column, s: Column, q: Column) -> Column:
    """``V = n*Q - S^2`` as an exact decimal."""
    return (exact(n) * exact(q) - exact(s) * exact(s)).cast(EXACT)


def deviation(n: Column, s: Column, c: Column) -> Column:
    """``n*c - S`` as an exact decimal."""
    return (exact(n) * exact(c) - exact(s)).cast(EXACT)


def mean_of(n: Column, s: Column) -> Column:
    return s.cast("double") / n.cast("double")


def std_of(n: Column, v: Column) -> Column:
    return F.sqrt(v.cast("double")) / n.cast("double")


def z_of(dev: Column, v: Column) -> Column:
    """Guarded z-score; 0.0 when the spread is zero."""
    return F.when(v == 0, F.lit(0.0)).otherwise(dev.cast("double") / F.sqrt(v.cast("double")))


def reaches(dev: Column, v: Column, z: Column | float) -> Column:
    """``|dev / sqrt(v)| >= z`` compared exactly; never true when ``v`` is 0.

    The square of the deviation is a whole number, so it reaches the bound exactly
    if it reaches the bound rounded up.  Rounding to a whole number otherwise, as a
    plain comparison of the two decimals does, could flag days just below ``z``.
    """
    t = (F.lit(z) if not isinstance(z, Column) else z).cast(THRESHOLD)
    return (v > 0) & ((dev * dev) >= F.ceil((t * t) * v))


def extremity(dev: Column, v: Column) -> list[Column]:
    """Sort keys that order ``dev^2 / v`` exactly to 24 decimals: its whole part and four runs of 6 digits.

    Equal scores have equal keys, where the last bit of a floating-point score may
    differ.  All are 0 when ``v`` is 0."""
    keys, rest = [], (dev * dev).cast(EXACT)
    for _ in range(5):
        keys.append(F.when(v > 0, ((rest - rest % v) / v).cast(EXACT)).otherwise(0))
        rest = ((rest % v) * F.lit(10**6).cast("decimal(7,0)")).cast(EXACT)
    return keys

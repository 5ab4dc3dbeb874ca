"""Per-sample flags against thresholds, as JVM-side column expressions.

All comparisons are strict.  A null counter gives a null flag, and a null flag
adds to no count (:func:`as_count`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def is_high(in_bytes: Column, high_in) -> Column:
    """More inbound bytes than the scale-up threshold."""
    return in_bytes > _c(high_in)


def is_low(in_bytes: Column, low_in) -> Column:
    """Fewer inbound bytes than the scale-down threshold."""
    return in_bytes < _c(low_in)


def is_idle(in_bytes: Column, baseline) -> Column:
    """Fewer inbound bytes than the idle baseline."""
    return in_bytes < _c(baseline)


def inout_ratio(in_bytes: Column, out_bytes: Column) -> Column:
    """in / out as doubles; null when out is 0 or either side is null."""
    return F.when(out_bytes != 0, in_bytes.cast("double") / out_bytes.cast("double"))


def is_skewed(in_bytes: Column, out_bytes: Column, ratio_inout) -> Column:
    """in / out above the flood ratio.

    With nothing sent out, any positive inbound traffic counts as skewed (the
    ratio is infinite) and 0/0 does not.  The division runs only when ``out``
    is non-zero, so it is safe under ANSI mode and never yields NaN.
    """
    return F.when(out_bytes == 0, in_bytes > 0).otherwise(in_bytes.cast("double") / out_bytes.cast("double") > _c(ratio_inout))


def as_count(flag: Column) -> Column:
    """1 for a true flag, 0 for false or null."""
    return F.when(flag, F.lit(1)).otherwise(F.lit(0))

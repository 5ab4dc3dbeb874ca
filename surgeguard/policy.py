"""Controller policy: the four thresholds, the vote tolerance and the window.

The defaults are the values the detector has always shipped with:
scale down below 17000 bytes in, scale up above 30000, treat below 10000 as
idle, call a sample skewed when in/out exceeds 0.6, and pass a vote when more
than 2 of the latest 5 samples agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default thresholds: low_in, high_in, baseline, ratio_inout, tolerance, window.
DEFAULT_LOW_IN = 17000
DEFAULT_HIGH_IN = 30000
DEFAULT_BASELINE = 10000
DEFAULT_RATIO_INOUT = 0.6
DEFAULT_TOLERANCE = 2
DEFAULT_WINDOW = 5

# Seconds between detector polls, and the sampling period of the collector.
POLL_SECONDS = 5


@dataclass(frozen=True)
class Policy:
    """One set of controller thresholds.

    A vote passes when more than ``tolerance`` samples of a window of
    ``window`` samples carry its flag.
    """

    low_in: int = DEFAULT_LOW_IN
    high_in: int = DEFAULT_HIGH_IN
    baseline: int = DEFAULT_BASELINE
    ratio_inout: float = DEFAULT_RATIO_INOUT
    tolerance: int = DEFAULT_TOLERANCE
    window: int = DEFAULT_WINDOW

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("window must hold at least one sample")
        if self.tolerance < 0:
            raise ValueError("tolerance must not be negative")

    def as_columns(self) -> dict[str, Column]:
        """The thresholds as literal columns, for rows that all share them."""
        return {
            "low_in": F.lit(self.low_in).cast("long"),
            "high_in": F.lit(self.high_in).cast("long"),
            "baseline": F.lit(self.baseline).cast("long"),
            "ratio_inout": F.lit(float(self.ratio_inout)).cast("double"),
            "tolerance": F.lit(self.tolerance).cast("int"),
        }


DEFAULT_POLICY = Policy()


def with_host_policy(samples: DataFrame, policies: DataFrame, default: Policy = DEFAULT_POLICY) -> DataFrame:
    """Attach each sample's thresholds from a per-host policy table.

    ``policies`` has one row per hostname (``low_in``, ``high_in``,
    ``baseline``, ``ratio_inout``, ``tolerance``); a null value or a missing
    row takes the default.  The policy table is keyed by host, so it grows
    with the fleet, not with the samples: it is joined on ``hostname`` and
    left to the planner, which broadcasts it when its statistics are small.
    """
    p = policies.select(
        F.col("hostname").alias("_p_host"),
        F.col("low_in").alias("_p_low_in"),
        F.col("high_in").alias("_p_high_in"),
        F.col("baseline").alias("_p_baseline"),
        F.col("ratio_inout").alias("_p_ratio_inout"),
        F.col("tolerance").alias("_p_tolerance"),
    )
    d = default.as_columns()
    joined = samples.join(p, samples["hostname"] == p["_p_host"], "left")
    return joined.select(
        *[samples[c] for c in samples.columns],
        F.coalesce(F.col("_p_low_in"), d["low_in"]).alias("low_in"),
        F.coalesce(F.col("_p_high_in"), d["high_in"]).alias("high_in"),
        F.coalesce(F.col("_p_baseline"), d["baseline"]).alias("baseline"),
        F.coalesce(F.col("_p_ratio_inout"), d["ratio_inout"]).alias("ratio_inout"),
        F.coalesce(F.col("_p_tolerance"), d["tolerance"]).alias("tolerance"),
    )

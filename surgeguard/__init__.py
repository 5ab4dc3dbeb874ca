"""surgeguard: scaling and flood detection over network telemetry, on Spark.

The library turns per-host traffic samples into scale-up, scale-down and
mitigation decisions, exports metric series as CSV, and joins samples with
ground-truth labels to build training data.  Every operator is a
``DataFrame -> DataFrame`` function; jobs in :mod:`surgeguard.plans` wire them
to tables, and :mod:`surgeguard.streaming` runs the same rules live.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

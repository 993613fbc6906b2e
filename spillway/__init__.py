"""Outbound-data and API-usage detection as Spark DataFrame jobs.

The package finds data leaving a data platform and profiles how its APIs are
used.  Every detector is a function from input DataFrames to a result
DataFrame; jobs stamp results with a run id, append them to typed tables and
keep a per-surface resume point so daily runs are incremental.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""Predicates and metrics for job attempts, defined on trace columns and shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtarn.functions.epochs import is_plausible


def succeeded() -> Column:
    """Return whether an attempt succeeded, or null if its status is null."""
    return F.col("status") == "DONE"


def failed() -> Column:
    """Return whether an attempt has any status other than ``DONE``, or null if its status is null."""
    return ~succeeded()


def has_valid_end() -> Column:
    """Return whether an attempt's end timestamp is in the plausible range."""
    return is_plausible("finaltimestamp", "ms")


def has_valid_interval() -> Column:
    """Return whether an attempt's timestamps are in the plausible range and its start precedes its end."""
    starts_before_end = F.col("startedtimestamp") < F.col("finaltimestamp")
    return is_plausible("startedtimestamp", "ms") & has_valid_end() & starts_before_end


def has_core_time() -> Column:
    """Return whether an attempt's core count and wall time are positive. Collectors report 0 or -1 for unknown."""
    return (F.col("cores") > 0) & (F.col("wall_time") > 0)


def has_cpu_time() -> Column:
    """Return whether an attempt's CPU time is finite and non-negative. Spark orders NaN above infinity."""
    return (F.col("cpu_time") >= 0) & (F.col("cpu_time") < float("inf"))


def core_seconds() -> Column:
    """Return allocated cores multiplied by wall time in seconds."""
    return F.col("cores").cast("bigint") * F.col("wall_time")

"""Exceptions raised when a job rejects its input."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class LakeError(Exception):
    """Base class for all errors raised by this package."""


class SourceError(LakeError):
    """A source folder cannot be used."""


class SchemaMismatchError(LakeError):
    """The input columns or types do not match the target schema."""


class NoSuchTableError(LakeError):
    """No table exists at the given path."""


class UnsafeTargetError(LakeError):
    """Writing to the target location would overwrite the job's own input."""


class UnfinishedChangeError(LakeError):
    """A table's file swap is in progress or was left incomplete by an interrupted run."""


class CopyMismatchError(LakeError):
    """The rows in a copy do not match the source."""


class DuplicateKeyError(LakeError):
    """A change set has more than one row for a key."""


class CountMismatchError(LakeError):
    """The output row count does not reconcile with the input row count."""


class CatalogError(LakeError):
    """The catalog is missing an expected entry or contains a conflicting one."""


# Exceptions that a bad input folder or table can cause in the job processing it.
JOB_FAILURES = (LakeError, PySparkException, Py4JJavaError, OSError)


def describe_failure(error: Exception) -> str:
    """Return a one-line summary of a failure's root cause, without the JVM stack trace."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.toString()
    else:
        message = str(error)
    return message.strip().partition("\n")[0] or type(error).__name__

"""Expressions for file URIs and paths in table metadata and storage listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtarn.functions.columns import column


def uri_to_path(uri: str | Column) -> Column:
    """Convert a file URI to its storage path by stripping the scheme and decoding ``%XX`` once as UTF-8.

    ``s3://`` and ``s3a://`` refer to the same object, and ``+`` is a literal plus sign. A path with malformed
    or non-UTF-8 escapes is treated as unencoded and is not decoded.
    """
    path = F.regexp_replace(column(uri), r"(?s)\A.*?://", "")
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    # The decoder replaces invalid UTF-8 with U+FFFD, so each U+FFFD must already be in the path, literal or escaped.
    is_utf8 = F.regexp_count(decoded, F.lit("\ufffd")) == F.regexp_count(
        path, F.lit("(?i)\ufffd|%EF%BF%BD")
    )
    is_encoded = path.contains("%") & ~path.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(is_encoded & is_utf8, decoded).otherwise(path)


def last_segments(uri: str | Column, count: int) -> Column:
    """Return the last ``count`` segments of a file URI reported by Spark, URL-decoded."""
    return F.url_decode(
        F.replace(F.substring_index(column(uri), "/", -count), F.lit("+"), F.lit("%2B"))
    )


def parent_directory(path: str | Column) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has no slash."""
    return F.regexp_extract(column(path), r"(?s)\A(.*)/", 1)


def is_hidden_path(path: str | Column) -> Column:
    """Return whether any path segment starts with ``_`` or ``.``, as used for logs, markers and checksums."""
    return column(path).rlike(r"(\A|/)[_.]")

"""Expressions for parsing job description (JDL) text and package lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtarn.functions.columns import column

_PADDING = " \t\r"
_ASSIGNMENT_START = r"\A[A-Za-z][A-Za-z0-9_]*+[ \t\r]*+="


def trim_whitespace(text: str | Column) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(column(text), F.lit(_PADDING))


def is_attribute(line: Column) -> Column:
    """Return whether a trimmed line has the form ``Name = value;``."""
    return line.endswith(";") & line.rlike(_ASSIGNMENT_START)


def attribute_name(line: Column) -> Column:
    """Extract the lowercased name from a trimmed attribute line."""
    return F.lower(trim_whitespace(F.substring_index(line, "=", 1)))


def attribute_value(line: Column) -> Column:
    """Extract the value from a trimmed attribute line, stripping one pair of enclosing double quotes."""
    equals_pos = F.instr(line, "=")
    value = trim_whitespace(
        F.substr(line, equals_pos + 1, F.length(line) - equals_pos - 1)
    )
    return F.when(
        value.like('"%"'), F.substr(value, F.lit(2), F.length(value) - 2)
    ).otherwise(value)


def package_parts(package: str | Column) -> dict[str, Column]:
    """Split ``name::version`` into ``package_name`` and ``package_version``. Without ``::``, the version is null."""
    parts = F.split(column(package), "::", 2)
    return {"package_name": F.get(parts, 0), "package_version": F.get(parts, 1)}

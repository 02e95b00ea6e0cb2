"""Column helpers for DataFrames whose schema is not known in advance."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# Spark's JSON and CSV writers truncate timestamps to milliseconds by default.
MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Reference a column by its exact name, treating dots literally. A Column is returned unchanged."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def to_column(expr: str | Column) -> Column:
    """Parse a SQL expression string into a Column. A Column is returned unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def truncating_div(dividend: str | Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero, without an intermediate cast to double."""
    return F.call_function("div", column(dividend), F.lit(divisor))


def floor_div(dividend: str | Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, as required for date arithmetic before 1970."""
    dividend = column(dividend)
    return truncating_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if there are none."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.nullif(names, F.lit(""))


def row_digest(fields: Iterable[StructField]) -> Column:
    """Compute a SHA-256 row hash over ``fields``. Rows with equal values get the same hash.

    Null equals null and NaN equals NaN. The 32-byte hash avoids shuffling or storing full rows of text.
    """
    values = [
        # Adding zero normalizes -0.0 to 0.0, so that these equal values hash the same.
        (
            column(field.name) + 0
            if isinstance(field.dataType, DoubleType | FloatType)
            else column(field.name)
        )
        for field in fields
    ]
    record = F.struct(
        *(value.alias(str(position)) for position, value in enumerate(values))
    )
    return F.unhex(
        F.sha2(
            F.to_json(record, {**MICROSECOND_FORMATS, "ignoreNullFields": "true"}), 256
        )
    )

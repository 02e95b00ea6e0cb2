"""Convert Unix epoch values to dates, timestamps and partition keys.

All conversions use arithmetic on numbers, dates and ``timestamp_ntz`` values, so neither the system nor the
session time zone can shift a row to another day or month.
"""

from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, NumericType, StringType

from gridtarn.errors import SchemaMismatchError
from gridtarn.functions.columns import column, floor_div, truncating_div

TICKS_PER_SECOND = {"s": 1, "ms": 1_000, "us": 1_000_000}
DAY_SECONDS = 86_400
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# The largest offset from 1970 that a Spark timestamp can represent, in seconds.
MAX_SECONDS = 9_223_372_036_854

# 2000-01-01 and 2100-01-01. Monitoring timestamps outside this range are placeholders or use the wrong unit.
PLAUSIBLE_FROM = 946_684_800
PLAUSIBLE_UNTIL = 4_102_444_800

MONTH_KEYS = ("year", "month")

_DECIMAL_NUMBER = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def is_plausible(epoch: str | Column, unit: str) -> Column:
    """Return whether an epoch falls in the UTC years 2000 to 2099. The predicate is pushed down to Parquet."""
    ticks = TICKS_PER_SECOND[unit]
    return column(epoch).between(PLAUSIBLE_FROM * ticks, PLAUSIBLE_UNTIL * ticks - 1)


def epoch_seconds(epoch: str | Column, unit: str) -> Column:
    """Convert a numeric epoch to seconds, truncating toward zero. Return null if outside the timestamp range."""
    seconds = truncating_div(column(epoch).try_cast("bigint"), TICKS_PER_SECOND[unit])
    return F.when(seconds.between(-MAX_SECONDS, MAX_SECONDS), seconds)


def epoch_micros(epoch: str | Column, unit: str) -> Column:
    """Convert an epoch to microseconds. Return null on overflow, as Spark may evaluate this before a filter."""
    return F.try_multiply(
        column(epoch).cast("bigint"),
        F.lit(TICKS_PER_SECOND["us"] // TICKS_PER_SECOND[unit]),
    )


def parse_epoch(text: str | Column) -> Column:
    """Parse a decimal string as an epoch, truncating toward zero. Return null for invalid input."""
    text = column(text)
    # Use the double only to check magnitude: it would round 1706745599.9999999 up to the next month's first second.
    magnitude = F.abs(F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")))
    exact_epoch = text.try_cast("decimal(38,19)").try_cast("bigint")
    return F.when(magnitude < 1, F.lit(0).cast("bigint")).when(
        magnitude < 1e19, exact_epoch
    )


def epoch_date(epoch: str | Column, unit: str, zone: str = "UTC") -> Column:
    """Convert an epoch to a calendar date in the given time zone."""
    seconds = epoch_seconds(epoch, unit)
    if zone != "UTC":
        seconds = seconds + _zone_offset(seconds, zone)
    return F.date_from_unix_date(floor_div(seconds, DAY_SECONDS).cast("int"))


def month_keys(epoch: str | Column, unit: str, zone: str = "UTC") -> dict[str, Column]:
    """Derive the ``year`` and ``month`` partition keys from an epoch, for use with ``withColumns``."""
    date = epoch_date(epoch, unit, zone)
    return {"year": F.year(date), "month": F.month(date)}


def epoch_time(epoch: str | Column, unit: str) -> Column:
    """Convert an epoch to a UTC ``timestamp_ntz``, truncated to whole seconds."""
    return _unix_epoch() + epoch_seconds(epoch, unit) * F.expr("INTERVAL '1' SECOND")


def utc_micros(timestamp: str | Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch microseconds."""
    return F.call_function(
        "div", column(timestamp) - _unix_epoch(), F.expr("INTERVAL '0.000001' SECOND")
    )


def clamp_to_plausible_range(
    start: str | Column, end: str | Column
) -> tuple[Column, Column]:
    """Clamp a UTC interval to the years 2000 to 2099, in epoch microseconds. A null end means open-ended."""
    min_micros = F.lit(PLAUSIBLE_FROM * 1_000_000)
    max_micros = F.lit(PLAUSIBLE_UNTIL * 1_000_000)
    return F.greatest(utc_micros(start), min_micros), F.least(
        utc_micros(end), max_micros
    )


def utc_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.utcoffset() not in (None, timedelta(0)):
        timestamp = timestamp.astimezone(UTC)
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class MonthPartitioning:
    """Partition spec that derives a table's ``year`` and ``month`` from an epoch column.

    The unit is explicit, never inferred: milliseconds declared as seconds go to a far-future partition, where
    they can be detected and repaired. Null, malformed or out-of-range epochs produce null partition keys.
    """

    column: str
    unit: str
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.unit not in TICKS_PER_SECOND:
            raise ValueError(
                f"unit must be one of {', '.join(TICKS_PER_SECOND)}, not {self.unit!r}"
            )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``year`` and ``month`` to ``df``, overwriting any existing columns with those names."""
        data_type = self._column_type(df)
        epoch = (
            parse_epoch(self.column)
            if isinstance(data_type, StringType)
            else column(self.column)
        )
        return df.withColumns(month_keys(epoch, self.unit, self.zone))

    def near_month(self, df: DataFrame, year: int, month: int) -> DataFrame:
        """Prefilter ``df`` to one month plus a margin, using an epoch range that allows Parquet data skipping."""
        if not (
            isinstance(self._column_type(df), NumericType)
            and MINYEAR <= year <= MAXYEAR
        ):
            return df
        month_start = int(datetime(year, month, 1, tzinfo=UTC).timestamp())
        bounds = (
            (month_start + days * DAY_SECONDS) * TICKS_PER_SECOND[self.unit]
            for days in (-1, 32)
        )
        return df.filter(column(self.column).between(*bounds))

    def _column_type(self, df: DataFrame) -> DataType:
        data_type = {field.name.lower(): field.dataType for field in df.schema}.get(
            self.column.lower()
        )
        if data_type is None:
            raise SchemaMismatchError(f"the time column {self.column} is missing")
        if not isinstance(data_type, NumericType | StringType | NullType):
            raise SchemaMismatchError(
                f"the time column {self.column} is {data_type.simpleString()}, not an epoch"
            )
        return data_type


def _zone_offset(seconds: Column, zone: str) -> Column:
    # Clamp to one day inside the timestamp range so the time zone shift cannot overflow at the boundaries.
    limit = MAX_SECONDS - DAY_SECONDS
    clamped_seconds = F.greatest(F.least(seconds, F.lit(limit)), F.lit(-limit))
    return (
        F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(clamped_seconds), zone))
        - clamped_seconds
    )


def _unix_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")

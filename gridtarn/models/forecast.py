"""Forecast daily attempts per site for capacity planning.

A forecast is a level multiplied by a weekday factor. The level is an exponentially weighted mean of past weeks,
including days with no attempts. The factors use the full history and are shrunk toward the site's region, so
small sites do not overfit noise as weekly seasonality. Everything is computed from grouped sums of daily counts.
"""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtarn.functions.attempts import has_valid_end
from gridtarn.functions.epochs import epoch_date
from gridtarn.sources.inputs import read_input, read_traces
from gridtarn.sources.scratch import materialize

# A day has substantial traffic if it and its trailing week reach these fractions of a typical day and week.
_SUBSTANTIAL_DAY, _SUBSTANTIAL_WEEK = 0.05, 0.25

# Weight of each week relative to the following one, giving a half-life of about four weeks.
_WEEKLY_DECAY = 0.85

# Strength of the regional seasonality prior, as a pseudo-count of site attempts.
_REGION_PRIOR = 500.0

# Z-score for a two-sided 80% interval.
_INTERVAL_Z = 1.2816


def daily_attempts(traces: DataFrame) -> DataFrame:
    """Count distinct attempts per site and day, after trimming and uppercasing site names.

    A day is ``confirmed`` if at least one of its reports was received on or after it, i.e. is not future-dated.
    """
    day = epoch_date("finaltimestamp", "ms")
    site = F.upper(F.trim("site"))
    return (
        traces.filter(has_valid_end() & (site != ""))
        .groupBy(site.alias("site"), day.alias("day"))
        .agg(
            F.count_distinct("trace_id").alias("attempts"),
            F.bool_or(F.to_date("received_at") >= day).alias("confirmed"),
        )
    )


def forecast_site_load(
    spark: SparkSession, data_dir: str, days: int = 28, last_day: date | None = None
) -> DataFrame:
    """Forecast ``expected_attempts`` per site for the ``days`` after ``last_day``, with an 80% prediction interval.

    Only history up to ``last_day`` is used, so pass an earlier date to backtest. It defaults to the last day
    with substantial traffic, so outlier dates do not shift it. Registered sites with no attempts get a
    forecast of zero.
    """
    daily_df = materialize(daily_attempts(read_traces(spark, data_dir)))
    origin = F.lit(last_day or _last_busy_day(daily_df)).cast("date")

    age_days = F.date_diff(origin, "day")
    age_weeks = F.floor(age_days / 7)
    weight = F.pow(F.lit(_WEEKLY_DECAY), age_weeks)
    total_weight = (
        7
        * (1 - F.pow(F.lit(_WEEKLY_DECAY), F.max(age_weeks) + 1))
        / (1 - _WEEKLY_DECAY)
    )
    attempts = F.col("attempts").cast("double")
    history_df = (
        daily_df.filter(age_days >= 0)
        .groupBy("site")
        .agg(
            (F.sum(weight * attempts) / total_weight).alias("level"),
            (F.sum(weight * attempts * attempts) / total_weight).alias("mean_square"),
            F.sum(attempts).alias("all_days"),
            *(
                F.sum(F.when(F.weekday("day") == n, attempts)).alias(f"weekday_{n}")
                for n in range(7)
            ),
        )
    )
    sites_df = read_input(spark, data_dir, "grid_sites").withColumn(
        "site", F.upper(F.trim("site"))
    )
    fitted_df = _with_weekday_factors(
        sites_df.join(history_df, "site", "full").fillna(0.0, history_df.columns[1:])
    )

    # Daily counts are overdispersed relative to Poisson. Estimate dispersion from the variance unexplained by weekday.
    sum_squared_factors = F.aggregate(
        "factors", F.lit(0.0), lambda acc, factor: acc + factor * factor
    )
    explained_mean_square = F.pow("level", 2) * sum_squared_factors / 7
    dispersion = F.greatest(
        F.try_divide(F.col("mean_square") - explained_mean_square, "level"), F.lit(1.0)
    )
    expected = F.col("level") * F.col("factors")[F.weekday("day")]
    margin = _INTERVAL_Z * F.sqrt(dispersion * expected)
    return fitted_df.withColumn(
        "day", F.explode(F.sequence(F.date_add(origin, 1), F.date_add(origin, days)))
    ).select(
        "site",
        "grid_region",
        "tier",
        "day",
        expected.alias("expected_attempts"),
        F.greatest(expected - margin, F.lit(0.0)).alias("low_attempts"),
        (expected + margin).alias("high_attempts"),
    )


def _last_busy_day(daily_df: DataFrame) -> date | None:
    """Return the last confirmed day with substantial traffic. Collects only one row per calendar day."""
    rows = (
        daily_df.groupBy("day").agg(F.sum("attempts"), F.bool_or("confirmed")).collect()
    )
    attempts_by_day = {day: attempts for day, attempts, _ in rows}
    median_attempts = median(attempts_by_day.values() or [0])

    def sort_key(
        day: date, attempts: int, confirmed: bool | None
    ) -> tuple[bool, bool, date]:
        week_total = sum(
            attempts_by_day.get(day - timedelta(lag), 0) for lag in range(7)
        )
        is_busy = (
            attempts > max(1, _SUBSTANTIAL_DAY * median_attempts)
            and week_total >= _SUBSTANTIAL_WEEK * 7 * median_attempts
        )
        return is_busy, bool(confirmed), day

    return max((sort_key(*row) for row in rows), default=[None])[-1]


def _with_weekday_factors(sites_df: DataFrame) -> DataFrame:
    """Add ``factors``: seven seasonality multipliers, Monday to Sunday, with a mean of 1."""
    region_window = Window.partitionBy("grid_region")
    factors = []
    for weekday_attempts in (F.col(f"weekday_{n}") for n in range(7)):
        regional_share = (F.sum(weekday_attempts).over(region_window) + 1) / (
            F.sum("all_days").over(region_window) + 7
        )
        factors.append(
            7
            * (weekday_attempts + _REGION_PRIOR * regional_share)
            / (F.col("all_days") + _REGION_PRIOR)
        )
    return sites_df.withColumn("factors", F.array(*factors))

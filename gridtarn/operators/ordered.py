"""Window functions for skewed keys that have too many rows for one task.

``Window.partitionBy(key)`` sends all rows of a key to a single task. Here the rows are first range-partitioned by
key and sort order into slices of roughly equal size, so a hot key can span multiple slices. The window runs
within each slice, and a second, much smaller window propagates the results across slice boundaries.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtarn.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each ``key`` by the ``order`` columns, which must not produce ties."""

    sliced: DataFrame
    borders: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> "OrderedRows":
        # Range boundaries are sampled, so materialize to keep slice assignments stable across reads and retries.
        sliced_df = materialize(
            df.repartitionByRange(key, *order).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )
        # Only a slice's first and last keys can span slices. The struct stops min and max from ignoring a null key.
        key_struct = F.struct(key)
        bounds_df = sliced_df.groupBy(_SLICE_COLUMN).agg(
            F.array_distinct(F.array(F.min(key_struct), F.max(key_struct))).alias(
                "ends"
            )
        )
        return cls(
            sliced_df, bounds_df.select(_SLICE_COLUMN, F.inline("ends")), key, order
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def with_next(
        self, name: str, *columns: str, previous: str | None = None
    ) -> "OrderedRows":
        """Add a struct of ``columns`` from the next row (lead) as ``name``, and optionally the lag as ``previous``.

        The struct is null when the key has no such row.
        """
        value = F.struct(*columns)
        sort_key = F.struct(*self.order)
        specs = [(name, F.lead, F.min_by)] + (
            [(previous, F.lag, F.max_by)] if previous else []
        )
        summary_df = self._border_summary(
            *(
                agg_fn(value, sort_key).alias(f"_end_{alias}")
                for alias, _, agg_fn in specs
            )
        )
        carry_cols = {
            f"_outside_{alias}": shift_fn(f"_end_{alias}").over(self._across_slices())
            for alias, shift_fn, _ in specs
        }
        carry_df = summary_df.withColumns(carry_cols).select(
            _SLICE_COLUMN, self.key, *carry_cols
        )

        local_cols = {
            alias: shift_fn(value).over(self._within_slice())
            for alias, shift_fn, _ in specs
        }
        result_cols = {
            alias: F.coalesce(alias, f"_outside_{alias}") for alias in local_cols
        }
        joined_df = self._join_by_slice(
            self.sliced.withColumns(local_cols), carry_df, "left"
        )
        return replace(
            self, sliced=joined_df.withColumns(result_cols).drop(*carry_cols)
        )

    def with_running_sum(
        self, name: str, value: Column, total: str | None = None
    ) -> "OrderedRows":
        """Add the inclusive running sum of a non-null ``value``, and optionally the per-key total as ``total``."""
        return self.with_running_sums({name: value}, {total: name} if total else {})

    def with_running_sums(
        self, values: Mapping[str, Column], totals: Mapping[str, str] | None = None
    ) -> "OrderedRows":
        """Add several running sums in one pass. ``totals`` maps per-key total columns to names in ``values``."""
        cross_slice_window, slice_window, totals = (
            self._across_slices(),
            self._within_slice(),
            totals or {},
        )
        slice_sums = {name: F.col(f"_sum_{name}") for name in values}
        preceding_sums = {
            name: F.sum(slice_sum).over(cross_slice_window) - slice_sum
            for name, slice_sum in slice_sums.items()
        }
        key_window = Window.partitionBy(self.key)
        other_slice_sums = {
            total: F.sum(slice_sums[name]).over(key_window) - slice_sums[name]
            for total, name in totals.items()
        }
        carry_cols = {
            f"_outside_{name}": offset
            for name, offset in (preceding_sums | other_slice_sums).items()
        }
        summary_df = self._border_summary(
            *(F.sum(value).alias(f"_sum_{name}") for name, value in values.items())
        )
        carry_df = summary_df.withColumns(carry_cols).select(
            _SLICE_COLUMN, self.key, *carry_cols
        )

        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        unbounded_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        local_cols = {
            name: F.sum(value).over(running_window) for name, value in values.items()
        }
        local_cols |= {
            total: F.sum(values[name]).over(unbounded_window)
            for total, name in totals.items()
        }
        result_cols = {
            name: F.col(name) + F.coalesce(f"_outside_{name}", F.lit(0))
            for name in local_cols
        }
        joined_df = self._join_by_slice(
            self.sliced.withColumns(local_cols), carry_df, "left"
        )
        return replace(
            self, sliced=joined_df.withColumns(result_cols).drop(*carry_cols)
        )

    def stored(self) -> "OrderedRows":
        """Materialize the columns added so far, so later steps do not recompute them for the slice boundaries."""
        return replace(self, sliced=materialize(self.sliced))

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, self.key).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(_SLICE_COLUMN)

    def _border_summary(self, *aggregates: Column) -> DataFrame:
        return (
            self._join_by_slice(self.sliced, self.borders, "left_semi")
            .groupBy(_SLICE_COLUMN, self.key)
            .agg(*aggregates)
        )

    def _join_by_slice(
        self, df: DataFrame, boundary_df: DataFrame, how: str
    ) -> DataFrame:
        """Join on slice and key. ``boundary_df`` has at most two rows per slice, so it is safe to broadcast."""
        aliases = {_SLICE_COLUMN: "_border_slice", self.key: "_border_key"}
        condition = reduce(
            operator.and_,
            (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()),
        )
        return df.join(
            F.broadcast(boundary_df.withColumnsRenamed(aliases)), condition, how
        ).drop(*aliases.values())


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``row_count`` and a ``pN`` column for each percentile N, grouped by ``key``.

    ``pN`` is the smallest value with at least N% of the key's rows at or below it. Null values are excluded.
    Values are ranked in slices, whereas Spark's ``percentile`` holds all of a key's values in one task's memory.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(F.count("*").alias("_count"))
    )
    ranked = OrderedRows.of(counts_df, key, [value_col]).with_running_sum(
        "_rank", F.col("_count"), total="_total"
    )
    meets_threshold = {
        p: F.col("_rank") * 100 >= F.col("_total") * p for p in percentiles
    }
    return ranked.rows.groupBy(key).agg(
        F.max("_total").alias("row_count"),
        *(
            F.min(F.when(meets_threshold[p], F.col(value_col))).alias(f"p{p}")
            for p in percentiles
        ),
    )

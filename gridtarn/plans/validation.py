"""Migrate traces with data quality checks, quarantining invalid rows to keep them out of reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.datasets import TRACE
from gridtarn.errors import CountMismatchError, UnsafeTargetError
from gridtarn.functions.attempts import has_valid_end
from gridtarn.functions.columns import matching_condition_names
from gridtarn.lake import Lake
from gridtarn.operators.joins import lookup_join
from gridtarn.parallel import parallel_map
from gridtarn.sources.inputs import read_input, read_traces
from gridtarn.sources.scratch import snapshot
from gridtarn.sources.storage import reads_from
from gridtarn.sources.tables import Layout, Table


def add_rejection_reasons(traces: DataFrame, sites: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with each row's failed checks, comma-separated, or null if the row is valid."""
    site_lookup = snapshot(
        sites.select("site", F.lit(True).alias("_registered")).distinct()
    )
    joined_df = lookup_join(traces, site_lookup, ["site"], "left")
    return joined_df.withColumn(
        "reasons", matching_condition_names(_rejection_conditions())
    ).drop("_registered")


def migrate_with_quarantine(
    traces: DataFrame, sites: DataFrame, table: Table, quarantine: Table
) -> None:
    """Overwrite ``table`` with valid traces, and ``quarantine`` with invalid ones plus their folder and reasons.

    Neither table changes unless both writes complete and their row counts reconcile with the source. This requires
    Parquet tables. Neither may be the source, because a rerun would then empty the quarantine.
    """
    for target in (table, quarantine):
        if reads_from(traces, target.path) or reads_from(traces, target.folder.history):
            raise UnsafeTargetError(
                f"the traces are read from the target {target.path}; validate into another lake"
            )
        target.prepare_change()
    checked_df = add_rejection_reasons(traces, sites)
    valid_df = TRACE.months.apply(
        checked_df.filter(F.col("reasons").isNull()).drop("reasons", "folder")
    )
    invalid_df = checked_df.filter(F.col("reasons").isNotNull())

    def write_quarantine(accepted: Table) -> None:
        def reconcile_row_counts(rejected: Table) -> None:
            source_count, *output_counts = parallel_map(
                table.spark,
                lambda df: df.count(),
                [traces, accepted.read(), rejected.read()],
            )
            if source_count != sum(output_counts):
                raise CountMismatchError(
                    f"of {source_count} rows, {output_counts[0]} were accepted and {output_counts[1]} set aside"
                )

        quarantine.replace_fitted(
            invalid_df.hint("rebalance"),
            Layout.of(invalid_df),
            before_swap=reconcile_row_counts,
        )

    table.replace_fitted(
        valid_df, Layout.of(valid_df, TRACE.months), before_swap=write_quarantine
    )


def validate_trace_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load valid traces into ``raw/trace`` and return the rows written to ``quarantine/rejected_trace``."""
    lake = lake or Lake.scratch(spark)
    quarantine = lake.table("quarantine", "rejected_trace")
    sites = read_input(spark, data_dir, "grid_sites")
    migrate_with_quarantine(
        read_traces(spark, data_dir), sites, lake.table_of(TRACE), quarantine
    )
    return quarantine.read()


def _rejection_conditions() -> dict[str, Column]:
    return {
        "no_job": F.col("job_id").isNull(),
        "bad_time": F.col("finaltimestamp").isNull() | ~has_valid_end(),
        "ends_before_start": F.col("finaltimestamp") < F.col("startedtimestamp"),
        "negative_usage": (F.col("cpu_time") < 0) | (F.col("wall_time") < 0),
        "unknown_site": F.col("_registered").isNull(),
    }

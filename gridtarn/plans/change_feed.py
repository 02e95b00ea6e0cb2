"""Change data capture (CDC) feed for jobs. Events may be duplicated or out of order; ``change_id`` orders them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtarn.functions.columns import matching_condition_names
from gridtarn.functions.epochs import utc_literal
from gridtarn.lake import Lake
from gridtarn.sources.inputs import read_job_changes

_FEED_COLUMNS = ("change_id", "op", "changed_at")
_COMPARED_COLUMNS = (
    "parent_job_id",
    "owner_id",
    "status",
    "priority",
    "cost",
    "job_submit_timestamp",
)


def is_delete() -> Column:
    return F.col("op") == "delete"


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return each job's latest change by ``change_id``. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in changes_df.columns if name != "job_id"]
    latest_df = changes_df.groupBy("job_id").agg(
        F.max_by(F.struct(*value_columns), "change_id").alias("change")
    )
    return latest_df.select("job_id", "change.*")


def extract_job_records(changes_df: DataFrame) -> DataFrame:
    """Return the job records from insert and update events, without the CDC metadata columns."""
    return changes_df.filter(~is_delete()).drop(*_FEED_COLUMNS)


def status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each period in which a job's status was unchanged (SCD Type 2).

    A period ends at the job's next status change or delete, and is open (``valid_to`` is null) if neither
    follows. Deletes do not start a period.

    To handle skew, the feed is range-partitioned by job and change ID so that a hot key spans multiple tasks.
    Changes are merged into periods within each partition, and only a job's first and last period in each
    partition are considered for merging across partitions.
    """
    changes_df = read_job_changes(spark, data_dir).select(
        "job_id",
        F.col("change_id").alias("first_change_id"),
        F.struct(is_delete().alias("deleted"), "status").alias("state"),
        F.col("changed_at").alias("valid_from"),
    )
    partitioned_df = changes_df.repartitionByRange(
        "job_id", "first_change_id"
    ).distinct()
    initial_period_columns = {
        "slice": F.spark_partition_id(),
        "valid_to": F.lit(None),
        "change_count": F.lit(1),
    }
    local_periods_df = _merge_consecutive_periods(
        partitioned_df.withColumns(initial_period_columns), "slice"
    )
    is_interior = (F.col("period") > 1) & F.col("valid_to").isNotNull()
    periods_df = _merge_consecutive_periods(
        local_periods_df.withColumn(
            "inner", F.when(is_interior, F.col("first_change_id"))
        ),
        "inner",
    )
    output_columns = (
        "job_id",
        "first_change_id",
        "state.status",
        "valid_from",
        "valid_to",
        "change_count",
    )
    return periods_df.filter(~F.col("state.deleted")).select(*output_columns)


def job_status_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the result of ``status_periods`` to ``processed/job_status_history``."""
    return (lake or Lake.scratch(spark)).save_processed(
        "job_status_history", status_periods(spark, data_dir)
    )


def job_version_diff(
    spark: SparkSession,
    data_dir: str,
    before: datetime = datetime(2024, 10, 1),
    after: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Return the jobs added, removed or changed between two timestamps, with the columns that differ.

    A single aggregation computes both versions of each job, so the feed is scanned once with no self-join.
    """

    def get_version_as_of(cutoff: datetime) -> Column:
        eligible_change_id = F.when(
            F.col("changed_at") < utc_literal(cutoff), F.col("change_id")
        )
        return F.max_by(
            F.when(~is_delete(), F.struct(*_COMPARED_COLUMNS)), eligible_change_id
        )

    versions_df = (
        read_job_changes(spark, data_dir)
        .filter(
            F.col("changed_at") < F.greatest(utc_literal(before), utc_literal(after))
        )
        .groupBy("job_id")
        .agg(
            get_version_as_of(before).alias("old"),
            get_version_as_of(after).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    differing_columns = matching_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in _COMPARED_COLUMNS}
    )
    changed_columns = F.when(old.isNotNull() & new.isNotNull(), differing_columns)
    change_type = (
        F.when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(changed_columns.isNotNull(), "changed")
    )
    return versions_df.filter(change_type.isNotNull()).select(
        "job_id",
        change_type.alias("difference"),
        changed_columns.alias("changed_columns"),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
    )


def _merge_consecutive_periods(
    periods_df: DataFrame, partition_column: str
) -> DataFrame:
    """Merge consecutive periods per job and ``partition_column`` (gaps and islands).

    An open period is merged with the next one if their states match, and otherwise ends when the next one starts.
    """
    window = Window.partitionBy("job_id", partition_column).orderBy("first_change_id")
    is_continuation = (
        F.col("state").eqNullSafe(F.lag("state").over(window))
        & F.lag("valid_to").over(window).isNull()
    )
    period_end = F.coalesce("valid_to", F.lead("valid_from").over(window))
    return (
        periods_df.withColumns({"starts": ~is_continuation, "end": period_end})
        .withColumn("period", F.count_if("starts").over(window))
        .groupBy("job_id", partition_column, "period", "state")
        .agg(
            F.min("first_change_id").alias("first_change_id"),
            F.min_by("valid_from", "first_change_id").alias("valid_from"),
            F.max_by("end", "first_change_id").alias("valid_to"),
            F.sum("change_count").alias("change_count"),
        )
    )

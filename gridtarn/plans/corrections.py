"""Corrections to the lake's tables: deletes, updates, repairs, merges and purges.

Functions that take a ``Table`` modify it in place. Functions that take a data directory are dry runs: they apply
the same change to a scratch copy and return the result for review before the real table is modified.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.datasets import JOB_INFO, TRACE
from gridtarn.functions.columns import column, truncating_div
from gridtarn.functions.epochs import TICKS_PER_SECOND, is_plausible
from gridtarn.lake import Lake
from gridtarn.operators.row_changes import (
    delete_where,
    snapshot_distinct_keys,
    find_existing_keys,
    replace_by_keys,
    update_where,
    upsert,
)
from gridtarn.parallel import parallel_map
from gridtarn.plans.change_feed import (
    is_delete,
    get_latest_changes,
    extract_job_records,
)
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.inputs import read_job_changes
from gridtarn.sources.tables import Table

WITHDRAWN_JOBS_PREDICATE = "(year = 2024 AND month = 2) OR status = 'KILLED'"
FAILED_JOBS_PREDICATE = "status = 'FAILED'"
REBILLING_ASSIGNMENTS = MappingProxyType({"status": "'REBILLED'", "cost": "cost * 2"})


def repair_epochs(table: Table, *source_units: str) -> Table:
    """Convert partitioning epochs that are only plausible in one of ``source_units`` to the table's unit.

    Repaired rows move to the correct partitions. The repair is idempotent because converted values fall outside
    the plausible ranges of ``source_units``.
    """
    partitioning = table.layout().months
    if partitioning is None or not source_units or partitioning.unit in source_units:
        raise ValueError(
            f"the table at {table.path} has no epochs for which {list(source_units)} are wrong units"
        )
    epoch = column(partitioning.column)
    target_ticks = TICKS_PER_SECOND[partitioning.unit]
    conditions = [is_plausible(epoch, unit) for unit in source_units]
    conversions = [
        (
            truncating_div(epoch, source_ticks // target_ticks)
            if source_ticks > target_ticks
            else epoch * (target_ticks // source_ticks)
        )
        for source_ticks in map(TICKS_PER_SECOND.get, source_units)
    ]
    converted_epoch = F.coalesce(*map(F.when, conditions, conversions))
    return update_where(
        table, reduce(operator.or_, conditions), {partitioning.column: converted_epoch}
    )


def merge_job_changes(table: Table, changes_df: DataFrame) -> Table:
    """Upsert the latest inserted or updated record for each job. Deletes are handled by ``purge_jobs``."""
    return upsert(
        table,
        extract_job_records(get_latest_changes(changes_df.filter(~is_delete()))),
        ["job_id"],
    )


def purge_jobs(tables: Sequence[Table], changes_df: DataFrame) -> DataFrame:
    """Remove all rows of jobs whose latest change is a delete from each table, and return per-table counts.

    The purge is atomic per table and idempotent, so an interrupted purge can be completed by rerunning it.
    """
    deleted_keys = snapshot_distinct_keys(
        get_latest_changes(changes_df.select("job_id", "change_id", "op")).filter(
            is_delete()
        ),
        ["job_id"],
    )

    def purge_table(table: Table) -> tuple[str, int, int, int]:
        rows_before = table.read().count()
        existing_keys = find_existing_keys(table, deleted_keys)
        rows_after = replace_by_keys(table, existing_keys).read().count()
        return table.folder.name, rows_before, rows_after, existing_keys.rows

    report_schema = (
        "table_name string, rows_before bigint, rows_after bigint, jobs_removed bigint"
    )
    return create_metadata_df(
        changes_df.sparkSession,
        parallel_map(changes_df.sparkSession, purge_table, tables),
        report_schema,
    )


def delete_job_rows(
    spark: SparkSession, data_dir: str, predicate: str = WITHDRAWN_JOBS_PREDICATE
) -> DataFrame:
    """Preview the job table after deleting the rows that match ``predicate``."""
    return delete_where(_load_scratch_job_table(spark, data_dir), predicate).read()


def update_job_rows(
    spark: SparkSession,
    data_dir: str,
    predicate: str = FAILED_JOBS_PREDICATE,
    assignments: Mapping[str, str] = REBILLING_ASSIGNMENTS,
) -> DataFrame:
    """Preview the job table after applying ``assignments`` to the rows that match ``predicate``."""
    return update_where(
        _load_scratch_job_table(spark, data_dir), predicate, assignments
    ).read()


def repair_submit_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the job table after converting submission times recorded in milliseconds."""
    return repair_epochs(_load_scratch_job_table(spark, data_dir), "ms").read()


def repair_trace_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the trace table after converting end times recorded in seconds or microseconds."""
    return repair_epochs(Lake.scratch(spark).load(TRACE, data_dir), "s", "us").read()


def upsert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the job table after merging in the change feed's inserts and updates."""
    return merge_job_changes(
        _load_scratch_job_table(spark, data_dir), read_job_changes(spark, data_dir)
    ).read()


def purge_deleted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what purging deleted jobs would remove from each of the three tables."""
    return purge_jobs(
        Lake.scratch(spark).load_all(data_dir), read_job_changes(spark, data_dir)
    )


def _load_scratch_job_table(spark: SparkSession, data_dir: str) -> Table:
    return Lake.scratch(spark).load(JOB_INFO, data_dir)

"""Dataset definitions for the lake."""

from dataclasses import dataclass

from gridtarn.functions.epochs import MONTH_KEYS, MonthPartitioning


@dataclass(frozen=True)
class Dataset:
    """A dataset's table name, zone, input name, schema and partitioning.

    Migrations infer the schema from the source files. ``columns`` is for streaming queries, which need the
    schema before the first file arrives.
    """

    name: str
    zone: str
    input_name: str
    id_column: str
    columns: str
    months: MonthPartitioning | None = None

    @property
    def target(self) -> str:
        """The table path relative to the lake root."""
        return f"{self.zone}/{self.name}"

    @property
    def partition_by(self) -> tuple[str, ...]:
        return MONTH_KEYS if self.months else ()


TRACE = Dataset(
    name="trace",
    zone="raw",
    input_name="job_trace",
    id_column="trace_id",
    columns="""
        trace_id bigint, job_id bigint, site string, host string, status string, cores int, cpu_time double,
        wall_time int, max_rss_mb int, props string, startedtimestamp bigint, finaltimestamp bigint,
        received_at timestamp_ntz
    """,
    months=MonthPartitioning("finaltimestamp", "ms"),
)

JOB_INFO = Dataset(
    name="job_info",
    zone="raw",
    input_name="job_info",
    id_column="job_id",
    columns="""
        job_id bigint, parent_job_id bigint, owner_id bigint, status string, priority string, cost double,
        job_submit_timestamp bigint, last_update_timestamp bigint
    """,
    months=MonthPartitioning("job_submit_timestamp", "s"),
)

DESCRIPTIONS = Dataset(
    name="mon_jdls_parsed",
    zone="processed",
    input_name="mon_jdls_parsed",
    id_column="job_id",
    columns="""
        job_id bigint, jdl string, site string, input_bytes bigint, executable string, packages array<string>,
        input_files array<string>, requirements struct<cores:int,memory_mb:int,ttl_s:int>
    """,
)

DATASETS = (TRACE, JOB_INFO, DESCRIPTIONS)

# Schema of the job change feed (CDC). For a given job, a higher change_id means a later change.
JOB_CHANGE_COLUMNS = (
    f"change_id bigint, op string, changed_at timestamp_ntz, {JOB_INFO.columns}"
)

"""Commands that run reports, models and streaming jobs."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridtarn.cli.options import Commands, parameter
from gridtarn.datasets import JOB_INFO, TRACE
from gridtarn.lake import Lake
from gridtarn.models import forecast, outages, predictions, profiles
from gridtarn.plans import (
    audits,
    change_feed,
    export,
    inspection,
    maintenance,
    processed,
    querying,
    validation,
)
from gridtarn.reports import estimates, lineage, reliability, sites, usage
from gridtarn.streaming.arrivals import StreamRun
from gridtarn.streaming.jobs import apply_job_changes, track_owner_bursts
from gridtarn.streaming.traces import (
    count_site_hours,
    deduplicate_traces,
    ingest_traces,
)
from gridtarn.streaming.turnaround import track_turnaround

# Jobs that only read from a data directory.
_REPORTS = (
    audits.dataset_coverage,
    audits.epoch_unit_audit,
    audits.folder_overlap,
    audits.trace_arrival_delays,
    audits.trace_corrections,
    change_feed.job_version_diff,
    estimates.approx_wall_time_quantiles,
    estimates.popular_input_files,
    forecast.forecast_site_load,
    inspection.latest_traces_preview,
    lineage.job_lineage_roots,
    lineage.job_subtree_usage,
    lineage.shared_input_groups,
    maintenance.compaction_backlog,
    maintenance.missing_table_files,
    maintenance.stale_files,
    processed.description_attributes,
    profiles.cluster_resource_profiles,
    reliability.downtime_impact,
    reliability.error_signatures,
    reliability.host_failure_streaks,
    reliability.package_failure_rates,
    reliability.queue_wait_percentiles,
    reliability.retry_transitions,
    reliability.site_failure_trend,
    sites.site_availability,
    sites.site_cache_sizing,
    sites.slow_hosts,
    usage.cpu_efficiency_rollup,
    usage.lost_core_time,
    usage.rated_core_accounting,
    usage.resource_request_fit,
    usage.site_daily_core_time,
    usage.site_peak_cores,
    usage.top_owners_by_month,
)

# Jobs that also write a table, an export or a model to a lake.
_BUILDERS = (
    change_feed.job_status_history,
    estimates.approx_distinct_jobs,
    export.export_descriptions_csv,
    export.export_site_sample,
    export.export_trace_csv,
    maintenance.column_stats_exact,
    outages.detect_site_outages,
    predictions.predict_job_failure,
    predictions.predict_wall_time,
    processed.current_job_records,
    processed.flatten_trace_props,
    processed.job_overview_table,
    querying.create_managed_summary,
    validation.validate_trace_quarantine,
)

# Stream name -> (start function, target zone, target table name).
_STREAMS = {
    "traces": (ingest_traces, TRACE.zone, TRACE.name),
    "distinct-reports": (deduplicate_traces, "processed", "distinct_reports"),
    "site-hours": (count_site_hours, "processed", "site_hours"),
    "job-changes": (apply_job_changes, JOB_INFO.zone, JOB_INFO.name),
    "owner-bursts": (track_owner_bursts, "processed", "owner_bursts"),
}

_JOBS = {job.__name__: job for job in (*_REPORTS, *_BUILDERS)}


def add_commands(commands: Commands) -> None:
    report = commands.add("report", _report)
    build = commands.add("build", _build)
    for command, jobs in ((report, _REPORTS), (build, _BUILDERS)):
        job_names = sorted(job.__name__ for job in jobs)
        command.add_argument(
            "job", choices=job_names, metavar="job", help=", ".join(job_names)
        )
        command.add_argument(
            "data_dir", help="an extract, a lake, or the root of the source folders"
        )
        command.add_argument(
            "--param",
            type=parameter,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter of the job",
        )

    stream = commands.add("stream", _stream)
    stream.add_argument("job", choices=[*_STREAMS, "turnaround"])
    stream.add_argument(
        "inbox",
        help="the folder in which files arrive; for turnaround, the job records",
    )
    stream.add_argument(
        "--trace-inbox", help="for turnaround, the folder in which traces arrive"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    stream.add_argument(
        "--interval", help="keep running at this pace, such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=StreamRun.files_per_batch
    )
    stream.add_argument(
        "--state-stores",
        type=int,
        help="fixed at the first start; by default the shuffle partitions",
    )
    for command in (build, stream):
        command.add_argument(
            "--lake", required=True, metavar="ROOT", help="the lake to write to"
        )
        command.add_argument("--schema", default="default")


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report."""
    return _JOBS[options.job](spark, options.data_dir, **_get_job_parameters(options))


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write a derived table, an export or a model to a lake."""
    return _JOBS[options.job](
        spark,
        options.data_dir,
        _create_lake(spark, options),
        **_get_job_parameters(options),
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query that updates a lake table from incoming files."""
    config = StreamRun(
        options.checkpoint,
        options.files_per_batch,
        options.interval,
        options.state_stores,
    )
    _start_streaming_query(
        _create_lake(spark, options), options, config
    ).awaitTermination()


def _start_streaming_query(
    lake: Lake, options: Namespace, run: StreamRun
) -> StreamingQuery:
    if options.job in _STREAMS:
        start_query, zone, name = _STREAMS[options.job]
        return start_query(options.inbox, lake.table(zone, name), run)
    if not options.trace_inbox:
        raise ValueError("turnaround needs --trace-inbox")
    tables = (
        lake.table("processed", name) for name in ("turnaround", "turnaround_moments")
    )
    return track_turnaround(options.inbox, options.trace_inbox, *tables, run)


def _get_job_parameters(options: Namespace) -> dict[str, object]:
    allowed = set(inspect.signature(_JOBS[options.job]).parameters) - {
        "spark",
        "data_dir",
        "lake",
    }
    for name, _ in options.param:
        if name not in allowed:
            raise ValueError(
                f"{options.job} has no parameter {name}; it has {', '.join(sorted(allowed)) or 'none'}"
            )
    return dict(options.param)


def _create_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(spark, options.lake, options.schema, options.format)

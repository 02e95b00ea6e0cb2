"""Processed zone tables: raw datasets aggregated, joined and flattened for researchers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.functions.attempts import failed
from gridtarn.functions.descriptions import (
    attribute_name,
    attribute_value,
    is_attribute,
    trim_whitespace,
)
from gridtarn.functions.epochs import is_plausible
from gridtarn.functions.props import (
    JSON_SETTINGS,
    is_json_object,
    parse_json_fields,
    json_string,
)
from gridtarn.lake import Lake
from gridtarn.session import fork_session
from gridtarn.sources.inputs import read_descriptions, read_jobs, read_traces

# Sort order for selecting a job's latest record. Columns after the first two are only tiebreakers.
_RECENCY_COLUMNS = (
    "last_update_timestamp",
    "folder",
    "status",
    "priority",
    "cost",
    "job_submit_timestamp",
    "owner_id",
    "parent_job_id",
)
_PROPS_SCHEMA = "exit_code bigint, queue variant, io struct<read_mb:bigint,write_mb:bigint>, error variant"


def count_attempts_per_job(traces: DataFrame) -> DataFrame:
    """Count distinct ``attempts`` and ``failed_attempts`` per job, so duplicate traces count only once."""
    grouped_by_attempt = traces.filter(F.col("job_id").isNotNull()).groupBy(
        "job_id", "trace_id"
    )
    return (
        grouped_by_attempt.agg(F.bool_or(failed()).alias("failed"))
        .groupBy("job_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("failed_attempts"),
        )
    )


def get_submission_times(jobs: DataFrame) -> DataFrame:
    """Return each job's earliest plausible submission time as ``submitted``, in epoch seconds."""
    valid_df = jobs.filter(is_plausible("job_submit_timestamp", "s"))
    return valid_df.groupBy("job_id").agg(
        F.min("job_submit_timestamp").alias("submitted")
    )


def current_job_records(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each job's latest record and its record count to ``processed/current_job_records``."""
    jobs = read_jobs(spark, data_dir)
    latest_df = jobs.groupBy("job_id").agg(
        F.max(F.struct(*_RECENCY_COLUMNS)).alias("record"),
        F.count("*").alias("records"),
    )
    record_cols = [
        f"record.{name}"
        for name in jobs.columns
        if name in _RECENCY_COLUMNS and name != "folder"
    ]
    current_df = latest_df.select("job_id", *record_cols, "records")
    return (lake or Lake.scratch(spark)).save_processed(
        "current_job_records", current_df
    )


def job_overview_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and register ``processed/job_overview``, with one row per job found in any dataset.

    Each input is first aggregated to one row per job, so the joins reuse that partitioning and cannot fan
    out, even for the recurring probe job.
    """
    traces = read_traces(spark, data_dir).filter(F.col("job_id").isNotNull())
    jobs = (
        read_jobs(spark, data_dir)
        .groupBy("job_id")
        .agg(
            F.min("owner_id").alias("owner_id"),
            F.min("job_submit_timestamp").alias("job_submit_timestamp"),
        )
    )
    descriptions = (
        read_descriptions(spark, data_dir)
        .groupBy("job_id")
        .agg(
            F.min("executable").alias("executable"),
            F.max("requirements.memory_mb").alias("memory_mb"),
        )
    )
    trace_stats = traces.groupBy("job_id").agg(
        F.count_distinct("site").alias("sites"), F.max("max_rss_mb").alias("max_rss_mb")
    )
    overview = (
        jobs.join(descriptions, "job_id", "full")
        .join(
            count_attempts_per_job(traces).join(trace_stats, "job_id"), "job_id", "full"
        )
        .fillna(0, ["attempts", "failed_attempts", "sites"])
    )
    return (lake or Lake.scratch(spark, registered=True)).save_processed(
        "job_overview", overview
    )


def flatten_trace_props(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flatten each trace's JSON properties into typed columns and write them to ``processed/trace_props``.

    No rows are dropped: ``props_state`` marks properties as missing, parsed or malformed. A field with the wrong
    JSON type becomes null without affecting the other columns.
    """
    props = F.col("props")
    props_state = (
        F.when(props.isNull(), "missing")
        .when(is_json_object(props), "parsed")
        .otherwise("malformed")
    )
    classified_df = read_traces(
        fork_session(spark, JSON_SETTINGS), data_dir
    ).withColumn("props_state", props_state)
    parsed_props = parse_json_fields(
        F.when(F.col("props_state") == "parsed", props), _PROPS_SCHEMA
    )
    flattened_df = classified_df.withColumn("members", parsed_props).select(
        "trace_id",
        "props_state",
        "members.exit_code",
        json_string(F.col("members.queue")).alias("queue_name"),
        "members.io.read_mb",
        "members.io.write_mb",
        json_string(F.col("members.error")).alias("error_text"),
    )
    return (lake or Lake.scratch(spark)).save_processed("trace_props", flattened_df)


def description_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``Name = value;`` lines of job descriptions into distinct attribute rows per job.

    Attribute names are lowercased. Comments and malformed lines are skipped.
    """
    lines = read_descriptions(spark, data_dir).select(
        "job_id", F.explode(F.split("jdl", "\n")).alias("line")
    )
    trimmed_line = trim_whitespace("line")
    attribute_cols = attribute_name(trimmed_line).alias("attribute"), attribute_value(
        trimmed_line
    ).alias("attribute_value")
    return (
        lines.filter(is_attribute(trimmed_line))
        .select("job_id", *attribute_cols)
        .distinct()
    )

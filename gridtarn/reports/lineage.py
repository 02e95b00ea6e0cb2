"""Job lineage reports based on parent-child relationships and shared input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.functions.attempts import core_seconds, has_core_time
from gridtarn.operators.graphs import find_roots, connected_components, subtree_totals
from gridtarn.operators.joins import lookup_join
from gridtarn.operators.union import union_by_name
from gridtarn.sources.inputs import read_descriptions, read_jobs, read_traces
from gridtarn.sources.scratch import materialize, snapshot


def job_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's root ancestor and its depth below that root.

    A job whose parent has no record is treated as a root. A parent chain that reaches a cycle has no root.
    """
    return find_roots(_read_parent_links(spark, data_dir)).select(
        F.col("node").alias("job_id"),
        F.col("root").alias("root_job_id"),
        F.col("depth").cast("int").alias("depth"),
        F.col("root").isNull().alias("reaches_cycle"),
    )


def job_subtree_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descendant count, own core time and total subtree core time of each job with descendants."""
    usage = (
        read_traces(spark, data_dir)
        .filter(has_core_time())
        .select(F.col("job_id").alias("node"), "trace_id", "cores", "wall_time")
        .distinct()
        .groupBy("node")
        .agg(F.sum(core_seconds()).alias("weight"))
    )
    weighted_nodes = (
        _read_parent_links(spark, data_dir)
        .join(usage, "node", "left")
        .fillna(0, ["weight"])
    )
    return subtree_totals(weighted_nodes).toDF(
        "job_id", "descendants", "own_core_seconds", "total_core_seconds"
    )


def shared_input_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs into connected components by shared input files, each identified by its minimum job ID.

    A file's readers are linked to the one with the lowest ID rather than pairwise, so a calibration file
    read by a third of all jobs produces only one edge per job.
    """
    descriptions = read_descriptions(spark, data_dir)
    job_inputs = descriptions.select(
        F.col("job_id").alias("node"), F.explode("input_files").alias("file")
    ).dropna()
    min_job_per_file = snapshot(
        job_inputs.groupBy("file").agg(F.min("node").alias("other"))
    )
    node_dfs = [
        descriptions.select(F.col("job_id").alias("node")),
        min_job_per_file.frame.select(
            F.col("other").alias("node"), F.lit(True).alias("first_read")
        ),
        connected_components(lookup_join(job_inputs, min_job_per_file, ["file"])),
    ]
    jobs = materialize(
        union_by_name(node_dfs)
        .groupBy("node")
        .agg(
            F.coalesce(F.max("label"), "node").alias("label"),
            F.count("first_read").alias("files"),
        )
    )
    groups = jobs.groupBy("label").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_jobs"),
        F.sum("files").alias("group_files"),
    )
    members = jobs.select(F.col("node").alias("job_id"), "label")
    return lookup_join(members, snapshot(groups), ["label"]).drop("label")


def _read_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one parent link per job, using the minimum parent ID if its records conflict."""
    return (
        read_jobs(spark, data_dir)
        .groupBy(F.col("job_id").alias("node"))
        .agg(F.min("parent_job_id").alias("parent"))
    )

"""Read a job's named inputs from a data folder.

Three layouts are supported: an extract with one ``<name>.parquet`` per input, a data lake root, or the root of
the source folders. For extracts and source folders, the ``folder`` column identifies the dump that each row came
from. Lake tables do not retain this information, so the column is null for them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.datasets import DESCRIPTIONS, JOB_INFO, TRACE, Dataset
from gridtarn.errors import NoSuchTableError
from gridtarn.operators.union import union_all
from gridtarn.sources.folders import find_folders, read_folder
from gridtarn.sources.storage import Store, join, without_globs
from gridtarn.sources.tables import Table


def read_input(
    spark: SparkSession, data_dir: str, name: str, table_path: str | None = None
) -> DataFrame:
    """Read input ``name`` from an extract, falling back to the lake's ``table_path`` (default ``raw/<name>``)."""
    extract_path = join(data_dir, f"{name}.parquet")
    if Store(spark, data_dir).exists(extract_path):
        return spark.read.parquet(without_globs(extract_path))
    table = open_table(spark, join(data_dir, table_path or f"raw/{name}"))
    if not table.exists():
        raise NoSuchTableError(
            f"the input {name} is neither at {extract_path} nor at {table.path}"
        )
    return table.read()


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at ``path``, detecting whether it is Delta or Parquet."""
    return Table(
        spark,
        path,
        "delta" if Store(spark, path).exists(join(path, "_delta_log")) else "parquet",
    )


def read_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset with its source columns and the ``folder`` column."""
    try:
        df = read_input(spark, data_dir, dataset.input_name, dataset.target)
    except NoSuchTableError:
        folders = find_folders(spark, data_dir, dataset.name)
        if not folders:
            raise
        folder_dfs = [
            read_folder(spark, data_dir, folder).withColumn("folder", F.lit(folder))
            for folder in folders
        ]
        return union_all(folder_dfs, by="name")
    if "folder" in df.columns:
        return df
    return df.drop(*dataset.partition_by).withColumn(
        "folder", F.lit(None).cast("string")
    )


def read_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trace reports, one per job attempt."""
    return read_dataset(spark, data_dir, TRACE)


def read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of submitted jobs."""
    return read_dataset(spark, data_dir, JOB_INFO)


def read_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed job descriptions."""
    return read_dataset(spark, data_dir, DESCRIPTIONS)


def read_job_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of job record inserts, updates and deletes."""
    return read_input(spark, data_dir, "job_changes")

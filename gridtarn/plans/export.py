"""Export tables as CSV. Executors write the files directly, without collecting rows to the client."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtarn.datasets import DESCRIPTIONS, TRACE, Dataset
from gridtarn.errors import JOB_FAILURES, UnsafeTargetError, describe_failure
from gridtarn.lake import Lake
from gridtarn.operators.ranking import limit_rows, sample_per_group
from gridtarn.parallel import parallel_map
from gridtarn.sources.catalog import SESSION_CATALOG, TableName, list_tables
from gridtarn.sources.csv_files import read_csv, read_header, write_csv
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.inputs import read_dataset, read_traces
from gridtarn.sources.named import read_by_name
from gridtarn.sources.storage import Store, join

log = logging.getLogger(__name__)

DEFAULT_ROW_LIMIT = 10


def export_rows(
    df: DataFrame,
    path: str,
    limit: int = DEFAULT_ROW_LIMIT,
    order_by: Sequence[str] = (),
    null_marker: str | None = None,
) -> DataFrame:
    """Export up to ``limit`` rows (0 means no limit) and return the data read back from the CSV files.

    Overwrites a previous export at ``path``. Raises ``UnsafeTargetError`` if the folder contains anything else.
    """
    spark = df.sparkSession
    for entry in Store(spark, path).entries(path):
        if entry.is_folder or not entry.name.endswith((".csv", "_SUCCESS")):
            raise UnsafeTargetError(
                f"{path} holds {entry.name}, so it is not an earlier export"
            )
    write_csv(limit_rows(df, limit, order_by), path, null_marker)
    return read_csv(spark, path, df.schema, null_marker)


def export_schema(
    spark: SparkSession,
    output_dir: str,
    schema: str = "default",
    limit: int = DEFAULT_ROW_LIMIT,
    catalog: str = SESSION_CATALOG,
    null_marker: str | None = None,
) -> DataFrame:
    """Export each table in a schema to ``<output_dir>/<table>.csv`` and return a per-table report.

    A table that fails is reported as an ``error`` and does not stop the others. ``rows_written`` and
    ``header`` are read back from the files.
    """

    def export_table(name: TableName) -> tuple[str, str, int | None, str | None, str]:
        path = join(output_dir, f"{name.table}.csv")
        try:
            exported_df = export_rows(
                read_by_name(spark, name), path, limit, null_marker=null_marker
            )
            return (
                name.table,
                "exported",
                exported_df.count(),
                read_header(spark, path),
                path,
            )
        except JOB_FAILURES as error:
            log.error(
                "table %s was not exported: %s", name.table, describe_failure(error)
            )
            return name.table, "error", None, None, path

    records = parallel_map(spark, export_table, list_tables(spark, schema, catalog))
    report_schema = "table_name string, outcome string, rows_written bigint, header string, path string"
    return create_metadata_df(spark, records, report_schema)


def export_schema_csv(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Attach all datasets, then export the tables in the lake's schema to its ``exports`` folder."""
    lake = lake or Lake.scratch(spark, registered=True)
    lake.attach_all(data_dir)
    return export_schema(spark, join(lake.root, "exports"), lake.schema, limit)


def export_trace_csv(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Export all traces and read them back."""
    return _export_dataset(spark, data_dir, lake, TRACE)


def export_descriptions_csv(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Export all job descriptions, including multiline strings and nested values, and read them back."""
    return _export_dataset(spark, data_dir, lake, DESCRIPTIONS)


def export_site_sample(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Export a stratified sample of ``size`` traces per site. A plain limit would return one site's oldest rows."""
    sample_df = sample_per_group(
        read_traces(spark, data_dir).drop("folder"), ["site"], size, seed
    )
    return export_rows(sample_df, _get_export_path(spark, lake, "site_sample"), limit=0)


def _export_dataset(
    spark: SparkSession, data_dir: str, lake: Lake | None, dataset: Dataset
) -> DataFrame:
    df = read_dataset(spark, data_dir, dataset).drop("folder")
    return export_rows(df, _get_export_path(spark, lake, dataset.name), limit=0)


def _get_export_path(spark: SparkSession, lake: Lake | None, name: str) -> str:
    return join((lake or Lake.scratch(spark)).root, "exports", f"{name}.csv")

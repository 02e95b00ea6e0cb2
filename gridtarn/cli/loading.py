"""Commands that read source folders."""

from argparse import ArgumentParser, Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridtarn.cli.options import Commands, resolve_table
from gridtarn.datasets import DATASETS
from gridtarn.functions.epochs import TICKS_PER_SECOND, MonthPartitioning
from gridtarn.lake import Lake
from gridtarn.plans.accounting import refresh_accounting
from gridtarn.plans.audits import detect_schema_drift
from gridtarn.plans.loading import (
    append_folders,
    merge_folders,
    reconcile,
    reload_month,
)
from gridtarn.plans.migration import migrate, scan_sources
from gridtarn.plans.refresh import refresh_lake
from gridtarn.sources.folders import (
    find_folders,
    build_folder_report,
    get_loaded_dataframes,
)

_DATASETS = {dataset.name: dataset for dataset in DATASETS}


def add_commands(commands: Commands) -> None:
    migration = _add_dataset_arguments(commands.add_for_table("migrate", _migrate))
    migration.add_argument(
        "--by",
        choices=["position", "name"],
        default="position",
        help="how to match columns",
    )
    migration.add_argument(
        "--new-schema",
        action="store_true",
        help="replace a table that has other columns",
    )
    migration.add_argument(
        "--no-shuffle",
        dest="gather",
        action="store_false",
        help="for dumps in time order",
    )
    migration.add_argument(
        "--no-statistics",
        dest="statistics",
        action="store_false",
        help="saves one more read",
    )
    _add_dataset_arguments(commands.add("scan", _scan))

    refresh = commands.add("refresh", _refresh)
    refresh.add_argument("lake", help="the lake's root")
    refresh.add_argument("--source-root", required=True)
    refresh.add_argument(
        "--run-id", required=True, help="give the same id again to resume a stopped run"
    )
    refresh.add_argument("--schema", default="default")

    accounting = commands.add("account", _account)
    accounting.add_argument("lake", help="the lake's root")
    accounting.add_argument("--source-root", required=True)
    accounting.add_argument("--schema", default="default")

    _add_folder_arguments(commands.add("drift", _drift))
    _add_folder_arguments(commands.add_for_table("reconcile", _reconcile))
    append = _add_folder_arguments(commands.add_for_table("append", _append))
    append.add_argument(
        "--statistics",
        action="store_true",
        help="begin to keep column statistics, if it does not",
    )
    merge = _add_folder_arguments(commands.add_for_table("merge", _merge))
    merge.add_argument("--id-column", required=True)
    reload = _add_folder_arguments(commands.add_for_table("reload", _reload))
    reload.add_argument("--year", type=int, required=True)
    reload.add_argument("--month", type=int, required=True)


def _migrate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite a table with a full load of a dataset's source folders."""
    table = resolve_table(spark, options)
    flag_names = ("by", "adopt_names", "strict", "new_schema", "gather", "statistics")
    flags = {name: getattr(options, name) for name in flag_names}
    return migrate(
        spark,
        options.source_root,
        _resolve_source_folders(spark, options),
        table,
        _resolve_month_partitioning(options),
        **flags,
    ).report()


def _scan(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the source folders that a migration would load, with their row counts."""
    folders = _resolve_source_folders(spark, options)
    scans = scan_sources(
        spark,
        options.source_root,
        folders,
        _resolve_month_partitioning(options),
        adopt_names=options.adopt_names,
    )
    get_loaded_dataframes(scans, strict=options.strict)
    return build_folder_report(spark, scans)


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Migrate and register all datasets, and count their rows."""
    return refresh_lake(
        Lake(spark, options.lake, options.schema, options.format),
        options.source_root,
        options.run_id,
    )


def _account(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update the daily per-site accounting from new trace folders."""
    return refresh_accounting(
        Lake(spark, options.lake, options.schema, options.format), options.source_root
    )


def _drift(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report schema drift across source folders, using the first as the baseline."""
    return detect_schema_drift(spark, options.source_root, options.folders)


def _reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the rows that differ between a table and its source folders."""
    return reconcile(
        resolve_table(spark, options), options.source_root, options.folders
    )


def _append(spark: SparkSession, options: Namespace) -> None:
    """Append all rows from the given folders to a table."""
    append_folders(
        resolve_table(spark, options),
        options.source_root,
        options.folders,
        statistics=options.statistics,
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Insert rows from the given folders, skipping ids that already exist in the table."""
    merge_folders(
        resolve_table(spark, options),
        options.source_root,
        options.folders,
        options.id_column,
    )


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Overwrite one monthly partition of a table from source folders."""
    reload_month(
        resolve_table(spark, options),
        options.source_root,
        options.folders,
        options.year,
        options.month,
    )


def _add_folder_arguments(
    command: ArgumentParser, *, required: bool = True
) -> ArgumentParser:
    command.add_argument(
        "--source-root",
        required=True,
        help="the folder or bucket that holds the source folders",
    )
    command.add_argument("--folders", nargs="+", required=required, metavar="FOLDER")
    return command


def _add_dataset_arguments(command: ArgumentParser) -> ArgumentParser:
    _add_folder_arguments(command, required=False)
    command.add_argument(
        "--dataset",
        required=True,
        help=f"how the folders' names begin, unless they are listed; {', '.join(_DATASETS)} imply their partitioning",
    )
    command.add_argument("--time-column", help="partition by the month of this epoch")
    command.add_argument(
        "--unit", choices=list(TICKS_PER_SECOND), help="the unit of --time-column"
    )
    command.add_argument("--zone", default="UTC", help="the time zone of the months")
    command.add_argument(
        "--adopt-names",
        action="store_true",
        help="give all folders the first one's column names",
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unusable folder instead of skipping it",
    )
    return command


def _resolve_source_folders(spark: SparkSession, options: Namespace) -> list[str]:
    return options.folders or find_folders(spark, options.source_root, options.dataset)


def _resolve_month_partitioning(options: Namespace) -> MonthPartitioning | None:
    if options.time_column:
        return MonthPartitioning(options.time_column, options.unit, options.zone)
    dataset = _DATASETS.get(options.dataset)
    return (
        replace(dataset.months, zone=options.zone)
        if dataset and dataset.months
        else None
    )

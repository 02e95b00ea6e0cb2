"""Path-based tables.

A table is a directory of plain Parquet files that any engine can read. A ``_layout.json`` sidecar file stores
the metadata that Parquet does not: the partition column types, the schema of an empty table, and how the
``year`` and ``month`` partition columns are derived.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NullType, StructField, StructType

from gridtarn.errors import (
    JOB_FAILURES,
    LakeError,
    NoSuchTableError,
    SchemaMismatchError,
    UnfinishedChangeError,
    describe_failure,
)
from gridtarn.functions.columns import column
from gridtarn.functions.epochs import MONTH_KEYS, MonthPartitioning
from gridtarn.functions.paths import parent_directory, last_segments
from gridtarn.sources import catalog
from gridtarn.sources.catalog import TableName
from gridtarn.sources.entries import (
    get_swapped_partitions,
    record_table_name,
    read_registered_names,
)
from gridtarn.sources.listing import list_files
from gridtarn.sources.publishing import ROOT_PATHS, POINTER_SUFFIX, LiveFolder, Swap
from gridtarn.sources.sketches import compute_file_sketches
from gridtarn.sources.storage import join, without_globs

FORMATS = ("parquet", "delta")
FILE_COLUMN = "_file"
FILE_STATISTICS_PATH = "_statistics/files"

_LAYOUT_FILE = "_layout.json"

# The wider types that each type can be cast to without loss.
_TYPE_WIDENINGS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


@dataclass(frozen=True)
class Layout:
    """A table's schema, with the partition columns last, and its partitioning."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    months: MonthPartitioning | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        months: MonthPartitioning | None = None,
        partition_by: Sequence[str] = (),
    ) -> "Layout":
        """The layout for ``rows``, partitioned by the month rule or else by columns that they have."""
        if months:
            rows, partition_by = months.apply(rows), MONTH_KEYS
        fields = [field for field in rows.schema if field.name not in partition_by]
        fields += [rows.schema[name] for name in partition_by]
        schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        ).toNullable()
        return cls(schema, tuple(partition_by), months)

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        metadata = json.loads(text)
        months = MonthPartitioning(**metadata["months"]) if metadata["months"] else None
        return cls(
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["partition_by"]),
            months,
        )

    def to_json(self) -> str:
        months = asdict(self.months) if self.months else None
        return json.dumps(
            {
                "schema": self.schema.jsonValue(),
                "partition_by": self.partition_by,
                "months": months,
            }
        )

    def __str__(self) -> str:
        columns = ", ".join(field.simpleString() for field in self.schema)
        return f"({columns}) partitioned by ({', '.join(self.partition_by)})"

    def fit(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to this layout by column name, recomputing ``year`` and ``month``.

        Raises ``SchemaMismatchError`` on a missing column, an extra column or a potentially lossy cast.
        """
        rows = self.months.apply(rows) if self.months else rows
        source_types = {name.lower(): dtype for name, dtype in rows.dtypes}
        target_types = {
            field.name.lower(): field.dataType.simpleString() for field in self.schema
        }
        mismatches = [
            f"{name} is not in the table"
            for name in source_types
            if name not in target_types
        ]
        for name, dtype in target_types.items():
            if name not in source_types:
                mismatches.append(f"{name} is missing")
            elif source_types[name] not in (
                dtype,
                "void",
            ) and dtype not in _TYPE_WIDENINGS.get(source_types[name], ()):
                mismatches.append(f"{name} is {source_types[name]}, not {dtype}")
        if mismatches:
            raise SchemaMismatchError(
                f"the rows do not fit the table: {'; '.join(mismatches)}"
            )
        return rows.select(
            *(column(f.name).cast(f.dataType).alias(f.name) for f in self.schema)
        )

    def gather(self, rows: DataFrame, order_by: str | None = None) -> DataFrame:
        """Repartition ``rows`` to produce few, evenly sized files, range-partitioned by ``order_by`` if given.

        Unlike ``repartition``, both the rebalance hint and range partitioning split a skewed month across tasks.
        """
        if order_by:
            sort_columns = [*map(column, self.partition_by), column(order_by)]
            return rows.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        return rows.hint("rebalance", *map(column, self.partition_by))


class Table:
    """A table stored at ``path``. Every write also updates its catalog entries, including ``name`` if given.

    Writes are atomic, and a write with a ``change_id`` is applied at most once. With ``format="delta"``, reads,
    overwrites and appends are delegated to Delta Lake, whose jars must be installed, and any other operation
    is rejected before it writes.
    ``assumed_months`` is the month partitioning to use when none is stored because Delta or another tool wrote
    the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str = "parquet",
        name: TableName | None = None,
        assumed_months: MonthPartitioning | None = None,
    ):
        if format not in FORMATS:
            raise ValueError(
                f"format must be one of {', '.join(FORMATS)}, not {format!r}"
            )
        self.spark = spark
        self.format = format
        self.name = name
        self.assumed_months = assumed_months
        self.folder = LiveFolder(spark, path)
        self.path = self.folder.path
        self._current_names: set[TableName] = set()

    def exists(self) -> bool:
        names = self.folder.store.names(self._root(self.half_swap()))
        return any(
            name in (_LAYOUT_FILE, "_delta_log") or _is_data_entry(name)
            for name in names
        )

    def half_swap(self) -> Swap | None:
        """Return the pending swap, ignoring version switches. The directory is inconsistent until it completes."""
        swap = self.folder.unfinished_swap()
        return swap if swap and not swap.superseded else None

    def keeps_statistics(self) -> bool:
        """Return whether writes store per-file statistics. Once enabled, this applies to all later writes."""
        return self.folder.store.exists(
            join(self._root(self.half_swap()), FILE_STATISTICS_PATH)
        )

    def layout(self) -> Layout:
        root = self._root(self.half_swap())
        if self.folder.store.exists(join(root, _LAYOUT_FILE)):
            return Layout.from_json(
                self.folder.store.read_text(join(root, _LAYOUT_FILE))
            )
        if not self.exists():
            raise NoSuchTableError(f"there is no table at {self.path}")
        return self._infer_layout(root)

    def read(self) -> DataFrame:
        """Read the table. If a writer was killed mid-swap, return the rows from before that write."""
        layout = self.layout()
        if self.format == "delta":
            return self.spark.read.format("delta").load(self.path)
        swap = self.half_swap()
        return (
            self._read_before(swap, layout)
            if swap
            else self._scan(layout, self.folder.location(), ROOT_PATHS)
        )

    def replace(
        self,
        rows: DataFrame,
        months: MonthPartitioning | None = None,
        *,
        partition_by: Sequence[str] = (),
        new_schema: bool = False,
    ) -> "Table":
        """Make ``rows`` the whole content, partitioned by ``months`` or ``partition_by`` if either is given."""
        layout = Layout.of(rows, months, partition_by)
        return self.replace_fitted(layout.fit(rows), layout, new_schema=new_schema)

    def replace_fitted(
        self,
        rows: DataFrame,
        layout: Layout,
        *,
        gather: bool = True,
        new_schema: bool = False,
        statistics: bool = False,
        before_swap: Callable[["Table"], None] | None = None,
        change_id: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> "Table":
        """Overwrite the table with rows that already include their partition columns.

        Pass ``gather=False`` to skip the shuffle when the rows are already clustered by partition.
        Changing the schema or partitioning of an existing table requires ``new_schema``.
        ``before_swap`` is called with the staged table and can abort the write by raising.
        ``statistics`` enables per-file statistics for this and later Parquet writes; Delta maintains its own.
        """
        # Reading the layout also fails if the directory contains something other than a table.
        existing_layout = self.layout() if self.exists() else layout
        if str(existing_layout) != str(layout) and not new_schema:
            raise SchemaMismatchError(
                f"the table at {self.path} has the schema {existing_layout}, not {layout}"
            )
        rows = rows.select(*map(column, layout.schema.names))
        rows = layout.gather(rows) if gather and layout.partition_by else rows
        if self.format == "parquet" or before_swap:
            return self._publish(
                rows,
                layout,
                ROOT_PATHS,
                before_swap,
                statistics,
                change_id=change_id,
                notes=notes,
            )
        if not change_id or self.folder.notes_of(change_id) is None:
            options = {
                "overwriteSchema": new_schema,
                "partitionOverwriteMode": "static",
            }
            rows.write.save(
                self.path, "delta", "overwrite", list(layout.partition_by), **options
            )
            # A crash here causes the next run to repeat the overwrite, which is harmless.
            if change_id:
                self.folder.record(change_id, notes)
        return self.register()

    def create_if_missing(
        self, template_df: DataFrame, months: MonthPartitioning | None = None
    ) -> "Table":
        """Create an empty table with the schema of ``template_df`` if the table does not exist."""
        self.folder.recover()
        if self.exists():
            return self.register()
        if self.format == "delta":
            return self.replace(self._no_rows(template_df.schema), months)
        layout = Layout.of(template_df, months)
        self.folder.publish(lambda staging_dir: self._write_layout(layout, staging_dir))
        return self.register()

    def append(
        self,
        rows: DataFrame,
        *,
        order_by: str | None = None,
        change_id: str | None = None,
    ) -> "Table":
        """Append rows, matching columns by name. No existing data file is rewritten."""
        layout = self.layout()
        rows = layout.gather(layout.fit(rows), order_by)
        if self.format == "delta" and not change_id:
            rows.write.save(self.path, "delta", "append")
            return self
        return self._publish(rows, layout, [], change_id=change_id)

    def prepare_change(self) -> None:
        """Check that the table supports file-level rewrites, and recover any unfinished swap."""
        self._require_plain_files()
        if self.folder.unfinished_swap():
            self.folder.recover()
            if self.exists():
                self.register()

    def read_for_change(self) -> DataFrame:
        """Read the table with each row's source file in ``FILE_COLUMN``, to identify the files to rewrite."""
        self.prepare_change()
        return self.read().withColumn(
            FILE_COLUMN, F.struct("_metadata.file_path", "_metadata.file_size")
        )

    def files(self) -> DataFrame:
        """List each data file's table-relative path (``file``) and ``size_bytes`` without opening it."""
        file = F.substring_index(
            "object_path", "/", -len(self.layout().partition_by) - 1
        )
        return list_files(self.spark, self.folder.location()).select(
            file.alias("file"), "size_bytes"
        )

    def files_holding(self, rows: DataFrame) -> tuple[list[str], int]:
        """Return the files that contain the given rows from ``read_for_change``, and their total size in bytes.

        If every file in a partition matches, the partition path is returned instead to keep the list short.
        """
        file = last_segments("file_path", len(self.layout().partition_by) + 1)
        matched = (
            rows.select(f"{FILE_COLUMN}.*")
            .distinct()
            .select(file.alias("file"), F.col("file_size").alias("hit"))
        )
        by_partition = (
            self.files()
            .unionByName(matched, allowMissingColumns=True)
            .groupBy(parent_directory("file").alias("folder"))
        )
        is_full_partition = (F.count("hit") == F.count("size_bytes")) & (
            F.col("folder") != ""
        )
        paths = F.when(is_full_partition, F.array("folder")).otherwise(
            F.collect_list(F.when(F.col("hit") > 0, F.col("file")))
        )
        affected = (
            by_partition.agg(paths.alias("paths"), F.sum("hit").alias("bytes"))
            .filter(F.col("bytes") > 0)
            .collect()
        )
        return sorted(path for row in affected for path in row.paths), sum(
            row.bytes for row in affected
        )

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given files or partitions. Paths are relative to the table root."""
        return self._scan(self.layout(), self.folder.location(), files)

    def rewrite(
        self,
        files: Sequence[str],
        rows: DataFrame,
        *,
        before_swap: Callable[["Table"], None] | None = None,
        change_id: str | None = None,
    ) -> "Table":
        """Replace ``files`` with ``rows``, which must conform to the layout and are not repartitioned."""
        return self._publish(
            rows, self.layout(), files, before_swap, change_id=change_id
        )

    def register(self) -> "Table":
        """Register the table under its ``name`` and refresh its existing catalog entries."""
        return self._update_entries(None)

    def declare(self, name: TableName) -> None:
        """Register the table as ``name`` in this session's catalog without recording it in the table metadata.

        During an unfinished swap, a placeholder view is registered instead. ``sources.named`` resolves it to the
        pre-swap rows, and any other reader gets an error rather than partial data. Completing the swap is left
        to its writer.
        """
        layout = self.layout()
        catalog.create_schema(self.spark, name.schema, catalog=name.catalog)
        if self.half_swap():
            if not catalog.create_placeholder_view(
                self.spark, name, self.path, layout.schema, str(self.unfinished_error())
            ):
                raise self.unfinished_error()
        # Check again: a concurrent writer may have finished by now and would not replace the placeholder view.
        if not self.half_swap():
            location = self.folder.location()
            catalog.register_external_table(
                self.spark,
                name,
                location,
                self.format,
                layout.schema,
                layout.partition_by,
            )

    def unfinished_error(self) -> UnfinishedChangeError:
        return UnfinishedChangeError(
            f"a change of {self.path} is unfinished; if its writer has died, run recover"
        )

    def _update_entries(
        self, swap: Swap | None, synced_names: Iterable[TableName] = ()
    ) -> "Table":
        """Apply ``swap`` incrementally to the catalog entries that were in sync before it, and re-register the rest."""
        recorded_names = read_registered_names(self.folder)
        names = {
            name
            for name in recorded_names
            if catalog.get_table_path(self.spark, name) == self.path
        }
        names_to_alter = {
            name
            for name in names.intersection(synced_names)
            if swap and catalog.get_table_location(self.spark, name)
        }
        for name in names_to_alter:
            added, dropped = get_swapped_partitions(
                self.folder, swap, len(self.layout().partition_by)
            )
            catalog.alter_partitions(
                self.spark, name, self.folder.location(), added, dropped
            )
        if self.name:
            names.add(self.name)
        for name in names - names_to_alter:
            self.declare(name)
        for name in names - recorded_names:
            record_table_name(self.folder, name)
        self._current_names = names
        return self

    def _publish(
        self,
        rows: DataFrame,
        layout: Layout,
        replaced_paths: Sequence[str],
        before_swap: Callable[["Table"], None] | None = None,
        statistics: bool = False,
        *,
        change_id: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> "Table":
        def write(staging_dir: str) -> None:
            rows.write.parquet(
                staging_dir, "append", list(layout.partition_by), compression="snappy"
            )
            self._write_layout(layout, staging_dir)
            if before_swap:
                before_swap(Table(self.spark, staging_dir))
            if statistics or self.keeps_statistics():
                sketches = compute_file_sketches(
                    self._scan(layout, staging_dir, ROOT_PATHS),
                    len(layout.partition_by),
                )
                sketches.write.parquet(join(staging_dir, FILE_STATISTICS_PATH))

        self._require_plain_files()
        is_full_overwrite = "" in replaced_paths
        # If this write is interrupted, the next one must treat the catalog entries as stale.
        synced_names, self._current_names = self._current_names, set()
        as_version = is_full_overwrite and self.folder.keeps_versions()
        swap = self.folder.publish(
            write,
            replacing=replaced_paths,
            as_version=as_version,
            change_id=change_id,
            notes=notes,
        )
        return self._update_entries(None if is_full_overwrite else swap, synced_names)

    def _write_layout(self, layout: Layout, directory: str) -> None:
        self.folder.store.create_text(join(directory, _LAYOUT_FILE), layout.to_json())

    def _require_plain_files(self) -> None:
        if self.format != "parquet":
            raise LakeError(
                f"this job rewrites Parquet files; change the Delta table {self.path} with SQL"
            )

    def _root(self, swap: Swap | None) -> str:
        """Return the table's root directory, which an interrupted swap may have moved to its backup location."""
        if (
            swap
            and "" in swap.outgoing
            and self.folder.store.exists(self.folder.retired(swap.run))
        ):
            return self.folder.retired(swap.run)
        return self.folder.location()

    def _scan(
        self, layout: Layout, root: str, relative_paths: Sequence[str]
    ) -> DataFrame:
        if not relative_paths:
            return self._no_rows(layout.schema)
        reader = self.spark.read.schema(layout.schema).option("basePath", root)
        return reader.parquet(
            *(without_globs(join(root, path)) for path in relative_paths)
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )

    def _read_before(self, swap: Swap, layout: Layout) -> DataFrame:
        live_dir = self.folder.location()
        new_prefixes = tuple(
            join(live_dir, path) + "/" for path in self.folder.arrived(swap)
        )
        scans = []
        for root in (live_dir, self.folder.retired(swap.run)):
            files = [
                file
                for file in self._data_files(root)
                if not f"{root}/{file}/".startswith(new_prefixes)
            ]
            scans.append(self._scan(layout, root, files))
        return reduce(DataFrame.union, scans)

    def _data_files(self, root: str, subdir: str = "") -> Iterator[str]:
        for entry in self.folder.store.entries(join(root, subdir)):
            if _is_data_entry(entry.name):
                path = join(subdir, entry.name)
                yield from self._data_files(root, path) if entry.is_folder else [path]

    def _infer_layout(self, root: str) -> Layout:
        """Infer the layout of a table written by another tool. All-null partition columns are typed as integers."""
        if self.format == "parquet" and self.folder.store.exists(
            join(root, "_delta_log")
        ):
            raise NoSuchTableError(
                f"{self.path} is a Delta table; as plain Parquet it would show deleted rows"
            )
        try:
            # Merge schemas so that a rewrite does not drop columns that exist in only some files.
            schema = self.spark.read.load(
                without_globs(root), self.format, mergeSchema=True
            ).schema
        except JOB_FAILURES as error:
            raise NoSuchTableError(
                f"{self.path} holds files, but no table: {describe_failure(error)}"
            ) from error
        directories = next(self._data_files(root), "").split("/")[:-1]
        fields = [
            StructField(
                field.name,
                IntegerType() if field.dataType == NullType() else field.dataType,
            )
            for field in schema
        ]
        partition_by = tuple(
            name.partition("=")[0] for name in directories if "=" in name
        )
        months = self.assumed_months if set(MONTH_KEYS) <= set(schema.names) else None
        return Layout(StructType(fields), partition_by, months)


def _is_data_entry(name: str) -> bool:
    return not name.startswith(("_", ".")) and not name.endswith(POINTER_SUFFIX)

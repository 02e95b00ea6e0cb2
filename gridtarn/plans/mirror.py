"""Replicate a lake's tables to a second storage location, with checksum verification."""

import json
import time
from collections.abc import Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gridtarn.errors import CopyMismatchError, UnsafeTargetError
from gridtarn.functions.columns import column, row_digest
from gridtarn.functions.epochs import MONTH_KEYS
from gridtarn.functions.paths import parent_directory, last_segments
from gridtarn.lake import Lake
from gridtarn.parallel import parallel_map
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.listing import list_files
from gridtarn.sources.storage import join, paths_overlap
from gridtarn.sources.tables import Layout, Table

_REPORT_COLUMNS = "table_name string, year int, month int, action string, rows_before bigint, rows_after bigint"


class Content(NamedTuple):
    """A partition's row count and checksum. The checksum sums row digests, so it ignores row order and file layout."""

    year: int | None
    month: int | None
    rows: int
    checksum: int

    def plus(self, other: "Content") -> "Content":
        return self._replace(
            rows=self.rows + other.rows, checksum=self.checksum + other.checksum
        )


def mirror_lake(
    spark: SparkSession, source_root: str, target_root: str, *, recheck: bool = False
) -> DataFrame:
    """Sync the source lake's tables to the target lake and report the action taken for each partition.

    The roots may be on different storage systems. Tables that exist only in the target are left unchanged.
    """
    if paths_overlap(spark, source_root, target_root):
        raise UnsafeTargetError(
            f"the mirror {target_root} overlaps the lake {source_root}"
        )
    target_lake = Lake(spark, target_root, schema=None)
    source_tables = Lake(spark, source_root, schema=None).tables()
    table_pairs = [
        (table, target_lake.table(*table.path.split("/")[-2:]))
        for table in source_tables
    ]
    reports = parallel_map(
        spark, lambda pair: mirror_table(*pair, recheck=recheck), table_pairs
    )
    return create_metadata_df(
        spark, (record for report in reports for record in report), _REPORT_COLUMNS
    )


def mirror_table(source: Table, copy: Table, *, recheck: bool = False) -> list[tuple]:
    """Sync ``copy`` in one commit: add new rows, overwrite changed partitions and drop those no longer in the source.

    New partitions, and files appended to an otherwise unchanged partition, are read once: their checksum is
    computed while they are copied. Other partitions are first compared by row checksum, so one that was only
    compacted is not copied again. Checksums are cached with the copy, and a partition is read only if its file
    names or sizes have changed or ``recheck`` is set. Staged data is read back and verified before it is swapped
    in. The source is never modified.
    """
    if source.half_swap():
        raise source.unfinished_error()
    copy.prepare_change()
    layout = source.layout()
    layout_matches = copy.exists() and copy.layout() == layout
    cache = _ChecksumCache(copy, recheck)
    target_fingerprints = _compute_partition_fingerprints(copy) if copy.exists() else {}
    existing = cache.of(copy, target_fingerprints)
    baseline = existing if layout_matches else {}
    source_fingerprints, appended_files = cache.find_appended(source, baseline)
    uncached_partitions = cache.unknown(source_fingerprints) - appended_files.keys()
    new_paths = {
        folder: [folder] for folder in uncached_partitions - baseline.keys()
    } | appended_files
    source_contents = cache.of(
        source,
        {
            folder: fp
            for folder, fp in source_fingerprints.items()
            if folder not in new_paths
        },
    )
    changed = {
        folder: content
        for folder, content in source_contents.items()
        if baseline.get(folder) != content
    }
    desired = source_contents | {folder: existing[folder] for folder in appended_files}
    stale_partitions = [
        folder for folder, content in existing.items() if desired.get(folder) != content
    ]

    observation = Observation()
    new_df = source.read_files(
        sorted(path for paths in new_paths.values() for path in paths)
    )
    updates_df = source.read_files(sorted(changed)).union(
        new_df.observe(observation, *_checksum_aggregates(layout))
    )
    if uncached_partitions:
        # A partition that changed between listing and opening must not be cached under its old fingerprint.
        source_fingerprints = dict(
            source_fingerprints.items()
            & _compute_partition_fingerprints(source).items()
        )

    def verify_staged(staged_table: Table) -> None:
        staged_fingerprints = _compute_partition_fingerprints(staged_table)
        staged_contents = _compute_partition_checksums(
            staged_table, sorted(staged_fingerprints)
        )
        added = {
            folder: content
            for folder, content in staged_contents.items()
            if folder in new_paths
        }
        totals = {
            "rows": sum(c.rows for c in added.values()),
            "checksum": sum(c.checksum for c in added.values()),
        }
        # Totals cannot distinguish an empty partition from one whose rows were written to a different folder.
        misplaced = _compute_partition_checksums(
            source,
            [
                path
                for folder in new_paths.keys() - added.keys()
                for path in new_paths[folder]
            ],
        )
        if staged_contents != changed | added or totals != observation.get or misplaced:
            raise CopyMismatchError(f"the copy of {source.path} does not have its rows")
        if layout_matches and not staged_contents and not stale_partitions:
            raise _NoRowsToCopy
        for folder, content in staged_contents.items():
            desired[folder] = (
                existing[folder].plus(content) if folder in appended_files else content
            )
            target_fingerprints[folder] = staged_fingerprints[folder] + (
                target_fingerprints[folder] if folder in appended_files else 0
            )

    if not layout_matches:
        copy.replace_fitted(
            updates_df, layout, gather=False, new_schema=True, before_swap=verify_staged
        )
    elif new_paths or changed or stale_partitions:
        with suppress(_NoRowsToCopy):
            copy.rewrite(stale_partitions, updates_df, before_swap=verify_staged)
    cache.save(
        {
            fp: desired[folder]
            for folder, fp in (
                *source_fingerprints.items(),
                *target_fingerprints.items(),
            )
            if folder in desired
        }
    )

    records = []
    for folder, content in (existing | desired).items():
        rows_before, rows_after = (
            state[folder].rows if folder in state else 0
            for state in (existing, desired)
        )
        is_unchanged = baseline.get(folder) == content
        action = (
            "added"
            if not rows_before
            else "removed" if not rows_after else "kept" if is_unchanged else "updated"
        )
        records.append(
            (
                source.folder.name,
                content.year,
                content.month,
                action,
                rows_before,
                rows_after,
            )
        )
    return records


class _NoRowsToCopy(Exception):
    """Raised to leave the copy unchanged when the source's new files contain no rows."""


class _ChecksumCache:
    """Partition row counts and checksums keyed by fingerprint, persisted across runs in the copy's history folder."""

    def __init__(self, copy: Table, invalidate: bool):
        self._store = copy.folder.store
        self._folder = join(copy.folder.history, "_contents")
        cache_files = [
            name for name in self._store.names(self._folder) if name.endswith(".json")
        ]
        entries = (
            json.loads(self._store.read_text(join(self._folder, max(cache_files))))
            if cache_files and not invalidate
            else {}
        )
        self._remembered = {
            int(fp): Content(*content) for fp, content in entries.items()
        }

    def of(self, table: Table, fingerprints: Mapping[str, int]) -> dict[str, Content]:
        """Return the ``Content`` of each given non-empty partition by folder, computing it on a cache miss."""
        cached = {
            folder: self._remembered[fp]
            for folder, fp in fingerprints.items()
            if fp in self._remembered
        }
        return cached | _compute_partition_checksums(
            table, sorted(self.unknown(fingerprints))
        )

    def unknown(self, fingerprints: Mapping[str, int]) -> set[str]:
        return {
            folder for folder, fp in fingerprints.items() if fp not in self._remembered
        }

    def find_appended(
        self, table: Table, baseline: Mapping[str, Content]
    ) -> tuple[dict[str, int], dict[str, list[str]]]:
        """Return all partition fingerprints, and the files appended to partitions whose older files match ``baseline``.

        Fingerprints are additive, so after an append the running sum over files by modification time hits a cached one.
        Modification times are only an ordering hint. If they are wrong, no sum matches and the whole partition is compared.
        """
        relative_path = F.substring_index(
            "object_path", "/", -len(table.layout().partition_by) - 1
        )
        window = Window.partitionBy("folder")
        cache_hit_mtime = F.when(
            F.col("so_far").isin(*map(str, self._remembered)), F.col("modified_at")
        )
        partitions = (
            list_files(table.spark, table.folder.location())
            .withColumns(
                {"file": relative_path, "folder": parent_directory(relative_path)}
            )
            .withColumn(
                "so_far",
                _hash_sum("file", "size_bytes")
                .over(window.orderBy("modified_at"))
                .cast("string"),
            )
            .withColumn(
                "is_newer", F.col("modified_at") > F.max(cache_hit_mtime).over(window)
            )
            .groupBy("folder")
            .agg(
                F.max_by("so_far", "modified_at").alias("fingerprint"),
                F.max_by("so_far", cache_hit_mtime).alias("older"),
                F.collect_list(F.when(F.col("is_newer"), F.col("file"))).alias("newer"),
            )
            .collect()
        )
        appended = (
            row
            for row in partitions
            if row.newer
            and self._remembered[int(row.older)] == baseline.get(row.folder)
        )
        return {row.folder: int(row.fingerprint) for row in partitions}, {
            row.folder: row.newer for row in appended
        }

    def save(self, contents: Mapping[int, Content]) -> None:
        if contents != self._remembered:
            temp_path = join(self._folder, f"{time.time_ns():020}")
            self._store.create_text(temp_path, json.dumps(contents))
            self._store.move(temp_path, f"{temp_path}.json")


def _hash_sum(*cols: str | Column) -> Column:
    return F.sum(F.xxhash64(*cols).cast("decimal(20,0)"))


def _compute_partition_fingerprints(table: Table) -> dict[str, int]:
    """Map each partition folder to its fingerprint: the sum of the hashes of its files' names and sizes."""
    partitions = (
        table.files()
        .groupBy(parent_directory("file"))
        .agg(_hash_sum("file", "size_bytes"))
    )
    return {folder: int(fp) for folder, fp in partitions.collect()}


def _checksum_aggregates(layout: Layout) -> tuple[Column, Column]:
    return F.count("*").alias("rows"), F.coalesce(
        _hash_sum(row_digest(layout.schema)), F.lit(0)
    ).alias("checksum")


def _compute_partition_checksums(
    table: Table, paths: Sequence[str]
) -> dict[str, Content]:
    if not paths:
        return {}
    layout = table.layout()
    folder = parent_directory(last_segments("file_path", len(layout.partition_by) + 1))
    key_exprs = {
        key: column(key) if key in layout.partition_by else F.lit(None)
        for key in MONTH_KEYS
    }
    month_cols = (expr.try_cast("int").alias(key) for key, expr in key_exprs.items())
    file_checksums = (
        table.read_files(paths)
        .groupBy("_metadata.file_path", *month_cols)
        .agg(*_checksum_aggregates(layout))
    )
    partition_checksums = file_checksums.groupBy(folder, *MONTH_KEYS).agg(
        F.sum("rows"), F.sum("checksum")
    )
    return {
        name: Content(*fields, int(checksum))
        for name, *fields, checksum in partition_checksums.collect()
    }

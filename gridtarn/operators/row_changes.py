"""Copy-on-write DELETE, UPDATE and MERGE, which Spark SQL does not support on Parquet tables.

Each operation first finds the files containing affected rows, reading only the required columns and partitions,
and then rewrites just those files. Retained rows are shuffled only if there are few of them, or if the matched
keys are too large to broadcast.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridtarn.errors import DuplicateKeyError, SchemaMismatchError
from gridtarn.functions.columns import column, to_column
from gridtarn.operators.joins import can_broadcast, lookup_join
from gridtarn.sources.scratch import Snapshot, snapshot
from gridtarn.sources.tables import FILE_COLUMN, Table

# Up to this size, rewritten files are compacted with the new rows so frequent merges do not accumulate small files.
_CHEAP_TO_GATHER_BYTES = 64 * 1024 * 1024


def delete_where(table: Table, where: str | Column) -> Table:
    """Delete the rows matching ``where``. As in SQL, a row is retained if the condition evaluates to null."""
    return replace_where(table, where, None)


def replace_where(table: Table, where: str | Column, rows: DataFrame | None) -> Table:
    """Replace the table rows matching ``where`` with the matching rows from ``rows``. This is idempotent."""
    condition = to_column(where)
    files, _ = table.files_holding(table.read_for_change().filter(condition))
    retained_df = table.read_files(files).filter(~condition.eqNullSafe(True))
    if rows is None:
        return table.rewrite(files, retained_df) if files else table
    layout = table.layout()
    return table.rewrite(
        files, retained_df.union(layout.gather(layout.fit(rows).filter(condition)))
    )


def update_where(
    table: Table, where: str | Column, assignments: Mapping[str, str | Column]
) -> Table:
    """Update the rows matching ``where`` with SQL expressions, all evaluated against the pre-update values.

    A row whose time column changes moves to the corresponding month partition.
    """
    condition = to_column(where)
    current_df = table.read_for_change()
    layout = table.layout()
    derived_cols = layout.partition_by if layout.months else ()
    for name in assignments:
        if name not in layout.schema.names or name in derived_cols:
            raise SchemaMismatchError(f"{name} is not a column that can be assigned")
    updates = {
        name: F.when(
            condition, to_column(value).cast(layout.schema[name].dataType)
        ).otherwise(column(name))
        for name, value in assignments.items()
    }
    files, _ = table.files_holding(current_df.filter(condition))
    return (
        table.rewrite(files, layout.fit(table.read_files(files).withColumns(updates)))
        if files
        else table
    )


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    within: Column | None = None,
    check_keys: bool = True,
) -> Table:
    """Replace all rows for each matched key with its single row in ``changes``, and insert rows with new keys.

    Raises ``DuplicateKeyError`` if ``changes`` has duplicate keys. Pass ``check_keys=False`` to skip that check
    and its shuffle when ``changes`` is already deduplicated by key.
    """
    conformed_df = table.layout().fit(changes)
    with snapshot(
        conformed_df, table.spark, **key_range_aggregates(conformed_df, keys)
    ) as staged:
        source_keys = staged.select(*keys)
        if (
            check_keys
            and (distinct_count := source_keys.frame.distinct().count()) != staged.rows
        ):
            raise DuplicateKeyError(
                f"the changes have {staged.rows} rows, but {distinct_count} values of {list(keys)}"
            )
        return replace_by_keys(table, source_keys, staged.frame, within=within)


def replace_by_keys(
    table: Table,
    source_keys: Snapshot,
    rows: DataFrame | None = None,
    *,
    within: Column | None = None,
    in_key_order: bool = False,
    change_id: str | None = None,
) -> Table:
    """Delete the rows whose key is in ``source_keys`` and insert ``rows``, as a single change.

    ``source_keys`` must contain only the key columns, with no duplicates. Key matching is null-safe. ``within``
    narrows the scan, usually by partition pruning; the caller must ensure that all rows with those keys satisfy it.
    ``in_key_order`` clusters the new files by the first key column, so that later changes touch fewer files.
    """
    keys = source_keys.frame.columns
    order_by = keys[0] if in_key_order else None
    candidates_df = _scan_candidate_rows(table, source_keys, within).select(
        *map(column, keys), FILE_COLUMN
    )
    matched_df = lookup_join(
        candidates_df, source_keys, keys, "left_semi", nulls_match=True
    )
    with ExitStack() as stack:
        if not can_broadcast(table.spark, source_keys):
            # Large changes tend to be mostly inserts. The matched keys alone may be small enough to broadcast,
            # which avoids shuffling the retained rows.
            matched_df = stack.enter_context(snapshot(matched_df.distinct())).frame
            source_keys = stack.enter_context(snapshot_distinct_keys(matched_df, keys))
        files, size_bytes = table.files_holding(matched_df)
        if not files:
            return (
                table
                if rows is None
                else table.append(rows, order_by=order_by, change_id=change_id)
            )
        layout = table.layout()
        retained_df = lookup_join(
            table.read_files(files), source_keys, keys, "left_anti", nulls_match=True
        )
        inserts_df = table.read_files([]) if rows is None else layout.fit(rows)
        if not can_broadcast(table.spark, source_keys) or (
            rows is not None and size_bytes <= _CHEAP_TO_GATHER_BYTES
        ):
            return table.rewrite(
                files,
                layout.gather(retained_df.union(inserts_df), order_by),
                change_id=change_id,
            )
        return table.rewrite(
            files,
            retained_df.union(layout.gather(inserts_df, order_by)),
            change_id=change_id,
        )


def insert_if_absent(
    table: Table, rows: DataFrame, keys: Sequence[str], *, within: Column | None = None
) -> Table:
    """Append the rows whose key is not yet in the table, without deduplicating them. This is idempotent.

    Only the table's key columns are read, and only the keys present on both sides are joined to ``rows``.
    """
    with snapshot_distinct_keys(rows, keys) as source_keys, find_existing_keys(
        table, source_keys, within
    ) as existing_keys:
        return table.append(
            lookup_join(rows, existing_keys, keys, "left_anti", nulls_match=True)
        )


def snapshot_distinct_keys(rows: DataFrame, keys: Sequence[str]) -> Snapshot:
    """Return a snapshot of the distinct keys in ``rows``."""
    return snapshot(
        rows.select(*map(column, keys)).distinct(), **key_range_aggregates(rows, keys)
    )


def find_existing_keys(
    table: Table, source_keys: Snapshot, within: Column | None = None
) -> Snapshot:
    """Return the keys in ``source_keys`` that exist in the table."""
    keys = source_keys.frame.columns
    candidates_df = _scan_candidate_rows(table, source_keys, within).select(
        *map(column, keys)
    )
    return snapshot_distinct_keys(
        lookup_join(candidates_df, source_keys, keys, "left_semi", nulls_match=True),
        keys,
    )


def key_range_aggregates(rows: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Return min/max aggregates of the first key column for row group skipping, if it has an integer type."""
    if not isinstance(rows.schema[keys[0]].dataType, IntegralType):
        return {}
    return {"least_key": F.min(column(keys[0])), "greatest_key": F.max(column(keys[0]))}


def _scan_candidate_rows(
    table: Table, source_keys: Snapshot, within: Column | None
) -> DataFrame:
    """Scan the table with data-skipping filters that retain every row matching ``source_keys``."""
    df = table.read_for_change()
    if source_keys.metrics.get("least_key") is not None:
        first_key = column(source_keys.frame.columns[0])
        df = df.filter(
            first_key.between(
                source_keys.metrics["least_key"], source_keys.metrics["greatest_key"]
            )
            | first_key.isNull()
        )
    return df if within is None else df.filter(within)

"""Tests for incremental mirroring: what is read and written, and that skipping work keeps the copy correct."""

import os
from pathlib import Path

import pytest

from gridtarn.errors import CopyMismatchError
from gridtarn.functions.epochs import MonthPartitioning
from gridtarn.operators.row_changes import delete_where
from gridtarn.plans.mirror import mirror_table
from gridtarn.sources.publishing import LiveFolder
from gridtarn.sources.tables import Table
from tests.support import (
    FEB,
    JAN,
    MAR,
    to_multiset,
    list_data_files,
    frame,
    write_parquet_file,
)
from tests.test_tables import SimulatedCrash

SCHEMA = "id bigint, at bigint"
MONTH_RULE = MonthPartitioning("at", "s")
ROWS = [(1, JAN), (1, JAN), (2, FEB), (None, None)]


class MirrorHarness:
    """Test harness holding a source table and its mirror target."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.source_path = folder / "lake" / "jobs"
        self.copy_path = folder / "mirror" / "jobs"
        self.source, self.copy = Table(spark, str(self.source_path)), Table(
            spark, str(self.copy_path)
        )

    def rows(self, *rows):
        return frame(self.spark, SCHEMA, rows)

    def fill(self, rows, months=MONTH_RULE, modified_at=JAN):
        self.source.replace(self.rows(*rows), months)
        for file in list_data_files(self.source_path):
            os.utime(self.source_path / file, (modified_at, modified_at))

    def mirror(self):
        """Mirror the table, verify the copy, and return the month, action and row counts of each partition."""
        report = mirror_table(self.source, self.copy)
        assert to_multiset(self.copy.read()) == to_multiset(self.source.read())
        return to_multiset(record[2:] for record in report)


@pytest.fixture
def stores(spark, tmp_path):
    return MirrorHarness(spark, tmp_path)


@pytest.fixture
def rows_read(monkeypatch):
    """Record the row count of each call to Table.read_files."""
    counts, read_files = [], Table.read_files

    def read_files_spy(table, files):
        counts.append(read_files(table, files).count() if files else 0)
        return read_files(table, files)

    monkeypatch.setattr(Table, "read_files", read_files_spy)
    return counts


@pytest.mark.parametrize(
    "months, expected",
    [
        (
            MONTH_RULE,
            [
                (1, "updated", 2, 3),
                (2, "kept", 1, 1),
                (3, "added", 0, 1),
                (None, "updated", 1, 2),
            ],
        ),
        (None, [(None, "updated", 4, 7)]),
    ],
)
def test_new_rows_are_read_exactly_once_per_store(stores, rows_read, months, expected):
    stores.fill(ROWS, months)
    stores.mirror()
    assert sum(rows_read) == 2 * 4
    files_before = list_data_files(stores.copy_path)

    stores.source.append(stores.rows((1, JAN), (3, MAR), (None, None)))
    assert stores.mirror() == to_multiset(expected)
    assert stores.mirror() == to_multiset(
        (month, "kept", after, after) for month, _, _, after in expected
    )
    assert sum(rows_read) == 2 * 7
    assert files_before < list_data_files(stores.copy_path)


def test_appended_rows_are_verified_and_not_duplicated_on_restart(stores, monkeypatch):
    stores.fill(ROWS, None)
    stores.mirror()
    stores.source.append(stores.rows((3, MAR)))
    rewrite = Table.rewrite
    publish = LiveFolder.publish

    def publish_then_crash(*args, **kwargs):
        publish(*args, **kwargs)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(CopyMismatchError):
        patch.setattr(
            Table,
            "rewrite",
            lambda table, files, df, **kw: rewrite(
                table, files, df.replace(3, 30), **kw
            ),
        )
        stores.mirror()
    assert to_multiset(stores.copy.read()) == to_multiset(ROWS)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LiveFolder, "publish", publish_then_crash)
        stores.mirror()
    assert stores.mirror() == to_multiset([(None, "kept", 5, 5)])


def test_concurrently_appended_rows_are_not_copied_twice(stores, monkeypatch):
    stores.fill(ROWS, None)
    pending_appends = [stores.rows((3, MAR))]
    read_files = Table.read_files

    def append_then_read(table, files):
        if pending_appends:
            stores.source.append(pending_appends.pop())
        return read_files(table, files)

    monkeypatch.setattr(Table, "read_files", append_then_read)
    assert stores.mirror() == to_multiset([(None, "added", 0, 5)])
    assert stores.mirror() == to_multiset([(None, "kept", 5, 5)])


@pytest.mark.usefixtures("renames_copy")
def test_modified_copy_is_resynced_instead_of_appended_to(stores):
    stores.fill([(1, JAN), (2, JAN), (3, FEB)])
    stores.mirror()
    delete_where(stores.copy, "id = 1")
    stores.source.append(stores.rows((4, JAN), (5, FEB)))
    assert stores.mirror() == to_multiset([(1, "updated", 1, 3), (2, "updated", 1, 2)])
    delete_where(stores.source, "month = 1")
    assert stores.mirror() == to_multiset([(1, "removed", 3, 0), (2, "kept", 2, 2)])


def test_misleading_mtimes_and_rewritten_files_do_not_affect_result(stores):
    stores.fill(ROWS[:3], None, modified_at=2 * JAN)
    stores.mirror()
    stores.source.append(stores.rows(ROWS[3]))
    assert stores.mirror() == to_multiset([(None, "updated", 3, 4)])
    files_before = list_data_files(stores.copy_path)
    stores.fill(ROWS, None)
    assert stores.mirror() == to_multiset([(None, "kept", 4, 4)])
    assert list_data_files(stores.copy_path) == files_before


@pytest.mark.parametrize("rows, expected", [([], []), (ROWS, [(None, "kept", 4, 4)])])
def test_empty_source_files_leave_copy_unchanged(stores, rows, expected):
    stores.fill(rows, None)
    stores.mirror()
    files_before = list_data_files(stores.copy_path)
    write_parquet_file(stores.rows(), stores.source_path / "empty.parquet")
    assert stores.mirror() == to_multiset(expected)
    assert list_data_files(stores.copy_path) == files_before


def test_rejects_partitions_with_colliding_target_paths(stores):
    for month in ("1", "01"):
        write_parquet_file(
            stores.rows((1, JAN)),
            stores.source_path / "year=2024" / f"month={month}" / "part.parquet",
        )
    with pytest.raises(CopyMismatchError):
        stores.mirror()
    assert not stores.copy.exists()

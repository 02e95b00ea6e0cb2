import pytest
from pyspark.sql import functions as F

from gridtarn.errors import (
    JOB_FAILURES,
    DuplicateKeyError,
    SchemaMismatchError,
    SourceError,
)
from gridtarn.functions.epochs import MonthPartitioning
from gridtarn.operators import row_changes
from gridtarn.operators.compare import count_changes, partition_counts
from gridtarn.operators.row_changes import delete_where, update_where, upsert
from gridtarn.plans.corrections import purge_jobs, repair_epochs
from gridtarn.plans.loading import (
    append_folders,
    merge_folders,
    reconcile,
    reload_month,
)
from gridtarn.sources.tables import Table
from tests.support import (
    FEB,
    JAN,
    MAR,
    to_multiset,
    list_data_files,
    frame,
    write_folder,
)

SCHEMA = "job_id bigint, status string, at bigint"
ROWS = [
    (1, "DONE", JAN),
    (1, "DONE", JAN),
    (2, None, JAN),
    (3, "KILLED", FEB),
    (None, "DONE", None),
]


@pytest.fixture
def path(tmp_path):
    return tmp_path / "my lake" / "jobs"


@pytest.fixture
def table(spark, path):
    return Table(spark, str(path)).replace(
        frame(spark, SCHEMA, ROWS), MonthPartitioning("at", "s")
    )


@pytest.fixture
def dump(spark, tmp_path):
    """Provide a helper that writes rows to a source folder and returns (root, folders)."""
    return lambda rows, name="new": (
        str(tmp_path),
        [write_folder(frame(spark, SCHEMA, rows), tmp_path, name)],
    )


def read_validated_rows(table):
    """Return the table's rows after asserting that each is in the month partition matching its timestamp."""
    df = table.read()
    assert to_multiset(df) == to_multiset(table.layout().fit(df))
    return to_multiset(df.drop("year", "month"))


def test_delete_preserves_null_predicate_rows_and_unaffected_files(table, path):
    unaffected_files = {file for file in list_data_files(path) if "month=2" not in file}
    for _ in range(2):
        delete_where(table, "status <> 'DONE'")
        assert read_validated_rows(table) == to_multiset(ROWS) - to_multiset(
            [(3, "KILLED", FEB)]
        )
    assert list_data_files(path) == unaffected_files
    assert not (path / "year=2024" / "month=2").exists()


def test_deleting_all_rows_leaves_an_empty_table(table, path):
    assert read_validated_rows(delete_where(table, F.lit(True))) == to_multiset([])
    assert not list(path.glob("year=*"))


def test_update_evaluates_assignments_against_original_values(table):
    update_where(
        table,
        "job_id = 3",
        {"job_id": "job_id + 1", "status": "concat(status, job_id)"},
    )
    assert read_validated_rows(table) == to_multiset(ROWS) - to_multiset(
        [(3, "KILLED", FEB)]
    ) + to_multiset([(4, "KILLED3", FEB)])


@pytest.mark.parametrize("name", ["month", "unheard_of"])
def test_update_rejects_derived_and_unknown_columns(table, name):
    with pytest.raises(SchemaMismatchError):
        update_where(table, "true", {name: "1"})


def test_failed_update_leaves_table_unchanged(table):
    with pytest.raises(JOB_FAILURES):
        update_where(
            table, "true", {"status": "if(job_id = 3, raise_error('stop'), 'NEW')"}
        )
    assert read_validated_rows(table) == to_multiset(ROWS)


def test_repair_epochs_moves_rows_and_drops_empty_partitions(spark, table, path):
    table.append(
        frame(spark, SCHEMA, [(7, "DONE", MAR * 1000 - 1), (8, "DONE", MAR * 10**6)])
    )
    for unit in ("ms", "us", "ms"):
        repair_epochs(table, unit)
    assert read_validated_rows(table) == to_multiset(
        [*ROWS, (7, "DONE", MAR - 1), (8, "DONE", MAR)]
    )
    assert {folder.name for folder in path.glob("year=*")} == {
        "year=2024",
        "year=__HIVE_DEFAULT_PARTITION__",
    }


@pytest.mark.usefixtures("any_size")
def test_upsert_replaces_all_matching_rows_and_is_idempotent(spark, table):
    changes = [(1, None, MAR), (9, "NEW", FEB), (None, "NULL KEY", JAN)]
    for _ in range(2):
        upsert(table, frame(spark, SCHEMA, changes), ["job_id"])
        assert read_validated_rows(table) == to_multiset(
            [*changes, (2, None, JAN), (3, "KILLED", FEB)]
        )


@pytest.mark.parametrize(("limit", "january_files"), [(2**20, 1), (0, 2)])
def test_upsert_shuffles_retained_rows_only_within_size_limit(
    spark, table, path, monkeypatch, limit, january_files
):
    monkeypatch.setattr(row_changes, "_CHEAP_TO_GATHER_BYTES", limit)
    upsert(table, frame(spark, SCHEMA, [(1, "NEW", JAN)]), ["job_id"])
    assert read_validated_rows(table) == to_multiset([(1, "NEW", JAN), *ROWS[2:]])
    assert len(list_data_files(path / "year=2024" / "month=1")) == january_files


def test_upsert_rejects_duplicate_keys(spark, table):
    with pytest.raises(DuplicateKeyError):
        upsert(table, frame(spark, SCHEMA, [(1, "A", JAN), (1, "A", JAN)]), ["job_id"])
    assert read_validated_rows(table) == to_multiset(ROWS)


@pytest.mark.usefixtures("any_size")
def test_empty_upsert_is_noop(spark, table):
    assert read_validated_rows(
        upsert(table, frame(spark, SCHEMA, []), ["job_id"])
    ) == to_multiset(ROWS)


def test_purge_jobs_is_idempotent(spark, table):
    change_rows = [
        (1, 1, "delete"),
        (2, 3, "delete"),
        (3, 3, "update"),
        (4, 99, "delete"),
    ]
    changes_df = frame(spark, "change_id bigint, job_id bigint, op string", change_rows)
    assert to_multiset(purge_jobs([table], changes_df)) == to_multiset(
        [("jobs", 5, 3, 1)]
    )
    assert to_multiset(purge_jobs([table], changes_df)) == to_multiset(
        [("jobs", 3, 3, 0)]
    )


def test_count_changes_reports_partition_counts_after_append(table, dump):
    counts_before = partition_counts(table)
    append_folders(table, *dump([(1, "DONE", JAN), (5, "DONE", MAR)]))
    expected = [
        (2024, 1, 3, 4, 2),
        (2024, 2, 1, 1, 1),
        (2024, 3, 0, 1, 1),
        (None, None, 1, 1, 0),
    ]
    assert to_multiset(
        count_changes(counts_before, table, jobs=F.count_distinct("job_id"))
    ) == to_multiset(expected)


def test_reload_month_fails_on_missing_source_folder(table, dump):
    root, folders = dump([(5, "DONE", JAN)])
    with pytest.raises(SourceError):
        reload_month(table, root, [*folders, "missing"], 2024, 1)
    assert read_validated_rows(table) == to_multiset(ROWS)


@pytest.mark.usefixtures("any_size")
def test_merge_folders_inserts_only_new_ids(table, dump):
    new_rows = [(5, "LATE", JAN), (5, "LATE", JAN), (5, "AGAIN", MAR)]
    for _ in range(2):
        merge_folders(table, *dump([*new_rows, (1, "CHANGED", MAR)]), "job_id")
        assert read_validated_rows(table) == to_multiset([*ROWS, *new_rows])


def test_reload_month_overwrites_only_target_partition(table, dump, path):
    unaffected_files = {file for file in list_data_files(path) if "month=1" not in file}
    january_rows = [(7, "DONE", JAN), (7, "DONE", FEB - 1)]
    for _ in range(2):
        reload_month(
            table,
            *dump([*january_rows, (8, "DONE", FEB), (9, "DONE", JAN - 1)]),
            2024,
            1
        )
        assert read_validated_rows(table) == to_multiset([*january_rows, *ROWS[3:]])
    assert read_validated_rows(
        reload_month(table, *dump([(8, "DONE", FEB)]), 2024, 1)
    ) == to_multiset(ROWS[3:])
    assert list_data_files(path) == unaffected_files


def test_reconcile_lists_each_difference(table, dump):
    assert reconcile(table, *dump(ROWS)).isEmpty()
    expected = [
        (1, "DONE", JAN, 1, 2),
        (None, "DONE", None, 0, 1),
        (9, "NEW", MAR, 1, 0),
    ]
    assert to_multiset(
        reconcile(table, *dump([*ROWS[1:4], (9, "NEW", MAR)]))
    ) == to_multiset(expected)

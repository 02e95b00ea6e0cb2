import threading
from contextlib import suppress
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from gridtarn.errors import (
    JOB_FAILURES,
    LakeError,
    NoSuchTableError,
    SchemaMismatchError,
    UnfinishedChangeError,
)
from gridtarn.functions.epochs import MonthPartitioning
from gridtarn.lake import Lake
from gridtarn.operators.row_changes import delete_where, update_where
from gridtarn.plans.export import export_schema
from gridtarn.plans.inspection import count_rows_per_table
from gridtarn.sources.named import read_by_name, run_sql
from gridtarn.sources.storage import Store
from gridtarn.sources.tables import Layout, Table
from tests.support import (
    FEB,
    JAN,
    MAR,
    to_multiset,
    list_data_files,
    frame,
    write_parquet_file,
)

SCHEMA = "id bigint, at bigint"
MONTH_RULE = MonthPartitioning("at", "s")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "jobs")).replace(
        frame(spark, SCHEMA, [(1, JAN), (2, FEB)]), MONTH_RULE
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "null epochs"])
def test_preserves_schema_without_month_partition_values(spark, tmp_path, rows):
    Table(spark, str(tmp_path / "jobs")).replace(frame(spark, SCHEMA, rows), MONTH_RULE)
    df = Table(spark, str(tmp_path / "jobs")).read()
    assert df.dtypes == [
        ("id", "bigint"),
        ("at", "bigint"),
        ("year", "int"),
        ("month", "int"),
    ]
    assert df.count() == len(rows)


def test_reads_and_modifies_externally_written_table(spark, tmp_path):
    df = frame(
        spark,
        "id bigint, site string, year int",
        [(1, "a b/c", None), (2, "100%", None)],
    )
    df.write.partitionBy("site", "year").parquet(str(tmp_path / "foreign [1]"))
    table = Table(spark, str(tmp_path / "foreign [1]"))
    assert table.read().dtypes == df.dtypes
    table.append(frame(spark, "id bigint, site string, year int", [(3, "100%", 2024)]))
    assert to_multiset(delete_where(table, "id < 3").read()) == to_multiset(
        [(3, "100%", 2024)]
    )


def test_externally_written_table_uses_assumed_month_partitioning(spark, tmp_path):
    MONTH_RULE.apply(frame(spark, SCHEMA, [(1, JAN)])).write.partitionBy(
        "year", "month"
    ).parquet(str(tmp_path / "jobs"))
    table = Table(spark, str(tmp_path / "jobs"), assumed_months=MONTH_RULE).append(
        frame(spark, SCHEMA, [(2, FEB)])
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, JAN, 2024, 1), (2, FEB, 2024, 2)]
    )


def test_rewrite_preserves_merged_schema_of_externally_written_files(spark, tmp_path):
    write_parquet_file(
        frame(spark, "id bigint", [(1,)]), tmp_path / "jobs" / "a.parquet"
    )
    write_parquet_file(
        frame(spark, "id bigint, note string", [(2, "kept"), (3, "gone")]),
        tmp_path / "jobs" / "b.parquet",
    )
    assert to_multiset(
        delete_where(Table(spark, str(tmp_path / "jobs")), "id = 3").read()
    ) == to_multiset([(1, None), (2, "kept")])


def test_read_raises_when_path_has_no_table(spark, tmp_path):
    with pytest.raises(NoSuchTableError):
        Table(spark, str(tmp_path / "nothing")).read()
    with pytest.raises(NoSuchTableError):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize("new_schema", [False, True])
@pytest.mark.parametrize("place", ["notes.txt", "deeper/notes.txt"])
def test_replace_rejects_directory_with_non_table_files(
    spark, tmp_path, place, new_schema
):
    file = tmp_path / "folder" / place
    file.parent.mkdir(parents=True)
    file.write_text("not a table")
    with pytest.raises(NoSuchTableError):
        Table(spark, str(tmp_path / "folder")).replace(
            spark.range(1), new_schema=new_schema
        )
    assert file.exists()


def test_delta_table_is_not_treated_as_plain_parquet(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "delta"))
    (tmp_path / "delta" / "_delta_log").mkdir()
    with pytest.raises(NoSuchTableError, match="Delta"):
        Table(spark, str(tmp_path / "delta")).read()
    with pytest.raises(LakeError, match="with SQL"):
        delete_where(Table(spark, str(tmp_path / "delta"), "delta"), "true")


def test_append_resolves_columns_by_name_without_rewriting_files(
    spark, table, tmp_path
):
    original_files = list_data_files(tmp_path / "jobs")
    table.append(frame(spark, "AT int, id int", [(JAN, 1), (MAR, 3)]))
    assert to_multiset(table.read().select("id", "month")) == to_multiset(
        [(1, 1), (1, 1), (2, 2), (3, 3)]
    )
    assert original_files < list_data_files(tmp_path / "jobs")


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        ("at bigint", "id is missing"),
        ("id bigint, at bigint, more int", "more is not in the table"),
        ("id string, at bigint", "id is string"),
        ("id double, at bigint", "id is double"),
    ],
)
def test_append_rejects_schema_mismatch(spark, table, columns, fault):
    with pytest.raises(SchemaMismatchError, match=fault):
        table.append(frame(spark, columns, []))


def test_append_with_change_id_is_idempotent(spark, table):
    for _ in range(2):
        table.append(frame(spark, SCHEMA, [(3, MAR)]), change_id="delivery/3")
    assert table.read().count() == 3


def test_replace_retains_old_files_in_history(spark, table, tmp_path):
    original_files = list_data_files(tmp_path / "jobs")
    table.replace(table.read().filter("id = 1"), MONTH_RULE)
    assert {
        file.partition("/retired/")[2]
        for file in list_data_files(tmp_path / "_history/jobs")
    } == original_files


class SimulatedCrash(BaseException):
    pass


def inject_rename_failure(monkeypatch, failure_index, *, for_good):
    """Fail the rename at zero-based ``failure_index``. ``for_good`` also fails later ones, simulating a killed process."""
    original_move = Store.move
    call_counter = count()
    lock = threading.Lock()

    def failing_move(store, source, target):
        with lock:
            call_index = next(call_counter)
        if call_index == failure_index or (for_good and call_index > failure_index):
            raise SimulatedCrash
        original_move(store, source, target)

    monkeypatch.setattr(Store, "move", failing_move)


def assert_consistent_reads_by_name(spark, lake, original_rows, export_dir):
    """Assert that reads by name return the original rows or raise a recovery error, without rolling back the swap."""
    (table,) = lake.tables()
    pending_swap = table.folder.unfinished_swap()
    assert (
        to_multiset(run_sql(spark, "SELECT * FROM jobs", lake.schema)) == original_rows
    )
    lake.register_all()
    assert (
        to_multiset(run_sql(spark, "SELECT * FROM jobs", lake.schema)) == original_rows
    )
    assert (
        count_rows_per_table(spark, lake.schema).first().row_count
        == original_rows.total()
    )
    if table.half_swap():
        with pytest.raises(UnfinishedChangeError, match="run recover"):
            run_sql(spark, f"SELECT * FROM {lake.schema}.jobs")
        for df in (
            spark.table(table.name.sql),
            spark.table(table.name.sql).filter("month = 1"),
        ):
            with pytest.raises(JOB_FAILURES, match="run recover"):
                df.count()
        assert (
            export_schema(spark, str(export_dir), lake.schema).first().rows_written
            == original_rows.total()
        )
    else:
        assert to_multiset(spark.table(table.name.sql)) == original_rows
    assert table.folder.unfinished_swap() == pending_swap


def replace_all(table, rows):
    return table.replace(rows, MONTH_RULE), [(3, JAN), (4, MAR)]


def append_once(table, rows):
    return table.append(rows, change_id="once"), [
        (1, JAN),
        (2, FEB),
        (3, JAN),
        (4, MAR),
    ]


def postpone(table, _):
    return update_where(table, "true", {"at": f"at + {FEB - JAN}"}), [
        (1, FEB),
        (2, 2 * FEB - JAN),
    ]


@pytest.mark.parametrize("stop", ["killed", "failed", "killed on an object store"])
@pytest.mark.parametrize("change", [replace_all, append_once, postpone])
def test_failure_at_any_rename_preserves_original_rows(
    spark, tmp_path, request, monkeypatch, change, stop
):
    if "object store" in stop:
        request.getfixturevalue("renames_copy")
    lake = Lake.scratch(spark, registered=True)
    table = lake.table("raw", "jobs").replace(
        frame(spark, SCHEMA, [(1, JAN), (2, FEB)]), MONTH_RULE
    )
    original_rows = to_multiset(table.read())
    incoming_df = frame(spark, SCHEMA, [(3, JAN), (4, MAR)])
    for failure_index in count():
        with monkeypatch.context() as patch, suppress(SimulatedCrash):
            inject_rename_failure(patch, failure_index, for_good=stop != "failed")
            _, expected = change(table, incoming_df)
            break
        assert to_multiset(table.read()) == original_rows
        if stop != "failed":
            assert_consistent_reads_by_name(spark, lake, original_rows, tmp_path)
            table.prepare_change()
        assert (
            to_multiset(spark.read.parquet(table.folder.location()))
            == to_multiset(spark.table(table.name.sql))
            == original_rows
        )
    assert failure_index >= (3 if "object store" in stop else 4)
    assert (
        to_multiset(table.read().select("id", "at"))
        == to_multiset(spark.table(table.name.sql).select("id", "at"))
        == to_multiset(expected)
    )


@pytest.mark.parametrize("months", [MONTH_RULE, None])
def test_replace_on_object_store_does_not_move_data_files(
    spark, request, monkeypatch, months
):
    table = (
        Lake.scratch(spark, registered=True)
        .table("raw", "jobs")
        .replace(frame(spark, SCHEMA, [(0, JAN)]), months)
    )
    request.getfixturevalue("renames_copy")
    recorded_moves, original_move = [], Store.move

    def recording_move(store, source, target):
        assert not store.is_folder(source)
        visible_ids = [
            row.id
            for df in (table.read(), read_by_name(spark, table.name))
            for row in df.collect()
        ]
        recorded_moves.append((source.rpartition(".")[2], *visible_ids))
        original_move(store, source, target)

    monkeypatch.setattr(Store, "move", recording_move)
    for version in (1, 2):
        snapshot_df = table.read()
        table.replace(frame(spark, SCHEMA, [(version, FEB)]), months)
        assert recorded_moves[-3:] == [
            (suffix, version - 1, version - 1) for suffix in ("json", "current", "json")
        ]
        assert (
            to_multiset(table.read().select("id"))
            == to_multiset(spark.table(table.name.sql).select("id"))
            == to_multiset([(version,)])
        )
        assert version == 1 or snapshot_df.first().id == version - 1
    assert len(recorded_moves) == 6
    with pytest.raises(JOB_FAILURES):
        spark.read.parquet(table.path).collect()


def test_delta_replace_records_change_id_and_rejects_before_swap_hook(
    spark, tmp_path, monkeypatch
):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, *args, **kwargs: save_calls.append(args[1:3])
    )
    table = Table(spark, str(tmp_path / "jobs"), "delta")
    df = spark.range(1)
    with pytest.raises(LakeError, match="Delta"):
        table.replace_fitted(df, Layout.of(df), before_swap=lambda written: None)
    assert save_calls == []
    for _ in range(2):
        table.replace_fitted(
            df, Layout.of(df), change_id="nightly", notes={"source_rows": 1}
        )
    assert (save_calls, table.folder.notes_of("nightly")) == (
        [("delta", "overwrite")],
        {"source_rows": 1},
    )


def test_next_write_automatically_recovers_from_crash(
    spark, table, monkeypatch, tmp_path
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_rename_failure(patch, 2, for_good=True)
        table.replace(frame(spark, SCHEMA, [(9, MAR)]), MONTH_RULE)
    assert not (tmp_path / "jobs").exists()
    table.append(frame(spark, SCHEMA, [(3, MAR)]))
    assert to_multiset(spark.read.parquet(table.path).select("id")) == to_multiset(
        [(1,), (2,), (3,)]
    )

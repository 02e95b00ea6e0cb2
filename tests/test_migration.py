from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridtarn.datasets import DATASETS, JOB_INFO
from gridtarn.errors import (
    JOB_FAILURES,
    CountMismatchError,
    SchemaMismatchError,
    SourceError,
    UnsafeTargetError,
)
from gridtarn.functions.epochs import MonthPartitioning
from gridtarn.lake import Lake
from gridtarn.plans.audits import epoch_unit_audit, detect_schema_drift
from gridtarn.plans.migration import migrate, count_timezone_shifted_rows
from gridtarn.plans.refresh import refresh_lake
from gridtarn.reports.usage import cpu_efficiency_rollup, count_monthly_submissions
from gridtarn.sources.folders import find_folders, read_folder, scan_folders
from gridtarn.sources.tables import Table
from tests.support import (
    FEB,
    JAN,
    MAR,
    assert_tables_equal,
    to_multiset,
    list_data_files,
    frame,
    record_actions,
    write_parquet_file,
    write_folder,
)

MONTH_RULE = MonthPartitioning("at", "s")


class MigrationHarness:
    """Test helper that writes source folders and migrates them into a target table."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.root = folder / "dumps"
        self.target = folder / "lake" / "jobs"

    def add(self, name, rows, schema="id bigint, at bigint"):
        return write_folder(frame(self.spark, schema, rows), self.root, name)

    def migrate(self, *folders, months=MONTH_RULE, **options):
        return migrate(
            self.spark, str(self.root), folders, str(self.target), months, **options
        )

    def rows(self):
        return Table(self.spark, str(self.target)).read()


@pytest.fixture
def site(spark, tmp_path):
    return MigrationHarness(spark, tmp_path)


@pytest.fixture
def migrated(site):
    """Yield a harness with a one-row target table and assert on teardown that the table is unchanged."""
    site.migrate(site.add("first", [(1, JAN)]))
    files_before = list_data_files(site.target)
    yield site
    assert list_data_files(site.target) == files_before
    assert to_multiset(site.rows()) == to_multiset([(1, JAN, 2024, 1)])


@pytest.fixture(scope="module")
def sample_dumps(sample_extract, tmp_path_factory):
    """Write the sample datasets as source folders and return their root path."""
    root = tmp_path_factory.mktemp("dumps")
    for dataset in DATASETS:
        file = Path(sample_extract) / f"{dataset.input_name}.parquet"
        for folder in pq.read_table(file)["folder"].unique().to_pylist():
            (root / folder / "data").mkdir(parents=True)
            arrow_table = pq.read_table(
                file, filters=[("folder", "=", folder)]
            ).drop_columns("folder")
            pq.write_table(arrow_table, root / folder / "data" / "dump.parquet")
    return str(root)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_migration_preserves_all_rows(
    spark, sample_extract, sample_dumps, tmp_path, dataset
):
    folders = find_folders(spark, sample_dumps, dataset.name)
    table = migrate(
        spark,
        f"file://{sample_dumps}",
        folders,
        str(tmp_path / "table"),
        dataset.months,
    ).table
    source = pq.read_table(
        Path(sample_extract) / f"{dataset.input_name}.parquet"
    ).drop_columns("folder")
    assert_tables_equal(table.read().drop(*dataset.partition_by).toArrow(), source)


def test_migration_partitions_by_month_and_preserves_duplicates(site):
    site.migrate(
        site.add("a", [(1, JAN), (1, JAN), (2, None)]),
        site.add("a_2", [(1, JAN), (3, FEB)]),
        "a",
    )
    assert to_multiset(site.rows()) == to_multiset(
        [*[(1, JAN, 2024, 1)] * 3, (2, None, None, None), (3, FEB, 2024, 2)]
    )
    assert len(list_data_files(site.target)) == 3
    assert to_multiset(site.spark.read.parquet(str(site.target))) == to_multiset(
        site.rows()
    )


def test_migration_without_shuffle_writes_same_rows_to_more_files(site):
    site.migrate(site.add("a", [(1, JAN)]), site.add("b", [(2, JAN)]), gather=False)
    assert to_multiset(site.rows()) == to_multiset(
        [(1, JAN, 2024, 1), (2, JAN, 2024, 1)]
    )
    assert len(list_data_files(site.target)) == 2


def test_migration_reports_each_folder_and_skips_invalid_ones(site):
    (site.root / "damaged" / "data").mkdir(parents=True)
    (site.root / "damaged" / "data" / "part.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    no_epoch_folder = site.add("untimed", [(7, 7), (8, 8)], "id bigint, other bigint")
    migration = site.migrate(
        "missing",
        site.add("empty", []),
        "damaged",
        no_epoch_folder,
        site.add("good", [(1, JAN)]),
    )
    assert to_multiset(
        migration.report().withColumn("detail", F.length("detail") > 0)
    ) == to_multiset(
        [
            (1, "missing", "error", None, True),
            (2, "empty", "empty", 0, None),
            (3, "damaged", "error", None, True),
            (4, "untimed", "error", 2, True),
            (5, "good", "loaded", 1, None),
        ]
    )
    assert site.rows().count() == 1


def test_scan_folders_counts_all_folders_in_one_action(spark, site, monkeypatch):
    folders = (
        site.add("a", [(1, JAN), (1, JAN)]),
        site.add("empty", []),
        "missing",
        site.add("b", [(None,)], "id int"),
    )
    actions = record_actions(spark, monkeypatch)
    actual = [
        (scan.outcome, scan.row_count)
        for scan in scan_folders(spark, str(site.root), [*folders, "a"])
    ]
    assert actual == [
        ("loaded", 2),
        ("empty", 0),
        ("error", None),
        ("loaded", 1),
        ("loaded", 2),
    ]
    assert len(actions) == 1


def test_migration_continues_when_folder_fails_during_count(site, monkeypatch):
    def read_then_corrupt(spark, root, folder):
        df = read_folder(spark, root, folder)
        if folder == "bad":
            # Corrupt the file with dummy text after it is opened, so that it only fails during the count.
            (site.root / folder / "data" / "part-0.parquet").write_text("not Parquet")
        return df

    monkeypatch.setattr("gridtarn.sources.folders.read_folder", read_then_corrupt)
    migration = site.migrate(site.add("bad", [(1, JAN)]), site.add("good", [(2, FEB)]))
    assert [(scan.outcome, scan.row_count) for scan in migration.scans] == [
        ("error", None),
        ("loaded", 1),
    ]
    assert to_multiset(site.rows()) == to_multiset([(2, FEB, 2024, 2)])


def test_migration_reads_only_parquet_files_directly_under_data_dir(site):
    ignored_df = frame(site.spark, "id bigint, at bigint", [(9, MAR)])
    folders = site.add("[odd] {name}*", [(1, JAN)]), site.add("flat", [(2, JAN)])
    for relative_path in (
        "stray.parquet",
        "data/key=1/stray.parquet",
        "data/inner.parquet/stray.parquet",
    ):
        write_parquet_file(ignored_df, site.root / folders[0] / relative_path)
    write_parquet_file(ignored_df, site.root / "flat" / "data" / "stray.parquet.bak")
    site.migrate(*folders)
    assert to_multiset(site.rows().select("id")) == to_multiset([(1,), (2,)])


def test_union_by_position_swaps_reordered_columns_but_resolves_epoch_by_name(site):
    site.migrate(
        site.add("a", [(1, JAN)]), site.add("b", [(FEB, 2)], "at bigint, id bigint")
    )
    assert to_multiset(site.rows()) == to_multiset(
        [(1, JAN, 2024, 1), (FEB, 2, 2024, 2)]
    )


def test_union_by_name_keeps_all_columns_and_widens_types(site):
    legacy_folder = site.add("a", [(1, JAN, "x")], "id int, at bigint, old string")
    site.migrate(
        legacy_folder,
        site.add("b", [("y", FEB, 2**40)], "new string, at bigint, id bigint"),
        by="name",
    )
    assert site.rows().columns == ["id", "at", "old", "new", "year", "month"]
    assert to_multiset(site.rows()) == to_multiset(
        [(1, JAN, "x", None, 2024, 1), (2**40, FEB, None, "y", 2024, 2)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_adopt_names_renames_legacy_columns_and_preserves_string_values(
    site, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    legacy_folder = site.add(
        "old", [("007", f"{FEB}.5"), ("unknown", "x")], "jobid string, submitted string"
    )
    site.migrate(site.add("new", [(1, JAN)]), legacy_folder, adopt_names=True)
    expected = [
        ("1", str(JAN), 2024, 1),
        ("007", f"{FEB}.5", 2024, 2),
        ("unknown", "x", None, None),
    ]
    assert to_multiset(site.rows()) == to_multiset(expected)


def test_rerun_drops_partitions_missing_from_source(site, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    site.migrate(site.add("a", [(1, JAN)]), site.add("b", [(2, FEB)]))
    site.migrate("b")
    assert to_multiset(site.rows()) == to_multiset([(2, FEB, 2024, 2)])
    assert not (site.target / "year=2024" / "month=1").exists()


def test_migration_partitions_by_month_in_configured_timezone(site):
    migration = site.migrate(
        site.add("a", [(1, FEB - 1), (2, FEB), (3, None)]),
        months=MonthPartitioning("at", "s", "CET"),
    )
    assert to_multiset(count_timezone_shifted_rows(migration.table)) == to_multiset(
        [(2024, 2, 2, 1), (None, None, 1, 0)]
    )


def test_new_schema_option_allows_schema_overwrite(site):
    site.migrate(site.add("a", [(1, JAN)]))
    site.migrate(site.add("b", [("x", JAN)], "id string, at bigint"), new_schema=True)
    assert to_multiset(site.rows()) == to_multiset([("x", JAN, 2024, 1)])


def test_migration_skips_write_without_usable_folders(migrated):
    assert not migrated.migrate("missing", migrated.add("empty", [])).written


def test_strict_mode_fails_on_missing_folder(migrated):
    with pytest.raises(SourceError, match="missing"):
        migrated.migrate("first", "missing", strict=True)


def test_migration_rejects_incompatible_source_schemas(migrated):
    with pytest.raises(SchemaMismatchError, match="widths differ"):
        migrated.migrate(
            "first",
            migrated.add("wide", [(2, FEB, 0)], "id bigint, at bigint, more int"),
        )
    with pytest.raises(SchemaMismatchError, match="cannot be matched"):
        migrated.migrate(
            "first", migrated.add("nested", [([2], FEB)], "id array<int>, at bigint")
        )


def test_migration_rejects_schema_or_partitioning_change(migrated):
    with pytest.raises(SchemaMismatchError, match="id:string"):
        migrated.migrate(migrated.add("text", [("2", FEB)], "id string, at bigint"))
    with pytest.raises(SchemaMismatchError, match="partitioned by"):
        migrated.migrate("first", months=None)


@pytest.mark.parametrize("target", ["", "first", "first/data/table", "other/../first"])
def test_migration_rejects_target_overlapping_source(spark, migrated, target):
    with pytest.raises(UnsafeTargetError):
        migrate(
            spark,
            str(migrated.root),
            ["first"],
            f"file://{migrated.root}/{target}",
            MONTH_RULE,
        )
    assert list_data_files(migrated.root) == {"first/data/part-0.parquet"}


def test_corruption_detected_during_write_leaves_target_unchanged(migrated):
    file = (
        migrated.root
        / migrated.add("torn", [(row_id, FEB) for row_id in range(1000)])
        / "data"
        / "part-0.parquet"
    )
    # Corrupt the first page but leave the footer intact, so that the row count still succeeds.
    file.write_bytes(b"PAR1" + b"\xff" * 200 + file.read_bytes()[204:])
    with pytest.raises(JOB_FAILURES):
        migrated.migrate("first", "torn")
    assert not list_data_files(migrated.target.with_name("_history"))


def test_schema_drift(spark, site):
    baseline_folder = site.add(
        "a", [(1, "", 2, 3)], "id int, note string, size int, gone int"
    )
    drifted_folder = site.add(
        "b",
        [(1, None, None, 4), (1, 2, None, 4)],
        "id int, size bigint, note string, extra int",
    )
    report_df = detect_schema_drift(
        spark, str(site.root), [baseline_folder, drifted_folder]
    )
    assert to_multiset(
        report_df.filter("folder = 'a'").select("filled_rows", "drift")
    ) == to_multiset([(1, "same")] * 4)
    assert to_multiset(report_df.filter("folder = 'b'").drop("folder")) == to_multiset(
        [
            ("id", 1, "int", 2, "same"),
            ("size", 2, "bigint", 1, "retyped"),
            ("note", 3, "string", 0, "moved"),
            ("extra", 4, "int", 2, "added"),
            ("gone", None, None, None, "missing"),
        ]
    )


def test_refresh_resumes_without_reloading_completed_tables(spark, site):
    lake = Lake.scratch(spark, registered=True)
    site.add(
        "trace_1",
        [(1, JAN * 1000), (2, None)],
        "trace_id bigint, finaltimestamp bigint",
    )
    with pytest.raises(SourceError, match="job_info"):
        refresh_lake(lake, str(site.root), "monday")
    files_before = spark.table(f"{lake.schema}.trace").inputFiles()

    site.add("job_info_1", [(1, JAN)], "job_id bigint, job_submit_timestamp bigint")
    site.add("mon_jdls_parsed", [(1,)], "job_id bigint")
    site.add("mon_jdls_parsed_2", [(1,)], "job_id bigint")
    assert to_multiset(refresh_lake(lake, str(site.root), "monday")) == to_multiset(
        [
            ("trace", "raw/trace", 1, 2, 2, 2),
            ("job_info", "raw/job_info", 1, 1, 1, 1),
            ("mon_jdls_parsed", "processed/mon_jdls_parsed", 2, 2, 2, 0),
        ]
    )
    assert sorted(spark.table(f"{lake.schema}.trace").inputFiles()) == sorted(
        files_before
    )

    jobs_table = lake.table_of(JOB_INFO)
    jobs_table.append(jobs_table.read())
    assert to_multiset(count_monthly_submissions(jobs_table.read())) == to_multiset(
        [(2024, 1, 2, 1)]
    )
    with pytest.raises(CountMismatchError, match="job_info"):
        refresh_lake(lake, str(site.root), "monday")


def test_job_results_match_across_extract_source_folders_and_lake(
    spark, sample_extract, sample_dumps
):
    assert to_multiset(epoch_unit_audit(spark, sample_dumps)) == to_multiset(
        epoch_unit_audit(spark, sample_extract)
    )
    lake = Lake.scratch(spark, registered=True)
    refresh_lake(lake, sample_dumps, "first")
    lake.table("raw", "grid_sites").replace(
        spark.read.parquet(f"{sample_extract}/grid_sites.parquet")
    )
    assert_tables_equal(
        *(
            cpu_efficiency_rollup(spark, folder).toArrow()
            for folder in (lake.root, sample_extract)
        )
    )


def test_migration_works_across_file_systems_in_both_directions(
    spark, site, second_store, tmp_path
):
    site.add("first", [(1, JAN), (2, FEB)])
    write_folder(
        frame(spark, "id bigint, at bigint", [(3, MAR)]),
        tmp_path / "mounted" / "dumps",
        "remote",
    )
    for _ in range(2):
        table = migrate(
            spark,
            site.root.as_uri(),
            ["first"],
            f"{second_store}/lake/jobs",
            MONTH_RULE,
        ).table
    assert all(file.startswith("viewfs://") for file in table.read().inputFiles())
    assert to_multiset(table.read()) == to_multiset(
        [(1, JAN, 2024, 1), (2, FEB, 2024, 2)]
    )
    assert (
        table.keeps_statistics()
        and len(list_data_files(tmp_path / "mounted" / "lake" / "jobs")) == 2
    )
    migrate(
        spark, f"{second_store}/dumps", ["remote"], site.target.as_uri(), MONTH_RULE
    )
    assert to_multiset(site.rows()) == to_multiset([(3, MAR, 2024, 3)])

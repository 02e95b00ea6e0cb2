import shlex
import uuid

import pytest

from gridtarn import cli
from gridtarn.sources.tables import Table
from tests.support import (
    FEB,
    JAN,
    MAR,
    to_multiset,
    frame,
    write_parquet_file,
    write_folder,
)

SCHEMA = "job_id bigint, status string, job_submit_timestamp bigint"


@pytest.fixture
def gridtarn(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path``, checks the exit status and returns stdout without spaces."""

    def run(command, status=0):
        args = cli.build_parser().parse_args(
            shlex.split(command.replace("~", str(tmp_path)))
        )
        assert cli.run(spark, args) == status
        return capsys.readouterr().out.replace(" ", "")

    return run


@pytest.fixture
def jobs(spark, tmp_path, gridtarn):
    write_folder(
        frame(spark, SCHEMA, [(1, "DONE", JAN), (2, "FAILED", FEB * 1000)]),
        tmp_path / "dumps",
        "job_info_1",
    )
    write_folder(
        frame(spark, SCHEMA, [(1, "DONE", JAN), (3, "DONE", MAR)]),
        tmp_path / "dumps",
        "later",
    )
    assert "|job_info_1|loaded|2|" in gridtarn(
        "migrate ~/lake/raw/job_info --dataset job_info --source-root ~/dumps"
    )
    return Table(spark, str(tmp_path / "lake/raw/job_info"))


@pytest.mark.usefixtures("jobs")
def test_inspect_query_and_export_migrated_table(gridtarn, tmp_path):
    lake_args = f"--lake ~/lake --schema test_{uuid.uuid4().hex}"
    assert "2rows" in gridtarn("inspect ~/lake/raw/job_info")
    assert "|job_info|2|" in gridtarn(f"inventory {lake_args}")
    assert "|year|int|true|" in gridtarn(f"describe {lake_args}")
    assert "|status|2|0|NULL|NULL|2|" in gridtarn("stats ~/lake/raw/job_info")
    assert "|DONE|FAILED|" in gridtarn("stats ~/lake/raw/job_info --exact")
    assert "max_status" in gridtarn("files ~/lake/raw/job_info --columns status")
    statement = "'SELECT status FROM job_info WHERE job_id = :job AND status <> :other'"
    assert "|FAILED|" in gridtarn(
        f"sql {statement} --param job=2 --param other=DONE --save-as failures {lake_args}"
    )
    assert "|failures|exported|1|" in gridtarn(f"export ~/out --limit 0 {lake_args}")
    assert (tmp_path / "out/job_info.csv").is_dir()


def test_table_write_and_maintenance_commands(spark, gridtarn, jobs, tmp_path):
    write_parquet_file(
        frame(spark, SCHEMA, [(4, "NEW", MAR)]), tmp_path / "changes.parquet"
    )
    source_args = "--source-root ~/dumps --folders later"
    gridtarn(f"merge ~/lake/raw/job_info {source_args} --id-column job_id")
    gridtarn("repair ~/lake/raw/job_info --wrong-unit ms")
    gridtarn(
        "update ~/lake/raw/job_info --where 'month = 2' --set 'status=lower(status)'"
    )
    gridtarn(f"append ~/lake/raw/job_info {source_args} --statistics")
    gridtarn(f"reload ~/lake/raw/job_info {source_args} --year 2024 --month 3")
    gridtarn("upsert ~/lake/raw/job_info --changes ~/changes.parquet --keys job_id")
    gridtarn("delete ~/lake/raw/job_info --where 'job_id = 1'")
    gridtarn("compact ~/lake/raw/job_info")
    gridtarn("recover ~/lake/raw/job_info")
    expected = [(2, "failed", 2), (3, "DONE", 3), (4, "NEW", 3)]
    assert to_multiset(jobs.read().select("job_id", "status", "month")) == to_multiset(
        expected
    )
    assert f"|1|DONE|{JAN}|1|0|" in gridtarn(
        f"reconcile ~/lake/raw/job_info {source_args}"
    )
    assert "parquet" not in gridtarn("stale ~/lake")


@pytest.mark.usefixtures("jobs")
@pytest.mark.parametrize(
    "line",
    [
        "scan --dataset job_info --source-root ~/dumps --folders missing --strict",
        "migrate ~/dumps --dataset job_info --source-root ~/dumps",
        "migrate ~/other --dataset later --source-root ~/dumps --time-column job_submit_timestamp",
        "inspect ~/nothing",
        "inventory --catalog elsewhere",
        "sql 'SELECT * FROM nothing'",
        "stale ~/lake --retention-days 1",
        "stale ~/nothing",
        "report site_peak_cores ~/lake --param unheard_of=1",
    ],
)
def test_invalid_command_returns_nonzero_exit_status(gridtarn, line):
    gridtarn(line, status=1)


def test_refresh_purge_and_register_commands(spark, gridtarn, tmp_path):
    df = frame(
        spark,
        "job_id bigint, finaltimestamp bigint, job_submit_timestamp bigint",
        [(1, 0, 0), (2, 0, 0)],
    )
    for folder in ("trace_1", "job_info_1", "mon_jdls_parsed"):
        write_folder(df, tmp_path / "dumps", folder)
    changes_df = frame(
        spark, "change_id bigint, job_id bigint, op string", [(1, 2, "delete")]
    )
    write_parquet_file(changes_df, tmp_path / "feed.parquet")
    schema = f"test_{uuid.uuid4().hex}"
    assert "|job_info_1|job_id|1|bigint|2|same|" in gridtarn(
        "drift --source-root ~/dumps --folders trace_1 job_info_1"
    )
    assert "|raw/trace|1|2|2|1|" in gridtarn(
        f"refresh ~/lake --source-root ~/dumps --run-id 1 --schema {schema}"
    )
    gridtarn(f"register {schema} attempts ~/lake/raw/trace --analyze")
    assert "|trace|2|1|1|" in gridtarn(
        f"purge ~/lake --changes ~/feed.parquet --schema {schema}"
    )
    assert "|attempts|1|" in gridtarn(f"inventory --schema {schema}")


def test_report_and_build_commands(spark, gridtarn, odd_extract, tmp_path):
    gridtarn(
        f"report latest_traces_preview {odd_extract} --param count=3 --output ~/preview"
    )
    assert Table(spark, str(tmp_path / "preview")).read().count() == 3
    schema = f"test_{uuid.uuid4().hex}"
    gridtarn(f"build job_overview_table {odd_extract} --lake ~/lake --schema {schema}")
    assert spark.table(f"{schema}.job_overview").count() > 100


def test_stream_ingests_available_files_exactly_once(
    spark, gridtarn, odd_extract, tmp_path
):
    traces_df = spark.read.parquet(f"{odd_extract}/job_trace.parquet")
    write_folder(traces_df, tmp_path / "inbox", "trace_1")
    schema = f"test_{uuid.uuid4().hex}"
    for _ in range(2):
        gridtarn(
            f"stream traces ~/inbox --lake ~/lake --checkpoint ~/progress --schema {schema}"
        )
        assert spark.table(f"{schema}.trace").count() == traces_df.count()

import uuid

import pytest
from pyspark.errors import AnalysisException

from gridtarn.errors import JOB_FAILURES, CatalogError
from gridtarn.functions.epochs import MonthPartitioning
from gridtarn.lake import Lake
from gridtarn.operators.row_changes import delete_where
from gridtarn.plans.inspection import (
    catalog_inventory,
    count_rows_per_table,
    describe_schema_tables,
    inspect_table,
)
from gridtarn.plans.querying import (
    adhoc_sql,
    register_table,
    save_managed_table,
    site_month_report,
)
from gridtarn.sources.catalog import (
    TableName,
    analyze_table,
    create_schema,
    is_managed,
    get_table_location,
)
from gridtarn.sources.named import run_sql
from gridtarn.sources.tables import Table
from tests.support import (
    FEB,
    JAN,
    MAR,
    to_multiset,
    list_data_files,
    frame,
    get_query_plan,
    run_duckdb,
)

SCHEMA = "id bigint, at bigint"
MONTH_RULE = MonthPartitioning("at", "s")


@pytest.fixture
def schema(spark):
    name = f"test_{uuid.uuid4().hex}"
    create_schema(spark, name)
    return name


@pytest.fixture
def location(spark, tmp_path):
    path = tmp_path / "it's 100% jobs"
    Table(spark, str(path)).replace(
        frame(spark, SCHEMA, [(1, JAN), (2, FEB), (3, None)]), MONTH_RULE
    )
    return path


def test_register_table_exposes_all_partitions_without_changing_data_files(
    spark, schema, location
):
    files = list_data_files(location)
    for _ in range(2):
        register_table(spark, schema, "jobs", str(location))
        assert to_multiset(
            spark.sql(f"SELECT id, month FROM {schema}.jobs LIMIT 5")
        ) == to_multiset([(1, 1), (2, 2), (3, None)])
    assert list_data_files(location) == files


def test_registered_table_stays_in_sync_after_replace(spark, schema, location):
    register_table(spark, schema, "jobs", str(location))
    assert spark.table(f"{schema}.jobs").count() == 3
    table = Table(spark, str(location)).replace(
        frame(spark, SCHEMA, [(4, FEB), (5, MAR)]), MONTH_RULE
    )
    assert to_multiset(spark.sql(f"SELECT id FROM {schema}.jobs")) == to_multiset(
        [(4,), (5,)]
    )
    assert spark.sql(f"SHOW PARTITIONS {schema}.jobs").count() == 2

    table.replace(table.read(), new_schema=True)
    assert to_multiset(
        spark.sql(f"SELECT id, month FROM {schema}.jobs")
    ) == to_multiset([(4, 2), (5, 3)])
    table.replace(frame(spark, "note string", [("new",)]), new_schema=True)
    assert to_multiset(spark.table(f"{schema}.jobs")) == to_multiset([("new",)])


def test_append_does_not_recreate_dropped_schema(spark, schema, location):
    register_table(spark, schema, "jobs", str(location))
    spark.sql(f"DROP SCHEMA {schema} CASCADE")
    assert (
        Table(spark, str(location))
        .append(frame(spark, SCHEMA, [(4, MAR)]))
        .read()
        .count()
        == 4
    )
    assert not spark.catalog.databaseExists(schema)


def test_register_table_rejects_name_conflict(spark, schema, location):
    save_managed_table(spark.range(2), schema, "jobs")
    with pytest.raises(CatalogError):
        register_table(spark, schema, "jobs", str(location))
    assert spark.table(f"{schema}.jobs").count() == 2


def test_managed_table_is_stored_in_warehouse_and_overwritten_safely(spark, schema):
    save_managed_table(spark.range(2), schema, "summary")
    self_referencing_df = spark.sql(f"SELECT id + 5 AS id FROM {schema}.summary")
    assert to_multiset(
        save_managed_table(self_referencing_df, schema, "summary")
    ) == to_multiset([(5,), (6,)])
    name = TableName(schema, "summary")
    assert is_managed(spark, name)
    assert (
        get_table_location(spark, name)
        == f"{spark.conf.get('spark.sql.warehouse.dir')}/{schema}.db/summary"
    )
    new_schema_df = save_managed_table(
        frame(spark, "note string, id double", [("new", 0.5)]), schema, "summary"
    )
    assert (new_schema_df.columns, to_multiset(new_schema_df)) == (
        ["note", "id"],
        to_multiset([("new", 0.5)]),
    )
    with pytest.raises(JOB_FAILURES):
        save_managed_table(
            spark.range(1).selectExpr("CAST(raise_error('stop') AS INT) AS n"),
            schema,
            "summary",
        )
    assert is_managed(spark, name) and to_multiset(
        spark.table(name.sql)
    ) == to_multiset([("new", 0.5)])


def test_save_managed_table_does_not_overwrite_external_table(spark, schema, location):
    register_table(spark, schema, "jobs", str(location))
    with pytest.raises(CatalogError):
        save_managed_table(spark.range(1), schema, "jobs")


def test_analyze_stores_optimizer_statistics(spark, schema, location):
    analyze_table(spark, register_table(spark, schema, "jobs", str(location)).name)
    statistics = dict(spark.sql(f"DESCRIBE EXTENDED {schema}.jobs at").collect())
    assert (statistics["max"], statistics["num_nulls"]) == (str(FEB), "1")


def test_inventory_includes_empty_tables_and_excludes_temp_views(spark, schema):
    assert count_rows_per_table(spark, schema).isEmpty()
    save_managed_table(spark.range(0), schema, "empty")
    spark.range(3).createOrReplaceTempView("passing_view")
    assert to_multiset(count_rows_per_table(spark, schema)) == to_multiset(
        [("spark_catalog", schema, "empty", 0)]
    )
    with pytest.raises(CatalogError, match="available: spark_catalog"):
        count_rows_per_table(spark, schema, "elsewhere")


def test_sql_binds_parameters_and_restores_current_schema(spark, schema, location):
    register_table(spark, schema, "jobs", str(location))
    result_df = run_sql(
        spark,
        "SELECT id, :note FROM jobs WHERE month = :month",
        schema,
        {"month": 2, "note": "' OR 1"},
    )
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT * FROM nothing", schema)
    assert spark.catalog.currentDatabase() == "default"
    assert to_multiset(result_df) == to_multiset([(2, "' OR 1")])


def test_sql_supports_joins_aggregations_windows_and_set_operations(
    spark, schema, location
):
    register_table(spark, schema, "jobs", str(location))
    cases = {
        "SELECT a.id, b.id FROM jobs a JOIN jobs b ON a.at < b.at": [(1, 2)],
        "SELECT id FROM jobs a WHERE NOT EXISTS (SELECT 1 FROM jobs b WHERE b.month = a.id)": [
            (3,)
        ],
        "SELECT year, count(DISTINCT id) FROM jobs GROUP BY ROLLUP (year)": [
            (2024, 2),
            (None, 1),
            (None, 3),
        ],
        "SELECT lag(id) OVER (PARTITION BY year ORDER BY at) FROM jobs": [
            (None,),
            (None,),
            (1,),
        ],
        "SELECT id FROM jobs EXCEPT SELECT month FROM jobs": [(3,)],
        "SELECT id FROM jobs ORDER BY at NULLS LAST LIMIT 1": [(1,)],
    }
    for statement, expected in cases.items():
        assert to_multiset(run_sql(spark, statement, schema)) == to_multiset(
            expected
        ), statement


def test_adhoc_sql_runs_custom_statement_without_parameters(spark, odd_extract):
    statement = "SELECT count(DISTINCT job_id) FROM job_info"
    assert to_multiset(
        adhoc_sql(spark, odd_extract, statement=statement)
    ) == to_multiset(run_duckdb(odd_extract, statement))


def test_inspect_table_shows_schema_count_and_rows(spark, location):
    output = str(inspect_table(spark, str(location)))
    assert "month: integer" in output
    assert "3 rows" in output
    assert str(FEB) in output


def test_site_month_report_prunes_partitions_and_columns(spark, sample_extract):
    plan = get_query_plan(site_month_report(spark, sample_extract))
    assert "InMemoryFileIndex [file:" in plan
    assert "raw/trace/year=2024/month=9]" in plan
    assert "props" not in plan


def test_catalog_inventory_reports_dataset_row_counts(spark, odd_extract):
    expected = run_duckdb(
        odd_extract,
        """SELECT 'trace', count(*) FROM job_trace UNION SELECT 'job_info', count(*) FROM job_info
           UNION SELECT 'mon_jdls_parsed', count(*) FROM mon_jdls_parsed""",
    )
    assert to_multiset(
        catalog_inventory(spark, odd_extract).select("table_name", "row_count")
    ) == to_multiset(expected)


def test_data_dictionary_lists_column_types_and_partition_columns(spark, odd_extract):
    columns = to_multiset(describe_schema_tables(spark, odd_extract))
    assert columns.total() == 15 + 10 + 8
    assert {row for row in columns if row[4]} == {
        ("trace", 14, "year", "int", True),
        ("trace", 15, "month", "int", True),
        ("job_info", 9, "year", "int", True),
        ("job_info", 10, "month", "int", True),
    }
    assert ("trace", 13, "received_at", "timestamp_ntz", False) in columns
    assert (
        "mon_jdls_parsed",
        8,
        "requirements",
        "struct<cores:int,memory_mb:int,ttl_s:int>",
        False,
    ) in columns


def test_incremental_changes_sync_catalog_partitions_without_msck_repair(
    spark, schema, location, monkeypatch
):
    table = register_table(spark, schema, "jobs", str(location))
    statements = []
    original_sql = spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement, *args: statements.append(statement)
        or original_sql(statement, *args),
    )
    delete_where(table, "id > 1")
    assert to_multiset(original_sql(f"SHOW PARTITIONS {schema}.jobs")) == to_multiset(
        [("year=2024/month=1",)]
    )
    delete_where(
        table.append(frame(spark, SCHEMA, [(4, MAR), (5, None), (6, 0), (7, JAN)])),
        "id = 1",
    )
    assert to_multiset(
        original_sql(f"SELECT id, year FROM {schema}.jobs")
    ) == to_multiset([(4, 2024), (5, None), (6, 1970), (7, 2024)])
    assert not any("MSCK" in statement for statement in statements)


def test_lake_queries_are_read_only(spark, odd_extract, tmp_path, monkeypatch):
    Lake(spark, str(tmp_path), schema=None).load_all(odd_extract)
    files = set(tmp_path.rglob("*"))
    expected = to_multiset(catalog_inventory(spark, odd_extract).drop("schema_name"))
    monkeypatch.delattr(Table, "replace_fitted")
    assert (
        to_multiset(catalog_inventory(spark, str(tmp_path)).drop("schema_name"))
        == expected
    )
    for query in (adhoc_sql, describe_schema_tables, site_month_report):
        assert query(spark, str(tmp_path)).count() > 0
    assert set(tmp_path.rglob("*")) == files

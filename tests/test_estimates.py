import pytest

from gridtarn.lake import Lake
from gridtarn.reports.estimates import (
    approx_distinct_jobs,
    approx_wall_time_quantiles,
    popular_input_files,
)
from tests.support import to_multiset, run_duckdb


def test_approx_quantiles_are_observed_wall_times_within_rank_tolerance(spark, extract):
    sql = (
        "SELECT site, list(wall_time) FROM job_trace WHERE wall_time >= 0 GROUP BY site"
    )
    wall_times = dict(to_multiset(run_duckdb(extract, sql)).keys())
    actual = approx_wall_time_quantiles(spark, extract).collect()
    assert {row.site: row.row_count for row in actual} == {
        site: len(values) for site, values in wall_times.items()
    }
    for row in actual:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank
                for rank, value in enumerate(sorted(wall_times[row.site]), 1)
                if value == estimate
            ]
            assert any(
                abs(rank - quantile * row.row_count) <= 0.005 * row.row_count + 1
                for rank in ranks
            )


def test_approx_distinct_counts_use_monthly_sketches(spark, extract):
    exact_counts = run_duckdb(
        extract,
        """SELECT year(epoch_ms(finaltimestamp)) AS year, month(epoch_ms(finaltimestamp)) AS month,
                  count(*), count(DISTINCT job_id), count(DISTINCT host)
           FROM job_trace
           WHERE finaltimestamp BETWEEN 946684800000 AND 4102444799999
           GROUP BY ROLLUP (year, month)""",
    )
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in to_multiset(exact_counts)
    }
    estimates_df = approx_distinct_jobs(spark, extract, Lake.scratch(spark))
    assert {row[:3]: row[3:] for row in to_multiset(estimates_df)} == expected
    assert all(
        "/processed/monthly_sketches/" in file for file in estimates_df.inputFiles()
    )


def test_popular_input_files_finds_heavy_hitter_just_above_threshold(spark, tmp_path):
    path_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 900 = 1 THEN 'warm' WHEN id % 1200 = 2 THEN 'cool'
              ELSE string(id) END"""
    requests_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        f"array({path_expr}) AS input_files"
    )
    requests_df.write.parquet(str(tmp_path / "mon_jdls_parsed.parquet"))
    assert to_multiset(popular_input_files(spark, str(tmp_path))) == to_multiset(
        [("hot", 30_000, 90_000), ("warm", 100, 90_000)]
    )

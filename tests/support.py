"""Helpers for building test inputs and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtarn.sources.frames import create_metadata_df

# Epoch seconds at the start of January, February and March 2024 (UTC).
JAN = 1_704_067_200
FEB = 1_706_745_600
MAR = 1_709_251_200


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    return create_metadata_df(spark, rows, schema)


def make_sparse_df(
    spark: SparkSession, schema: str, rows: Iterable[dict[str, Any]]
) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted columns with null."""
    column_names = StructType.fromDDL(schema).names
    return frame(
        spark, schema, [[row.get(name) for name in column_names] for row in rows]
    )


def write_parquet_file(df: DataFrame, path: Path) -> None:
    """Write a small DataFrame to a single Parquet file at ``path``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), path)


def write_folder(df: DataFrame, root: Path, folder: str) -> str:
    write_parquet_file(df, root / folder / "data" / "part-0.parquet")
    return folder


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence[Any]]) -> Counter:
    """Convert rows to a multiset in which NaN values compare equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(_hashable(tuple(row)) for row in rows)


def list_data_files(table_dir: Path) -> set[str]:
    """Return a table's data file paths, relative to its directory."""
    files = (file.relative_to(table_dir) for file in table_dir.rglob("*.parquet"))
    return {str(file) for file in files if not file.parts[0].startswith("_")}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def record_actions(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[list[str]]:
    """Return a list that records the input files of each subsequent ``count``, ``collect`` or ``isEmpty`` call."""
    actions, df_class = [], type(spark.range(0))

    def spy_on(action: Callable[[DataFrame], Any]) -> Callable[[DataFrame], Any]:
        def wrapper(df: DataFrame) -> Any:
            actions.append(df.inputFiles())
            return action(df)

        return wrapper

    for name in ("count", "collect", "isEmpty"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    return actions


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(file / "*.parquet" if file.is_dir() else file)
            ).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that a query matches the DuckDB SQL of the same name in the ``sql`` directory next to its module."""
    sql_path = Path(query.__code__.co_filename).parent / "sql" / f"{query.__name__}.sql"
    assert_tables_equal(
        query(spark, data_dir).toArrow(), run_duckdb(data_dir, sql_path.read_text())
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, allowing for floating-point error caused by summation order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(rows.elements(), key=_exact_parts)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def _hashable(value: Any) -> Any:
    if isinstance(value, dict):
        return _hashable(tuple(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_hashable, value))
    return "not a number" if isinstance(value, float) and math.isnan(value) else value


def _exact_parts(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(one: Any, other: Any) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return math.isclose(one, other, rel_tol=1e-11) if both_floats else one == other


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )

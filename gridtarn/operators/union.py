"""Union DataFrames while handling schema drift."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import DatetimeType, NumericType, StringType

from gridtarn.errors import SchemaMismatchError, describe_failure
from gridtarn.functions.columns import column

UnionMode = Literal["position", "name"]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_all(dfs: Sequence[DataFrame], by: UnionMode = "position") -> DataFrame:
    """Union DataFrames, keeping duplicates and preserving values.

    By position, the inputs must have the same number of columns, and names come from the first input. By name,
    the result includes the columns of all inputs. Numeric types are widened. A column that is a string in any
    input becomes a string in all of them, because Spark's ANSI type coercion would otherwise cast ``'007'``
    to 7 and fail on ``'unknown'``.
    """
    if by not in ("position", "name"):
        raise ValueError(f"columns are matched by 'position' or 'name', not {by!r}")
    column_counts = [len(df.columns) for df in dfs]
    if by == "position" and len(set(column_counts)) > 1:
        raise SchemaMismatchError(
            f"columns cannot be matched by position, as the widths differ: {column_counts}"
        )
    aligned_dfs = _align_string_types(dfs, by)
    try:
        return (
            reduce(DataFrame.union, aligned_dfs)
            if by == "position"
            else union_by_name(aligned_dfs)
        )
    except AnalysisException as error:
        raise SchemaMismatchError(
            f"the columns cannot be matched: {describe_failure(error)}"
        ) from error


def _align_string_types(dfs: Sequence[DataFrame], by: UnionMode) -> list[DataFrame]:
    fields_by_column = defaultdict(list)
    for index, df in enumerate(dfs):
        for position, field in enumerate(df.schema):
            fields_by_column[
                position if by == "position" else field.name.lower()
            ].append((index, field))
    casts_per_df = [{} for _ in dfs]
    for matched_fields in fields_by_column.values():
        if any(isinstance(field.dataType, StringType) for _, field in matched_fields):
            for index, field in matched_fields:
                if isinstance(field.dataType, NumericType | DatetimeType):
                    casts_per_df[index][field.name] = column(field.name).cast("string")
    return [df.withColumns(casts) for df, casts in zip(dfs, casts_per_df, strict=True)]
